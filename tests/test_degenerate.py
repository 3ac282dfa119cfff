"""Empty and header-only logs give empty tables and white canvases."""

from __future__ import annotations

import numpy as np
import pytest

from pixellog.functions import png
from pixellog.operators import approx as A
from pixellog.operators import canvas as V
from pixellog.operators import counts as K
from pixellog.operators import lines as L
from pixellog.operators import palette as PAL
from pixellog.operators import raster as R
from pixellog.operators.regions import dominant_color_regions

SCHEMA = "file_name STRING, line_no LONG, line STRING"


@pytest.fixture(params=["empty", "header only"])
def lines(spark, request):
    rows = [] if request.param == "empty" else [("a.csv", 1, "timestamp,user_id,pixel_color,coordinate")]
    return spark.createDataFrame(rows, SCHEMA)


def test_tables_are_empty(lines):
    p = L.valid_placements(lines)
    for df in (
        K.color_counts(p), K.hourly_counts(p), K.hourly_timeline_dense(p), K.users_ranked(p),
        K.cells_ranked(p), K.top_users(p), V.heat_shades(p), V.dominant_color_cells(p),
        V.canvas_state_at(p), V.hourly_canvas_changes(p), K.tile_activity(p),
        L.quarantine_invalid_lines(lines), L.duplicate_lines(lines), L.late_lines(lines),
    ):
        assert df.count() == 0
    assert [tuple(r) for r in K.busiest_cell(p).collect()] == [(None, 0)]
    assert A.approx_distinct_users(p).first()["users_estimate"] == 0
    ranges = {r["report"]: r["max_count"] for r in PAL.report_count_ranges(p).collect()}
    assert ranges == {"color": None, "hour": None, "user": None}
    assert dominant_color_regions(V.dominant_color_cells(p)).count() == 0
    assert L.log_head_sample(lines).count() == lines.count()


def test_canvases_are_white(lines):
    p = L.valid_placements(lines)
    image = png.decode_png(R.render_png(V.heatmap_pixels(p), width=64, height=40, band_rows=16))
    assert image.shape == (40, 64, 3) and np.all(image == 255)
    tiles = R.tile_pngs(V.dominant_color_pixels(p), width=64, height=40, tile=32).collect()
    assert len(tiles) == 4
    assert all(np.all(png.decode_png(bytes(t["png"])) == 255) for t in tiles)
