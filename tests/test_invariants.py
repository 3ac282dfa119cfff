"""Laws that hold for any log, and the shape of the physical plans."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixellog.functions import png
from pixellog.operators import canvas as V
from pixellog.operators import counts as K
from pixellog.operators import lines as L
from pixellog.operators import raster as R
from pixellog.plans import jobs
from pixellog.plans.common import valid_log_placements
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def placements(spark):
    return valid_log_placements(spark, sf_dir("sf0.001")).cache()


def test_counts_sum_to_the_placements(placements):
    n = placements.count()
    for counts in (
        K.color_counts(placements),
        K.hourly_counts(placements),
        K.user_counts(placements),
        K.cell_counts(placements),
        K.cell_color_histogram(placements),
        K.user_hourly_counts(placements),
    ):
        assert counts.agg(F.sum(K.COUNT)).first()[0] == n
    shares = K.hourly_color_counts(placements).groupBy("hour").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in shares.collect())


def test_dominant_color_count_never_exceeds_the_cell(placements):
    joined = V.dominant_color_cells(placements).join(
        K.cell_counts(placements).withColumnRenamed(K.COUNT, "_all"), ["x", "y"]
    )
    assert joined.where(F.col(K.COUNT) > F.col("_all")).count() == 0


def test_larger_counts_never_get_larger_shades(placements):
    rows = sorted((r[K.COUNT], r["shade"]) for r in V.heat_shades(placements).collect())
    shades = [s for _, s in rows]
    assert shades == sorted(shades, reverse=True)
    assert rows[-1][1] == 0


def test_images_do_not_depend_on_tile_size(spark, placements):
    pixels = V.heatmap_pixels(placements).cache()
    whole = png.decode_png(R.render_png(pixels, band_rows=128))
    assert np.array_equal(whole, png.decode_png(R.render_png(pixels, band_rows=500)))
    for tile in (256, 700):
        stitched = np.zeros_like(whole)
        for t in R.tile_pngs(pixels, tile=tile).collect():
            x0, y0 = t["tile_x"] * tile, t["tile_y"] * tile
            stitched[y0 : y0 + t["height"], x0 : x0 + t["width"]] = png.decode_png(bytes(t["png"]))
        assert np.array_equal(stitched, whole)


def test_counting_plans_stay_in_the_jvm(spark):
    data_dir = sf_dir("sf0.001")
    for job in (jobs.cell_counts, jobs.dominant_color_cells, jobs.canvas_state_at, jobs.users_ranked):
        plan = _plan(job(spark, data_dir))
        assert "Python" not in plan and "ArrowEval" not in plan and "InPandas" not in plan
        assert "SortAggregate" not in plan


def test_user_report_is_a_top_k_not_a_global_sort(spark, placements):
    plan = _plan(K.top_users(placements))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_the_needed_columns(spark, out_dir):
    # The table gets an extra column that no analysis needs.
    path = f"{out_dir}/wide"
    spark.read.parquet(f"{sf_dir('sf0.001')}/placement_lines.parquet").withColumn(
        "unused_payload", F.lit("x")
    ).write.parquet(path)
    plan = _plan(K.cell_counts(L.valid_placements(spark.read.parquet(path))))
    scans = [part for part in plan.split("ReadSchema: ")[1:]]
    assert scans and all("unused_payload" not in scan.split("\n")[0] for scan in scans)


def test_results_rest_on_stored_counts(spark):
    # The log is scanned once, for the counts; what follows reads no file of it.
    placements = valid_log_placements(spark, sf_dir("sf0.001"))
    for build in (V.heatmap_pixels, K.hourly_timeline_dense):
        plan = _plan(build(placements))
        assert "FileScan" not in plan and "Scan ExistingRDD" in plan
