"""Images decode to exactly the pixel tables they are rendered from."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from pixellog.functions import png
from pixellog.operators import raster as R
from pixellog.plans import images
from pixellog.plans.reference_sql import reference_sql
from pixellog.sinks.files import read_bytes
from tests.compare import assert_same, duck
from tests.conftest import sf_dir


def _expected_canvas(rows, width=2000, height=2000):
    canvas = np.full((height, width, 3), 255, dtype=np.uint8)
    for r in rows:
        canvas[r["y"], r["x"]] = (r["r"], r["g"], r["b"])
    return canvas


def test_adler_combine_matches_zlib():
    a, b = b"hello " * 1000, b"world" * 777
    combined = png.adler32_combine(zlib.adler32(a), zlib.adler32(b), len(b))
    assert combined == zlib.adler32(a + b)


def test_band_assembly_round_trip():
    rng = np.random.default_rng(7)
    image = rng.integers(0, 256, size=(300, 170, 3), dtype=np.uint8)
    bands = [png.deflate_band(image[y : y + 64]) for y in range(0, 300, 64)]
    decoded = png.decode_png(png.assemble_png(170, 300, bands))
    assert np.array_equal(decoded, image)


def test_tiles_and_image_of_small_pixels(spark, out_dir):
    # Pixels on tile corners, canvas edges and one ragged edge tile.
    rows = [(0, 0, 1, 2, 3), (255, 149, 4, 5, 6), (256, 0, 7, 8, 9), (99, 49, 10, 11, 12)]
    pixels = spark.createDataFrame(rows, "x INT, y INT, r INT, g INT, b INT")
    tiles = R.tile_pngs(pixels, width=100 * 3, height=50 * 3, tile=256).collect()
    assert sorted((t["tile_x"], t["tile_y"], t["width"], t["height"]) for t in tiles) == [
        (0, 0, 256, 150),
        (1, 0, 44, 150),
    ]
    image = png.decode_png(R.render_png(pixels, width=300, height=150, band_rows=32))
    expect = np.full((150, 300, 3), 255, dtype=np.uint8)
    for x, y, r, g, b in rows:
        expect[y, x] = (r, g, b)
    assert np.array_equal(image, expect)
    for t in tiles:
        tile = png.decode_png(bytes(t["png"]))
        x0, y0 = t["tile_x"] * 256, t["tile_y"] * 256
        assert np.array_equal(tile, expect[y0 : y0 + t["height"], x0 : x0 + t["width"]])


@pytest.mark.parametrize(
    "job,name", [(images.heatmap_tiles, "heatmap-tiles"), (images.dominant_color_tiles, "dominant-color-tiles")]
)
def test_tile_jobs(spark, out_dir, job, name):
    data_dir = sf_dir("sf0.001")
    tiles = job(spark, data_dir, out_dir).collect()
    assert len(tiles) == 64
    whole = np.zeros((2000, 2000, 3), dtype=np.uint8)
    for t in tiles:
        tile = png.decode_png(bytes(t["png"]))
        assert tile.shape == (t["height"], t["width"], 3)
        x0, y0 = t["tile_x"] * 256, t["tile_y"] * 256
        whole[y0 : y0 + t["height"], x0 : x0 + t["width"]] = tile
        exported = read_bytes(f"{out_dir}/{name}-png/tile-{t['tile_x']}-{t['tile_y']}.png")
        assert np.array_equal(png.decode_png(exported), tile)
    pixel_job = images.heatmap_image if name == "heatmap-tiles" else images.dominant_color_image
    pixels = pixel_job(spark, data_dir, out_dir).collect()
    assert np.array_equal(whole, _expected_canvas(pixels))


def test_filled_canvas_pixels(spark):
    data_dir = sf_dir("sf0.001")
    filled = images.filled_canvas_pixels(spark, data_dir)
    assert filled.count() == 4_000_000
    painted = filled.where("NOT (r = 255 AND g = 255 AND b = 255)")
    want = duck(data_dir).execute(
        f"SELECT count(*) FROM ({reference_sql('heatmap_pixels')}) WHERE NOT (r = 255 AND g = 255 AND b = 255)"
    ).fetchall()[0][0]
    assert painted.count() == want
