"""Time-lapse frames equal the canvas state at the end of each hour."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pixellog.functions import colors as C
from pixellog.functions import png
from pixellog.operators import canvas as V
from pixellog.operators.raster import timelapse_frames
from pixellog.plans import images, jobs
from tests.conftest import sf_dir


def test_small_canvas_replay(spark):
    # Made-up placements on a 20 x 10 canvas with bands of 4 rows; hour 02
    # is empty, and one cell is painted twice in the same hour.
    rows = [
        ("f", 1, "2026-06-12 00:10:00", "u1", "#FF0000", 1, 1),
        ("f", 2, "2026-06-12 00:20:00", "u2", "#00FF00", 1, 1),
        ("f", 3, "2026-06-12 01:05:00", "u1", "#0000FF", 9, 9),
        ("f", 4, "2026-06-12 03:00:00", "u3", "#FF0000", 1, 1),
        ("f", 5, "2026-06-12 03:00:00", "u3", "#00FF00", 19, 0),
        ("f", 6, "2026-06-12 04:00:00", "u4", "#123456", 25, 1),
    ]
    placements = spark.createDataFrame(
        rows, "file_name STRING, line_no LONG, ts STRING, user_id STRING, color STRING, x INT, y INT"
    ).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    changes = V.hourly_canvas_changes(placements, width=20, height=10).select(
        "hour", "x", "y", *C.with_rgb(F.col("color"))
    )
    hours = ["2026-06-12 00", "2026-06-12 01", "2026-06-12 02", "2026-06-12 03", "2026-06-12 04"]
    frames = timelapse_frames(changes, hours, width=20, height=10, band_rows=4).collect()
    assert sorted(f["hour"] for f in frames) == hours
    expect = np.full((10, 20, 3), 255, dtype=np.uint8)
    steps = {
        "2026-06-12 00": [(1, 1, (0, 255, 0))],
        "2026-06-12 01": [(9, 9, (0, 0, 255))],
        "2026-06-12 02": [],
        "2026-06-12 03": [(1, 1, (255, 0, 0)), (19, 0, (0, 255, 0))],
        "2026-06-12 04": [],
    }
    for hour in hours:
        for x, y, rgb in steps[hour]:
            expect[y, x] = rgb
        got = next(png.decode_png(bytes(f["png"])) for f in frames if f["hour"] == hour)
        assert np.array_equal(got, expect), hour


def test_last_frame_is_the_final_canvas(spark, out_dir):
    data_dir = sf_dir("sf0.001")
    frames = images.timelapse_images(spark, data_dir, out_dir)
    last = frames.agg({"hour": "max"}).first()[0]
    got = png.decode_png(bytes(frames.where(frames.hour == last).first()["png"]))
    expect = np.full((2000, 2000, 3), 255, dtype=np.uint8)
    for r in images.canvas_state_image(spark, data_dir, out_dir).collect():
        expect[r["y"], r["x"]] = (r["r"], r["g"], r["b"])
    assert np.array_equal(got, expect)
    hours = sorted(r["hour"] for r in frames.select("hour").collect())
    assert hours == images.clock_hours(hours[0], hours[-1])
    middle = hours[len(hours) // 2]
    state = jobs.canvas_state_at(spark, data_dir, as_of=f"{middle}:59:59.999999").collect()
    expect = np.full((2000, 2000, 3), 255, dtype=np.uint8)
    for r in state:
        c = r["color"]
        expect[r["y"], r["x"]] = (int(c[1:3], 16), int(c[3:5], 16), int(c[5:7], 16))
    got = png.decode_png(bytes(frames.where(frames.hour == middle).first()["png"]))
    assert np.array_equal(got, expect)
