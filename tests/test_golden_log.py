"""A 16-placement log with hand-worked answers, and single-line parsing rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pixellog.operators import canvas as V
from pixellog.operators import counts as K
from pixellog.operators import lines as L
from pixellog.operators import palette as PAL

# Made-up log: a repeated header, 0 to 6 fraction digits, midnight, an empty
# hour, unordered times, a duplicate row, an off-palette color, a color tie,
# a tie at the top-10 cut, and coordinates that are unquoted, four numbers
# long or off the canvas.
GOLDEN = """timestamp,user_id,color,coordinate
2022-04-01 23:00:00 UTC,u01,#000000,"0,0"
2022-04-01 23:10:00.5 UTC,u01,#000000,"0,0"
2022-04-01 23:20:00.57 UTC,u01,#FF4500,"0,0"
2022-04-01 23:59:59.999 UTC,u02,#000000,"0,0"
2022-04-02 00:00:00 UTC,u02,#FFFFFF,"1,0"
2022-04-02 00:05:00.123456 UTC,u03,#FF4500,"1,0"
timestamp,user_id,color,coordinate
2022-04-02 02:00:00 UTC,u04,#2450A4,"1999,1999"
2022-04-02 02:00:00 UTC,u04,#2450A4,"1999,1999"
2022-04-02 02:01:00 UTC,u05,#123456,"5,7"
2022-04-02 02:02:00 UTC,u06,#000000,"10,20,30,40"
2022-04-02 02:03:00 UTC,u07,#FFFFFF,"2000,3"
2022-04-02 02:04:00 UTC,u08,#000000,10,20
2022-04-01 23:30:00 UTC,u09,#FF4500,"0,0"
2022-04-02 00:30:00 UTC,u10,#000000,"0,0"
2022-04-02 02:05:00 UTC,u11,#FFFFFF,"0,0"
2022-04-02 02:06:00 UTC,u12,#FF4500,"10,20"
"""


@pytest.fixture(scope="module")
def golden(spark):
    rows = [("golden.csv", i + 1, line) for i, line in enumerate(GOLDEN.splitlines())]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no LONG, line STRING")
    return L.valid_placements(lines).cache()


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_colors_ranked(golden):
    assert _rows(K.color_counts(golden), "color", K.COUNT) == [
        ("#000000", 6), ("#FF4500", 4), ("#FFFFFF", 3), ("#2450A4", 2), ("#123456", 1)
    ]


def test_hourly_timeline(golden):
    assert _rows(K.hourly_counts(golden), "hour", K.COUNT) == [
        ("2022-04-01 23", 5), ("2022-04-02 00", 3), ("2022-04-02 02", 8)
    ]
    dense = _rows(K.hourly_timeline_dense(golden), "hour", K.COUNT)
    assert dense == [
        ("2022-04-01 23", 5), ("2022-04-02 00", 3), ("2022-04-02 01", 0), ("2022-04-02 02", 8)
    ]


def test_top_users(golden):
    got = _rows(K.top_users(golden).orderBy("position"), "user_id", K.COUNT)
    assert got == [
        ("u01", 3), ("u02", 2), ("u04", 2), ("u03", 1), ("u05", 1),
        ("u06", 1), ("u07", 1), ("u08", 1), ("u09", 1), ("u10", 1),
    ]


def test_heat_shades(golden):
    got = sorted(_rows(V.heat_shades(golden), "x", "y", K.COUNT, "shade"))
    assert got == sorted([
        (0, 0, 7, 0), (10, 20, 3, 85), (1, 0, 2, 120),
        (1999, 1999, 2, 120), (5, 7, 1, 170), (2000, 3, 1, 170),
    ])
    assert V.heatmap_pixels(golden).count() == 5


def test_dominant_color(golden):
    got = sorted(_rows(V.dominant_color_cells(golden), "x", "y", "color"))
    assert got == sorted([
        (0, 0, "#000000"), (1, 0, "#FF4500"), (5, 7, "#123456"),
        (10, 20, "#000000"), (1999, 1999, "#2450A4"), (2000, 3, "#FFFFFF"),
    ])
    ties = _rows(V.dominant_color_ties(golden), "x", "y", "top_count", "tied_colors", "winner")
    assert sorted(ties) == [(1, 0, 1, 2, "#FF4500")]


def test_palette_labels(spark, golden):
    palette = spark.createDataFrame(
        [(0, "#000000", "Black"), (1, "#FFFFFF", "White"), (2, "#FF4500", "Orange"),
         (3, "#2450A4", "Blue"), (4, "#00CCC0", "Teal")],
        "ord INT, hex STRING, name STRING",
    )
    got = _rows(PAL.palette_color_counts(golden, palette), "ord", "color", "name", K.COUNT)
    assert got == [
        (0, "#000000", "Black", 6), (1, "#FFFFFF", "White", 3), (2, "#FF4500", "Orange", 4),
        (3, "#2450A4", "Blue", 2), (4, "#00CCC0", "Teal", 0), (None, "#123456", None, 1),
    ]
    ranges = {r["report"]: r for r in PAL.report_count_ranges(golden).collect()}
    assert (ranges["color"]["min_count"], ranges["color"]["max_count"]) == (1, 6)
    assert ranges["color"]["axis_low"] == pytest.approx(0.9)
    assert ranges["color"]["axis_high"] == pytest.approx(6.6)


# Made-up single lines and their expected fields (ts, user, color, x, y), or
# the quarantine reason.
CASES = [
    ('2026-06-13 04:17:09.31 UTC,u,#E8452C,"812,1440"', (dt.datetime(2026, 6, 13, 4, 17, 9, 310000), "u", "#E8452C", 812, 1440)),
    ('2026-06-13 04:17:09 GMT,u,#e8452c,"0007,0012"', (dt.datetime(2026, 6, 13, 4, 17, 9), "u", "#e8452c", 7, 12)),
    ('2026-06-13 04:17:09.123456 UTC,,#111111,10,20', (dt.datetime(2026, 6, 13, 4, 17, 9, 123456), "", "#111111", 10, 20)),
    ('2026-06-13 04:17:09 UTC,u,#111111," 8 , 9 "', (dt.datetime(2026, 6, 13, 4, 17, 9), "u", "#111111", 8, 9)),
    ('2026-06-13 04:17:09 UTC,u,#111111,"1,2",retry', (dt.datetime(2026, 6, 13, 4, 17, 9), "u", "#111111", 1, 2)),
    ('2026-06-13 04:17:09 UTC,u,#111111,"-3,+4"\r', (dt.datetime(2026, 6, 13, 4, 17, 9), "u", "#111111", -3, 4)),
    ('2026-06-13 04:17:09 UTC,u,#111111,"1,2"\t', (dt.datetime(2026, 6, 13, 4, 17, 9), "u", "#111111", 1, 2)),
    ("", "fields"),
    ("   ", "fields"),
    ('2026-06-13 04:17:09 UTC,u,#111111,"1"', "fields"),
    ('2026-06-13 04:17:09.1234567 UTC,u,#111111,"1,2"', "time"),
    ('2026-06-13 04:17:09,u,#111111,"1,2"', "time"),
    ('2026-06-13 04:17:09 utc,u,#111111,"1,2"', "time"),
    ('2026-06-13 04:17:09 +0000,u,#111111,"1,2"', "time"),
    ('2026-02-30 04:17:09 UTC,u,#111111,"1,2"', "time"),
    ('2026-06-13 04:17:09 UTC,u,nope,"1,2"', "color"),
    ('2026-06-13 04:17:09 UTC,u,#12345,"1,2"', "color"),
    ('2026-06-13 04:17:09 UTC,u,#12345G,"1,2"', "color"),
    ('2026-06-13 04:17:09 UTC,u,,"1,2"', "color"),
    ('2026-06-13 04:17:09 UTC,u,#111111,"a,b"', "coordinate"),
    ('2026-06-13 04:17:09 UTC,u,#111111,"12,"', "coordinate"),
    ('2026-06-13 04:17:09 UTC,u,#111111,"7;9",x', "coordinate"),
    ('2026-06-13 04:17:09 UTC,u,#111111,"1,2147483648"', "coordinate"),
]


def test_single_line_rules(spark):
    rows = [("f.csv", i + 2, line) for i, (line, _) in enumerate(CASES)]
    lines = spark.createDataFrame(
        [("f.csv", 1, "timestamp,user_id,pixel_color,coordinate")] + rows,
        "file_name STRING, line_no LONG, line STRING",
    )
    parsed = {r["line_no"]: r for r in L.parse_fields(L.drop_header_lines(lines)).collect()}
    assert len(parsed) == len(CASES)
    for i, (line, want) in enumerate(CASES):
        r = parsed[i + 2]
        if isinstance(want, str):
            assert (r["valid"], r["reason"]) == (False, want), line
        else:
            assert r["valid"], line
            assert (r["ts"], r["user_id"], r["color"], r["x"], r["y"]) == want, line


def test_headerless_file_loses_its_first_line_and_copies(spark):
    data = "2026-06-13 04:17:09 UTC,u,#111111,\"1,2\""
    rows = [("a.csv", 1, data), ("a.csv", 2, data), ("a.csv", 3, data + " "), ("b.csv", 1, "h"), ("b.csv", 2, data)]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no LONG, line STRING")
    kept = sorted((r["file_name"], r["line_no"]) for r in L.drop_header_lines(lines).collect())
    assert kept == [("a.csv", 3), ("b.csv", 2)]


def test_results_do_not_depend_on_partitioning(spark, golden):
    again = golden.repartition(7, "user_id")
    assert sorted(_rows(V.canvas_state_at(golden), "x", "y", "color", "last_ts")) == sorted(
        _rows(V.canvas_state_at(again), "x", "y", "color", "last_ts")
    )
    assert sorted(_rows(K.cells_ranked(again), "position", "x", "y", K.COUNT)) == sorted(
        _rows(K.cells_ranked(golden), "position", "x", "y", K.COUNT)
    )


def test_canvas_state_ties_and_as_of(spark):
    rows = [
        ("f", 1, "2026-01-01 10:00:00", "u", "#BBBBBB", 1, 1),
        ("f", 2, "2026-01-01 10:00:00", "u", "#AAAAAA", 1, 1),
        ("f", 3, "2026-01-01 10:00:00", "u", "#aaaaaa", 1, 1),
        ("f", 4, "2026-01-01 09:00:00", "u", "#000000", 1, 1),
        ("f", 5, "2026-01-01 11:00:00", "u", "#FFFFFF", 2, 2),
    ]
    p = spark.createDataFrame(
        rows, "file_name STRING, line_no LONG, ts STRING, user_id STRING, color STRING, x INT, y INT"
    ).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    state = {(r["x"], r["y"]): r["color"] for r in V.canvas_state_at(p).collect()}
    assert state == {(1, 1): "#AAAAAA", (2, 2): "#FFFFFF"}
    early = {(r["x"], r["y"]): r["color"] for r in V.canvas_state_at(p, "2026-01-01 09:30:00").collect()}
    assert early == {(1, 1): "#000000"}


def test_dense_timeline_across_clock_changes(spark):
    # The test session runs in a zone with daylight saving; wall-clock hours
    # must neither vanish nor repeat on the days the clocks change.
    rows = [("2026-03-08 00:30:00",), ("2026-03-08 04:10:00",), ("2026-11-01 00:30:00",), ("2026-11-01 02:10:00",)]
    p = spark.createDataFrame(rows, "ts STRING").select(
        F.col("ts").cast("timestamp_ntz").alias("ts"), F.lit("u").alias("user_id")
    )
    spring = p.where(F.col("ts") < F.lit("2026-06-01").cast("timestamp_ntz"))
    autumn = p.where(F.col("ts") > F.lit("2026-06-01").cast("timestamp_ntz"))
    assert [r["hour"] for r in K.hourly_timeline_dense(spring).collect()] == [
        f"2026-03-08 0{h}" for h in range(5)
    ]
    assert [r["hour"] for r in K.hourly_timeline_dense(autumn).collect()] == [
        f"2026-11-01 0{h}" for h in range(3)
    ]
    hours = [r["hour"] for r in K.hourly_counts(p).collect()]
    assert hours == ["2026-03-08 00", "2026-03-08 04", "2026-11-01 00", "2026-11-01 02"]


def test_invalid_line_modes_and_headerless_logs(spark):
    good = '2026-06-13 04:17:09 UTC,u,#111111,"1,2"'
    rows = [("f.csv", 1, good), ("f.csv", 2, "broken"), ("f.csv", 3, good)]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no LONG, line STRING")
    # By default the first line is the header, so both copies of it go.
    assert L.to_placements(lines).count() == 0
    assert L.to_placements(lines, header=False).count() == 2
    kept = L.to_placements(lines, on_invalid="keep", header=False)
    assert sorted((r["line_no"], r["valid"]) for r in kept.collect()) == [(1, True), (2, False), (3, True)]
    with pytest.raises(Exception, match="invalid placement"):
        L.to_placements(lines, on_invalid="fail", header=False).select("x").collect()
    with pytest.raises(ValueError):
        L.to_placements(lines, on_invalid="ignore")


def test_log_head_sample_takes_leading_lines_in_file_order(spark):
    rows = [(f"f{f}.csv", i, f"{f}-{i}") for f in (3, 1, 2) for i in range(1, 6)]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no LONG, line STRING")
    got = [(r["file_name"], r["line_no"]) for r in L.log_head_sample(lines, 7).orderBy("file_name", "line_no").collect()]
    assert got == [("f1.csv", i) for i in range(1, 6)] + [("f2.csv", 1), ("f2.csv", 2)]
    assert L.log_head_sample(lines, 100).count() == 15
