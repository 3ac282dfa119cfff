"""Text, counts and times that must survive unchanged, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pixellog.functions import colors
from pixellog.operators.canvas import latest_color, latest_key
from pixellog.operators.lines import drop_header_lines
from pixellog.plans.reports import read_report
from pixellog.sinks.reports import write_report_csv
from pixellog.sources.log_files import read_log_lines
from pixellog.streaming import live


def test_only_line_feeds_break_lines(spark, out_dir):
    os.makedirs(f"{out_dir}/logs")
    with open(f"{out_dir}/logs/a.csv", "wb") as out:
        out.write(b"head\r\none\rstill one\r\n\ntwo\r")
    rows = read_log_lines(spark, f"{out_dir}/logs").orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in rows] == [(1, "head"), (2, "one\rstill one"), (3, ""), (4, "two")]


def test_csv_keys_read_back_unchanged(spark, out_dir):
    keys = [" u1 ", "", "a,b", 'q"x', "#E8452C", "tab\t"]
    table = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, modification_count long")
    write_report_csv(table, f"{out_dir}/report", "k", ("User", "Count"), [F.asc("modification_count")])
    got = read_report(spark, f"{out_dir}/report", "k").orderBy("modification_count").collect()
    assert [r["k"] for r in got] == keys


def test_large_counts_keep_their_color(spark):
    rows = spark.createDataFrame([(10**12, "#E8452C"), (10**12, "#c934A8"), (7, "#000000")], "n long, color string")
    key = rows.agg(F.max(colors.pack_count_and_color(F.col("n"), F.col("color"))).alias("key"))
    assert tuple(key.select(colors.unpack_count(F.col("key")), colors.unpack_color(F.col("key"))).first()) == (10**12, "#E8452C")


def test_times_before_1970_keep_their_color(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(1969, 1, 1), "#000000"), (dt.datetime(1969, 5, 1, 3, 2, 1, 7), "#E8452C")], "ts timestamp_ntz, color string"
    )
    key = rows.agg(F.max(latest_key(F.col("ts"), F.col("color"))).alias("key"))
    assert key.select(latest_color(F.col("key"))).first()[0] == "#E8452C"


def test_headers_are_those_of_the_own_file(spark):
    files = {"a": ["h", "1", "h", "other"], "b": ["h", "2"], "c": ["other", "h", "3", "other"], "d": [None, "h"]}
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    kept = drop_header_lines(lines).orderBy("file_name", "line_no")
    assert [(r["file_name"], r["line"]) for r in kept.collect()] == [
        ("a", "1"), ("a", "other"), ("b", "2"), ("c", "h"), ("c", "3"), ("d", None), ("d", "h"),
    ]
    plan = drop_header_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan.split("BroadcastExchange")[0]


def test_stream_over_an_empty_folder(spark, out_dir):
    os.makedirs(f"{out_dir}/landing")
    assert live.stream_ingest_files(spark, f"{out_dir}/landing", f"{out_dir}/out").collect() == []
