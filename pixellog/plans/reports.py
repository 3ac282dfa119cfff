"""Published reports and the job that refreshes all five outputs at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixellog.operators import canvas as V
from pixellog.operators import counts as K
from pixellog.operators import raster as R
from pixellog.operators.counts import COUNT
from pixellog.operators.ranking import with_position
from pixellog.plans.common import LogCounts, output_dir
from pixellog.plans.images import DOMINANT_PNG, HEATMAP_PNG
from pixellog.plans.jobs import COLOR_REPORT, HOUR_REPORT, USER_REPORT, color_order, hour_order
from pixellog.session import cut_lineage
from pixellog.sinks.files import ensure_input_exists
from pixellog.sinks.reports import (
    COLOR_HEADERS,
    HOUR_HEADERS,
    USER_HEADERS,
    write_report_csv,
    write_report_text,
)
from pixellog.sources.log_files import read_log_lines
from pixellog.sources.tables import PLACEMENT_LINES, placement_lines, table_path

# What the three reports count by.
REPORT_KEYS = (("color",), ("hour",), ("user_id",))
# Folder of each published CSV report under the output folder.
CSV_FOLDERS = {"color": "color-report-csv", "hour": "hour-report-csv", "user": "user-report-csv"}


def _published(log: LogCounts) -> dict[str, DataFrame]:
    """The three reports as ``position, key, modification_count``, stored in that order."""
    colors = with_position(log.by("color"), color_order())
    hours = with_position(log.by("hour"), hour_order())
    users = K.most_active(log.by("user_id"))
    tables = {"color": (colors, "color"), "hour": (hours, "hour"), "user": (users, "user_id")}
    return {
        name: cut_lineage(table.select(F.col("position").cast("int"), F.col(key).alias("key"), COUNT))
        for name, (table, key) in tables.items()
    }


def publish_csv_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the color, hour and user reports as CSV files with display headers.

    Returns ``report, position, key, modification_count`` for all three.
    """
    out = output_dir(spark, out_dir)
    headers = {"color": COLOR_HEADERS, "hour": HOUR_HEADERS, "user": USER_HEADERS}
    tables = _published(LogCounts.of(spark, data_dir, *REPORT_KEYS))
    for name, table in tables.items():
        write_report_csv(table, f"{out}/{CSV_FOLDERS[name]}", "key", headers[name], [F.asc("position")])
    return _all_rows(tables, "report")


def _all_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """The rows of all tables with the name of each in column ``name``."""
    return reduce(DataFrame.unionByName, (table.select(F.lit(of).alias(name), "*") for of, table in tables.items()))


def read_report(spark: SparkSession, path: str, key: str, header: bool = True) -> DataFrame:
    """Load a published count report as ``<key> STRING, modification_count BIGINT``.

    ``path`` is a report written by :func:`publish_csv_reports` or any folder or
    file of such CSV text.
    """
    # Quoted empty text is an empty key; only a field without quotes is null.
    reader = spark.read.option("nullValue", "\0null").option("header", header)
    return reader.schema(f"`{key}` STRING, {COUNT} BIGINT").csv(path)


# All outputs -----------------------------------------------------------------

OUTPUT_NAMES = (COLOR_REPORT, HOUR_REPORT, USER_REPORT, HEATMAP_PNG, DOMINANT_PNG)


def line_order(report: str) -> list[Column]:
    """Order of the lines of a report with the columns ``key`` and ``modification_count``."""
    return [F.asc("key")] if report == HOUR_REPORT else [F.desc(COUNT), F.asc("key")]


def write_all_outputs(lines: DataFrame, out: str) -> tuple[dict[str, DataFrame], int]:
    """Write the three text reports and the two images of a raw log under ``out``.

    One pass counts the log by (cell, color), hour and user. All outputs are rolled
    up from that small table. Each replaces its earlier version on its own, and a
    failed write raises. Returns the reports as ``key, modification_count`` by
    name, and the number of painted cells.
    """
    log = LogCounts(lines, ("x", "y", "color"), ("hour",), ("user_id",))
    log.write_quarantine(f"{out}/quarantine")
    histogram = log.by("x", "y", "color")
    total = F.sum(COUNT).cast("long").alias(COUNT)
    reports = {
        COLOR_REPORT: histogram.groupBy(F.col("color").alias("key")).agg(total),
        HOUR_REPORT: log.by("hour").withColumnRenamed("hour", "key"),
        USER_REPORT: K.most_active(log.by("user_id")).select(F.col("user_id").alias("key"), COUNT),
    }
    for name, table in reports.items():
        write_report_text(table, f"{out}/{name}", "key", line_order(name))
    cells = cut_lineage(histogram.groupBy("x", "y").agg(total))
    R.write_png(V.shade_pixels(cells), f"{out}/{HEATMAP_PNG}")
    R.write_png(V.painted(V.most_placed(K.clip_to_canvas(histogram))), f"{out}/{DOMINANT_PNG}")
    return reports, K.clip_to_canvas(cells).count()


def refresh_all_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From one log, refresh the three text reports and the two images.

    The input is checked before any output is touched. Returns ``output, rows``:
    lines of each report and painted cells of each image.
    """
    ensure_input_exists(spark, table_path(data_dir, PLACEMENT_LINES))
    reports, painted = write_all_outputs(placement_lines(spark, data_dir), output_dir(spark, out_dir))
    counts = [*(table.count() for table in reports.values()), painted, painted]
    return spark.createDataFrame(list(zip(OUTPUT_NAMES, counts)), "output STRING, rows BIGINT")


def analyze_raw_log_file(spark: SparkSession, log_file: str, out_dir: str) -> DataFrame:
    """Run all analyses straight on one raw log file and write their outputs under ``out_dir``.

    The file is checked before any output is touched. Its first line, and every
    line equal to it, is a header. Returns ``output, position, key,
    modification_count``: the lines of the three reports.
    """
    ensure_input_exists(spark, log_file)
    reports, _ = write_all_outputs(read_log_lines(spark, log_file), out_dir.rstrip("/"))
    placed = {name: with_position(table, line_order(name)) for name, table in reports.items()}
    return _all_rows({name: table.select(F.col("position").cast("int"), "key", COUNT) for name, table in placed.items()}, "output")
