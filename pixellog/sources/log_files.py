"""Scan a folder of delivered CSV log files into ``(file_name, line_no, line)``.

Files are read as text in parallel, each large file in several splits. A
line's number is its index inside its split plus the number of lines in the
earlier splits of the same file. The per-split counts form a table with one
row per split (a few per file), so no file is ever gathered into one task. Both
scans must split the files alike. The splits of a log of few partitions follow
the number of cores, which may change, so its lines are stored after the first
scan; for a larger log, a line whose split is unknown stops the job.
Lines are kept exactly as read; the line break (``\\n``, ``\\r\\n`` or
``\\r``) is not part of the line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming.readwriter import DataStreamReader

from pixellog.operators.sizing import broadcast_if_small
from pixellog.session import cut_lineage
from pixellog.sinks.files import ensure_input_exists


# Signs with a meaning in path patterns.
PATTERN_SIGNS = re.compile(r"[\\{}\[\]*?]")
# Scans of up to so many partitions (about 128 MB each) are stored before their lines are numbered.
FEW_PARTITIONS = 1000

FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def base_name() -> Column:
    """Name of the file that a row comes from, as it is written in its folder.

    Spark reports it as part of an address, in which some signs are escaped.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def log_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """``file_name, path`` of the files in ``folder``; their contents are not read."""
    files = reader.format("binaryFile").schema(FILE_SCHEMA).load(folder)
    return files.select(base_name().alias("file_name"), "path")


def scan_text(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """Raw text rows of a folder or of several files, with file name and split."""
    if isinstance(source, str):
        ensure_input_exists(spark, source)
    # Names are taken as they are, not as patterns.
    exact = [PATTERN_SIGNS.sub(r"\\\g<0>", path) for path in ([source] if isinstance(source, str) else source)]
    raw = spark.read.option("lineSep", "\n").text(exact)
    value = F.col("value")
    return raw.select(
        base_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        # A line ends with a line feed, perhaps after one carriage return.
        F.when(value.endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(value).alias("line"),
    )


def number_lines(scanned: DataFrame) -> DataFrame:
    """Number the lines of a text scan ``(file_name, _split, line)`` per file.

    Must be applied directly to the scan: the row index inside a split comes
    from ``monotonically_increasing_id``, which is consecutive within a scan
    partition and follows file order.
    """
    tagged = scanned.select("*", F.monotonically_increasing_id().alias("_row_id"))
    if scanned.rdd.getNumPartitions() <= FEW_PARTITIONS:
        tagged = cut_lineage(tagged)
    splits = tagged.groupBy("file_name", "_split").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = cut_lineage(
        splits.select(
            "file_name",
            "_split",
            "_first_id",
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        )
    )
    numbered = tagged.join(broadcast_if_small(offsets), ["file_name", "_split"], "left")
    changed = F.raise_error(F.lit("files were split differently than when their lines were counted: read them again"))
    return numbered.select(
        "file_name",
        F.coalesce(F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1, changed.cast("long")).alias("line_no"),
        "line",
    )


def read_log_lines(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """One row per text line of every file in a folder, or of the files listed.

    Columns ``file_name`` (the file's base name), ``line_no`` (1-based
    position in the file) and ``line`` (the text without its line break).
    Lines are not parsed, trimmed or deduplicated.
    """
    return number_lines(scan_text(spark, source))
