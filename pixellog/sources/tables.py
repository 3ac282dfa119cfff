"""Readers for the Parquet tables of a data folder.

A data folder holds one Parquet table per name: ``placement_lines`` (the raw
log, one row per text line of a delivered file), ``palette_colors`` (the
display palette) and ``loaded_files`` (the registry of loaded files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLACEMENT_LINES = "placement_lines"
PALETTE_COLORS = "palette_colors"
LOADED_FILES = "loaded_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(lines: DataFrame) -> DataFrame:
    """Spread raw lines over all cores when the scan yields too few partitions.

    Parsing is CPU-bound. A large log is read in many splits and is left as
    it is; a log stored in a few large row groups is hash-partitioned on
    (file, line number), which is unique per line, so every core parses an
    even share. Hashing needs no sort to stay deterministic on recompute,
    unlike a round-robin split. ``lines`` must be a plain scan, whose number of
    partitions is known without running anything.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores, "file_name", "line_no")
    return lines


def placement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name STRING, line_no BIGINT, line STRING``."""
    return spread(
        read_table(spark, data_dir, PLACEMENT_LINES).select("file_name", "line_no", "line")
    )


def palette_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ord INT, hex STRING, name STRING``."""
    return read_table(spark, data_dir, PALETTE_COLORS).select("ord", "hex", "name")


def loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name STRING, loaded_at TIMESTAMP, line_count BIGINT``."""
    return read_table(spark, data_dir, LOADED_FILES).select(
        "file_name", "loaded_at", "line_count"
    )
