"""Writers for the count reports, the quarantine and other tables.

Reports are small (one row per color, per hour, or ten users), so each is one
ordered file, ``part-00000``, in a folder of its own. A new report replaces the
file in one step: whoever reads the folder or the file gets the latest rows.

Tables are versioned outputs (see :mod:`pixellog.sinks.versions`): the new
content is committed to a fresh folder and then made current.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from pixellog.sinks.files import hadoop_fs, publish_file, visible_files
from pixellog.sinks.versions import current, new_version, publish

COUNT = "modification_count"
REPORT_FILE = "part-00000"

# Display headers of the published CSV reports.
COLOR_HEADERS = ("Color", "ModificationCount")
HOUR_HEADERS = ("Hour", "ModificationCount")
USER_HEADERS = ("User", "ModificationCount")


def _one_file(df: DataFrame, order: list[Column], columns: list[Column]) -> DataFrameWriter:
    return df.repartition(1).sortWithinPartitions(*order).select(*columns).write.option("compression", "none")


def _replace_report(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder and move its file to ``path/part-00000``.

    A folder that holds anything else is not a report and is refused. The new
    folder lies under ``path``, hidden from readers, and is removed at the end.
    """
    path = path.rstrip("/")
    others = [name for name in visible_files(spark, path) if name != REPORT_FILE]
    if others:
        raise FileExistsError(f"refusing to write a report into {path}: it holds {others[0]}")
    fresh = f"{path}/_new-{uuid.uuid4().hex}"
    write(fresh)
    publish_file(spark, fresh, f"{path}/{REPORT_FILE}")
    fs, folder = hadoop_fs(spark, fresh)
    fs.delete(folder, True)


def write_report_text(df: DataFrame, path: str, key: str, order: list[Column]) -> None:
    """Write headerless ``key,count`` lines, in order, as the report at ``path``."""
    line = F.concat_ws(",", F.col(key), F.col(COUNT).cast("string")).alias("value")
    _replace_report(df.sparkSession, path, _one_file(df, order, [line]).text)


def write_report_csv(
    df: DataFrame, path: str, key: str, headers: tuple[str, str], order: list[Column]
) -> None:
    """Write a header row and the rows, in order, as the CSV report at ``path``.

    Spark's CSV writer quotes a value that starts with ``#`` (the comment
    character), so such keys read back unchanged.
    """
    writer = _one_file(df, order, [F.col(key).alias(headers[0]), F.col(COUNT).alias(headers[1])])
    writer = writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    _replace_report(df.sparkSession, path, writer.csv)


def write_lines_text(df: DataFrame, path: str, order: list[Column]) -> None:
    """Write the ``line`` column, in order, as the text file at ``path``."""
    _replace_report(df.sparkSession, path, _one_file(df, order, [F.col("line").alias("value")]).text)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the current Parquet version of the table at ``path``."""
    version = new_version(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    publish(path, version)
    return version


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by :func:`write_table`."""
    return spark.read.parquet(current(path))
