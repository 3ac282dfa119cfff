"""Operators over the load registry ``(file_name, loaded_at, line_count)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def loaded_files_latest(registry: DataFrame) -> DataFrame:
    """One current entry per exact file name.

    Columns ``file_name, loaded_at, line_count, registrations``: the latest
    ``loaded_at``; the line count of a row with that time (the greatest
    non-null one when several differ); and the number of registry rows of the
    name, exact repeats included.
    """
    # A struct maximum compares loaded_at first; at equal times a non-null
    # line count beats null and a larger count beats a smaller one.
    latest = registry.groupBy("file_name").agg(
        F.max(F.struct("loaded_at", "line_count")).alias("_latest"),
        F.count(F.lit(1)).alias("registrations"),
    )
    return latest.select(
        "file_name",
        F.col("_latest.loaded_at").alias("loaded_at"),
        F.col("_latest.line_count").alias("line_count"),
        "registrations",
    )


def registered_names(registry: DataFrame) -> DataFrame:
    """Distinct registered file names as a one-column table ``file_name``."""
    return registry.select("file_name").distinct()


def unregistered_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Lines of delivered files whose exact name is not in the registry."""
    return lines.join(registered_names(registry), "file_name", "left_anti")
