"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixellog.session import cut_lineage


def number_within(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 in column ``name``, in no set order.

    Rows are sorted by group inside each partition and stored once, so every
    partition holds a run of each group. A table with one row per partition and
    group tells where each run starts. No task gathers a group. Pass narrow
    rows: they are written to the shared checkpoint folder. A null group is a
    group of its own.
    """
    stored = cut_lineage(rows.sortWithinPartitions(group))
    stored = stored.withColumns(
        {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    runs = stored.groupBy("_part", group).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        F.col("_part").alias("_of"),
        F.col(group).alias("_group"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = (F.col("_part") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group"))
    return (
        stored.join(starts, same)
        .withColumn(name, F.col("_row") + F.col("_shift"))
        .drop("_part", "_row", "_of", "_group", "_shift")
    )
