"""Global positions and top-k lists without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixellog.session import cut_lineage


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in a total ``order``.

    ``order`` must be a total order (end it with a unique key). The rows are
    range-partitioned and sorted by a distributed sort, tagged with their
    partition and row index, and checkpointed so every later read sees the
    same partitioning. A table of per-partition counts (one row per
    partition, so its size is bounded by the partition count) gives each
    partition its offset. No window ever spans all rows.
    """
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    index_in_part = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + index_in_part + 1)
        .drop("_part", "_row_id", "_offset")
    )


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "position") -> DataFrame:
    """The first ``k`` rows of a total ``order`` with their 1-based position.

    Catalyst plans this as a per-partition top-``k`` and one merge of at most
    ``k`` rows per partition; ties at the cut do not extend the list.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: list[str], k: int, order: list[Column], name: str = "position"
) -> DataFrame:
    """Per group, the first ``k`` rows of ``order`` with their position.

    Each input row is one pre-aggregated (group, item) count, so a group holds
    one row per distinct item rather than one per placement.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
