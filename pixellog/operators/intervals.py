"""Times between consecutive placements of a user or a cell.

One automated user or one contested cell may have more placements than a task
can hold. So time is cut into blocks: a task orders the placements of one key in
one block, and only the first and last time of each block meet those of the
key's other blocks. Intervals are then counted by length. However many there are,
few lengths differ: different lengths must add up to less than the time the log
covers (about 800,000 lengths of whole microseconds in 84 hours).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixellog.functions.parsing import MICROS, micros

# What makes a placement, apart from the line that reports it.
IDENTITY = ["ts", "user_id", "color", "x", "y"]
BLOCK_SECONDS = 60
# Least time between two placements of one user.
COOLDOWN_SECONDS = 300


def interval_counts(placements: DataFrame, keys: list[str], block_seconds: float = BLOCK_SECONDS) -> DataFrame:
    """``*keys, micros, intervals``: how many intervals of each length a key has.

    An interval is the time from one placement of the key to the next, 0 between
    those of the same time. A placement sent again counts once. Keys with one
    placement have no row.
    """
    block = F.floor(micros(F.col("ts")) / int(block_seconds * MICROS))
    # The partitioning by key and block serves all steps up to the last window.
    once = placements.select(*IDENTITY, block.alias("block")).repartition(*keys, "block").distinct()
    times = once.groupBy(*keys, "block", micros(F.col("ts")).alias("at")).agg(F.count(F.lit(1)).alias("n"))

    def since(end: Column, time: str, *within: str) -> Column:
        return F.col(time) - F.lag(end).over(Window.partitionBy(*keys, *within).orderBy(time))

    steps = times.withColumn("step", since(F.col("at"), "at", "block"))
    # The step from the time before, and those of 0 between placements of one time.
    inside = steps.select(*keys, F.expr("inline(array(struct(step AS micros, 1L AS n), struct(0L AS micros, n - 1 AS n)))"))
    blocks = times.groupBy(*keys, "block").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = blocks.select(*keys, since(F.col("last"), "first").alias("micros"), F.lit(1).cast("long").alias("n"))
    all_steps = inside.unionByName(between).where(F.col("micros").isNotNull() & (F.col("n") > 0))
    return all_steps.groupBy(*keys, "micros").agg(F.sum("n").alias("intervals"))


def users_breaking_cooldown(placements: DataFrame, block_seconds: float = BLOCK_SECONDS) -> DataFrame:
    """Users who placed again less than five minutes after a placement of theirs.

    Columns ``user_id, placements, early_placements, shortest_gap_seconds``.
    """
    early = F.col("micros") < COOLDOWN_SECONDS * MICROS
    per_user = interval_counts(placements, ["user_id"], block_seconds).groupBy("user_id").agg(
        (F.sum("intervals") + 1).alias("placements"),
        F.sum(F.when(early, F.col("intervals")).otherwise(0)).alias("early_placements"),
        (F.min("micros") / MICROS).alias("shortest_gap_seconds"),
    )
    return per_user.where(F.col("early_placements") > 0)


def cell_repaint_intervals(placements: DataFrame, block_seconds: float = BLOCK_SECONDS) -> DataFrame:
    """Per cell with two placements or more: number, shortest and median of the intervals.

    Columns ``x, y, repaints, shortest_seconds, median_seconds``. The median is
    exact: a running sum over the counted lengths tells which ones are in the
    middle.
    """
    cell = Window.partitionBy("x", "y")
    upto = F.sum("intervals").over(cell.orderBy("micros"))
    placed = interval_counts(placements, ["x", "y"], block_seconds).select(
        "*", upto.alias("upto"), F.sum("intervals").over(cell).alias("repaints")
    )

    def middle(place: Column) -> Column:
        return F.min(F.when(F.col("upto") > F.floor(place / 2), F.col("micros")))

    return placed.groupBy("x", "y", "repaints").agg(
        (F.min("micros") / MICROS).alias("shortest_seconds"),
        ((middle(F.col("repaints") - 1) + middle(F.col("repaints"))) / (2 * MICROS)).alias("median_seconds"),
    )
