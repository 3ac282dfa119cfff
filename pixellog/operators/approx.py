"""Approximate summaries: distinct users, heavy hitters and count quantiles.

These answer "how many" and "how concentrated" questions with bounded memory
per group, using Spark's HyperLogLog++ and Greenwald-Khanna aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixellog.operators.counts import COUNT, cell_counts, user_counts, with_hour

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantiles reported for count distributions.
QUANTILES = (0.5, 0.9, 0.99, 1.0)
# Accuracy of the quantile sketch: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Share of all placements that makes a user a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_users(placements: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: ``users_estimate``, the estimated number of distinct users."""
    return placements.agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users_estimate")
    )


def approx_hourly_distinct_users(
    placements: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Per hour: ``users_estimate`` of distinct active users."""
    return with_hour(placements).groupBy("hour").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users_estimate")
    )


def approx_top_users(placements: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Users holding at least ``share`` of all placements, with their counts.

    Per-user counts are pre-aggregated inside every task, so the shuffle
    carries one row per user and task; the threshold is one scalar row.
    """
    counts = user_counts(placements)
    total = counts.agg(F.sum(COUNT).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col(COUNT) >= F.col("_total") * share)
        .select("user_id", F.col(COUNT).alias("count_estimate"))
    )


def count_quantiles(
    counts: DataFrame,
    quantiles=QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Quantiles of ``modification_count`` as rows ``quantile, value``.

    The 1.0 quantile is the exact maximum.
    """
    qs = [float(q) for q in quantiles]
    summary = counts.agg(
        F.percentile_approx(COUNT, qs, accuracy).alias("_values"),
        F.max(COUNT).alias("_max"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("v"))
    exploded = summary.select("_max", F.explode(pairs).alias("_p"))
    return exploded.select(
        F.col("_p.q").alias("quantile"),
        F.when(F.col("_p.q") >= 1.0, F.col("_max"))
        .otherwise(F.col("_p.v"))
        .cast("long")
        .alias("value"),
    )


def approx_cell_count_quantiles(placements: DataFrame) -> DataFrame:
    """Quantiles of placements per cell (off-canvas cells included)."""
    return count_quantiles(cell_counts(placements))


def approx_user_count_quantiles(placements: DataFrame) -> DataFrame:
    """Quantiles of placements per user."""
    return count_quantiles(user_counts(placements))
