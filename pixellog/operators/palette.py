"""Analyses that involve the display palette and the chart reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixellog.operators.counts import COUNT, TOP_USERS, count_by, with_hour
from pixellog.operators.ranking import top_k
from pixellog.operators.sizing import broadcast_if_small
from pixellog.session import cut_lineage

# Padding of a chart axis: 10 % below the smallest and above the largest count.
AXIS_PAD = 0.1


def palette_color_counts(placements: DataFrame, palette: DataFrame) -> DataFrame:
    """Counted colors named and put in palette order.

    One row per palette color (count 0 when unused) and one per counted color
    that matches no palette code exactly (``ord`` and ``name`` null). Columns
    ``ord, color, name, modification_count``, ordered by ``ord`` with nulls
    last, then color.
    """
    counts = count_by(placements, "color")
    pal = broadcast_if_small(palette.select("ord", F.col("hex"), "name"))
    joined = pal.join(counts, pal["hex"] == counts["color"], "full")
    return joined.select(
        "ord",
        F.coalesce(F.col("hex"), F.col("color")).alias("color"),
        "name",
        F.coalesce(F.col(COUNT), F.lit(0)).cast("long").alias(COUNT),
    ).orderBy(F.asc_nulls_last("ord"), F.asc("color"))


def off_palette_colors(placements: DataFrame, palette: DataFrame) -> DataFrame:
    """Colors of valid placements that are not exact palette codes.

    Columns ``color, modification_count, case_variant_of``; the last is the
    palette code equal to the color when letter case is ignored, else null.
    """
    counts = count_by(placements, "color")
    codes = broadcast_if_small(palette.select(F.col("hex")))
    outside = counts.join(codes, counts["color"] == codes["hex"], "left_anti")
    folded = broadcast_if_small(
        palette.groupBy(F.lower("hex").alias("_folded")).agg(
            F.min("hex").alias("case_variant_of")
        )
    )
    return outside.join(
        folded, F.lower(outside["color"]) == folded["_folded"], "left"
    ).select("color", COUNT, "case_variant_of")


def count_range(counts: DataFrame, report: str) -> DataFrame:
    """Smallest and largest count of one report and its padded axis range."""
    return counts.agg(
        F.min(COUNT).alias("min_count"), F.max(COUNT).alias("max_count")
    ).select(
        F.lit(report).alias("report"),
        "min_count",
        "max_count",
        (F.col("min_count") * (1 - AXIS_PAD)).alias("axis_low"),
        (F.col("max_count") * (1 + AXIS_PAD)).alias("axis_high"),
    )


def report_count_ranges(placements: DataFrame) -> DataFrame:
    """Count ranges of the color, hour and user reports, one row each.

    One pass over the placements: a grouping-sets aggregation counts per
    color, per hour and per user at once (each row is expanded three times
    and pre-aggregated in its task), and the three reports are cut from that
    small result.
    """
    keyed = with_hour(placements).select("color", "hour", "user_id")
    # grouping_id sets one bit per column left out, first column highest:
    # 3 = by color, 5 = by hour, 6 = by user.
    grouped = cut_lineage(
        keyed.groupingSets([["color"], ["hour"], ["user_id"]], "color", "hour", "user_id")
        .agg(F.count(F.lit(1)).alias(COUNT), F.grouping_id().alias("_set"))
    )
    colors = grouped.where(F.col("_set") == 3).select("color", COUNT)
    hours = grouped.where(F.col("_set") == 5).select("hour", COUNT)
    users = grouped.where(F.col("_set") == 6).select("user_id", COUNT)
    top = top_k(users, TOP_USERS, [F.desc(COUNT), F.asc("user_id")])
    return (
        count_range(colors, "color")
        .unionByName(count_range(hours, "hour"))
        .unionByName(count_range(top, "user"))
    )
