"""Placement counts by color, hour, user, cell and tile, and their rankings.

Input is a table of valid placements ``(file_name, line_no, ts, user_id,
color, x, y)``; a repeated line counts every time. Every count is a hash
aggregation with a map-side partial step, so a hot key (one busy user, one
popular color) is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixellog.functions import colors as C
from pixellog.functions.parsing import hour_label
from pixellog.operators.ranking import top_k, top_k_per_group, with_position
from pixellog.session import cut_lineage

COUNT = "modification_count"

# Canvas geometry and tile size of the images.
CANVAS_WIDTH = 2000
CANVAS_HEIGHT = 2000
TILE_SIZE = 256
# Length of the user report.
TOP_USERS = 10


def count_by(placements: DataFrame, *keys: str) -> DataFrame:
    """One row per distinct key tuple with its placement count."""
    return placements.groupBy(*keys).agg(F.count(F.lit(1)).alias(COUNT))


def with_hour(placements: DataFrame) -> DataFrame:
    """Add ``hour``, the ``YYYY-MM-DD HH`` label of ``ts``."""
    return placements.withColumn("hour", hour_label(F.col("ts")))


def on_canvas(x: str = "x", y: str = "y", width: int = CANVAS_WIDTH, height: int = CANVAS_HEIGHT):
    """Predicate for cells inside the canvas."""
    return F.col(x).between(0, width - 1) & F.col(y).between(0, height - 1)


def clip_to_canvas(cells: DataFrame, width: int = CANVAS_WIDTH, height: int = CANVAS_HEIGHT) -> DataFrame:
    """Keep the rows whose cell lies on the canvas; images leave the others out."""
    return cells.where(on_canvas(width=width, height=height))


def max_count(counts: DataFrame) -> DataFrame:
    """One row ``max_count``: the largest ``modification_count`` (null when empty)."""
    return counts.agg(F.max(COUNT).alias("max_count"))


def with_global_max(counts: DataFrame) -> DataFrame:
    """Attach the largest count of the whole table to every row as ``max_count``.

    The maximum is a single row, so broadcasting it is bounded by design.
    """
    return counts.crossJoin(F.broadcast(max_count(counts)))


# Colors ----------------------------------------------------------------------


def color_counts(placements: DataFrame) -> DataFrame:
    """``color, modification_count``, most used first, then by color text."""
    return count_by(placements, "color").orderBy(F.desc(COUNT), F.asc("color"))


def color_first_last_seen(placements: DataFrame) -> DataFrame:
    """Per color: first and last time, placements and distinct users."""
    return placements.groupBy("color").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias(COUNT),
        F.countDistinct("user_id").alias("distinct_users"),
    )


def dedup_color_counts(placements: DataFrame) -> DataFrame:
    """Per color: all placements and distinct placement identities.

    A placement's identity is ``(ts, user_id, color, x, y)``; re-sent copies
    of one placement share it.
    """
    identities = placements.groupBy("ts", "user_id", "color", "x", "y").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return identities.groupBy("color").agg(
        F.sum("_copies").cast("long").alias(COUNT),
        F.count(F.lit(1)).alias("distinct_placements"),
    )


def top_users_per_color(placements: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """For each color, the ``k`` users who placed it most.

    Columns ``color, position, user_id, modification_count``; order count
    descending then user id; ties at the cut do not extend the list.
    """
    pairs = count_by(placements, "color", "user_id")
    ranked = top_k_per_group(
        pairs, ["color"], k, [F.desc(COUNT), F.asc("user_id")]
    )
    return ranked.select(
        "color", F.col("position").cast("int"), "user_id", COUNT
    )


# Hours -----------------------------------------------------------------------


def hourly_counts(placements: DataFrame) -> DataFrame:
    """``hour, modification_count`` in time order; empty hours have no row."""
    return count_by(with_hour(placements), "hour").orderBy("hour")


def _hour_number(ts):
    """Whole hours since 1970-01-01 00:00 of a TIMESTAMP_NTZ, zone-free."""
    micros = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts
    )
    return F.floor(micros / 3_600_000_000).cast("long")


def _hour_number_label(number):
    """``YYYY-MM-DD HH`` of an hour number, by date and integer arithmetic only."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(number / 24).cast("int"))
    return F.concat(day.cast("string"), F.lit(" "), F.lpad(F.pmod(number, 24).cast("string"), 2, "0"))


def hourly_timeline_dense(placements: DataFrame) -> DataFrame:
    """Hourly counts with a zero row for every empty hour in the span.

    The hour grid is a sequence of whole-hour numbers from the first to the
    last hour, so its size is the number of hours spanned, independent of
    the number of placements. Hours are counted as numbers, never through a
    time zone, so no clock change can skip or repeat one. The counts are stored,
    since the span and the result both need them, so the log is read once.
    """
    number = _hour_number(F.col("ts")).alias("_h")
    counts = cut_lineage(placements.groupBy(number).agg(F.count(F.lit(1)).alias(COUNT)))
    bounds = counts.agg(F.min("_h").alias("lo"), F.max("_h").alias("hi")).where(F.col("lo").isNotNull())
    grid = bounds.select(F.explode(F.sequence("lo", "hi")).alias("_h"))
    return (
        grid.join(counts, "_h", "left")
        .select(
            _hour_number_label(F.col("_h")).alias("hour"),
            F.coalesce(F.col(COUNT), F.lit(0)).cast("long").alias(COUNT),
        )
        .orderBy("hour")
    )


def hourly_distinct_users(placements: DataFrame) -> DataFrame:
    """Per hour: placements and distinct users (exact, case-sensitive)."""
    return with_hour(placements).groupBy("hour").agg(
        F.count(F.lit(1)).alias(COUNT),
        F.countDistinct("user_id").alias("distinct_users"),
    )


def hourly_active_cells(placements: DataFrame) -> DataFrame:
    """Per hour: distinct cells touched, off-canvas cells included."""
    cells = with_hour(placements).select("hour", "x", "y").distinct()
    return cells.groupBy("hour").agg(F.count(F.lit(1)).alias("active_cells"))


def hourly_color_counts(placements: DataFrame) -> DataFrame:
    """Per (hour, color): placements and the color's share of its hour.

    The hour totals come from the (hour, color) counts, not from a second
    pass over the placements.
    """
    pairs = count_by(with_hour(placements), "hour", "color")
    totals = pairs.groupBy("hour").agg(F.sum(COUNT).alias("_total"))
    return pairs.join(totals, "hour").select(
        "hour", "color", COUNT, (F.col(COUNT) / F.col("_total")).alias("share")
    )


def hourly_top_colors(placements: DataFrame, k: int = 3) -> DataFrame:
    """For every hour, its ``k`` most placed colors (ties by color text)."""
    pairs = count_by(with_hour(placements), "hour", "color")
    ranked = top_k_per_group(pairs, ["hour"], k, [F.desc(COUNT), F.asc("color")], "rank")
    return ranked.select("hour", F.col("rank").cast("int"), "color", COUNT)


# Users -----------------------------------------------------------------------


def user_counts(placements: DataFrame) -> DataFrame:
    """``user_id, modification_count`` for every user."""
    return count_by(placements, "user_id")


def top_users(placements: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """The ``k`` most active users: ``position, user_id, modification_count``."""
    return most_active(user_counts(placements), k)


def most_active(users: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """The ``k`` users with the largest counts in a table of :func:`user_counts`."""
    ranked = top_k(users, k, [F.desc(COUNT), F.asc("user_id")])
    return ranked.select(F.col("position").cast("int"), "user_id", COUNT)


def users_ranked(placements: DataFrame) -> DataFrame:
    """All users with their 1-based position (count descending, then id)."""
    ranked = with_position(user_counts(placements), [F.desc(COUNT), F.asc("user_id")])
    return ranked.select(F.col("position").cast("long"), "user_id", COUNT)


def user_favorite_color(placements: DataFrame) -> DataFrame:
    """Each user's most placed color (ties to the smallest color text).

    Columns ``user_id, color, color_count, modification_count``. Per-user
    color counts are reduced to the winner by one hash aggregation over a
    packed (count, color code) key.
    """
    pairs = count_by(placements, "user_id", "color")
    best = pairs.groupBy("user_id").agg(
        F.max(C.pack_count_and_color(F.col(COUNT), F.col("color"))).alias("_key"),
        F.sum(COUNT).cast("long").alias(COUNT),
    )
    return best.select(
        "user_id",
        C.unpack_color(F.col("_key")).alias("color"),
        C.unpack_count(F.col("_key")).alias("color_count"),
        COUNT,
    )


def user_activity_span(placements: DataFrame) -> DataFrame:
    """Per user: first and last time, placements and distinct cells."""
    per_cell = placements.groupBy("user_id", "x", "y").agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    return per_cell.groupBy("user_id").agg(
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.sum("_n").cast("long").alias(COUNT),
        F.count(F.lit(1)).alias("distinct_cells"),
    )


def user_hourly_counts(placements: DataFrame) -> DataFrame:
    """Placements per (user, hour)."""
    return count_by(with_hour(placements), "user_id", "hour")


# Cells and tiles -------------------------------------------------------------


def cell_counts(placements: DataFrame) -> DataFrame:
    """``x, y, modification_count`` per cell, off-canvas cells included."""
    return count_by(placements, "x", "y")


def cell_color_histogram(placements: DataFrame) -> DataFrame:
    """``x, y, color, modification_count``: each cell's color histogram."""
    return count_by(placements, "x", "y", "color")


def cell_distinct_colors(placements: DataFrame) -> DataFrame:
    """Per cell: placements, distinct colors and distinct users.

    Both distinct counts come from one aggregation (Spark expands the rows
    once per distinct column and pre-aggregates them).
    """
    return placements.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias(COUNT),
        F.countDistinct("color").alias("distinct_colors"),
        F.countDistinct("user_id").alias("distinct_users"),
    )


def cells_ranked(placements: DataFrame) -> DataFrame:
    """All cells, busiest first, with their 1-based position."""
    ranked = with_position(
        cell_counts(placements), [F.desc(COUNT), F.asc("x"), F.asc("y")]
    )
    return ranked.select(F.col("position").cast("long"), "x", "y", COUNT)


def busiest_cell(placements: DataFrame) -> DataFrame:
    """One row: the largest cell count and how many cells have it.

    With no placement at all: ``max_count`` null and ``cells_at_max`` 0.
    """
    counts = cell_counts(placements)
    top = max_count(counts)
    at_max = counts.join(F.broadcast(top), F.col(COUNT) == F.col("max_count")).agg(
        F.count(F.lit(1)).alias("cells_at_max")
    )
    return top.crossJoin(at_max).select("max_count", "cells_at_max")


def off_canvas_cells(
    placements: DataFrame, width: int = CANVAS_WIDTH, height: int = CANVAS_HEIGHT
) -> DataFrame:
    """Cells with valid placements that lie outside the canvas."""
    outside = placements.where(~on_canvas(width=width, height=height))
    return cell_counts(outside)


def tile_activity(
    placements: DataFrame,
    tile: int = TILE_SIZE,
    width: int = CANVAS_WIDTH,
    height: int = CANVAS_HEIGHT,
) -> DataFrame:
    """Per canvas tile: placements, distinct cells and distinct users.

    Off-canvas cells are left out. Cells are pre-aggregated first, so a tile
    is summed from its cells rather than from raw placements.
    """
    inside = placements.where(on_canvas(width=width, height=height)).select(
        F.floor(F.col("x") / tile).cast("int").alias("tile_x"),
        F.floor(F.col("y") / tile).cast("int").alias("tile_y"),
        "x",
        "y",
        "user_id",
    )
    return inside.groupBy("tile_x", "tile_y").agg(
        F.count(F.lit(1)).alias(COUNT),
        F.countDistinct("x", "y").alias("distinct_cells"),
        F.countDistinct("user_id").alias("distinct_users"),
    )


def hourly_new_users(placements: DataFrame) -> DataFrame:
    """Per hour: users placing for the first time, and the running total.

    Columns ``hour, new_users, total_users``. Each user's first hour comes
    from one hash aggregation per user; the running total is a window over
    the hours, one row per hour.
    """
    first = with_hour(placements).groupBy("user_id").agg(F.min("hour").alias("hour"))
    per_hour = first.groupBy("hour").agg(F.count(F.lit(1)).alias("new_users"))
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return per_hour.select(
        "hour", "new_users", F.sum("new_users").over(running).cast("long").alias("total_users")
    )
