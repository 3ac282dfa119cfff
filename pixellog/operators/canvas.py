"""Per-cell analyses of the canvas: dominant colors, heat shades, visible state.

Winners with tie-breaks ("most placements, then the smallest color", "latest
time, then the smallest color") are packed into one number whose maximum is
the winner, so each is a single hash aggregation with a map-side partial
step instead of a sort-based aggregation or a window over raw placements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixellog.functions import colors as C
from pixellog.functions.shading import heat_shade
from pixellog.operators.counts import (
    CANVAS_HEIGHT,
    CANVAS_WIDTH,
    COUNT,
    cell_color_histogram,
    cell_counts,
    clip_to_canvas,
    count_by,
    on_canvas,
    with_global_max,
    with_hour,
)
from pixellog.session import cut_lineage


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def latest_key(ts: Column, color: Column) -> Column:
    """A decimal whose maximum is the latest time, ties to the smallest color."""
    micros = F.timestamp_diff("MICROSECOND", _epoch(), ts).cast("decimal(38,0)")
    return micros * C.code_scale() + (F.lit(C.CODE_LIMIT - 1) - C.color_code(color))


def latest_color(key: Column) -> Column:
    return C.unpack_color(key)


# Dominant colors -------------------------------------------------------------


def dominant_color_cells(placements: DataFrame) -> DataFrame:
    """Each cell's most placed color (ties to the smallest color text).

    Columns ``x, y, color, modification_count``; off-canvas cells included.
    """
    return most_placed(cell_color_histogram(placements))


def most_placed(histogram: DataFrame) -> DataFrame:
    """The most placed color of each cell in a table of its color counts."""
    best = histogram.groupBy("x", "y").agg(
        F.max(C.pack_count_and_color(F.col(COUNT), F.col("color"))).alias("_key")
    )
    return best.select(
        "x",
        "y",
        C.unpack_color(F.col("_key")).alias("color"),
        C.unpack_count(F.col("_key")).alias(COUNT),
    )


def dominant_color_ties(placements: DataFrame) -> DataFrame:
    """Cells whose greatest color count is shared by two or more colors.

    Columns ``x, y, top_count, tied_colors, winner``. The window runs over
    one cell's histogram (one row per color used on the cell).
    """
    hist = cell_color_histogram(placements)
    w = Window.partitionBy("x", "y")
    top = hist.withColumn("_top", F.max(COUNT).over(w)).where(F.col(COUNT) == F.col("_top"))
    per_cell = top.groupBy("x", "y").agg(
        F.max("_top").alias("top_count"),
        F.count(F.lit(1)).alias("tied_colors"),
        F.min(C.color_code(F.col("color"))).alias("_code"),
    )
    return per_cell.where(F.col("tied_colors") >= 2).select(
        "x", "y", "top_count", "tied_colors", C.code_to_color(F.col("_code")).alias("winner")
    )


def dominant_color_pixels(
    placements: DataFrame, width: int = CANVAS_WIDTH, height: int = CANVAS_HEIGHT
) -> DataFrame:
    """On-canvas cells in their dominant color: ``x, y, color, r, g, b``."""
    return painted(dominant_color_cells(clip_to_canvas(placements, width, height)))


def painted(cells: DataFrame) -> DataFrame:
    """Cells with the channels of their color: ``x, y, color, r, g, b``."""
    return cells.select("x", "y", "color", *C.with_rgb(F.col("color")))


# Heat shades -----------------------------------------------------------------


def heat_shades(placements: DataFrame) -> DataFrame:
    """Per cell: count and log-scaled shade relative to the busiest cell.

    Columns ``x, y, modification_count, shade``. The maximum is one row,
    joined to every cell by a broadcast of that single row.
    """
    return with_shades(cell_counts(placements))


def with_shades(counts: DataFrame) -> DataFrame:
    """Add the shade to a table of cell counts."""
    return with_global_max(counts).select(
        "x", "y", COUNT, heat_shade(F.col(COUNT), F.col("max_count")).alias("shade")
    )


def heatmap_pixels(
    placements: DataFrame, width: int = CANVAS_WIDTH, height: int = CANVAS_HEIGHT
) -> DataFrame:
    """Painted heatmap pixels ``x, y, r, g, b`` = ``(shade, shade, 255)``.

    The maximum is taken over all cells, off-canvas ones included; only
    on-canvas cells are painted. The counts serve both, so they are stored and
    the log is read once.
    """
    return shade_pixels(cut_lineage(cell_counts(placements)), width, height)


def shade_pixels(counts: DataFrame, width: int = CANVAS_WIDTH, height: int = CANVAS_HEIGHT) -> DataFrame:
    """Heatmap pixels of a stored table of cell counts."""
    shades = clip_to_canvas(with_shades(counts), width, height)
    return shades.select(
        "x",
        "y",
        F.col("shade").alias("r"),
        F.col("shade").alias("g"),
        F.lit(255).alias("b"),
    )


def hourly_heat_shades(placements: DataFrame) -> DataFrame:
    """Per (hour, cell): count and shade relative to that hour's busiest cell."""
    counts = count_by(with_hour(placements), "hour", "x", "y")
    top = counts.groupBy("hour").agg(F.max(COUNT).alias("_max"))
    return counts.join(top, "hour").select(
        "hour", "x", "y", COUNT, heat_shade(F.col(COUNT), F.col("_max")).alias("shade")
    )


# Visible state ---------------------------------------------------------------


def canvas_state_at(
    placements: DataFrame,
    as_of=None,
    width: int = CANVAS_WIDTH,
    height: int = CANVAS_HEIGHT,
) -> DataFrame:
    """The canvas at ``as_of``: each on-canvas cell's latest color.

    ``as_of`` is a TIMESTAMP_NTZ wall time (a ``datetime`` or text); by
    default every placement counts. Columns ``x, y, color, last_ts``. The
    latest placement wins; at equal times the smallest color text wins. Line
    order never matters.
    """
    p = placements.where(on_canvas(width=width, height=height))
    if as_of is not None:
        p = p.where(F.col("ts") <= F.lit(as_of).cast("timestamp_ntz"))
    state = p.groupBy("x", "y").agg(
        F.max(latest_key(F.col("ts"), F.col("color"))).alias("_key"),
        F.max("ts").alias("last_ts"),
    )
    return state.select("x", "y", latest_color(F.col("_key")).alias("color"), "last_ts")


def final_canvas_authors(
    placements: DataFrame, width: int = CANVAS_WIDTH, height: int = CANVAS_HEIGHT
) -> DataFrame:
    """Per user: distinct cells painted, and cells whose last placement is theirs.

    Columns ``user_id, painted_cells, surviving_cells``. The last placement of a
    cell has the latest time, then the smallest color, then the smallest user.
    Time and color are one number, so the latest placement of each user on each
    cell and of each cell is found by hashing. Users are compared only where
    several share a cell's greatest number.
    """
    latest = F.max(latest_key(F.col("ts"), F.col("color"))).alias("_key")
    painted = cut_lineage(
        placements.where(on_canvas(width=width, height=height)).groupBy("x", "y", "user_id").agg(latest)
    )
    last = painted.groupBy("x", "y").agg(F.max("_key").alias("_key"))
    authors = painted.join(last, ["x", "y", "_key"]).groupBy("x", "y").agg(F.min("user_id").alias("user_id"))
    surviving = authors.groupBy("user_id").agg(F.count(F.lit(1)).alias("surviving_cells"))
    per_user = painted.groupBy("user_id").agg(F.count(F.lit(1)).alias("painted_cells"))
    return per_user.join(surviving, "user_id", "left").select(
        "user_id", "painted_cells", F.coalesce("surviving_cells", F.lit(0).cast("long")).alias("surviving_cells")
    )


def canvas_state_pixels(
    placements: DataFrame, width: int = CANVAS_WIDTH, height: int = CANVAS_HEIGHT
) -> DataFrame:
    """Final canvas cells in their latest color: ``x, y, color, r, g, b``."""
    return painted(canvas_state_at(placements, width=width, height=height))


def hourly_cell_winners(
    placements: DataFrame,
    width: int = CANVAS_WIDTH,
    height: int = CANVAS_HEIGHT,
    clip: bool = True,
) -> DataFrame:
    """Per (hour, cell): the color visible at the end of that hour.

    A cell's visible color at the end of an hour in which it was painted is
    that hour's latest placement; one row per cell and active hour. With
    ``clip`` only on-canvas cells are kept.
    """
    p = placements.where(on_canvas(width=width, height=height)) if clip else placements
    best = with_hour(p).groupBy("hour", "x", "y").agg(
        F.max(latest_key(F.col("ts"), F.col("color"))).alias("_key")
    )
    return best.select("hour", "x", "y", latest_color(F.col("_key")).alias("color"))


def changes_from_winners(winners: DataFrame) -> DataFrame:
    """Rows of hourly winners whose color differs from the cell's previous hour.

    The window runs over one cell's active hours, never over placements.
    """
    w = Window.partitionBy("x", "y").orderBy("hour")
    return (
        winners.withColumn("_before", F.lag("color").over(w))
        .where(F.col("_before").isNull() | (F.col("_before") != F.col("color")))
        .select("hour", "x", "y", "color")
    )


def hourly_canvas_changes(
    placements: DataFrame, width: int = CANVAS_WIDTH, height: int = CANVAS_HEIGHT
) -> DataFrame:
    """Cells whose visible color at the end of an hour differs from before.

    Columns ``hour, x, y, color``. Only hours in which a cell was painted can
    change it.
    """
    return changes_from_winners(hourly_cell_winners(placements, width, height))
