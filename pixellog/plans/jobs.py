"""End-to-end analyses over a data folder.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame. Jobs that publish files
(reports, side tables) also take ``out_dir``; without it they write under
the session's shared work folder. Each job's docstring says what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixellog.operators import approx as A
from pixellog.operators import canvas as V
from pixellog.operators import communities as G
from pixellog.operators import counts as K
from pixellog.operators import intervals as I
from pixellog.operators import lines as L
from pixellog.operators import palette as PAL
from pixellog.operators import regions as R
from pixellog.operators.counts import COUNT
from pixellog.plans.common import LogCounts, output_dir, valid_log_placements
from pixellog.session import cut_lineage
from pixellog.sinks.reports import read_table, write_lines_text, write_report_text, write_table
from pixellog.sources.tables import loaded_files, palette_colors, placement_lines

# Output names of the three text reports.
COLOR_REPORT = "modification-count-by-color"
HOUR_REPORT = "modification-count-by-hours"
USER_REPORT = "modification-count-by-user"


def color_order():
    """Color report order: count descending, then color text."""
    return [F.desc(COUNT), F.asc("color")]


def hour_order():
    return [F.asc("hour")]


def user_order():
    return [F.asc("position")]


# Raw lines -------------------------------------------------------------------


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without each file's header lines: ``file_name, line_no, line``."""
    return L.drop_header_lines(placement_lines(spark, data_dir))


def parse_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-header line as a typed placement with a ``valid`` flag."""
    return L.parse_placements(placement_lines(spark, data_dir))


def quarantine_invalid_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Invalid non-header lines with the first rule they break.

    The quarantine is written as a Parquet side table ``quarantine`` and the
    returned DataFrame reads it back.
    """
    path = f"{output_dir(spark, out_dir)}/quarantine"
    write_table(L.quarantine_invalid_lines(placement_lines(spark, data_dir)), path)
    return read_table(spark, path)


def log_head_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10_000
) -> DataFrame:
    """The first ``n`` lines of the log in order, also written as one text file."""
    sample = cut_lineage(L.log_head_sample(placement_lines(spark, data_dir), n))
    write_lines_text(
        sample, f"{output_dir(spark, out_dir)}/log-head-sample", [F.asc("file_name"), F.asc("line_no")]
    )
    return sample.orderBy("file_name", "line_no")


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid placement lines delivered more than once: ``line, copies, files``."""
    return L.duplicate_lines(placement_lines(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements that arrive after later-timed ones in their file, with lag."""
    return L.late_lines(placement_lines(spark, data_dir))


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: line, header, valid, invalid, repeated, registered."""
    return L.file_ingest_audit(placement_lines(spark, data_dir), loaded_files(spark, data_dir))


# Reports ---------------------------------------------------------------------


def _counts(spark: SparkSession, data_dir: str, out: str, key: str) -> DataFrame:
    """Placements by one key; the invalid lines of the same pass go to the quarantine."""
    log = LogCounts.of(spark, data_dir, (key,))
    log.write_quarantine(f"{out}/quarantine")
    return log.by(key)


def color_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Placements per color, most used first; writes the headerless report."""
    out = output_dir(spark, out_dir)
    result = _counts(spark, data_dir, out, "color")
    write_report_text(result, f"{out}/{COLOR_REPORT}", "color", color_order())
    return result.orderBy(*color_order())


def hourly_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Placements per calendar hour in time order; writes the report."""
    out = output_dir(spark, out_dir)
    result = _counts(spark, data_dir, out, "hour")
    write_report_text(result, f"{out}/{HOUR_REPORT}", "hour", hour_order())
    return result.orderBy(*hour_order())


def top_users_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten most active users with positions; writes the user report."""
    out = output_dir(spark, out_dir)
    result = K.most_active(_counts(spark, data_dir, out, "user_id"))
    write_report_text(result, f"{out}/{USER_REPORT}", "user_id", user_order())
    return result.orderBy(*user_order())


# Counts ----------------------------------------------------------------------


def users_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users by placements with their 1-based position."""
    return K.users_ranked(valid_log_placements(spark, data_dir))


def top_users_per_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each color, the ten users who placed it most."""
    return K.top_users_per_color(valid_log_placements(spark, data_dir))


def user_favorite_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most placed color, its count and the user's total."""
    return K.user_favorite_color(valid_log_placements(spark, data_dir))


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first and last time, placements and distinct cells."""
    return K.user_activity_span(valid_log_placements(spark, data_dir))


def user_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements per user and hour."""
    return K.user_hourly_counts(valid_log_placements(spark, data_dir))


def color_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per color: first and last time, placements and distinct users."""
    return K.color_first_last_seen(valid_log_placements(spark, data_dir))


def dedup_color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per color: all placements and distinct placement identities."""
    return K.dedup_color_counts(valid_log_placements(spark, data_dir))


def hourly_timeline_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts with zero rows for the empty hours of the span."""
    return K.hourly_timeline_dense(valid_log_placements(spark, data_dir))


def hourly_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: placements and distinct users."""
    return K.hourly_distinct_users(valid_log_placements(spark, data_dir))


def hourly_active_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: distinct cells touched."""
    return K.hourly_active_cells(valid_log_placements(spark, data_dir))


def hourly_color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and color: placements and share of the hour."""
    return K.hourly_color_counts(valid_log_placements(spark, data_dir))


def hourly_top_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour, its three most placed colors."""
    return K.hourly_top_colors(valid_log_placements(spark, data_dir))


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements per cell, off-canvas cells included."""
    return K.cell_counts(valid_log_placements(spark, data_dir))


def cell_color_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements per cell and color."""
    return K.cell_color_histogram(valid_log_placements(spark, data_dir))


def cell_distinct_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: placements, distinct colors and distinct users."""
    return K.cell_distinct_colors(valid_log_placements(spark, data_dir))


def cells_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cells, busiest first, with positions."""
    return K.cells_ranked(valid_log_placements(spark, data_dir))


def busiest_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest cell count and the number of cells having it."""
    return K.busiest_cell(valid_log_placements(spark, data_dir))


def off_canvas_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with placements outside the 2000 x 2000 canvas."""
    return K.off_canvas_cells(valid_log_placements(spark, data_dir))


def tile_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 256 x 256 tile: placements, distinct cells and users."""
    return K.tile_activity(valid_log_placements(spark, data_dir))


def dominant_color_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's most placed color and its count."""
    return V.dominant_color_cells(valid_log_placements(spark, data_dir))


def dominant_color_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose top color count is shared, with the tie-break winner."""
    return V.dominant_color_ties(valid_log_placements(spark, data_dir))


def heat_shades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: count and log-scaled heat shade."""
    return V.heat_shades(valid_log_placements(spark, data_dir))


def hourly_heat_shades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and cell: count and shade relative to the hour's busiest cell."""
    return V.hourly_heat_shades(valid_log_placements(spark, data_dir))


def canvas_state_at(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each on-canvas cell's latest color at ``as_of`` (default: the end)."""
    return V.canvas_state_at(valid_log_placements(spark, data_dir), as_of)


def hourly_canvas_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose visible color changed during each hour."""
    return V.hourly_canvas_changes(valid_log_placements(spark, data_dir))


# Palette and chart support ---------------------------------------------------


def palette_color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Color counts named and ordered by the palette."""
    return PAL.palette_color_counts(
        valid_log_placements(spark, data_dir), palette_colors(spark, data_dir)
    )


def off_palette_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colors outside the palette, with any case-only palette match."""
    return PAL.off_palette_colors(
        valid_log_placements(spark, data_dir), palette_colors(spark, data_dir)
    )


def report_count_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest, largest count and padded axis range of each report."""
    return PAL.report_count_ranges(valid_log_placements(spark, data_dir))


# Approximate summaries -------------------------------------------------------


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct users."""
    return A.approx_distinct_users(valid_log_placements(spark, data_dir))


def approx_hourly_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per hour."""
    return A.approx_hourly_distinct_users(valid_log_placements(spark, data_dir))


def approx_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least one percent of all placements."""
    return A.approx_top_users(valid_log_placements(spark, data_dir))


def approx_cell_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of placements per cell."""
    return A.approx_cell_count_quantiles(valid_log_placements(spark, data_dir))


def approx_user_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of placements per user."""
    return A.approx_user_count_quantiles(valid_log_placements(spark, data_dir))


def dominant_color_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected regions of neighbouring cells with the same dominant color."""
    return R.dominant_color_regions(V.dominant_color_cells(valid_log_placements(spark, data_dir)))


def artwork_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connected color region: its builders, the leading one and the time of work."""
    placements = valid_log_placements(spark, data_dir)
    return R.artwork_builders(placements, R.region_cells(V.dominant_color_cells(placements)))


def user_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of every user who helped to build an artwork, by the artworks they share."""
    placements = valid_log_placements(spark, data_dir)
    cells = R.region_cells(V.dominant_color_cells(placements))
    large = cells.groupBy("region_id").count().where(F.col("count") >= G.ARTWORK_CELLS)
    return G.user_communities(R.built_placements(placements, cells.join(large, "region_id", "left_semi")))


def final_canvas_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: cells painted, and cells still theirs at the end."""
    return V.final_canvas_authors(valid_log_placements(spark, data_dir))


def users_breaking_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who placed again within five minutes, and how often."""
    return I.users_breaking_cooldown(valid_log_placements(spark, data_dir))


def cell_repaint_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: number, shortest and median time between its placements."""
    return I.cell_repaint_intervals(valid_log_placements(spark, data_dir))


def hourly_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: first-time users and the running number of users seen."""
    return K.hourly_new_users(valid_log_placements(spark, data_dir))
