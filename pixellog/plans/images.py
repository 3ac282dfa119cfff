"""Image jobs: heatmap, dominant-color map and final canvas as PNG files.

Each job returns its pixel (or tile) table and writes the image under the
output folder, replacing an earlier image of the same name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixellog.functions import colors as C
from pixellog.operators import canvas as V
from pixellog.operators.counts import clip_to_canvas, on_canvas
from pixellog.operators import raster as R
from pixellog.operators.regions import region_cells, region_outlines
from pixellog.plans.common import LogCounts, output_dir, valid_log_placements
from pixellog.session import cut_lineage
from pixellog.sinks.reports import read_table, write_table

# File names of the heatmap, dominant-color and final-canvas images.
HEATMAP_PNG = "modification-count-by-coordinate.png"
DOMINANT_PNG = "most-placed-color-by-coordinate.png"
CANVAS_PNG = "canvas-state.png"
REGIONS_PNG = "dominant-color-regions.png"


def _write_image(log: LogCounts, pixels: DataFrame, out: str, name: str) -> DataFrame:
    log.write_quarantine(f"{out}/quarantine")
    pixels = cut_lineage(pixels)
    R.write_png(pixels.select("x", "y", "r", "g", "b"), f"{out}/{name}")
    return pixels


def heatmap_image(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log-scaled heatmap pixels ``x, y, r, g, b``; writes the PNG."""
    log = LogCounts.of(spark, data_dir, ("x", "y"))
    return _write_image(log, V.shade_pixels(log.by("x", "y")), output_dir(spark, out_dir), HEATMAP_PNG)


def dominant_color_image(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cells in their most placed color ``x, y, color, r, g, b``; writes the PNG."""
    log = LogCounts.of(spark, data_dir, ("x", "y", "color"))
    cells = V.most_placed(clip_to_canvas(log.by("x", "y", "color")))
    return _write_image(log, V.painted(cells), output_dir(spark, out_dir), DOMINANT_PNG)


def canvas_state_image(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cells in their latest color ``x, y, color, r, g, b``; writes the PNG."""
    log = LogCounts.of(spark, data_dir, ("x", "y"), latest=V.latest_key(F.col("ts"), F.col("color")))
    cells = clip_to_canvas(log.by("x", "y")).withColumn("color", V.latest_color(F.col("latest")))
    return _write_image(log, V.painted(cells), output_dir(spark, out_dir), CANVAS_PNG)


def dominant_color_regions_image(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Outline cells ``x, y, region_id`` of the connected color regions; writes them in black as a PNG."""
    out = output_dir(spark, out_dir)
    cells = region_cells(V.dominant_color_cells(valid_log_placements(spark, data_dir)))
    outlines = cut_lineage(region_outlines(cells))
    black = (F.lit(0).alias(name) for name in "rgb")
    R.write_png(outlines.select("x", "y", *black), f"{out}/{REGIONS_PNG}")
    return outlines


def _tiles_job(spark, data_dir, out_dir, name, build) -> DataFrame:
    out = output_dir(spark, out_dir)
    pixels = build(valid_log_placements(spark, data_dir)).select("x", "y", "r", "g", "b")
    path = f"{out}/{name}"
    write_table(R.tile_pngs(pixels), path)
    tiles = read_table(spark, path)
    R.export_tiles(tiles, f"{out}/{name}-png")
    return tiles


def heatmap_tiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The heatmap as 256 x 256 PNG tiles; stores the table and exports files."""
    return _tiles_job(spark, data_dir, out_dir, "heatmap-tiles", V.heatmap_pixels)


def dominant_color_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The dominant-color map as PNG tiles; stores the table and exports files."""
    return _tiles_job(spark, data_dir, out_dir, "dominant-color-tiles", V.dominant_color_pixels)


def filled_canvas_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every heatmap canvas pixel, white where nothing was placed."""
    return R.filled_canvas(V.heatmap_pixels(valid_log_placements(spark, data_dir)))


def clock_hours(first: str, last: str) -> list[str]:
    """Labels of all clock hours from ``first`` to ``last``."""
    start, end = (dt.datetime.strptime(label, "%Y-%m-%d %H") for label in (first, last))
    hour = dt.timedelta(hours=1)
    return [(start + n * hour).isoformat(" ")[:13] for n in range((end - start) // hour + 1)]


def timelapse_images(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The visible canvas at the end of every clock hour, one PNG per hour.

    Hours without placements repeat the canvas of the hour before. Columns
    ``hour, width, height, png``; the frames are stored as the table
    ``timelapse-images`` under the output folder. The per-hour cell winners
    (bounded by cells times hours) are computed once; they give both the span
    of hours and the changes to replay.
    """
    out = output_dir(spark, out_dir)
    winners = cut_lineage(
        V.hourly_cell_winners(valid_log_placements(spark, data_dir), clip=False)
    )
    changes = V.changes_from_winners(winners.where(on_canvas())).select(
        "hour", "x", "y", *C.with_rgb(F.col("color"))
    )
    first, last = winners.agg(F.min("hour"), F.max("hour")).first()
    path = f"{out}/timelapse-images"
    write_table(R.timelapse_frames(changes, clock_hours(first, last) if first else []), path)
    return read_table(spark, path)
