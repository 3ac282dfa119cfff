"""Raster jobs: paint pixel tables into PNG tiles and whole-canvas images.

Input is a pixel table ``(x, y, r, g, b)`` of on-canvas cells; everything
else is white. Pixels are shuffled to their tile (or band of rows), and each
group is painted into a NumPy array and compressed inside one executor task.
A group never holds more than one tile or band of the fixed-size canvas,
however many placements the log has.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pixellog.functions import png
from pixellog.operators.counts import CANVAS_HEIGHT, CANVAS_WIDTH, TILE_SIZE
from pixellog.session import ship_package
from pixellog.sinks.files import PNG_SIGNATURE, write_bytes

# Canvas rows per band when a whole image is compressed in parallel.
BAND_ROWS = 128
# Tile files written at the same time.
WRITERS = 16

TILE_SCHEMA = "tile_x INT, tile_y INT, width INT, height INT, png BINARY"
BAND_SCHEMA = "band INT, segment BINARY, adler LONG, raw_length LONG"


def _grid_markers(spark: SparkSession, cols: int, rows: int, names: tuple[str, str]) -> DataFrame:
    """One marker row per grid cell, so empty tiles or bands still get a group."""
    return spark.range(cols * rows).select(
        (F.col("id") % cols).cast("int").alias(names[0]),
        (F.col("id") / cols).cast("int").alias(names[1]),
        F.lit(None).cast("int").alias("x"),
        F.lit(None).cast("int").alias("y"),
        F.lit(None).cast("int").alias("r"),
        F.lit(None).cast("int").alias("g"),
        F.lit(None).cast("int").alias("b"),
    )


def _paint(pdf: pd.DataFrame, x0: int, y0: int, w: int, h: int) -> np.ndarray:
    return _paint_on(np.full((h, w, 3), 255, dtype=np.uint8), pdf, x0, y0)


def _paint_on(canvas: np.ndarray, pdf: pd.DataFrame, x0: int, y0: int) -> np.ndarray:
    h, w, _ = canvas.shape
    px = pdf.dropna(subset=["x"])
    if len(px):
        xs = px["x"].to_numpy(dtype=np.int64) - x0
        ys = px["y"].to_numpy(dtype=np.int64) - y0
        rgb = np.stack(
            [px[c].to_numpy(dtype=np.int64) for c in ("r", "g", "b")], axis=1
        ).astype(np.uint8)
        inside = (xs >= 0) & (xs < w) & (ys >= 0) & (ys < h)
        canvas[ys[inside], xs[inside]] = rgb[inside]
    return canvas


def tile_pngs(
    pixels: DataFrame,
    width: int = CANVAS_WIDTH,
    height: int = CANVAS_HEIGHT,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Render the canvas as a grid of PNG tiles, one row per tile.

    Columns ``tile_x, tile_y, width, height, png``. Every tile of the grid is
    a row; untouched tiles are white. Edge tiles are cut to the canvas.
    """
    spark = pixels.sparkSession
    ship_package(spark)
    cols = -(-width // tile)
    rows = -(-height // tile)
    painted = pixels.select(
        (F.col("x") / tile).cast("int").alias("tile_x"),
        (F.col("y") / tile).cast("int").alias("tile_y"),
        F.col("x").cast("int").alias("x"),
        F.col("y").cast("int").alias("y"),
        F.col("r").cast("int").alias("r"),
        F.col("g").cast("int").alias("g"),
        F.col("b").cast("int").alias("b"),
    )
    groups = painted.unionByName(_grid_markers(spark, cols, rows, ("tile_x", "tile_y")))

    def render(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        tx, ty = int(key[0]), int(key[1])
        x0, y0 = tx * tile, ty * tile
        w = min(tile, width - x0)
        h = min(tile, height - y0)
        data = png.encode_png(_paint(pdf, x0, y0, w, h))
        return pd.DataFrame(
            {"tile_x": [tx], "tile_y": [ty], "width": [w], "height": [h], "png": [data]}
        )

    return groups.groupBy("tile_x", "tile_y").applyInPandas(render, TILE_SCHEMA)


def band_segments(
    pixels: DataFrame,
    width: int = CANVAS_WIDTH,
    height: int = CANVAS_HEIGHT,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Compressed deflate segments of the canvas, one row per band of rows."""
    spark = pixels.sparkSession
    ship_package(spark)
    bands = -(-height // band_rows)
    painted = pixels.select(
        F.lit(0).alias("_col"),
        (F.col("y") / band_rows).cast("int").alias("band"),
        F.col("x").cast("int").alias("x"),
        F.col("y").cast("int").alias("y"),
        F.col("r").cast("int").alias("r"),
        F.col("g").cast("int").alias("g"),
        F.col("b").cast("int").alias("b"),
    )
    groups = painted.unionByName(_grid_markers(spark, 1, bands, ("_col", "band")))

    def compress(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        band = int(key[0])
        y0 = band * band_rows
        h = min(band_rows, height - y0)
        segment, adler, length = png.deflate_band(_paint(pdf, 0, y0, width, h))
        return pd.DataFrame(
            {"band": [band], "segment": [segment], "adler": [adler], "raw_length": [length]}
        )

    return groups.groupBy("band").applyInPandas(compress, BAND_SCHEMA)


def render_png(
    pixels: DataFrame,
    width: int = CANVAS_WIDTH,
    height: int = CANVAS_HEIGHT,
    band_rows: int = BAND_ROWS,
) -> bytes:
    """The whole canvas as one PNG file.

    Bands are painted and compressed on the executors; the driver receives
    one compressed segment per band (a few per canvas, independent of the
    log's size) and concatenates them.
    """
    rows = band_segments(pixels, width, height, band_rows).orderBy("band").collect()
    return png.assemble_png(
        width, height, [(bytes(r["segment"]), int(r["adler"]), int(r["raw_length"])) for r in rows]
    )


def write_png(
    pixels: DataFrame,
    path: str,
    width: int = CANVAS_WIDTH,
    height: int = CANVAS_HEIGHT,
) -> None:
    """Render ``pixels`` and replace the PNG file at ``path``."""
    write_bytes(path, render_png(pixels, width, height), expect_prefix=PNG_SIGNATURE)


def export_tiles(tiles: DataFrame, folder: str) -> list[str]:
    """Write every tile as ``tile-<x>-<y>.png`` under ``folder``; returns the paths.

    The tiles are painted and compressed on the executors. The driver writes
    the small files, several at once; their number is fixed by the canvas, not
    the log. An existing tile file is replaced.
    """

    def write(row: Row) -> str:
        path = f"{folder.rstrip('/')}/tile-{row['tile_x']}-{row['tile_y']}.png"
        write_bytes(path, bytes(row["png"]), expect_prefix=PNG_SIGNATURE)
        return path

    with ThreadPoolExecutor(WRITERS) as pool:
        return sorted(pool.map(write, tiles.select("tile_x", "tile_y", "png").collect()))


def filled_canvas(
    pixels: DataFrame, width: int = CANVAS_WIDTH, height: int = CANVAS_HEIGHT
) -> DataFrame:
    """Every canvas pixel ``x, y, r, g, b``, white where ``pixels`` has no row.

    The grid is generated by ``range``; its size is the canvas, not the log.
    """
    spark = pixels.sparkSession
    grid = spark.range(width * height).select(
        (F.col("id") % width).cast("int").alias("x"),
        (F.col("id") / width).cast("int").alias("y"),
    )
    painted = pixels.select("x", "y", "r", "g", "b")
    return grid.join(painted, ["x", "y"], "left").select(
        "x",
        "y",
        F.coalesce("r", F.lit(255)).cast("int").alias("r"),
        F.coalesce("g", F.lit(255)).cast("int").alias("g"),
        F.coalesce("b", F.lit(255)).cast("int").alias("b"),
    )


# Rows of a time-lapse band; one task at a time replays a band's changes.
REPLAY_ROWS = 32
FRAME_SCHEMA = "hour STRING, width INT, height INT, png BINARY"


def timelapse_frames(
    changes: DataFrame,
    hours: list[str],
    width: int = CANVAS_WIDTH,
    height: int = CANVAS_HEIGHT,
    band_rows: int = REPLAY_ROWS,
) -> DataFrame:
    """One PNG for each of ``hours``: the whole visible canvas at its end.

    ``changes`` holds ``hour, x, y, r, g, b`` rows, one per cell whose visible
    color changed in that hour. The changes of a band of rows stream through a
    task in hour order. It holds the band's current pixels and one batch of
    changes, however long the log runs.
    """
    spark = changes.sparkSession
    ship_package(spark)
    bands = -(-height // band_rows)
    keyed = changes.select(
        F.lit(0).alias("_col"),
        (F.col("y") / band_rows).cast("int").alias("band"),
        *(F.col(name).cast("int").alias(name) for name in ("x", "y", "r", "g", "b")),
        "hour",
    )
    # A marker has no hour, so it comes before the changes of its band.
    markers = _grid_markers(spark, 1, bands, ("_col", "band")).withColumn("hour", F.lit(None).cast("string"))
    ordered = keyed.unionByName(markers).repartition(bands, "band").sortWithinPartitions("band", "hour")
    frame_hours = sorted(hours)

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        band, canvas, done = None, None, 0

        def frames(stop: int) -> Iterator[pd.DataFrame]:
            if stop > done:
                segment, adler, length = png.deflate_band(canvas)
            for hour in frame_hours[done:stop]:
                yield pd.DataFrame(
                    {"hour": [hour], "band": [band], "segment": [segment], "adler": [adler], "raw_length": [length]}
                )

        for batch in batches:
            for (next_band, hour), part in batch.groupby(["band", "hour"], sort=False, dropna=False):
                if next_band != band:
                    if band is not None:
                        yield from frames(len(frame_hours))
                    band, done = int(next_band), 0
                    canvas = np.full((min(band_rows, height - band * band_rows), width, 3), 255, dtype=np.uint8)
                if isinstance(hour, str):
                    before = bisect_left(frame_hours, hour)
                    yield from frames(before)
                    done = max(done, before)
                    _paint_on(canvas, part, 0, band * band_rows)
        if band is not None:
            yield from frames(len(frame_hours))

    def assemble(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("band")
        segments = [(bytes(s), int(a), int(n)) for s, a, n in zip(parts["segment"], parts["adler"], parts["raw_length"])]
        image = png.assemble_png(width, height, segments)
        return pd.DataFrame({"hour": [key[0]], "width": [width], "height": [height], "png": [image]})

    segments = ordered.mapInPandas(replay, f"hour STRING, {BAND_SCHEMA}")
    return segments.groupBy("hour").applyInPandas(assemble, FRAME_SCHEMA)
