"""Connected regions of neighbouring cells that share a dominant color.

Two on-canvas cells are neighbours when they differ by one in exactly one of
x or y and have exactly the same dominant color. A region is a maximal set of
cells connected through neighbours; its id is the smallest ``y * width + x``
of its cells.

The work is split in three steps, none of which holds more than one tile:

1. Inside every 256 x 256 tile, cells are labelled by a vectorized union-find
   (hook to the smaller index, then pointer jumping) in one executor task.
   Each cell gets the smallest position of its component inside the tile.
2. Cells on tile borders are joined with their neighbour across the border;
   each matching pair links two tile-local components.
3. The small graph of tile-local components is merged in Spark by repeated
   min-label propagation with pointer jumping until no label changes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixellog.operators.components import connected_labels
from pixellog.operators.counts import CANVAS_HEIGHT, CANVAS_WIDTH, COUNT, TILE_SIZE, on_canvas
from pixellog.operators.sizing import BROADCAST_LIMIT_BYTES, estimated_bytes
from pixellog.session import cut_lineage, ship_package

LOCAL_SCHEMA = "x INT, y INT, color STRING, local_root LONG"


def label_components(xs: np.ndarray, ys: np.ndarray, codes: np.ndarray, width: int) -> np.ndarray:
    """Smallest ``y * width + x`` of each cell's component among the given cells.

    Cells are neighbours when they are 4-adjacent and have equal ``codes``.
    """
    n = len(xs)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    pos = ys.astype(np.int64) * width + xs.astype(np.int64)
    order = np.argsort(pos, kind="stable")
    pos, xs, codes = pos[order], xs[order].astype(np.int64), codes[order]
    src, dst = [], []
    # Right neighbour (same row only) and the neighbour below.
    for step, same_row in ((1, xs + 1 < width), (width, np.ones(n, dtype=bool))):
        target = pos + step
        found = np.clip(np.searchsorted(pos, target), 0, n - 1)
        ok = same_row & (pos[found] == target) & (codes[found] == codes)
        src.append(np.nonzero(ok)[0])
        dst.append(found[ok])
    a = np.concatenate(src)
    b = np.concatenate(dst)
    # Union-find on indices in position order: every pointer goes to a smaller
    # index, so each root is its component's smallest position.
    parent = np.arange(n, dtype=np.int64)
    while True:
        pa, pb = parent[a], parent[b]
        differ = pa != pb
        if not differ.any():
            break
        np.minimum.at(parent, np.maximum(pa, pb)[differ], np.minimum(pa, pb)[differ])
        while True:
            jumped = parent[parent]
            if np.array_equal(jumped, parent):
                break
            parent = jumped
    out = np.empty(n, dtype=np.int64)
    out[order] = pos[parent]
    return out


def _local_labels(cells: DataFrame, tile: int, width: int) -> DataFrame:
    """Tile-local component labels, one executor task per tile."""
    ship_package(cells.sparkSession)
    keyed = cells.select(
        (F.col("x") / tile).cast("int").alias("_tx"),
        (F.col("y") / tile).cast("int").alias("_ty"),
        "x",
        "y",
        "color",
    )

    def label(pdf: pd.DataFrame) -> pd.DataFrame:
        codes = pd.factorize(pdf["color"])[0]
        roots = label_components(
            pdf["x"].to_numpy(np.int64), pdf["y"].to_numpy(np.int64), codes, width
        )
        return pd.DataFrame(
            {"x": pdf["x"], "y": pdf["y"], "color": pdf["color"], "local_root": roots}
        )

    return keyed.groupBy("_tx", "_ty").applyInPandas(label, LOCAL_SCHEMA)


def _border_links(local: DataFrame, tile: int) -> DataFrame:
    """Pairs of tile-local components joined across a tile border."""
    links = []
    for dx, dy, edge in ((1, 0, "x"), (0, 1, "y")):
        left = local.where(F.col(edge) % tile == tile - 1).select(
            (F.col("x") + dx).alias("_nx"), (F.col("y") + dy).alias("_ny"), "color",
            F.col("local_root").alias("a"),
        )
        right = local.where(F.col(edge) % tile == 0).select(
            F.col("x").alias("_nx"), F.col("y").alias("_ny"), "color",
            F.col("local_root").alias("b"),
        )
        links.append(left.join(right, ["_nx", "_ny", "color"]).select("a", "b"))
    return links[0].unionByName(links[1])


def region_cells(
    dominant: DataFrame,
    width: int = CANVAS_WIDTH,
    height: int = CANVAS_HEIGHT,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """The region of every on-canvas cell of a dominant-color table ``x, y, color``.

    Columns ``x, y, color, region_id``, stored once: at most one row per cell of
    the canvas, however long the log is.
    """
    cells = dominant.where(on_canvas(width=width, height=height)).select("x", "y", "color")
    local = cut_lineage(_local_labels(cells, tile, width))
    merged = connected_labels(_border_links(local, tile))
    labelled = local.join(merged.withColumnRenamed("node", "local_root"), "local_root", "left")
    return cut_lineage(labelled.select("x", "y", "color", F.coalesce("label", "local_root").alias("region_id")))


def dominant_color_regions(
    dominant: DataFrame,
    width: int = CANVAS_WIDTH,
    height: int = CANVAS_HEIGHT,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Regions of a dominant-color table ``x, y, color`` (off-canvas cells ignored).

    Columns ``region_id, color, n_cells, min_x, max_x, min_y, max_y``.
    """
    return region_cells(dominant, width, height, tile).groupBy("region_id").agg(
        F.min("color").alias("color"),
        F.count(F.lit(1)).alias("n_cells"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )


def region_outlines(cells: DataFrame) -> DataFrame:
    """Cells of :func:`region_cells` with a neighbour that is not of their region: ``x, y, region_id``.

    Every cell tells its region to its four neighbours. A cell that hears its own
    region from all four lies inside. One aggregation by place compares them all,
    so the canvas is never joined with itself.
    """

    def tell(dx: int, dy: int) -> Column:
        own = (dx, dy) == (0, 0)
        return F.struct(
            (F.col("x") + dx).alias("x"),
            (F.col("y") + dy).alias("y"),
            (F.col("region_id") if own else F.lit(None).cast("long")).alias("own"),
            (F.lit(None).cast("long") if own else F.col("region_id")).alias("near"),
        )

    told = cells.select(F.inline(F.array(*(tell(*step) for step in ((0, 0), (1, 0), (-1, 0), (0, 1), (0, -1))))))
    heard = told.groupBy("x", "y").agg(
        F.max("own").alias("region_id"), F.count("near").alias("n"), F.min("near").alias("least"), F.max("near").alias("most")
    )
    inside = (F.col("n") == 4) & (F.col("least") == F.col("region_id")) & (F.col("most") == F.col("region_id"))
    return heard.where(F.col("region_id").isNotNull() & ~inside).select("x", "y", "region_id")


def built_placements(placements: DataFrame, cells: DataFrame) -> DataFrame:
    """Who built each region of :func:`region_cells`: placements in its color on its cells.

    Columns ``region_id, user_id, modification_count, first_ts, last_ts``.
    If the cells fit on every machine, placements find their region where they are,
    and only those on a region are counted. Otherwise they are first counted per
    cell, color and user, so neither a busy cell nor a busy user gathers rows in the join.
    """
    rows = placements.where(on_canvas())
    small = estimated_bytes(cells) <= BROADCAST_LIMIT_BYTES
    if small:
        rows = rows.join(F.broadcast(cells), ["x", "y", "color"])
    counted = rows.groupBy(*(["region_id"] if small else ["x", "y", "color"]), "user_id").agg(
        F.count(F.lit(1)).alias(COUNT), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    if small:
        return counted
    return counted.join(cells, ["x", "y", "color"]).groupBy("region_id", "user_id").agg(
        F.sum(COUNT).alias(COUNT), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def artwork_builders(placements: DataFrame, cells: DataFrame) -> DataFrame:
    """Per region: its builders, the leading one and the time of work.

    Columns ``region_id, color, n_cells, modification_count, builders, top_user,
    top_user_count, first_ts, last_ts``; ties for the lead go to the smallest
    user. Every region has builders, since placements made its color dominant.
    """
    regions = cells.groupBy("region_id").agg(F.min("color").alias("color"), F.count(F.lit(1)).alias("n_cells"))
    leader = F.min(F.struct((-F.col(COUNT)).alias("rank"), "user_id"))
    built = built_placements(placements, cells).groupBy("region_id").agg(
        F.sum(COUNT).alias(COUNT),
        F.count(F.lit(1)).alias("builders"),
        leader.alias("leader"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return regions.join(built, "region_id").select(
        "region_id",
        "color",
        "n_cells",
        COUNT,
        "builders",
        F.col("leader.user_id").alias("top_user"),
        (-F.col("leader.rank")).alias("top_user_count"),
        "first_ts",
        "last_ts",
    )
