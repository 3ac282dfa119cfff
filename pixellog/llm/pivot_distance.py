"""Exact search for the largest inner products with a pivot-distance index.

Every vector gets one more component that brings all of them to the same
length; then the largest inner product with a query is the smallest distance
to it. Vectors are keyed by their nearest pivot and by a ring of distances
around it. A query first looks into the few rings nearest to it. The ``k``-th
best score found there gives a radius, and the triangle inequality rules out
every further ring that lies outside it. All other rings are searched.

Vectors too long for exact products in double precision stay out of the index.
They are compared in blocks with all others, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixellog.llm.vectors import (
    BLOCK_SCHEMA,
    PROBE_SCHEMA,
    Score,
    blocks,
    distinct_vectors,
    finite_vectors,
    matrices,
    nearest_rows,
    search_all,
    search_blocks,
)
from pixellog.session import cut_lineage, ship_package

# Vectors that choose the pivots and rings; every vector is indexed.
PIVOT_SAMPLE = 4096
# Largest squared length whose inner products are exact in double precision.
EXACT = float(1 << 53)
LARGEST_LONG = (1 << 63) - 1
# Distinct vectors of a cell, on average, that one task compares.
CELL_SHARE = 1 << 16


def quantized(vectors: DataFrame, scale: int) -> DataFrame:
    """Replace each component x by ``floor(scale * x)``, kept within the range of a long."""
    return vectors.withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    )


def inner_product(queries: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return queries @ matrix.T


def whole_products(keep: int) -> Score:
    """Inner products in whole numbers of any size, kept within the range of a long.

    Only the products that can be among the ``keep`` largest of a query are
    computed so; products in double precision and their largest possible error
    tell which. All others count as the smallest value.
    """

    def score(queries: np.ndarray, matrix: np.ndarray) -> Iterator[np.ndarray]:
        lengths = np.linalg.norm(matrix, axis=1)
        for query, rounded in zip(queries, queries @ matrix.T):
            error = np.linalg.norm(query) * lengths * (len(query) + 2) * 2.0**-51
            least = np.clip(rounded - error, -LARGEST_LONG, LARGEST_LONG)
            most = np.clip(rounded + error, -LARGEST_LONG, LARGEST_LONG)
            enough = np.partition(least, -keep)[-keep] if len(least) > keep else -np.inf
            scores = np.full(len(least), -LARGEST_LONG)
            whole = [int(x) for x in query]
            for place in np.flatnonzero(most >= enough):
                product = sum(x * int(y) for x, y in zip(whole, matrix[place]))
                scores[place] = max(-LARGEST_LONG, min(product, LARGEST_LONG))
            yield scores

    return score


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


class Rings:
    """Pivots and ring edges of one vector length; small and fixed in size."""

    def __init__(self, sample: np.ndarray, longest: float, pivots: int, rings: int):
        self.longest = longest
        points = self.lifted(sample)
        rng = np.random.default_rng(5)
        self.pivots = points[rng.choice(len(points), min(pivots, len(points)), replace=False)]
        near = distances(points, self.pivots).min(axis=1)
        self.edges = np.quantile(near, np.linspace(0, 1, rings + 1)[1:-1])

    def lifted(self, matrix: np.ndarray) -> np.ndarray:
        """Add the component that makes all vectors equally long."""
        rest = np.maximum(self.longest - (matrix**2).sum(axis=1), 0)
        return np.hstack((matrix, np.sqrt(rest)[:, None]))

    def cells(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell number (pivot and ring) of each vector, and the distance to its pivot."""
        away = distances(self.lifted(matrix), self.pivots)
        pivot = away.argmin(axis=1)
        near = away[np.arange(len(away)), pivot]
        return pivot * (len(self.edges) + 1) + np.searchsorted(self.edges, near), near

    def gaps(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Least possible distance of each query to any vector of each cell.

        ``cells`` has rows of cell number, smallest and largest distance.
        """
        flat = np.hstack((queries, np.zeros((len(queries), 1))))
        away = distances(flat, self.pivots)[:, (cells[:, 0] // (len(self.edges) + 1)).astype(int)]
        return np.maximum(np.maximum(cells[:, 1] - away, away - cells[:, 2]), 0)


def largest_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    pivots: int = 16,
    rings: int = 8,
    first_rings: int = 8,
) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each query.

    Components x become ``floor(scale * x)``. Returns ``query_id, rank,
    vec_id, score``; the result is exact. Vectors that are null, empty or not
    finite take no part, nor do rows without an id. Vectors are compared only
    with vectors of the same length. Repeated rows count once; a row is not its
    own neighbour; equal scores go to the smaller id. Components and scores
    beyond the range of a long count as its nearest end. Empty inputs give an
    empty result.

    Only the ``PIVOT_SAMPLE`` sampled vectors, ``pivots * rings`` ring sizes
    and a longest length reach the driver, for each vector length.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    asked = quantized(finite_vectors(queries), scale)
    everything = distinct_vectors(quantized(finite_vectors(vectors), scale), k + 1)
    everything = cut_lineage(
        everything.select("ids", "embedding", "key", F.size("embedding").alias("width"), (square >= EXACT).alias("long"))
    )
    base = everything.where(~F.col("long"))
    shares = 1 + base.count() // (pivots * (rings + 1) * CELL_SHARE)
    every_query = cut_lineage(distinct_vectors(asked, 1).select("key", "embedding", (square >= EXACT).alias("long")))

    index: dict[int, Rings] = {}
    for row in base.groupBy("width").agg(F.max(square).alias("longest")).collect():
        sample = base.where(F.col("width") == row["width"]).orderBy("key").limit(PIVOT_SAMPLE)
        matrix = np.array([r["embedding"] for r in sample.select("embedding").collect()])
        index[row["width"]] = Rings(matrix, row["longest"], pivots, rings)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, matrix in matrices(batch):
                ids = part["ids"].to_numpy()
                cells, near = index[matrix.shape[1]].cells(matrix)
                for cell in np.unique(cells):
                    of = np.flatnonzero(cells == cell)
                    rows = list(blocks(f"{matrix.shape[1]}/{cell}", list(ids[of]), matrix[of]))
                    out = pd.DataFrame(rows, columns=["cell", "ids", "matrix"])
                    yield out.assign(nearest=near[of].min(), farthest=near[of].max())

    placed = cut_lineage(
        base.select("ids", "embedding").mapInPandas(
            place, f"{BLOCK_SCHEMA}, nearest double, farthest double"
        )
    )
    found_cells: dict[int, list] = {}
    for row in placed.groupBy("cell").agg(F.min("nearest"), F.max("farthest")).orderBy("cell").collect():
        width, cell = map(int, row[0].split("/"))
        found_cells.setdefault(width, []).append((cell, row[1], row[2]))
    sizes = {width: np.array(rows) for width, rows in found_cells.items()}

    def probe(first: bool):
        """Blocks of queries for the first rings, or for the others in reach."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for part, matrix in matrices(batch):
                    width = matrix.shape[1]
                    if width not in sizes:
                        continue
                    keys = part["key"].to_numpy()
                    gaps = index[width].gaps(matrix, sizes[width])
                    order = np.argsort(gaps, axis=1, kind="stable")[:, :first_rings]
                    wanted = np.zeros(gaps.shape, bool)
                    np.put_along_axis(wanted, order, True, axis=1)
                    if not first:
                        # Squared distance = both squared lengths - 2 x inner product.
                        reach = (matrix**2).sum(axis=1) + index[width].longest
                        reach = reach - 2 * part["bound"].fillna(-np.inf).to_numpy()
                        slack = 1e-6 * (1 + index[width].longest)
                        wanted = ~wanted & (gaps**2 <= reach[:, None] + slack)
                    rows = []
                    for place_, (cell, _, _) in enumerate(sizes[width]):
                        of = np.flatnonzero(wanted[:, place_])
                        rows += blocks(f"{width}/{int(cell)}", list(keys[of]), matrix[of])
                    yield pd.DataFrame(rows, columns=["cell", "query_keys", "queries"])

        return run

    wanted = every_query.where(~F.col("long")).select("key", "embedding")
    near = cut_lineage(
        search_blocks(placed, wanted.mapInPandas(probe(True), PROBE_SCHEMA), inner_product, k, shares)
    )
    # The score of the (k + 1)-th best id so far: one of them may be the query itself.
    scores = F.sort_array(F.collect_list("score"), asc=False)
    bounds = near.groupBy(F.col("query_key").alias("key")).agg(scores.alias("scores")).select(
        "key", F.when(F.size("scores") > k, F.col("scores")[k]).alias("bound")
    )
    rest = wanted.join(bounds, "key", "left").mapInPandas(probe(False), PROBE_SCHEMA)
    far = search_blocks(placed, rest, inner_product, k, shares)
    found = near.unionByName(far).withColumn("score", F.col("score").cast("long"))

    long_queries, long_vectors = every_query.where("long"), everything.where("long")
    for those, others in ((long_queries, everything), (wanted, long_vectors)):
        if not (those.isEmpty() or others.isEmpty()):
            found = found.unionByName(search_all(others, those, whole_products(k + 1), k, "long"))
    return nearest_rows(found, asked, k)
