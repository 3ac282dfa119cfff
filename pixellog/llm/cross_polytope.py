"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns a unit vector with a fast pseudo-rotation (three rounds of
random signs and a Hadamard transform) and assigns it to the nearest signed
axis. Neighbours tend to share an axis, so a query looks into the cells of its
``probes`` nearest axes in each of ``tables`` tables and compares its exact
cosine with every vector found there.

Vectors are dealt over shares, and every share has cells of its own. So a vector
travels once, not once for each table, and of a query only the best rows of a
share travel on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixellog.llm.vectors import (
    distinct_vectors,
    finite_vectors,
    nearest_rows,
    search_all,
    search_shares,
    vector_shares,
)
from pixellog.session import cut_lineage, ship_package

# Vectors turned at once, and scores held at once.
CHUNK_ROWS, CHUNK_SCORES = 4096, 1 << 21


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Normalised Walsh-Hadamard transform of each row; the width is a power of two."""
    width = rows.shape[1]
    half = 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
        rows = rows.reshape(len(rows), width)
        half *= 2
    return rows / np.sqrt(width)


def signed_axes(matrix: np.ndarray, table: int, seed: int) -> np.ndarray:
    """Inner products of each rotated unit vector with all axes, then with their opposites."""
    width = 1 << max(0, matrix.shape[1] - 1).bit_length()
    rotated = np.zeros((len(matrix), width))
    # The direction does not change, and very large components cannot overflow.
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    rotated[:, : matrix.shape[1]] = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    signs = np.random.default_rng([seed, table, width]).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        rotated = hadamard(rotated * flips)
    return np.hstack((rotated, -rotated))


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine(queries: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Cosine of each query with each row, in double precision."""
    return unit(queries) @ unit(matrix).T


def nearest_in_cells(
    queries: np.ndarray, matrix: np.ndarray, keep: int, tables: int, probes: int | None, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` rows of ``matrix`` nearest to each query among those in the cells it probes.

    Returns numbers of queries, numbers of rows and their cosines. Equal scores
    go to the earlier row.
    """
    asked, rows = unit(queries), unit(matrix)
    # The lowest score that can still reach the list of each query.
    least = np.full(len(asked), -np.inf)
    found = []
    for table in range(tables):
        cells = np.concatenate([
            signed_axes(rows[start : start + CHUNK_ROWS], table, seed).argmax(axis=1)
            for start in range(0, len(rows), CHUNK_ROWS)
        ])
        by_cell = np.argsort(cells, kind="stable")
        names, starts = np.unique(cells[by_cell], return_index=True)
        members = np.split(by_cell, starts[1:])
        for start in range(0, len(asked), CHUNK_ROWS):
            axes = signed_axes(asked[start : start + CHUNK_ROWS], table, seed)
            nearest = np.argsort(-axes, axis=1)[:, : probes or max(1, axes.shape[1] // 8)]
            probed = np.zeros(axes.shape, dtype=bool)
            np.put_along_axis(probed, nearest, True, axis=1)
            for cell, within in zip(names, members):
                probing = start + np.flatnonzero(probed[:, cell])
                size = max(1, CHUNK_SCORES // len(within))
                for of in (probing[i : i + size] for i in range(0, len(probing), size)):
                    scores = asked[of] @ rows[within].T
                    if len(within) > keep:
                        least[of] = np.maximum(least[of], np.partition(scores, -keep, axis=1)[:, -keep])
                    query, row = np.nonzero(scores >= least[of, None])
                    found.append(best_rows(of[query], within[row], scores[query, row], keep))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    return best_rows(*(np.concatenate(parts) for parts in zip(*found)), keep)


def best_rows(
    query: np.ndarray, row: np.ndarray, score: np.ndarray, keep: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` best different rows of each query; of equal scores the earlier row."""
    order = np.lexsort((-score, row, query))
    query, row, score = query[order], row[order], score[order]
    new = np.ones(len(query), dtype=bool)
    new[1:] = (query[1:] != query[:-1]) | (row[1:] != row[:-1])
    query, row, score = query[new], row[new], score[new]
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < keep
    return query[kept], row[kept], score[kept]


def nearest_by_cosine(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    tables: int = 8,
    probes: int | None = None,
    seed: int = 11,
) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``; ``score`` is the cosine of
    the original vectors. Vectors that are null, empty, zero or not finite
    take no part, nor do rows without an id. Vectors are compared only with
    vectors of the same length. Repeated rows count once; a row is not its own
    neighbour; equal scores go to the smaller id. Empty inputs give an empty
    result.

    More tables or probes raise recall and work. By default a query probes an
    eighth of the axes, however many its length gives, which finds about nine in ten
    of the true neighbours even among random vectors, the hardest case; where
    neighbours are close, ``probes=2`` suffices. A query whose cells hold fewer than
    ``k`` others is compared with all vectors.
    """
    ship_package(vectors.sparkSession)
    nonzero = F.exists("embedding", lambda x: x != 0)
    base = distinct_vectors(finite_vectors(vectors).where(nonzero), k + 1)
    asked = finite_vectors(queries).where(nonzero)

    def search(asked: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return nearest_in_cells(asked, matrix, k + 1, tables, probes, seed)

    shares = vector_shares(vectors), vector_shares(queries)
    pairs = search_shares(base, distinct_vectors(asked, 1), search, *shares)
    found = cut_lineage(nearest_rows(pairs, asked, k))
    short = asked.join(found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    short = cut_lineage(short)
    if short.isEmpty():
        return found
    complete = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
    everywhere = search_all(base, distinct_vectors(short, 1), cosine, k)
    return complete.unionByName(nearest_rows(everywhere, short, k))
