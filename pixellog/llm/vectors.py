"""Shared steps of the vector searches: clean vectors, blocks, scores, top lists.

A search compares *distinct* vectors. Rows with equal vectors are collapsed to
one entry that keeps their ``k + 1`` smallest ids: no further copy can reach a
list of ``k`` neighbours, so this loses nothing and a vector that a third of
all rows share costs as much as any other.

Vectors travel in blocks: one row holds up to ``BLOCK_ROWS`` vectors of one
index cell as a packed matrix. A task joins one candidate block with one query
block, multiplies the matrices and returns a short list per query, so memory
does not depend on how many vectors a cell holds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
BLOCK_SCHEMA = "cell string, ids array<array<long>>, matrix binary"
PROBE_SCHEMA = "cell string, query_keys array<string>, queries binary"
FOUND_SCHEMA = "query_key string, ids array<long>, score {}"

# Numbers in the vectors of one share: tables are cut into shares of the first size while
# that keeps cores busy, and into as many of the second size as they need.
SMALL_SHARE, FULL_SHARE = 1 << 18, 1 << 21

Score = Callable[[np.ndarray, np.ndarray], np.ndarray]
Search = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding array<double>`` of the rows that can take part.

    Rows without an id, and vectors that are null, empty or hold a null, NaN
    or infinite component, are left out. Other columns are dropped.
    """
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    ).where(
        F.col("vec_id").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """``embedding, key, ids``: each distinct vector with its ``copies`` smallest ids."""
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    return (
        vectors.withColumn("_place", F.dense_rank().over(by_id))
        .where(F.col("_place") <= copies)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
        .withColumn("key", vector_key())
    )


def vector_key():
    """A 128-bit name of the vector in ``embedding``."""
    return F.concat_ws("-", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))


def matrices(part: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Split rows by vector length; yield each part with its matrix."""
    for _, rows in part.groupby(part["embedding"].map(len)):
        yield rows, np.stack(rows["embedding"].to_numpy()).astype(np.float64)


def blocks(cell: str, ids: list, matrix: np.ndarray) -> Iterator[tuple]:
    for start in range(0, len(matrix), BLOCK_ROWS):
        stop = start + BLOCK_ROWS
        yield cell, ids[start:stop], matrix[start:stop].tobytes()


def merged(parts: DataFrame, keys: str, matrix: str, spread: int) -> DataFrame:
    """Join the small blocks that many tasks made for a cell into full ones.

    Blocks are streamed in order of their cells, so memory holds one block. A
    cell goes to up to ``spread`` tasks, which keeps large cells apart.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, names, data = None, [], []
        for batch in batches:
            full = []
            for next_cell, more, rows in zip(batch["cell"], batch[keys], batch[matrix]):
                if names and (next_cell != cell or len(names) + len(more) > BLOCK_ROWS):
                    full.append((cell, names, b"".join(data)))
                    names, data = [], []
                cell = next_cell
                names.extend(more)
                data.append(rows)
            yield pd.DataFrame(full, columns=["cell", keys, matrix])
        if names:
            yield pd.DataFrame([(cell, names, b"".join(data))], columns=["cell", keys, matrix])

    parts = parts.select("cell", keys, matrix)
    share = F.pmod(F.xxhash64(keys), F.lit(spread))
    return parts.repartition("cell", share).sortWithinPartitions("cell").mapInPandas(merge, parts.schema)


def search_blocks(
    candidates: DataFrame, probes: DataFrame, score: Score, k: int, shares: int = 1, score_type: str = "double"
) -> DataFrame:
    """Compare query blocks with the candidate blocks of the same cell.

    Returns for every query and block pair the ``k + 1`` best entries, ties
    to the smaller id: ``query_key, ids, score``. With several ``shares`` the
    blocks of a cell are dealt over that many tasks, and its queries go to each.
    """
    keep = k + 1
    if shares > 1:
        share = F.pmod(F.xxhash64("ids"), F.lit(shares))
        candidates = candidates.withColumn("cell", F.concat_ws("#", "cell", share))
        every = F.sequence(F.lit(0), F.lit(shares - 1))
        probes = probes.withColumn("_share", F.explode(every)).withColumn("cell", F.concat_ws("#", "cell", "_share"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                queries = np.frombuffer(row.queries).reshape(len(row.query_keys), -1)
                matrix = np.frombuffer(row.matrix).reshape(len(row.ids), -1)
                first = np.array([ids[0] for ids in row.ids])
                out = []
                for key, scores in zip(row.query_keys, score(queries, matrix)):
                    near = np.arange(len(scores))
                    if len(scores) > keep:
                        near = np.flatnonzero(scores >= np.partition(scores, -keep)[-keep])
                    for i in near[np.lexsort((first[near], -scores[near]))][:keep]:
                        out.append((key, row.ids[i], scores[i]))
                yield pd.DataFrame(out, columns=["query_key", "ids", "score"])

    candidates = merged(candidates, "ids", "matrix", spread=8)
    probes = merged(probes, "query_keys", "queries", spread=1)
    joined = candidates.join(probes, "cell").select("ids", "matrix", "query_keys", "queries")
    return joined.mapInPandas(run, FOUND_SCHEMA.format(score_type))


def vector_shares(vectors: DataFrame) -> tuple[int, int]:
    """How many small and how many full shares the ``embedding`` column of ``vectors`` fills."""
    numbers = vectors.agg(F.sum(F.size("embedding").cast("long"))).first()[0] or 0
    return max(1, math.ceil(numbers / SMALL_SHARE)), max(1, math.ceil(numbers / FULL_SHARE))


def search_shares(
    base: DataFrame, asked: DataFrame, search: Search, base_shares: tuple[int, int], asked_shares: tuple[int, int]
) -> DataFrame:
    """Run ``search`` on each share of ``asked`` with each share of ``base``, one pair in a task.

    Both hold distinct vectors: ``base`` with ``ids``, ``asked`` with ``key``. ``search``
    takes queries and vectors of one length, the latter in order of their smallest ids,
    and returns numbers of queries, numbers of vectors and scores. The result has
    ``query_key, ids, score``.
    """
    small, full = base_shares
    shares = max(full, min(small, 4 * base.sparkSession.sparkContext.defaultParallelism))
    groups = asked_shares[1]

    def dealt(rows: DataFrame, name: str, own: str, parts: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        # Both sides need keys of one type, or equal keys go to different tasks.
        number = F.pmod(F.xxhash64("embedding"), F.lit(parts)).cast("int").alias(own)
        return rows.select(name, "embedding", number, every)

    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(columns=["query_key", "ids", "score"], dtype=object)]
        by_length = {matrix.shape[1]: (part, matrix) for part, matrix in matrices(queries)}
        vectors = vectors.iloc[np.argsort([ids[0] for ids in vectors["ids"]], kind="stable")]
        for part, matrix in matrices(vectors):
            if matrix.shape[1] in by_length:
                wanted, rows = by_length[matrix.shape[1]]
                query, row, score = search(rows, matrix)
                keys, ids = wanted["key"].to_numpy()[query], part["ids"].to_numpy()[row]
                found.append(pd.DataFrame({"query_key": keys, "ids": ids, "score": score}))
        return pd.concat(found[1:] or found)

    vectors = dealt(base, "ids", "share", shares, "group", groups).groupBy("share", "group")
    queries = dealt(asked, "key", "group", groups, "share", shares).groupBy("share", "group")
    return vectors.cogroup(queries).applyInPandas(run, FOUND_SCHEMA.format("double"))


def search_all(base: DataFrame, asked: DataFrame, score: Score, k: int, score_type: str = "double") -> DataFrame:
    """Compare the vectors ``asked`` with all of ``base``, which is dealt over all cores.

    Both hold distinct vectors: ``base`` with ``ids``, ``asked`` with ``key``.
    Returns the same as ``search_blocks``.
    """
    shares = base.sparkSession.sparkContext.defaultParallelism

    def deal(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, matrix in matrices(batch):
                share = part["share"].to_numpy()
                rows = []
                for number in np.unique(share):
                    of = np.flatnonzero(share == number)
                    rows += blocks(f"{matrix.shape[1]}/{number}", list(part["name"].to_numpy()[of]), matrix[of])
                yield pd.DataFrame(rows, columns=columns)

    one = F.pmod(F.xxhash64("embedding"), F.lit(shares)).alias("share")
    candidates = base.select(F.col("ids").alias("name"), "embedding", one).mapInPandas(
        lambda batches: deal(batches, ["cell", "ids", "matrix"]), BLOCK_SCHEMA
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")
    probes = asked.select(F.col("key").alias("name"), "embedding", every).mapInPandas(
        lambda batches: deal(batches, ["cell", "query_keys", "queries"]), PROBE_SCHEMA
    )
    return search_blocks(candidates, probes, score, k, score_type=score_type)


def nearest_rows(found: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Turn found entries into ``query_id, rank, vec_id, score`` lists of ``k`` rows.

    ``queries`` has ``vec_id`` and ``embedding``. A row is never its own
    neighbour. Equal scores go to the smaller id.
    """
    order = Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id")
    lists = (
        found.select("query_key", "score", F.explode("ids").alias("vec_id"))
        .groupBy("query_key", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= k + 1)
    )
    asked = queries.select(F.col("vec_id").alias("query_id"), vector_key().alias("query_key")).distinct()
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(lists, "query_key")
        .where(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
