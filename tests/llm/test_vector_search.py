"""Vector searches against brute force, on invented vectors with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pixellog.llm import cross_polytope, pivot_distance
from pixellog.llm import vectors as vector_steps
from pixellog.llm.cross_polytope import hadamard, nearest_by_cosine
from pixellog.llm.pivot_distance import largest_inner_products
from pixellog.llm.vectors import nearest_rows

SCHEMA = "vec_id long, embedding array<float>, score string"


def odd_rows(dim: int = 12, count: int = 400):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(count, dim)).astype(np.float32)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(base)]
    common = rows[7][1]
    rows += [(1000 + i, common, None) for i in range(60)]  # many equal vectors
    rows += [rows[3], rows[50]]  # repeated rows
    rows += [(2000, None, "x"), (2050, [0.0] * dim, "x"), (2001, [math.nan] * dim, "x"), (2002, [], "x")]
    rows += [(2003, [1.0, None] + [0.0] * (dim - 2), "x"), (None, common, "x"), (2100, [1.0, 2.0], "short")]
    return rows


def brute(rows, measure, k, zero_counts):
    usable = {}
    for vec_id, vector, _ in rows:
        if vec_id is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        if zero_counts or any(vector):
            usable[vec_id] = np.array(vector, float)
    out = {}
    for query in (i for i in usable if i % 50 == 0):
        near = [(-measure(usable[query], v), i) for i, v in usable.items() if i != query and len(v) == len(usable[query])]
        out[query] = [(i, -s) for s, i in sorted(near)[:k]]
    return {query: near for query, near in out.items() if near}


def found(df):
    out = {}
    for row in df.orderBy("query_id", "rank").collect():
        out.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(out[row["query_id"]])
    return out


def test_hadamard_keeps_lengths():
    rows = np.random.default_rng(2).normal(size=(5, 16))
    turned = hadamard(rows)
    assert np.allclose(turned @ turned.T, rows @ rows.T)
    assert np.allclose(hadamard(turned), rows)


def test_cosine_search_finds_the_true_neighbours(spark):
    rows = odd_rows()
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = found(nearest_by_cosine(vectors, vectors.where("vec_id % 50 = 0"), probes=24))
    want = brute(rows, lambda a, b: round(a @ b / np.sqrt((a @ a) * (b @ b)), 12), 5, zero_counts=False)
    assert set(got) == set(want)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * sum(map(len, want.values()))
    # All 60 copies tie; the smallest ids win.
    assert [i for i, _ in got[1000]] == [7, 1001, 1002, 1003, 1004]
    assert all(score == pytest.approx(1) for _, score in got[1000])


def test_inner_product_search_is_exact(spark):
    rows = odd_rows()
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = found(largest_inner_products(vectors, vectors.where("vec_id % 50 = 0"), first_rings=3))
    floored = [(i, v and [x if x is None or not math.isfinite(x) else math.floor(256 * x) for x in v], s) for i, v, s in rows]
    assert got == brute(floored, lambda a, b: int(a @ b), 5, zero_counts=True)


def test_inner_products_of_long_vectors_are_exact(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.normal(size=8)], "x") for i in range(120)]
    # Products near 2^60 that differ in their last digits.
    for i in range(200, 260):
        rows.append((i, [float(2**21 + rng.integers(3)), float(2**22)] + [float(x) for x in rng.integers(-2, 3, 6)], "x"))
    rows += [(300, [-1e6] * 8, "x"), (350, [1e30] * 8, "x"), (301, [-1e30] * 8, "x"), (400, [1e6, 1.0], "alone")]
    vectors = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    got = found(largest_inner_products(vectors, vectors.where("vec_id % 50 = 0"), first_rings=3))

    end = 2**63 - 1
    whole = {i: [max(-(2**63), min(math.floor(256 * x), 2**63)) for x in v] for i, v, _ in rows}
    want = {}
    for query in (i for i in whole if i % 50 == 0):
        scores = [
            (-max(-end, min(sum(a * b for a, b in zip(whole[query], v)), end)), i)
            for i, v in whole.items() if i != query and len(v) == len(whole[query])
        ]
        want[query] = [(i, -s) for s, i in sorted(scores)[:5]]
    assert got == {query: near for query, near in want.items() if near}


def test_cells_dealt_over_several_tasks(spark, monkeypatch):
    rows = odd_rows()
    vectors = spark.createDataFrame(rows, SCHEMA)
    queries = vectors.where("vec_id % 50 = 0")
    want = found(largest_inner_products(vectors, queries))
    monkeypatch.setattr(pivot_distance, "CELL_SHARE", 1)
    assert found(largest_inner_products(vectors, queries)) == want


def test_each_share_passes_on_only_the_best_rows(spark, monkeypatch):
    rows = odd_rows()
    vectors = spark.createDataFrame(rows, SCHEMA)
    queries = vectors.where("vec_id % 50 = 0")
    want = found(nearest_by_cosine(vectors, queries))
    passed = []

    def counted(pairs, asked, k):
        passed.append(pairs.groupBy("query_key").count().agg({"count": "max"}).first()[0])
        return nearest_rows(pairs, asked, k)

    # Shares of 100 vectors, or of 200 where there are too many.
    monkeypatch.setattr(vector_steps, "SMALL_SHARE", 1200)
    monkeypatch.setattr(vector_steps, "FULL_SHARE", 2400)
    monkeypatch.setattr(cross_polytope, "nearest_rows", counted)
    # Adaptive execution would put all shares of so small a table into one task.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = found(nearest_by_cosine(vectors, queries))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert {q: [i for i, _ in near] for q, near in got.items()} == {q: [i for i, _ in near] for q, near in want.items()}
    # Six rows at most from each of five shares, however many cells hold them.
    assert passed[0] <= 6 * 5


@pytest.mark.parametrize("search", [nearest_by_cosine, largest_inner_products])
def test_no_vectors(spark, search):
    empty = spark.createDataFrame([], SCHEMA)
    assert search(empty, empty).collect() == []
    alone = spark.createDataFrame([(0, [1.0, 2.0], "x")], SCHEMA)
    assert search(alone, alone).collect() == []


def test_few_vectors_are_all_found(spark):
    rng = np.random.default_rng(9)
    rows = [(i, [float(x) for x in rng.normal(size=64)], "x") for i in (0, 1, 2, 3, 4, 50)]
    rows += [(100, [1.0, 2.0, 3.0], "x"), (7, [3.0, 2.0, 1.0], "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = found(nearest_by_cosine(vectors, vectors.where("vec_id % 50 = 0")))
    want = brute(rows, lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b)), 5, zero_counts=False)
    assert {q: [i for i, _ in near] for q, near in got.items()} == {q: [i for i, _ in near] for q, near in want.items()}
    assert len(got[0]) == 5 and len(got[100]) == 1
