"""Distributed positions equal a plain sort, whatever the partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixellog.operators.ranking import top_k, top_k_per_group, with_position


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.text(alphabet="abAB+/=", min_size=0, max_size=4)), min_size=0, max_size=300),
    st.integers(1, 9),
)
def test_with_position_matches_a_sort(spark, rows, parts):
    unique = sorted({(n, key) for n, key in rows})
    df = spark.createDataFrame(unique or [(0, "x")], "n INT, key STRING")
    if not unique:
        df = df.limit(0)
    df = df.repartition(parts)
    ranked = with_position(df, [F.desc("n"), F.asc("key")]).collect()
    want = sorted(unique, key=lambda r: (-r[0], r[1].encode()))
    assert sorted((r["position"], r["n"], r["key"]) for r in ranked) == [
        (i + 1, n, key) for i, (n, key) in enumerate(want)
    ]
    top = [(r["position"], r["n"], r["key"]) for r in top_k(df, 3, [F.desc("n"), F.asc("key")]).collect()]
    assert sorted(top) == [(i + 1, n, key) for i, (n, key) in enumerate(want[:3])]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 20), st.integers(1, 4)), min_size=1, max_size=200))
def test_top_k_per_group_matches_a_sort(spark, rows):
    # One row per (group, item); the same item may not repeat in a group.
    unique = {(g, item): n for g, item, n in rows}
    data = [(g, item, n) for (g, item), n in unique.items()]
    df = spark.createDataFrame(data, "g INT, item INT, n INT").repartition(5)
    got = sorted(
        (r["g"], r["position"], r["item"])
        for r in top_k_per_group(df, ["g"], 2, [F.desc("n"), F.asc("item")]).collect()
    )
    want = []
    for g in sorted({g for g, _, _ in data}):
        items = sorted((-n, item) for gg, item, n in data if gg == g)[:2]
        want += [(g, i + 1, item) for i, (_, item) in enumerate(items)]
    assert got == want
