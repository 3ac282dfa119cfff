"""Planted communities of users are found again."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pixellog.operators.communities import joined, user_communities

SCHEMA = "region_id long, user_id string, modification_count long"


def planted(groups: int = 4, users: int = 30, artworks: int = 5):
    """Made-up work: everybody builds on the artworks of their group, a bit elsewhere, and on one huge artwork."""
    rng = random.Random(6)
    work: Counter = Counter()
    for group in range(groups):
        for n in range(users):
            user = f"{group}-{n}"
            for _ in range(40):
                own = rng.random() < 0.85
                region = (group if own else rng.randrange(groups)) * 100 + rng.randrange(artworks)
                work[region, user] += 1
            work[999, user] += 8
    return [(region, user, count) for (region, user), count in work.items()]


def test_planted_communities(spark):
    built = spark.createDataFrame(planted(), SCHEMA)
    first = {row["user_id"]: row for row in user_communities(built).collect()}
    assert len(first) == 120
    members = defaultdict(Counter)
    for user, row in first.items():
        members[row["community_id"]][user.split("-")[0]] += 1
        assert 0 < row["share"] <= 1 and row["modification_count"] == 48
    assert len(members) == 4
    assert sum(max(groups.values()) for groups in members.values()) >= 114
    again = {row["user_id"]: row for row in user_communities(built.repartition(3)).collect()}
    assert again == first


def test_small_inputs(spark):
    assert user_communities(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = user_communities(spark.createDataFrame([(5, "a", 2), (5, "", 1), (7, "b", 1)], SCHEMA)).collect()
    assert {tuple(row) for row in rows} == {("a", 5, 2, 1.0), ("", 5, 1, 1.0), ("b", 7, 1, 1.0)}


def test_mergers_shrink_the_links(spark):
    links = spark.createDataFrame([(1, 1, 5), (1, 2, 3), (2, 1, 4), (2, 3, 1), (3, 3, 7)], "a long, b long, shared long")
    pairs = spark.createDataFrame([(2, 1)], "community long, into long")
    assert {tuple(row) for row in joined(links, pairs).collect()} == {(1, 1, 12), (1, 3, 1), (3, 3, 7)}
