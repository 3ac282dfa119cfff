"""Intervals between placements equal plain Python, also when every block is tiny."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from pixellog.operators.intervals import cell_repaint_intervals, interval_counts, users_breaking_cooldown

SCHEMA = "ts timestamp_ntz, user_id string, color string, x int, y int"


@pytest.fixture(scope="module")
def placed():
    rng = random.Random(4)
    rows = []
    for _ in range(900):
        micros = rng.choice([0, 1, 299_999_999, 300_000_000, 300_000_001, 10**9, rng.randrange(10**11)])
        user = rng.choice(["bot"] * 5 + ["", "a", "A", "b", f"u{rng.randrange(300)}"])
        time = dt.datetime(1969, 12, 31, 23) + dt.timedelta(microseconds=micros)
        rows.append((time, user, rng.choice(["#AAAAAA", "#aaaaaa"]), rng.choice([0, 0, 0, -1, 2099]), rng.randrange(3)))
    return rows + rows[:50]


def gaps(rows, key):
    times = defaultdict(list)
    for row in set(rows):
        times[key(row)].append(row[0])
    for of, each in times.items():
        each.sort()
        yield of, [(b - a) // dt.timedelta(microseconds=1) for a, b in zip(each, each[1:])]


@pytest.mark.parametrize("block_seconds", [0.001, 60, 10**6])
def test_intervals(spark, placed, block_seconds):
    placements = spark.createDataFrame(placed, SCHEMA)
    got = {tuple(r) for r in users_breaking_cooldown(placements, block_seconds).collect()}
    want = set()
    for user, steps in gaps(placed, lambda row: row[1]):
        early = sum(step < 300_000_000 for step in steps)
        if early:
            want.add((user, len(steps) + 1, early, min(steps) / 1e6))
    assert got == want
    got = {tuple(r)[:2]: tuple(r)[2:] for r in cell_repaint_intervals(placements, block_seconds).collect()}
    cells = {cell: steps for cell, steps in gaps(placed, lambda row: row[3:]) if steps}
    assert set(got) == set(cells)
    for cell, steps in cells.items():
        assert got[cell] == pytest.approx((len(steps), min(steps) / 1e6, statistics.median(steps) / 1e6), abs=1e-9)


def test_no_intervals(spark):
    one = spark.createDataFrame([(dt.datetime(2026, 1, 1), "a", "#AAAAAA", 1, 1)] * 2, SCHEMA)
    for placements in (one, one.limit(0)):
        assert interval_counts(placements, ["user_id"]).collect() == []
        assert users_breaking_cooldown(placements).collect() == cell_repaint_intervals(placements).collect() == []
