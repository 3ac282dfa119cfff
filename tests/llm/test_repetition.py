"""Periodic runs of words equal a comparison of all places at all lags."""

from __future__ import annotations

import hashlib
import random
import time

import pytest

from pixellog.llm.queries import word_runs
from pixellog.llm.repetition import collapse, find_runs, with_repetition


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run as start, length, period."""
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 3 + 1):
        place = 0
        while place + lag < len(words):
            start = place
            while place + lag < len(words) and words[place] == words[place + lag]:
                place += 1
            length = place - start + lag
            if place > start and length >= max(24, 3 * lag):
                found.setdefault((start, length), lag)
            place += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def invented(rng: random.Random) -> list[bytes]:
    words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 5, 40])) for _ in range(rng.randint(0, 220))]
    for _ in range(rng.randint(0, 3)):
        begin, lag, count = rng.randint(0, 200), rng.randint(1, 50), rng.randint(1, 150)
        for place in range(max(begin, lag), min(len(words), begin + count)):
            words[place] = words[place - lag]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(3000):
        words = invented(rng)
        assert [tuple(run) for run in find_runs(words)] == all_runs(words)


def test_collapse():
    assert collapse("a b c d \n" * 8 + "e")[1] == "a b c d e"
    runs, text = collapse("x " + "p q r " * 9 + "p y")
    assert [tuple(run) for run in runs] == [(1, 28, 3)] and text == "x p q r y"
    assert collapse(" \t two  words ") == ([], "two words")


@pytest.mark.parametrize("part", ["a ", "a b c ", " ".join(map(str, range(100_000))) + " ", "\n", "a"])
def test_long_texts_take_seconds(part):
    begun = time.time()
    collapse(part * (2_000_000 // len(part)))
    assert time.time() - begun < 20


def test_rows(spark):
    schema = "doc_id long, text string, repetition string, runs int"
    rows = [(1, "a b " * 20, "x", 7), (1, "a b " * 20, "x", 7), (None, None, None, None), (3, "", "x", 7), (4, "a " * 23, "x", 7)]
    documents = spark.createDataFrame(rows, schema)
    got = [(r["doc_id"], [tuple(run) for run in r["repetition"]["runs"]], r["repetition"]["collapsed"], r["runs"]) for r in with_repetition(documents).collect()]
    looped = (1, [(0, 40, 2)], "a b", 7)
    assert got == [looped, looped, (None, [], "", None), (3, [], "", 7), (4, [], " ".join("a" * 23), 7)]
    first, _, empty, *_ = word_runs(documents).collect()
    digests = [hashlib.sha256(text).hexdigest() for text in (b"0,40,2\n", b"a b", b"")]
    assert tuple(first) == (1, 1, 0, 40, 2, 20_000, *digests[:2])
    assert tuple(empty) == (None, 0, None, None, None, None, digests[2], digests[2])
    assert with_repetition(spark.createDataFrame([], schema)).collect() == []


def test_best_run_of_equal_exponents(spark):
    text = " ".join(["a b"] * 12 + ["c d"] * 12 + ["x"])
    row = word_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (2, 0, 24, 2)
