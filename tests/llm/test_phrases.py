"""Phrases of each language equal a plain count of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from pixellog.llm import phrases
from pixellog.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, pos int, n int"


def plain(rows, least: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        candidates = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        longer = Counter()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i : i + size]] = max(longer[phrase[i : i + size]], a)
        listed = []
        for phrase, a in candidates.items():
            if 100 * longer[phrase] < 80 * a:
                score, cut = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
                listed.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        n = sum(count for phrase, count in found.items() if len(phrase) == 1)
        for rank, (score, a, phrase, l, r) in enumerate(sorted(listed)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(result)


def documents(spark, rows):
    return spark.createDataFrame([(1, text, lang, "x", 2, 3) for text, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def invented():
    rng = random.Random(5)
    words = "the The of new york city Ünïx über UND \U0001f600 a".split()
    signs = [" ", "  ", "\t", ", ", ".", "\n", "\x0b", " ? "]
    rows = [
        ("".join(rng.choice(words) + rng.choices(signs, [40, 3, 3, 1, 1, 1, 1, 1])[0] for _ in range(rng.randint(1, 60))), rng.choice(["en", "de", None, "und"]))
        for _ in range(250)
    ]
    return rows + [("new york city " * 40, "en")] * 3 + [(None, None), ("", "en"), ("...", "fr"), ("one", "es")]


@pytest.mark.parametrize("limit", [phrases.BROADCAST_LIMIT_BYTES, 0])
def test_phrases_equal_plain_count(spark, invented, monkeypatch, limit):
    monkeypatch.setattr(phrases, "BROADCAST_LIMIT_BYTES", limit)
    got = sorted(tuple(row) for row in collocations(documents(spark, invented), least=10, most=40).collect())
    assert got == plain(invented, 10, 40)
    assert not [table for table in spark.catalog.listTables() if table.name.startswith("occurrences_")]


def test_no_phrases(spark):
    assert collocations(documents(spark, [])).collect() == []
    assert collocations(documents(spark, [(None, None), ("", "en"), ("a b c", "en")])).collect() == []


def test_large_counts_stay_exact(spark):
    f, l, r = 4_611_686_018_427, 4_611_686_018_429, 4_611_686_018_431
    row = spark.createDataFrame([(f, l, r)], "f long, l long, r long").selectExpr(f"{phrases.SCORE} AS score").first()
    assert row["score"] == 2_000_000 * f // (l + r)


def test_only_words_and_borders_are_cut_out(spark):
    text = spark.createDataFrame([("  A\t\tbee  ,c. ",)], "text string")
    assert text.select(phrases.tokens(text["text"])).first()[0] == ["a", "bee", "\n", "c", "\n"]
