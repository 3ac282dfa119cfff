"""Near-duplicate classes against exact similarities of all pairs of invented texts."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from pixellog.llm import near_duplicates
from pixellog.llm.near_duplicates import with_classes
from pixellog.llm.shingles import WordHasher, chunks

SCHEMA = "doc_id long, text string, digest string, band int, label string"


def invented_texts():
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(4000)]
    texts = []
    for _ in range(40):
        base = list(rng.choice(words, 200))
        texts.append(" ".join(base))
        for copy in range(rng.integers(0, 6)):
            near = list(base)
            for at in rng.choice(200, copy * 2 + 1, replace=False):
                near[at] = f"edit{rng.integers(10**9)}"
            texts.append(" ".join(near))
    return texts


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes_of(df):
    groups = defaultdict(set)
    for row in df.collect():
        groups[row["class_id"]].add(row["doc_id"])
    return {frozenset(g) for g in groups.values()}


def exact_classes(texts):
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if texts[a] == texts[b] or len(sets[a] & sets[b]) >= 0.8 * max(1, len(sets[a] | sets[b])):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    groups = defaultdict(set)
    for place, root in enumerate(label):
        groups[root].add(place)
    return {frozenset(g) for g in groups.values()}


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)


def test_classes_equal_all_pairs(spark, monkeypatch):
    # Shingles are rare in a large corpus; here each would be in over 1 % of the texts.
    monkeypatch.setattr(near_duplicates, "shingle_weights", lambda *_: np.full(near_duplicates.FREQUENCY_CELLS, 2.0))
    texts = invented_texts()
    assert classes_of(with_classes(rows(spark, texts))) == exact_classes(texts)
    # The same classes when groups are compared in several blocks.
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 2)
    assert classes_of(with_classes(rows(spark, texts))) == exact_classes(texts)


def test_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(60_000))
    texts = ["", None, "", "one", "One!", "one two", long, long + " more", "?!", "?!"]
    got = classes_of(with_classes(rows(spark, texts)))
    assert got == {frozenset(g) for g in ({0, 1, 2}, {3, 4}, {5}, {6, 7}, {8, 9})}
    assert with_classes(rows(spark, [])).collect() == []
    repeated = spark.createDataFrame([(7, "a b"), (7, "a b"), (None, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in with_classes(repeated).collect()].count((7, 7, 3)) == 2


def test_shingles_of_a_chunk():
    texts = ["a b c d e f", "", "a b", "A b C d e", "x " * 9]
    (_, chunk), = chunks(texts)
    text, hashes, counts = WordHasher().shingles(chunk, 5)
    assert text.tolist() == [0, 0, 2, 3, 4]
    assert hashes[3] in hashes[:2]
    assert counts.tolist() == [1, 1, 1, 1, 5]
