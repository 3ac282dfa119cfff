"""The corpus pipeline: which document of a class stays, and a whole run over invented documents."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"


def prose(rng, words=120):
    return [f"word{i}" for i in rng.integers(0, 3000, words)]


def row(doc_id, text, source="web"):
    return (doc_id, text, "en", source, len(text or ""), "kept as it is")


def test_one_document_of_each_class_stays(spark):
    rng = np.random.default_rng(8)
    rows, want = [], []
    for first in range(100, 1000, 100):
        base = prose(rng)
        near = [*base[:-1], "another"]
        rows += [row(first + 1, " ".join(near)), row(first, " ".join(base)), row(first + 2, " ".join(base))]
        want.append(first)
    rows += [row(None, "no id"), row(None, "no id"), row(5, "no id"), row(None, "only without id"), row(None, "only without id")]
    rows += [row(7, None), row(7, ""), row(7, None), row(8, "")]
    rows += [row(9, "one id"), row(9, "two texts"), row(9, "two texts")]
    docs = spark.createDataFrame(rows, SCHEMA)
    stayed = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert stayed.columns == docs.columns
    got = [tuple(r) for r in stayed.collect()]
    assert set(got) <= set(rows)
    assert Counter(r[0] for r in got) == Counter([*want, 5, None, 7, 9, 9])
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").collect() == []


def test_run_over_invented_documents(spark, out_dir):
    # All texts, insults and addresses are made up for the test.
    rng = np.random.default_rng(3)
    rows, labels, toxic, copies = [], [], set(), set()
    for doc_id in range(400):
        words = prose(rng)
        if doc_id % 4 == 0:
            toxic.add(doc_id)
            words[::6] = ["you stupid idiot"] * len(words[::6])
        elif doc_id % 4 == 1:
            words[50] = f"reader{doc_id}@mail.example"
        rows.append(row(doc_id, " ".join(words), "web" if doc_id % 3 else "books"))
        labels.append((doc_id, int(doc_id in toxic)))
        if doc_id % 4 == 2:
            copies.add(1000 + doc_id)
            rows.append(row(1000 + doc_id, " ".join([*words[:-1], "changed"])))
    # Texts that strain patterns: long runs of letters, dots and white space.
    for doc_id, text in enumerate(("a" * 300_000, "x@" + "ab." * 20_000, " " * 300_000, "\n" * 300_000, "", None), 2001):
        rows.append(row(doc_id, text))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{out_dir}/labels.parquet")

    sequences = corpus_pipeline.run(spark, out_dir).collect()
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    originals = {r[0]: r[1] for r in rows}
    used = Counter()
    for sequence in sequences:
        ids, starts = sequence["input_ids"], [*sequence["starts"], len(sequence["input_ids"])]
        assert len(ids) <= 1024
        for doc_id, start, end in zip(sequence["doc_ids"], starts, starts[1:]):
            used[doc_id] += 1
            if doc_id < 2000:
                assert ids[end - 1] == 2
                text = coder.decode(ids[start : end - 1])
                if doc_id % 4 == 1:
                    assert originals[doc_id] != text and f"reader{doc_id}@" not in text
                else:
                    assert originals[doc_id] == text
    assert not (toxic | copies) & set(used)
    # Mixing leaves some documents out, and keeps most.
    assert len([i for i in used if i < 400]) > 100
