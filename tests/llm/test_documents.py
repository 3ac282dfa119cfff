"""Sharding, mixing, packing, pseudonyms and licenses on invented documents with odd rows."""

from __future__ import annotations

import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pixellog.llm.licenses import find_licenses
from pixellog.llm.mixing import mix_sources, poisson_table
from pixellog.llm.packing import pack_documents, packed_sequences, plan_sequences
from pixellog.llm.pseudonyms import pseudonym, with_pseudonyms
from pixellog.llm.queries import PSEUDONYM_KEY, pseudonym_key
from pixellog.llm.sharding import shard_documents

# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, source string, copy int, shard string, name string, document string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, 5, "x", None, "y") for i, t, s in rows], SCHEMA)


ODD = [(1, "one two", "a"), (1, "one two", "a"), (None, None, None), (2, "", "b"), (3, "é" * 5000, "a"), (3, "other", None)]


def test_shards(spark):
    rows = ODD + [(i, f"text {i}", "a") for i in range(10, 4000)]
    got = shard_documents(documents(spark, rows), [1.0, 1.0, 2.0]).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for row in got:
        slots[row["shard"]].append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [len(slots[s]) / len(rows) for s in range(3)] == pytest.approx([0.25, 0.25, 0.5], abs=0.03)
    assert len({row["shard"] for row in got if row["doc_id"] == 3}) == 1
    want = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == want
    assert shard_documents(documents(spark, []), [1.0]).collect() == []


def test_poisson_table(spark):
    sums = spark.range(1).select(poisson_table(F.lit(2.5))).first()[0]
    draws = np.random.default_rng(1).poisson(2.5, 200_000)
    assert all(abs((draws <= n).mean() - sums[n]) < 0.01 for n in range(10))


def test_mix_reaches_the_target_shares(spark):
    rows = [(i, "word " * 10, "big") for i in range(6000)] + [(10_000 + i, "word " * 10, "small") for i in range(200)]
    docs = documents(spark, rows + ODD)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights=weights)
    assert mixed.columns == [c for c in docs.columns if c != "copy"] + ["copy"]
    got = Counter(row["source"] for row in mixed.collect())
    assert set(got) == {"big", "small"}
    assert got["small"] / got["big"] == pytest.approx(1, abs=0.1)
    again = mix_sources(docs, weights=weights)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, mixed.collect()))
    order = [row["doc_id"] for row in mixed.collect()]
    assert order != sorted(order)
    assert mix_sources(documents(spark, [])).collect() == []
    assert mix_sources(documents(spark, ODD)).count() >= 0


def test_plan_fills_sequences():
    counts = {1: 5, 300: 7, 400: 9, 624: 9, 1000: 3, 1024: 2}
    plan = plan_sequences(counts, 1024)
    used = defaultdict(list)
    for length, _, count, first, offset in plan:
        for place in range(count):
            used[first + place].append((offset, length))
    assert sum(count for _, _, count, _, _ in plan) == sum(counts.values())
    for pieces in used.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    # Nine pairs of 400 and 624, two full ones, three of 1000, and 7 x 300 in threes.
    assert len(used) == 9 + 2 + 3 + 3


def test_packing_covers_every_token_once(spark):
    rows = ODD + [(i, "Some words, in line %d! " % i * (i % 90), "a") for i in range(10, 300)]
    # Made-up texts that hold a special token.
    rows += [(400, "a<|endoftext|>b", "a"), (401, "one  <|endoftext|>\n<|endoftext|><|endoftext|", "a")]
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for doc_id, text, _ in rows:
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        start = 0
        for piece, end in enumerate(range(len(ids) % 256 or 256, len(ids) + 1, 256) if len(ids) > 256 else [len(ids)]):
            want[doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())] += 1
            start = end
    docs = documents(spark, rows)
    got = pack_documents(docs, capacity=256).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want
    sequences = defaultdict(list)
    for row in got:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    total = sum(row["length"] for row in got)
    assert len(sequences) <= 1.02 * total / 256 + 1
    full = packed_sequences(docs, capacity=256).collect()
    assert sum(len(row["input_ids"]) for row in full) == total
    assert pack_documents(documents(spark, [])).collect() == []


# Numbers and addresses made up for the test.
VALUES = {
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "378282246310005": r"\d{15}",
    "+1 (212) 555-0147": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "192.168.10.7": r"\d+\.\d+\.\d+\.\d+",
    "2023-02-28": r"\d{4}-\d\d-\d\d",
    "29.02.2024": r"\d\d\.\d\d\.\d{4}",
    "1984-05-31T08:00:00Z": r"\d{4}-\d\d-\d\dT08:00:00Z",
    "05/31/1984": r"\d\d/\d\d/\d{4}",
    "31/05/1984": r"\d\d/\d\d/\d{4}",
    "1984/05/31": r"\d{4}/\d\d/\d\d",
    "5551234567": r"\d{10}",
    "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
    "+49 30 12345678": r"\+49 \d\d \d{8}",
    "01 23 45 67 89": r"\d\d( \d\d){4}",
    "030 12345678": r"\d{3} \d{8}",
    "DE89370400440532013000": r"DE\d{20}",
    "GB29 NWBK 6016 1331 9268 19": r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d",
    "123-45-6789": r"\d{3}-\d\d-\d{4}",
    "Ann.Lee.07@mail.example.com": r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}\.\d\d@mail\.example\.com",
}
UNTOUCHED = ["4111 1111 1111 1112", "2023-02-30", "000-45-6789", "999.1.1.1", "1234567", "v1.2.3", "a@b", "DE88 3704 0044 0532 0130 00"]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_form_and_links(spark):
    text = "; ".join([*VALUES, *UNTOUCHED])
    rows = [(1, f"First: {text}.", "a"), (2, text, "b"), (3, None, "b"), (4, "", "b"), (5, "no numbers here", "b")]
    docs = documents(spark, rows)
    got = {row["doc_id"]: row for row in with_pseudonyms(docs, "key").collect()}
    assert [got[i]["text"] for i in (3, 4, 5)] == [None, "", "no numbers here"]
    assert got[1]["text"] == f"First: {got[2]['text']}." and got[1]["document"] == "y"
    parts = got[2]["text"].split("; ")
    assert parts[len(VALUES) :] == UNTOUCHED
    for new, (old, form) in zip(parts, VALUES.items()):
        assert new != old and re.fullmatch(form, new), (old, new)
    assert luhn(parts[0].replace(" ", "")) and luhn(parts[1])
    accounts = [new.replace(" ", "") for new in parts if new[:2] in ("DE", "GB")][:2]
    assert [int("".join(str(int(c, 36)) for c in a[4:] + a[:4])) % 97 for a in accounts] == [1, 1]
    other = {row["doc_id"]: row for row in with_pseudonyms(docs, "other key").collect()}
    assert other[2]["text"] != got[2]["text"]
    assert with_pseudonyms(documents(spark, []), "key").collect() == []


# Made-up texts with long runs, which pattern engines are slow on or give up on.
LONG = {
    "letters": "a" * 1_000_000,
    "spaces": " " * 1_000_000 + "end",
    "lines": "\n" * 1_000_000,
    "dotted name": "x@" + "ab." * 300_000 + "com",
    "names": "a@b.com-" * 50_000,
    "dots": "." * 1_000_000,
    "digits": "7" * 1_000_000,
}


def test_long_runs(spark):
    docs = documents(spark, [(i, text, "a") for i, text in enumerate(LONG.values())])
    begun = time.time()
    changed = {row["doc_id"]: row["text"] for row in with_pseudonyms(docs, "key").collect()}
    for i, (name, text) in enumerate(LONG.items()):
        assert (changed[i] != text) == ("name" in name) and len(changed[i]) == len(text), name
    assert time.time() - begun < 60
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [len(coder.encode(text, add_special_tokens=False).ids) + 1 for text in LONG.values()]
    got = Counter()
    for row in pack_documents(docs).collect():
        got[row["doc_id"]] += row["length"]
    assert [got[i] for i in range(len(LONG))] == want
    assert time.time() - begun < 120


def test_pseudonyms_right_after_each_other(spark):
    docs = documents(spark, [(1, "ann@example.com.x@example.org ann@example.com", "a")])
    first, last = with_pseudonyms(docs, "key").first()["text"].split(" ")
    assert first.startswith(last) and not first.endswith(".x@example.org")


def test_session_draws_a_key(spark):
    spark.conf.unset(PSEUDONYM_KEY)
    key = pseudonym_key(spark)
    assert len(key) == 64 and pseudonym_key(spark) == key
    spark.conf.unset(PSEUDONYM_KEY)
    assert pseudonym_key(spark) != key


@pytest.mark.parametrize(
    "values",
    [
        [f"10.{i // 250}.{i % 250}.1" for i in range(3000)],
        [f"{1900 + i // 336}-{i % 336 // 28 + 1:02d}-{i % 28 + 1:02d}" for i in range(3000)],
        [f"665-{i // 100 + 1:02d}-{i % 100 + 1:04d}" for i in range(1500)] + [f"899-99-{i + 1:04d}" for i in range(1500)],
        [f"(212) 555-{i:04d}" for i in range(3000)],
        [f"u{i}@example.com" for i in range(3000)],
        [f"{m:02d}/{d:02d}/{y}" for y in range(1980, 1984) for m in range(1, 29) for d in range(1, 29) if min(m, d) <= 12],
        [f"+49 30 {i:08d}" for i in range(3000)],
    ],
)
def test_different_values_stay_different(spark, values):
    new = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(pseudonym(F.col("v"), "k")).collect()]
    assert len(set(new)) == len(set(values))
    assert None not in new


def test_related_licenses_are_told_apart(spark):
    free = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
        "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    texts = {
        free.format("General Public License", "3"): "GPL-3.0",
        free.format("General Public License", "2"): "GPL-2.0",
        free.format("Affero General Public License", "3"): "AGPL-3.0",
        free.format("Lesser General Public License", "2.1"): "LGPL-2.1",
        free.format("Lesser General Public License", "3"): "LGPL-3.0",
        "Released under the MIT License.": "MIT",
        "Released under the BSD License.": "BSD",
        "Released under the zlib License.": "Zlib",
        "Released under the Example License.": None,
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "Licensed under the Eclipse Public License, version 2.0.": "EPL-2.0",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "CC-BY-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under CC0 1.0.": "CC0-1.0",
    }
    found = find_licenses(documents(spark, [(i, f"Some text. {text} More text.", "a") for i, text in enumerate(texts)]))
    got = sorted((row["doc_id"], row["license"]) for row in found.collect())
    assert got == [(i, name) for i, name in enumerate(texts.values()) if name]


def test_licenses(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    changed = "This work is licensed under the GNU General Public License, their version 3."
    rows = ODD + [(20, f"Some text.\n{notice}\nMore é text. {notice}", "a"), (21, changed, "a"), (22, "The license of a driver.", "a")]
    got = defaultdict(list)
    for row in find_licenses(documents(spark, rows)).collect():
        got[row["doc_id"]].append(row)
    assert set(got) == {20, 21}
    text = rows[-3][1]
    assert [(r["license"], text[r["start"] : r["end"]]) for r in sorted(got[20], key=lambda r: r["start"])] == [("Apache-2.0", notice[:-1])] * 2
    assert [r["license"] for r in got[21]] == ["GPL-3.0"]
    assert find_licenses(documents(spark, [])).collect() == []
