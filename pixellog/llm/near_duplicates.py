"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

1. Every text becomes a weighted set of five-word shingles. A shingle weighs
   its count in the text times an inverse document frequency between 1 and 2.
2. Improved consistent weighted sampling draws a signature from each set: two
   texts agree in a sample with a probability equal to their weighted Jaccard
   similarity. Texts that agree in a whole band of samples become candidates.
3. Candidates that hang together form a group. Each group is compared in
   blocks of bounded size by exact weighted Jaccard similarity, all texts with
   all others, inside the task; only links that join texts leave it.
4. Linked texts form a class. Equal texts always share one.

Document frequencies are counted over all documents in a table of
``FREQUENCY_CELLS`` hashed cells. Frequencies below ``RARE`` weigh the same.
Shingles that share a cell add a frequency of about (shingles per document) /
(cells), which does not change as the corpus grows and stays below ``RARE``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixellog.llm.shingles import WordHasher, chunks, mix
from pixellog.operators.components import connected_labels
from pixellog.session import cut_lineage, ship_package

FREQUENCY_CELLS = 1 << 17
RARE = 0.01
# Texts and text bytes compared with one another in one task.
BLOCK_TEXTS = 1000
BLOCK_BYTES = 8_000_000
# Distinct triples of random numbers that the samples draw from.
VARIATES = 1 << 16
WEIGHT_STEPS = 256


def frequency_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(47)).astype(np.int64)


def shingle_weights(documents: DataFrame, words: int) -> np.ndarray:
    """Inverse document frequency, from 1 to 2, of each frequency cell.

    The table has a fixed size; tasks add up their own counts before the
    shuffle.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, seen, texts = WordHasher(), np.zeros(FREQUENCY_CELLS, np.int64), 0
        for batch in batches:
            texts += len(batch)
            for _, chunk in chunks(batch["text"].tolist()):
                _, hashes, _ = hasher.shingles(chunk, words)
                seen += np.bincount(frequency_cells(hashes), minlength=FREQUENCY_CELLS)
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"cell": np.append(used, -1), "n": np.append(seen[used], texts)})

    counted = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    rows = counted.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = rows.toPandas().set_index("cell")["n"]
    share = np.zeros(FREQUENCY_CELLS)
    if found.get(-1, 0):
        total = found.pop(-1)
        share[found.index.to_numpy()] = found.to_numpy() / total
    return 1 + np.log(np.clip(share, RARE, 1)) / np.log(RARE)


class WeightedSampler:
    """Draws consistent weighted samples for the texts of a chunk.

    Weights are rounded to steps of about 6 %, which is enough to find
    candidates; then each weight step has one table of clocks.
    """

    def __init__(self, samples: int, seed: int):
        rng = np.random.default_rng(seed)
        self.rate = rng.gamma(2, 1, VARIATES)
        self.level = np.log(rng.gamma(2, 1, VARIATES))
        self.shift = rng.random(VARIATES)
        self.factors = rng.integers(0, 1 << 31, samples, dtype=np.int64) * 2 + 1
        self.clocks = np.empty((WEIGHT_STEPS, VARIATES), np.float32)
        self.filled = np.zeros(WEIGHT_STEPS, bool)

    def signatures(self, hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of samples for each text; its shingles begin at ``starts``.

        A sample is the text's smallest clock. Its value depends on the shingle
        and its weight step alone, so it also names the sampled shingle.
        """
        steps = np.clip(np.rint(np.log(weights) * 16), 0, WEIGHT_STEPS - 1).astype(np.int64)
        for step in np.unique(steps[~self.filled[steps]]):
            ticks = np.floor(step / 16 / self.rate + self.shift)
            self.clocks[step] = self.level - self.rate * (ticks - self.shift + 1)
            self.filled[step] = True
        clocks = self.clocks.ravel()
        table = steps * VARIATES
        short = (hashes >> np.uint64(33)).astype(np.int64)
        out = np.empty((len(self.factors), len(starts)), np.float32)
        drawn, at = np.empty_like(short), np.empty_like(short)
        for sample, factor in enumerate(self.factors):
            np.multiply(short, factor, out=drawn)
            np.right_shift(drawn, 16, out=at)
            at &= VARIATES - 1
            at += table
            clock = clocks.take(at)
            # Keeps shingles apart that draw the same random numbers.
            drawn &= 0xFFFF
            clock += drawn * np.float32(2**-18)
            np.minimum.reduceat(clock, starts, out=out[sample])
        return np.ascontiguousarray(out.T).view(np.uint32).astype(np.uint64)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of samples, different between bands."""
    rows = signatures.reshape(len(signatures), bands, -1)
    keys = np.arange(bands, dtype=np.uint64) * np.ones((len(rows), 1), np.uint64)
    for sample in range(rows.shape[2]):
        keys = mix(keys + rows[:, :, sample])
    return keys.view(np.int64)


def similar_texts(texts: list[str], idf: np.ndarray, words: int, threshold: float) -> np.ndarray:
    """For each text the place of the first text linked to it, directly or through others."""
    hasher, parts = WordHasher(), []
    for start, chunk in chunks(texts):
        text, hashes, counts = hasher.shingles(chunk, words)
        parts.append((text + start, hashes, counts))
    text, hashes, counts = (np.concatenate(column) for column in zip(*parts))
    # A shingle that occurs n times counts as n members of the same weight.
    repeat = np.repeat(np.arange(len(text)), counts)
    nth = np.arange(len(repeat)) - np.repeat(np.cumsum(counts) - counts, counts)
    text, weight = text[repeat], idf[frequency_cells(hashes)][repeat]
    members = mix(hashes[repeat] + nth.astype(np.uint64))
    size = len(texts)
    total = np.bincount(text, weight, size)

    order = np.lexsort((text, members))
    text, weight, members = text[order], weight[order], members[order]
    starts = np.flatnonzero(np.append([True], members[1:] != members[:-1]))
    holders = np.diff(np.append(starts, len(members)))
    shared = np.zeros((size, size))
    # Members that few texts hold: add up pairs. Others: multiply columns.
    few = np.repeat(holders <= 8, holders)
    for step in range(1, 8):
        same = few[step:] & (members[step:] == members[:-step])
        pairs = text[:-step][same] * size + text[step:][same]
        shared += np.bincount(pairs, weight[step:][same], size * size).reshape(size, size)
    shared += shared.T
    many = np.flatnonzero(holders > 8)
    for first in range(0, len(many), 2000):
        columns = many[first : first + 2000]
        matrix = np.zeros((size, len(columns)), np.float32)
        for column, member in enumerate(columns):
            held = slice(starts[member], starts[member] + holders[member])
            matrix[text[held], column] = np.sqrt(weight[held])
        shared += matrix @ matrix.T
    linked = shared >= (threshold - 1e-6) * (total[:, None] + total - shared)
    linked &= total > 0
    np.fill_diagonal(linked, True)
    labels = np.arange(size)
    while True:
        nearest = np.where(linked, labels, size).min(axis=1)
        nearest = nearest[nearest]
        if (nearest == labels).all():
            return labels
        labels = nearest


def first_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pass on one row for each digest that a task reads, before texts are shuffled."""
    seen: set[str] = set()
    for batch in batches:
        batch = batch.drop_duplicates("digest")
        yield batch[~batch["digest"].isin(seen)]
        seen.update(batch["digest"])


def near_duplicate_classes(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    bands: int = 18,
    band_samples: int = 6,
    seed: int = 3,
) -> DataFrame:
    """``digest, class_digest`` of every text that has a near copy of another wording.

    ``digest`` is the MD5 of the text. Texts absent from the result are alike
    only to equal texts, so their class is their own digest. Null counts as
    empty text. Texts without words have no near copies; a text with fewer than
    ``words`` words equals those with the same words. Repeated rows, ids and
    columns besides ``text`` play no part.
    """
    ship_package(documents.sparkSession)
    idf = shingle_weights(documents, words)
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.md5("text"))

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, sampler = WordHasher(), WeightedSampler(bands * band_samples, seed)
        for batch in batches:
            batch = batch.drop_duplicates("digest")
            digests = batch["digest"].to_numpy()
            for start, chunk in chunks(batch["text"].tolist()):
                text, hashes, counts = hasher.shingles(chunk, words)
                if not len(text):
                    continue
                starts = np.flatnonzero(np.append([True], text[1:] != text[:-1]))
                weights = counts * idf[frequency_cells(hashes)]
                keys = band_keys(sampler.signatures(hashes, weights, starts), bands)
                places = text[starts]
                sizes = [len(chunk[place]) for place in places]
                yield pd.DataFrame({"digest": digests[start + places], "bytes": sizes, "keys": list(keys)})

    sampled = cut_lineage(texts.mapInPandas(sample, "digest string, bytes long, keys array<long>"))
    banded = sampled.select("digest", F.explode("keys").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("digest").alias("a"), F.max("digest").alias("last"))
    shared = firsts.where(F.col("a") != F.col("last")).select("band", "a")
    groups = connected_labels(banded.join(shared, "band").select("a", F.col("digest").alias("b")))

    groups = groups.select(F.col("node").alias("digest"), F.col("label").alias("group"))
    candidates = (
        texts.mapInPandas(first_copies, texts.schema)
        .join(groups, "digest")
        .dropDuplicates(["digest"])
    )
    sizes = groups.join(sampled.groupBy("digest").agg(F.max("bytes").alias("bytes")), "digest")
    sizes = sizes.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    blocks = (
        candidates.join(sizes, "group")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "digest", "text")
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("digest", ignore_index=True)
        first = similar_texts(rows["text"].tolist(), idf, words, threshold)
        linked = first != np.arange(len(first))
        digests = rows["digest"].to_numpy()
        return pd.DataFrame({"a": digests[first[linked]], "b": digests[linked]})

    links = blocks.groupBy("group", "i", "j").applyInPandas(link, "a string, b string")
    classes = connected_labels(links)
    return classes.select(F.col("node").alias("digest"), F.col("label").alias("class_digest"))


def with_classes(documents: DataFrame, **options) -> DataFrame:
    """``doc_id, class_id, class_size`` for every document.

    ``class_id`` is the smallest ``doc_id`` of the documents that are equal to
    this one or linked to it by near copies; null if none of them has an id.
    Every input row gives one output row.
    """
    narrow = documents.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    classes = near_duplicate_classes(documents, **options)
    labelled = narrow.join(classes, "digest", "left").select(
        "doc_id", F.coalesce("class_digest", "digest").alias("class_digest")
    )
    labelled = cut_lineage(labelled)
    heads = labelled.groupBy("class_digest").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return labelled.join(heads, "class_digest").select("doc_id", "class_id", "class_size")
