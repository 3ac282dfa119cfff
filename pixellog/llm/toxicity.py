"""Score documents for toxicity with boosted trees over dense text features.

The features measure toxic words, toxic words close to a second-person word,
capitals, punctuation and disguised insults. The lexicon holds common insults
and what labelled documents add: words and beginnings of words that are several
times as frequent in toxic texts. Gradient-boosted trees learn from labelled
documents; isotonic regression on other labelled documents turns their output
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixellog.llm.shingles import WordHasher, chunks
from pixellog.session import cut_lineage, ship_package

# Common insults in English, German, French and Spanish.
INSULTS = (
    "idiot idiots moron morons stupid dumb dumbass loser losers trash garbage scum clown pathetic "
    "worthless disgusting imbecile cretin retard bastard asshole jerk creep filth vermin pig ugly fool "
    "idiotin dumm dummkopf trottel depp arschloch versager abschaum widerlich erbärmlich wertlos "
    "imbécile crétin connard connasse débile ordure pathétique dégoûtant minable salaud "
    "idiota imbécil estúpido estúpida basura escoria payaso patético asqueroso perdedor inútil"
).split()
# Second-person words in the same languages.
SECOND_PERSON = (
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti usted ustedes vosotros"
).split()
# Signs that stand in for letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
NEAR_WORDS = 5
# Lengths in bytes of the word beginnings that may enter the lexicon.
BEGINNINGS = (4, 5, 6, 7)
# A lexicon entry is in so many toxic texts, this many times as often as in others.
LEAST_TEXTS, LEAST_ODDS = 5, 5.0
LEXICON_SIZE = 5000


class Lexicon:
    """Weights of hashed words and word beginnings."""

    def __init__(self, learned: dict[int, float]):
        self.hasher = WordHasher()
        self.insults = self.known(INSULTS)
        weights = {int(word): float(np.log(100)) for word in self.insults} | learned
        self.entries = np.array(sorted(weights), np.uint64)
        self.weights = np.array([weights[int(entry)] for entry in self.entries])
        # Most words end their search at this table of the first 16 bits.
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.entries >> np.uint64(48)] = True

    def known(self, words: list[str]) -> np.ndarray:
        return np.unique(self.hasher.words([word.encode() for word in words])[0])

    def look_up(self, chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every word's hash, its largest weight (0 if it has none) and its text."""
        hashes, text = self.hasher.beginnings(chunk, BEGINNINGS)
        weight = np.zeros(len(hashes))
        for column in hashes.T:
            some = np.flatnonzero(self.maybe[column >> np.uint64(48)])
            at = np.minimum(np.searchsorted(self.entries, column[some]), len(self.entries) - 1)
            found = self.entries[at] == column[some]
            weight[some[found]] = np.maximum(weight[some[found]], self.weights[at[found]])
        return hashes[:, 0], weight, text


def learned_lexicon(sample: DataFrame) -> dict[int, float]:
    """Log odds of the words and beginnings typical of toxic texts in ``label, text`` rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            toxic = batch["label"].to_numpy() > 0
            for start, chunk in chunks(batch["text"].tolist()):
                hashes, text = hasher.beginnings(chunk, BEGINNINGS)
                pairs = np.column_stack((np.tile(text, hashes.shape[1]).astype(np.uint64), hashes.T.ravel()))
                pairs = np.unique(pairs[pairs[:, 1] != 0], axis=0)
                is_toxic = toxic[start + pairs[:, 0].astype(np.int64)]
                entries = pd.DataFrame({"entry": pairs[:, 1].astype(np.int64), "toxic": is_toxic.astype(int), "other": 1 - is_toxic})
                yield entries.groupby("entry", as_index=False).sum()

    totals = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")).first()
    toxic, other = ((totals[name] or 0) + 1 for name in ("toxic", "other"))
    odds = (F.col("toxic") + 0.5) / toxic / ((F.col("other") + 0.5) / other)
    rows = (
        sample.select("label", "text").mapInPandas(count, "entry long, toxic long, other long")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= LEAST_TEXTS) & (odds >= LEAST_ODDS))
        .select("entry", F.log(odds).alias("weight"))
        .orderBy(F.desc("weight"), "entry")
        .limit(LEXICON_SIZE)
    )
    return {row["entry"] % (1 << 64): row["weight"] for row in rows.collect()}


class ToxicityFeatures:
    """Computes the feature rows of many texts at once."""

    def __init__(self, learned: dict[int, float]):
        self.lexicon = Lexicon(learned)
        self.second_person = self.lexicon.known(SECOND_PERSON)

    def rows(self, texts: list[str]) -> np.ndarray:
        parts = [self.chunk_rows(texts[at : at + len(chunk)], chunk) for at, chunk in chunks(texts)]
        return np.concatenate(parts) if parts else np.zeros((0, 0))

    def chunk_rows(self, texts: list[str], lowered: list[bytes]) -> np.ndarray:
        size = len(texts)
        words, weight, text = self.lexicon.look_up(lowered)
        places = np.flatnonzero(weight)
        addressed = np.flatnonzero(np.isin(words, self.second_person))
        near = np.zeros(len(places), bool)
        for at, place in enumerate(places):
            first, stop = np.searchsorted(addressed, (place - NEAR_WORDS, place + NEAR_WORDS + 1))
            near[at] = (text[addressed[first:stop]] == text[place]).any()
        strongest = np.zeros(size)
        np.maximum.at(strongest, text[places], weight[places])
        plain = [data.decode("utf-8", "surrogatepass").translate(DISGUISES).encode("utf-8", "surrogatepass") for data in lowered]
        shown, shown_text = self.lexicon.hasher.words(plain)
        disguised = np.bincount(shown_text[np.isin(shown, self.lexicon.insults)], minlength=size)
        disguised = disguised - np.bincount(text[np.isin(words, self.lexicon.insults)], minlength=size)

        data = [np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8) for t in texts]
        capitals = np.array([np.count_nonzero((d >= 65) & (d <= 90)) for d in data])
        calls = np.array([t.count("!") + t.count("?") for t in texts])
        points = np.array([sum(map(t.count, ".,;:|")) for t in texts])
        total = np.maximum(np.bincount(text, minlength=size), 1)
        letters = np.maximum([len(t) for t in texts], 1)
        return np.column_stack(
            (
                np.bincount(text, weight, size),
                np.bincount(text, weight, size) / total,
                strongest,
                np.bincount(text[places[near]], minlength=size),
                np.bincount(text[places[near]], minlength=size) / total,
                capitals / letters,
                calls / letters,
                points / letters,
                np.maximum(disguised, 0) / total,
                np.log(total),
            )
        )


def toxicity_features(text: Column, learned: dict[int, float]) -> Column:
    """Feature vector of each text; null counts as empty."""

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        extractor = ToxicityFeatures(learned)
        for batch in batches:
            yield pd.Series(list(extractor.rows(batch.tolist())))

    return features(F.coalesce(text, F.lit("")))


class ToxicityModel:
    """Boosted trees and their calibration; fitted on at most ``max_rows`` labelled documents."""

    def __init__(self, trees=None, calibration=None, lexicon: dict[int, float] | None = None, constant: float = 0.0):
        self.trees, self.calibration, self.lexicon, self.constant = trees, calibration, lexicon or {}, constant

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_rows: int = 10_000, rounds: int = 15, depth: int = 3, seed: int = 5
    ) -> "ToxicityModel":
        """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``documents``.

        The ``max_rows`` labels with the smallest hash of their id are used; a
        quarter of them calibrates. An id with several labels counts as toxic
        if one of them says so; null ids and labels are ignored. With labels of
        one kind only, or none, every document gets the same score.
        """
        ship_package(documents.sparkSession)
        chosen = (
            labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
            .groupBy("doc_id")
            .agg(F.max("toxic").cast("double").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_rows)
        )
        # Equal texts count once, so that copies don't pass for evidence.
        sample = cut_lineage(
            documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
        )
        seen = sample.agg(F.count("*").alias("n"), F.avg("label").alias("share")).first()
        if not seen["n"] or seen["share"] in (0.0, 1.0):
            return cls(constant=float(seen["share"] or 0.0))
        held = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
        lexicon = learned_lexicon(sample.where(~held))
        rows = cut_lineage(
            sample.select("label", held.alias("held"), toxicity_features(F.col("text"), lexicon).alias("values"))
            .select("label", "held", array_to_vector("values").alias("features"))
        )
        trees = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=seed).fit(rows.where("not held").coalesce(4))
        margins = trees.transform(rows.where("held")).select("label", likelihood().alias("likelihood"))
        calibration = None
        if not margins.isEmpty():
            calibration = IsotonicRegression(featuresCol="likelihood").fit(margins)
        return cls(trees, calibration, lexicon)

    def score(self, documents: DataFrame, name: str = "score") -> DataFrame:
        """Add the probability that a document is toxic, from its ``text`` alone."""
        if self.trees is None:
            return documents.withColumn(name, F.lit(self.constant))
        kept = documents.select(F.struct(*documents.columns).alias("document"), toxicity_features(F.col("text"), self.lexicon).alias("values"))
        rated = self.trees.transform(kept.withColumn("features", array_to_vector("values")))
        rated = rated.withColumn("likelihood", likelihood())
        value = F.col("likelihood")
        if self.calibration is not None:
            rated = self.calibration.setPredictionCol("calibrated").transform(rated)
            # The small share of the raw likelihood orders documents within a calibration step.
            value = 0.999 * F.col("calibrated") + 0.001 * value
        columns = [F.col("document")[c].alias(c) for c in documents.columns if c != name]
        return rated.select(*columns, value.alias(name))


def likelihood() -> Column:
    return vector_to_array("probability")[1]


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept from learning, to measure accuracy: a quarter by id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
