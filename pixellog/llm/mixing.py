"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixellog.operators.sizing import estimated_bytes
from pixellog.session import cut_lineage

# A Poisson number with a larger mean is drawn as a sum of independent ones.
LARGEST_MEAN = 16.0
# Beyond so many repetitions the chance at LARGEST_MEAN is under 10^-15.
LONGEST_TABLE = 64
# Rates up to this size are broadcast; their tables are about 25 times as large.
BROADCAST_RATES = 2 << 20


def uniform(seed: int, *keys: Column) -> Column:
    """A number above 0 and below 1 that depends on nothing but the keys and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + 0.5) / float(1 << 53)


def poisson_table(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... events."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("sums"))

    def extend(table: Column, n: Column) -> Column:
        p = table["p"] * mean / n
        return F.struct(p.alias("p"), F.concat(table["sums"], F.array(F.element_at(table["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LONGEST_TABLE)), start, extend)["sums"]


def repetition_rates(documents: DataFrame, temperature: float, weights: DataFrame | None = None) -> DataFrame:
    """``source, rate``: mean number of times that a document of each source is used.

    The mix has as many text bytes as the documents. A source's share of it is
    proportional to ``weights`` (``source, weight``; a source without one is
    left out), or else to its own size to the power ``temperature``.
    """
    sizes = documents.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("double")).alias("bytes")
    )
    if weights is None:
        shares = sizes.withColumn("weight", F.pow("bytes", F.lit(temperature)))
    else:
        weights = weights.select(F.col("source").alias("_source"), "weight")
        same = F.col("source").eqNullSafe(F.col("_source"))
        shares = sizes.join(weights, same, "left").fillna(0.0, ["weight"])
    # One row for each source, so this window stays small.
    everything = Window.partitionBy()
    share = F.col("weight") / F.sum("weight").over(everything)
    rate = share * F.sum("bytes").over(everything) / F.col("bytes")
    # A source without text has nothing to repeat; its documents stay once.
    rate = F.when(F.col("bytes") > 0, rate).otherwise(1.0)
    rates = shares.select("source", rate.alias("rate"), F.lit(weights is None).alias("_kept"), "weight")
    return rates.where(F.col("_kept") | (F.col("weight") > 0)).select("source", "rate")


def mix_sources(
    documents: DataFrame, temperature: float = 0.7, weights: DataFrame | None = None, seed: int = 17
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares.

    Each document is used a Poisson number of times, with its source's mean
    rate. The number follows from a hash of its id and text, so it is the same
    in every run and on every machine. Returns the columns of ``documents``
    with ``copy`` (from 0 for each document, in place of any such column),
    shuffled over the whole mix.

    Null is a source of its own, null text is empty text, and rows that repeat
    an id and text are repeated alike. An input without rows gives none.
    """
    rates = cut_lineage(repetition_rates(documents, temperature, weights))
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")
    tables = rates.select(F.col("source").alias("of"), parts.alias("parts"), "rate").select(
        "of", "parts", poisson_table(F.col("rate") / F.col("parts")).alias("sums")
    )
    if estimated_bytes(rates) <= BROADCAST_RATES:
        tables = F.broadcast(tables)
    packed = documents.select(
        F.struct(*documents.columns).alias("document"),
        F.col("source").alias("from"),
        F.xxhash64("doc_id", "text").alias("name"),
    )
    times = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")),
        F.lit(0),
        lambda total, part: total
        + F.size(F.filter("sums", lambda chance: chance < uniform(seed, F.col("name"), part))),
    )
    copies = (
        packed.join(tables, F.col("from").eqNullSafe(F.col("of")))
        .withColumn("times", times)
        .where(F.col("times") > 0)
        .select("document", "name", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("copy"))
    )
    return (
        copies.withColumn("place", F.xxhash64(F.lit(seed + 1), "name", "copy"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select(*(F.col("document")[c].alias(c) for c in documents.columns if c != "copy"), "copy")
    )
