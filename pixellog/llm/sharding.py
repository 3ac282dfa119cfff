"""Rendezvous hashing of stable keys over weighted shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixellog.llm.positions import number_within


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """Shard of ``key`` among ``len(weights)`` shards, numbered from 0.

    Every shard draws a random number for the key, scaled by its weight; the
    best draw wins. The draws of other shards do not change when a shard is
    added, so a key either stays or moves to the new shard. Shards receive keys
    in proportion to their weights. The null key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def draw(shard: Column) -> Column:
        # 53 random bits, as a number above 0 and below 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / F.lit(weights)[shard]).alias("draw"), shard.alias("shard"))

    shards = F.sequence(F.lit(0), F.lit(len(weights) - 1))
    return F.array_min(F.transform(shards, draw))["shard"]


def shard_documents(documents: DataFrame, weights: list[float], added: float = 1.0) -> DataFrame:
    """Place every document by its ``doc_id``.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: the
    size in bytes with 8 for the id, the text's checksum, the shard, a gapless
    place in it, and the shard after one more of weight ``added`` joins. Null
    text counts as empty. Rows that repeat an id share its shard; each keeps a
    slot of its own. Texts are read once and never shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, added]).alias("grown_shard"),
    )
    return number_within(placed, "shard", "slot")
