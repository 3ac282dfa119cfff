"""Find the phrases of a language whose words stand together more often than apart.

Phrases are mined from relations of their occurrences, one row ``doc, pos, phrase``
for each. Two occurrences at adjacent positions are an occurrence of a phrase with
one word more. So each length comes from the one before: merge-join the relation
with itself, count the groups, and keep the occurrences of frequent groups for the
next length. The relations are stored in buckets by document, sorted by position,
so that after the first no join moves occurrences between machines.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixellog.operators.ranking import top_k_per_group
from pixellog.operators.sizing import BROADCAST_LIMIT_BYTES, estimated_bytes
from pixellog.session import cut_lineage

UNKNOWN_LANGUAGE = "und"
# Text in one bucket; its occurrences take about ten times as much memory while they are sorted.
BUCKET_BYTES, MOST_BUCKETS = 16 << 20, 100_000
LONGEST_PHRASE = 4
# How well a phrase holds together at a cut. Decimals, since the product may not fit a long.
SCORE = "(cast(f AS decimal(28, 0)) * 2000000BD) div cast(l + r AS decimal(20, 0))"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Signs that end a piece. One of them, which no word holds, then stands for all.
BORDERS, BORDER = ".,;:!?\n\v\f\r", "\n"


def tokens(text: Column) -> Column:
    """Words of a text in lower case, with a border wherever a piece ends."""
    plain = F.translate(text, UPPER + BORDERS + "\t", LOWER + BORDER * len(BORDERS) + " ")
    # A single space is cut faster than a pattern of several.
    return F.array_remove(F.split(F.replace(plain, F.lit(BORDER), F.lit(f" {BORDER} ")), " "), "")


def words(texts: DataFrame) -> DataFrame:
    """``lang, doc, pos, word`` of all words.

    A border takes up a position, so words on both sides of it are not adjacent.
    """
    placed = texts.select("lang", "doc", F.posexplode(tokens(F.col("text"))).alias("pos", "word"))
    return placed.where(F.col("word") != BORDER)


class Occurrences:
    """Stored relations ``doc, pos, phrase`` in buckets by document, dropped at the end."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark, self.buckets, self.names = spark, buckets, []

    def store(self, rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
        """Store those ``rows`` that ``known`` names by ``keys``, with its ``id`` as the phrase.

        ``rows`` are partitioned by document, which joining a small table keeps.
        """
        ids = known.select(*keys, F.col("id").alias("phrase"))
        if estimated_bytes(ids) <= BROADCAST_LIMIT_BYTES:
            named = rows.join(F.broadcast(ids), keys)
        else:
            named = rows.join(ids, keys).repartition(self.buckets, "doc")
        name = f"occurrences_{uuid.uuid4().hex}"
        self.names.append(name)
        writer = named.select("doc", "pos", "phrase").write.bucketBy(self.buckets, "doc").sortBy("doc", "pos")
        writer.format("parquet").saveAsTable(name)
        return self.spark.table(name)

    def drop(self) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def joins_within_buckets(spark: SparkSession) -> Iterator[None]:
    """Let joins on document and position use buckets by document as they are."""
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def adjacent(relation: DataFrame) -> DataFrame:
    """Occurrences of ``relation`` that one follows at the next position: ``doc, pos, first, second``."""
    first = relation.select("doc", "pos", F.col("phrase").alias("first"))
    second = relation.select("doc", (F.col("pos") - 1).alias("pos"), F.col("phrase").alias("second"))
    return first.hint("merge").join(second, ["doc", "pos"])


def frequent_phrases(documents: DataFrame, least: int, longest: int = LONGEST_PHRASE) -> DataFrame:
    """All phrases of 1 to ``longest`` words that occur ``least`` times or more in their language.

    Returns ``lang, words, phrase, f, n``: the number of words, the words joined by
    spaces, the occurrences, and all words of the language. Occurrences may
    overlap; none crosses the end of a piece.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    smallest = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(MOST_BUCKETS, max(smallest, math.ceil(size / BUCKET_BYTES)))
    texts = documents.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.monotonically_increasing_id().alias("doc"), "text"
    )
    counted = cut_lineage(words(texts).groupBy("lang", "word").agg(F.count("*").alias("f")))
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    known = numbered(counted.where(F.col("f") >= least).withColumn("phrase", F.col("word")))
    found = [known.withColumn("words", F.lit(1))]
    relations = Occurrences(spark, buckets)
    try:
        with joins_within_buckets(spark):
            rows, keys = words(texts.repartition(buckets, "doc")), ["lang", "word"]
            for length in range(2, longest + 1):
                # Only occurrences of frequent phrases are extended.
                rows, keys = adjacent(relations.store(rows, known, keys)), ["first", "second"]
                groups = rows.groupBy(*keys).agg(F.count("*").alias("f")).where(F.col("f") >= least)
                known = numbered(named(groups, known))
                found.append(known.withColumn("words", F.lit(length)))
    finally:
        relations.drop()
    phrases = reduce(DataFrame.unionByName, [more.select("lang", "words", "phrase", "f") for more in found])
    return phrases.join(totals, "lang")


def numbered(phrases: DataFrame) -> DataFrame:
    """Store ``phrases`` with a number for each."""
    return cut_lineage(phrases.withColumn("id", F.monotonically_increasing_id()))


def named(groups: DataFrame, shorter: DataFrame) -> DataFrame:
    """Language and words of ``groups``, whose members are numbers of ``shorter`` phrases that overlap."""
    first = shorter.select(F.col("id").alias("first"), "lang", "phrase")
    second = shorter.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("last"))
    both = groups.join(first, "first").join(second, "second")
    return both.select("lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "f", "first", "second")


def collocations(documents: DataFrame, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` phrases of 2 to 4 words in each language that hold together best.

    A phrase cut in two has a score of 2,000,000 times its occurrences over those of
    both parts; its weakest cut counts, and the first of equal ones. A phrase is left
    out if a longer one around it has at least ``covered`` percent of its
    occurrences. Returns ``lang, rank, phrase, a, l, r, n, score``: occurrences of
    the phrase and of its parts, and all words of the language. A null language is
    ``und``, null texts are empty, and repeated rows count every time.
    """
    phrases = frequent_phrases(documents, least)
    candidates = phrases.where(F.col("words") > 1)
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))

    def piece(first: Column, count: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    halves = (
        cuts.withColumn("part", piece(F.lit(1), F.col("cut")))
        .join(parts, ["lang", "part"])
        .withColumnRenamed("part_f", "l")
        .withColumn("part", piece(F.col("cut") + 1, F.col("words") - F.col("cut")))
        .join(parts, ["lang", "part"])
        .withColumnRenamed("part_f", "r")
    )
    weakest = halves.groupBy("lang", "phrase", "f", "n").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "cut", "l", "r")).alias("cut"))

    # All phrases of two words or more inside a longer one.
    sizes = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    around = (
        candidates.where(F.col("words") > 2)
        .select("*", sizes)
        .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("begin"))
        .select("lang", F.col("f").alias("longer"), piece(F.col("begin"), F.col("size")).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    free = F.col("longer").isNull() | (F.col("longer").cast("decimal(28,0)") * 100 < F.col("f").cast("decimal(28,0)") * covered)
    kept = weakest.join(around, ["lang", "phrase"], "left").where(free)
    rows = kept.select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    ranked = top_k_per_group(rows, ["lang"], most, [F.desc("score"), F.desc("a"), F.asc("phrase")], "rank")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
