"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)``. Its result is stored as Parquet
and read again as the next stage's input, so a run that loses machines repeats
one stage at most. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixellog.llm.mixing import mix_sources
from pixellog.llm.near_duplicates import near_duplicate_classes
from pixellog.llm.packing import packed_sequences
from pixellog.llm.pseudonyms import with_pseudonyms
from pixellog.llm.queries import TOXIC_SCORE, pseudonym_key
from pixellog.llm.toxicity import ToxicityModel
from pixellog.session import cut_lineage, scratch_path
from pixellog.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the classifier finds toxic."""
    scored = ToxicityModel.fit(docs, read_table(spark, data_dir, "labels")).score(docs, "_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_SCORE).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of equal or nearly equal texts: the one with the smallest id."""
    digest = F.md5(F.coalesce("text", F.lit("")))
    own = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "digest")
    rows = docs.select("doc_id", digest.alias("digest")).groupBy("doc_id", "digest").agg(F.count("*").alias("n"))
    kept = (
        rows.join(near_duplicate_classes(docs), "digest", "left")
        .groupBy(F.coalesce("class_digest", "digest"))
        .agg(F.min(F.struct(own.alias("own"), "n")).alias("first"))
        .select(F.col("first.own.doc_id").alias("_id"), F.col("first.own.digest").alias("_digest"), F.col("first.n").alias("_n"))
    )
    kept = cut_lineage(kept)
    named = docs.withColumn("_digest", digest)

    def rows_of(chosen: DataFrame) -> DataFrame:
        same = named["doc_id"].eqNullSafe(chosen["_id"]) & (named["_digest"] == chosen["_digest"])
        return named.join(chosen, same, "left_semi")

    found, repeated = rows_of(kept.where("_n = 1")), kept.where("_n > 1")
    if not repeated.isEmpty():
        # An id repeats with the same text: any one of its rows stays.
        found = found.unionByName(rows_of(repeated).dropDuplicates(["_digest"]))
    return found.drop("_digest")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    return with_pseudonyms(docs, pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that large sources weigh less."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
