"""Jobs over the tables of a data folder, with the settings meant for production.

Each takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import logging
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixellog.llm.credentials import ACCESS, ASSIGN, CREDENTIAL, HEX, with_secrets
from pixellog.llm.cross_polytope import nearest_by_cosine
from pixellog.llm.licenses import find_licenses
from pixellog.llm.mixing import mix_sources
from pixellog.llm.near_duplicates import with_classes
from pixellog.llm.packing import pack_documents
from pixellog.llm.phrases import collocations
from pixellog.llm.pivot_distance import largest_inner_products
from pixellog.llm.pseudonyms import with_pseudonyms
from pixellog.llm.repetition import with_repetition
from pixellog.llm.sharding import shard_documents
from pixellog.llm.toxicity import ToxicityModel, held_out
from pixellog.llm.warc import assemble_captures, read_records, write_archives
from pixellog.session import scratch_path
from pixellog.sources.tables import read_table

logger = logging.getLogger(__name__)

# Every document whose probability of being toxic reaches this is rejected.
TOXIC_SCORE = 0.3
# Names the Spark setting with the secret key of the pseudonyms.
PSEUDONYM_KEY = "spark.pixellog.pseudonymKey"
SHARDS = 24


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the session; without one, a random key is drawn and used until the session ends."""
    if not spark.conf.get(PSEUDONYM_KEY, None):
        logger.warning("%s is not set: pseudonyms of this session will not match those of others", PSEUDONYM_KEY)
        spark.conf.set(PSEUDONYM_KEY, token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY)


def every_fiftieth(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.col("vec_id") % 50 == 0)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one, by hashing."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_cosine(vectors, every_fiftieth(vectors))


def exact_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth embedding, exactly."""
    vectors = read_table(spark, data_dir, "embeddings")
    return largest_inner_products(vectors, every_fiftieth(vectors))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each capture's payload."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    captures = assemble_captures(read_records(spark, path))
    number = r"/(-?\d+)/\d+>$"
    return captures.select(
        F.regexp_extract("metadata", r"page_id: (-?\d+)", 1).try_cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.regexp_extract("response.refers_to", number, 1).try_cast("long").alias("refers_to"),
        "url",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License texts and notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of equal and nearly equal texts of every document."""
    return with_classes(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced."""
    return with_pseudonyms(read_table(spark, data_dir, "documents"), pseudonym_key(spark))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, and its shard after one more is added."""
    return shard_documents(read_table(spark, data_dir, "documents"), [1.0] * SHARDS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a quarter of the labels is kept from learning."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = ToxicityModel.fit(documents, labels).score(documents)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def joined_spans(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where.

    ``base_sha256`` is a digest of the spans that plain patterns find; ``spans``
    also has credentials that were recognized by their guessing cost, and
    ``most_bits`` tells how hard the hardest value in a credential's place is.
    """
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    secrets = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter(secrets, lambda s: s["kind"] != CREDENTIAL)
    return found.select(
        "doc_id",
        *map(count, (ASSIGN, ACCESS, HEX)),
        F.sha2(joined_spans(plain), 256).alias("base_sha256"),
        joined_spans(secrets).alias("spans"),
        F.array_max(F.transform(secrets, lambda s: s["bits"])).alias("most_bits"),
    )


def word_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of words in every document: the one with most periods, and digests of all.

    ``runs_sha256`` covers a line ``start,length,period`` for each run, and
    ``collapsed_sha256`` the text without the words that a run repeats.
    """
    runs = F.col("repetition.runs")
    line = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # Doubles tell all quotients apart up to 67 million words.
    ranked = F.transform(
        runs, lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))
    )
    found = with_repetition(documents.select("doc_id", "text")).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        F.array_max(ranked).alias("best"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("repetition.collapsed", 256).alias("collapsed_sha256"),
    )
    start, length, period = -F.col("best.start"), F.col("best.length"), -F.col("best.period")
    return found.select(
        "doc_id",
        "n_runs",
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language in the documents that hold together best."""
    return collocations(read_table(spark, data_dir, "documents"))
