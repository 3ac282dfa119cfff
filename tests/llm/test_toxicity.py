"""Toxicity scores: accuracy on held-out documents and odd inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pixellog.llm.queries import toxic_documents
from pixellog.llm.toxicity import ToxicityFeatures, ToxicityModel
from tests.conftest import sf_dir


def test_held_out_accuracy(spark):
    folder = sf_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    order = scored["score"].rank()
    toxic = scored["toxic"] == 1
    area = (order[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.93, area
    assert scored["predicted"][toxic].mean() > 0.85
    assert scored["predicted"][~toxic].mean() < 0.03
    assert scored["score"].between(0, 1).all()


def test_features():
    # Made up for the test.
    rows = ToxicityFeatures({}).rows(["You are an idiot", "IDIOT " * 3, "", "an 1d1ot in the house", "a house"])
    assert np.isfinite(rows).all()
    assert rows[0, 3] > 0 and rows[1, 3] == 0
    assert rows[1, 0] > rows[0, 0] > rows[4, 0] == 0
    assert rows[3, 8] > 0 == rows[4, 8]


def test_missing_labels_and_odd_documents(spark):
    documents = spark.createDataFrame(
        [(1, None, 0.5), (2, "", 0.5), (2, "you idiot", 0.5), (None, "é" * 9999, 0.5)], "doc_id long, text string, features double"
    )
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scored = ToxicityModel.fit(documents, known).score(documents)
        assert [row["score"] for row in scored.collect()] == [0.0] * 4
    assert ToxicityModel.fit(documents.limit(0), labels).score(documents.limit(0)).collect() == []
    words = F.when(F.col("id") % 2 == 0, "you stupid clown").otherwise("a fine day")
    many = spark.range(400).select("id", F.concat_ws(" ", words, F.col("id").cast("string")).alias("text"))
    labels = many.select(F.col("id").alias("doc_id"), (1 - F.col("id") % 2).cast("int").alias("toxic"))
    model = ToxicityModel.fit(many.withColumnRenamed("id", "doc_id"), labels, rounds=3)
    scored = model.score(documents)
    assert scored.columns == [*documents.columns, "score"]
    assert [row["score"] > 0.5 for row in scored.orderBy("doc_id", "text").collect()] == [False, False, False, True]
