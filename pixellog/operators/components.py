"""Connected components of an edge list that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixellog.session import cut_lineage


def connected_labels(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (columns ``a`` and ``b``).

    Returns ``node, label``. Direction, repeats and loops do not matter; nodes
    may be of any type with an order. Each step takes the minimum over the
    neighbours' labels and then jumps each label to its own label, which
    shortens long chains quickly. Steps go on until no label changes.
    """
    both_ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = cut_lineage(
        links.where(F.col("a") != F.col("b")).select(F.inline(both_ways)).distinct()
    )
    labels = cut_lineage(
        edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label"))
    )
    while True:
        incoming = (
            edges.join(labels.withColumnRenamed("node", "a"), "a")
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("label").alias("_in"))
        )
        hooked = labels.join(incoming, "node", "left").select(
            "node", F.least("label", F.coalesce("_in", "label")).alias("label"), F.col("label").alias("_old")
        )
        jumps = labels.select(F.col("node").alias("label"), F.col("label").alias("_jump"))
        stepped = cut_lineage(
            hooked.join(jumps, "label", "left").select(
                "node", F.least("label", F.coalesce("_jump", "label")).alias("label"), "_old"
            )
        )
        labels = stepped.select("node", "label")
        if stepped.where(F.col("label") != F.col("_old")).isEmpty():
            return labels
