"""Communities of users who build the same artworks.

Users and artworks form a graph: an edge says how many placements a user made on
an artwork. Users are never paired with each other, so a huge artwork costs one
edge for each of its builders. A community holds users and artworks. It is good if
it has more placements inside than its members' activity alone would bring:
the modularity of a graph with two kinds of nodes. Communities are first merged
while that gains, and then every user and artwork moves to the community that
suits it best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixellog.operators.counts import COUNT
from pixellog.session import scratch_path

# Cells of the smallest region that counts as an artwork.
ARTWORK_CELLS = 9
MOVES, MERGES = 10, 100


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` and read them again, so that the plans of many steps do not add up."""
    path = scratch_path(rows.sparkSession, "communities")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def degrees(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy(node).agg(F.sum("weight").alias("degree"))


def best(rows: DataFrame, of: str, gain: Column, community: str) -> DataFrame:
    """For every ``of``, the ``community`` with the greatest gain; the smallest one of equals."""
    greatest = F.max(F.struct(gain.alias("gain"), (-F.col(community)).alias("community")))
    return rows.groupBy(of).agg(greatest.alias("best")).select(
        of, (-F.col("best.community")).alias("community"), F.col("best.gain").alias("gain")
    )


def moved(edges: DataFrame, node: str, other: str, members: DataFrame, active: dict[str, DataFrame], total: int) -> DataFrame:
    """The community of each ``node`` given those of the ``other`` kind: ``node, community``.

    It is the one with most of the node's placements beyond those expected from
    the activity of both, which ``active`` holds by kind.
    """
    size = active[other].join(members, other).groupBy("community").agg(F.sum("degree").alias("size"))
    shared = edges.join(members, other).groupBy(node, "community").agg(F.sum("weight").alias("shared"))
    rows = shared.join(active[node], node).join(size, "community")
    gain = F.col("shared") * F.lit(float(total)) - F.col("degree") * F.col("size").cast("double")
    return best(rows, node, gain, "community").drop("gain")


def joined(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """Placements between communities, ``a, b, shared``, after the mergers in ``pairs``."""
    for side in "ab":
        into = pairs.select(F.col("community").alias(side), "into")
        links = links.join(into, side, "left").withColumn(side, F.coalesce("into", side)).drop("into")
    return links.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def merged(links: DataFrame, total: int) -> DataFrame | None:
    """``community, into`` for communities that suit each other best; None if no merger gains.

    ``links`` holds the placements of users of community ``a`` on artworks of ``b``.
    """
    by_users = links.groupBy("a").agg(F.sum("shared").cast("double").alias("u"))
    by_artworks = links.groupBy("b").agg(F.sum("shared").cast("double").alias("v"))
    sizes = stored(
        by_users.withColumnRenamed("a", "c").join(by_artworks.withColumnRenamed("b", "c"), "c", "full").fillna(0.0)
    )
    pairs = (
        links.where(F.col("a") != F.col("b"))
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.sum("shared").alias("shared"))
    )
    first, second = (sizes.select(F.col("c").alias(c), F.col("u").alias(f"u{c}"), F.col("v").alias(f"v{c}")) for c in "ab")
    # The ratio, unlike the difference, doesn't make everybody choose the largest community.
    ratio = F.col("shared") * F.lit(float(total)) / (F.col("ua") * F.col("vb") + F.col("ub") * F.col("va"))
    gains = pairs.join(first, "a").join(second, "b").select("a", "b", ratio.alias("gain")).where(F.col("gain") > 1)
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    choice = stored(best(stored(gains).select("gain", F.inline(both)), "a", F.col("gain"), "b").select("a", F.col("community").alias("b")))
    # Two communities that choose each other merge; whoever else chose the first of them joins in.
    centres = choice.join(choice.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"]).where("a < b")
    joining = choice.join(centres.select(F.col("a").alias("b")), "b", "left_semi")
    joining = stored(joining.select(F.col("a").alias("community"), F.col("b").alias("into")))
    return None if joining.isEmpty() else joining


def user_communities(built: DataFrame) -> DataFrame:
    """Group users by the artworks they build: ``user_id, community_id, modification_count, share``.

    ``built`` holds ``region_id, user_id, modification_count``. A community is named by
    one of its artworks; ``share`` is the part of the user's placements that went to
    artworks of the community. The same input gives the same groups.
    """
    edges = stored(built.select("region_id", "user_id", F.col(COUNT).alias("weight")))
    total = edges.agg(F.sum("weight")).first()[0] or 0
    active = {node: stored(degrees(edges, node)) for node in ("user_id", "region_id")}
    artworks = active["region_id"].select("region_id", F.col("region_id").alias("community"))
    users = stored(moved(edges, "user_id", "region_id", artworks, active, total))
    # Mergers need only the placements between communities, which get fewer each time.
    links = edges.join(users, "user_id").groupBy(F.col("community").alias("a"), F.col("region_id").alias("b"))
    links = stored(links.agg(F.sum("weight").alias("shared")))
    for _ in range(MERGES):
        pairs = merged(links, total)
        if pairs is None:
            break
        links = stored(joined(links, pairs))
        artworks = stored(
            artworks.join(pairs, "community", "left").select("region_id", F.coalesce("into", "community").alias("community"))
        )
    # Every community was named by an artwork, so the users of one go where that artwork went.
    went = artworks.select(F.col("region_id").alias("first"), "community")
    users = stored(users.withColumnRenamed("community", "first").join(went, "first").select("user_id", "community"))
    for _ in range(MOVES):
        artworks = stored(moved(edges, "region_id", "user_id", users, active, total))
        before, users = users, stored(moved(edges, "user_id", "region_id", artworks, active, total))
        if users.exceptAll(before).isEmpty():
            break
    names = artworks.groupBy("community").agg(F.min("region_id").alias("community_id"))
    inside = edges.join(artworks.withColumnRenamed("community", "of"), "region_id").join(users, "user_id")
    per_user = inside.groupBy("user_id", "community").agg(
        F.sum("weight").alias(COUNT), F.sum(F.when(F.col("of") == F.col("community"), F.col("weight")).otherwise(0)).alias("own")
    )
    return per_user.join(names, "community").select("user_id", "community_id", COUNT, (F.col("own") / F.col(COUNT)).alias("share"))
