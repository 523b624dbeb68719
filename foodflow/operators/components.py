"""Connected components by alternating stars, distributed.

Used to group rows that share any link key (for example the same contact).
Each round points every node at the smallest node it knows, first from the
side of its larger neighbours and then from the side of its smaller ones.
Whole groups merge in a round, so the number of rounds grows with the
logarithm of the longest chain, whatever the order of the ids along it.

A link shared by very many nodes becomes one star, never the pairs of its
nodes, and every step is an aggregate with map-side combine plus a join on the
aggregate. Each round is written to the cluster's shared folder and read back:
a lost executor recomputes one round at most, and size estimates start afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodflow.session import fresh_path


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges read back from the shared folder, and a fingerprint of the set."""
    path = fresh_path(edges.sparkSession, "components")
    edges.write.parquet(path)
    kept = edges.sparkSession.read.schema("a BIGINT, b BIGINT").parquet(path)
    digest = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return kept, tuple(digest)


def _from_larger(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at the smallest node around it."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(edges.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u AND v != m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _from_smaller(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them; needs a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def component_labels(pairs: DataFrame) -> DataFrame:
    """(node, component) of every node in ``pairs`` that has a smaller node in its component.

    The first two columns of ``pairs`` hold the linked BIGINT ids, in any order.
    A component is named by its smallest id; that node itself, and pairs of a
    node with itself, give no row.
    """
    left, right = pairs.columns[:2]
    edges = pairs.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a != b")
    edges, before = _written(_from_smaller(edges))
    while before[0]:
        edges, now = _written(_from_smaller(_from_larger(edges)))
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id in its component.

    ``edges`` has columns ``node`` (BIGINT) and ``link`` (any type); nodes that
    share a link belong together. Returns (node, component) for every node that
    appears in ``edges``.
    """
    edges = edges.select("node", "link").distinct()
    hubs = edges.groupBy("link").agg(F.min("node").alias("hub"))
    labels = component_labels(edges.join(hubs, "link").select("node", "hub"))
    return edges.select("node").distinct().join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
