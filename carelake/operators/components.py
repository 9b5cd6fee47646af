"""Connected components of records linked through shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """One round: every node and its neighbours are linked to the smallest of them.

    First each node's larger neighbours, then its smaller ones, which keeps the
    components as they are.  Edges are (node, low) with low < node.
    """
    both = edges.unionAll(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("m", "node").alias("m"))
    larger = both.join(smallest, "node").where(F.col("low") > F.col("node")).select(F.col("low").alias("node"), F.col("m").alias("low"))
    larger = larger.distinct()
    smallest = larger.groupBy("node").agg(F.min("low").alias("m"))
    rest = larger.join(smallest, "node").where(F.col("low") != F.col("m")).select(F.col("low").alias("node"), F.col("m").alias("low"))
    return rest.unionAll(smallest.withColumnRenamed("m", "low")).distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is
    named by its smallest node.

    Rounds go on until the edges no longer change.  Their number grows with the
    logarithm of a component's diameter, so long chains finish quickly, and
    every step is a join on a node or a partial aggregate.  Each round is
    checkpointed to the shared folder.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct().checkpoint()
    state = None
    while True:
        total = F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
        found = edges.agg(F.count("*"), total).first()
        if found == state:
            break
        state, edges = found, _towards_smallest(edges).checkpoint()
    roots = edges.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("low").alias("component")).unionAll(roots)


def connected_components(membership: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    `membership` holds (node, key) pairs; two nodes are linked when they share a
    key.  A key links each of its nodes to the smallest one, so a key shared by
    very many nodes costs one link per node.  Returns (node, component).
    """
    members = membership.select("node", "key").distinct()
    first = members.groupBy("key").agg(F.min("node").alias("a"))
    labels = linked_components(members.join(first, "key").select("a", F.col("node").alias("b")))
    return members.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
