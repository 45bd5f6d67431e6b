"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sprintlens.session import materialize


def _order(node: str, number: int) -> Column:
    """A node in the order of one round."""
    return F.struct(F.xxhash64(node, F.lit(number)).alias("place"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the undirected links ``(a long, b long)`` with its component.

    Returns ``(node, label)``, where ``label`` is one node of the component;
    nodes without a link do not appear. Self-links and repeated links are
    allowed; no links give an empty result.

    Every round maps each node to the neighbour (or itself) that comes first in
    an order drawn anew for the round, and merges nodes mapped to the same one.
    The expected number of nodes left falls by a constant factor, so the number
    of rounds grows with the logarithm of the largest component. A node with
    very many links costs one partial minimum per task, never a list.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct())
    merges: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(_order("b", len(merges))).alias("first"))
        merged = materialize(
            nearest.select(F.col("a").alias("node"), F.least("first", _order("a", len(merges)))["node"].alias("label"))
        )
        merges.append(merged)
        links = materialize(
            links.join(merged.select(F.col("node").alias("a"), F.col("label").alias("left")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("label").alias("right")), "b")
            .where("left <> right")
            .select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b"))
            .distinct()
        )
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = merges[-1]
    for earlier in reversed(merges[:-1]):
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("final"))
        labels = earlier.join(later, "label", "left").select("node", F.coalesce("final", "label").alias("label"))
    return labels
