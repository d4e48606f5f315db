"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import materialize


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of an edge table."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (a, b) but the roots: root is
    the smallest node that edges lead to. Loops and repeated edges don't matter.

    Each round hangs the larger neighbours of every node, then the smaller
    ones, under its smallest neighbour; rounds grow with the logarithm of the
    size of a component. Every round is written to the shared folder.
    """
    low, high = F.least("a", "b").alias("root"), F.greatest("a", "b").alias("node")
    tree = materialize(edges.where("a <> b").select(high, low).distinct(), "components")
    before = _state(tree)
    while before[0]:
        both = tree.union(tree.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("m"))
        larger = (
            both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("m").alias("root"))
        ).distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("m"))
        joined = larger.join(smallest, "node")
        tree = materialize(
            joined.where("root <> m")
            .select(F.col("root").alias("node"), F.col("m").alias("root"))
            .union(smallest.select("node", "m"))
            .distinct(),
            "components",
        )
        after = _state(tree)
        if after == before:
            break
        before = after
    return tree
