"""Connected components of an edge list too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetflow.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node: node, component, from edges (a, b) of longs.

    Alternates two steps until nothing changes: hang every node's larger neighbours, then its
    smaller ones, on the smallest node next to it. The number of rounds grows with the logarithm
    of the longest path. Minima are combined before the shuffle, and the joins on a node with very
    many neighbours are split by adaptive execution, so no group meets in one task.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.filter("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        edges = (smaller.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", "low")).distinct().checkpoint())
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
