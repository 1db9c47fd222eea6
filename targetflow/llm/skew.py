"""Joins on keys of which one may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a long column with unique, non-null keys on the right.

    A table that was just aggregated by the key is already partitioned by it, and Spark would join
    it in place. Adaptive execution splits a hot key only if both sides were shuffled for the join,
    so they are joined on the key's complement.
    """
    complement = F.bitwise_not(F.col(key))
    return (left.withColumn("_complement", complement)
            .join(right.withColumn("_complement", complement).drop(key), "_complement").drop("_complement"))
