"""Broadcast a join side only after its size has been checked.

Spark's static plan estimates a filtered scan at the size of the whole table,
so a lookup that is tiny after its filter (prices of one customer, shares of
one snapshot) would still be planned as a shuffle of the large side. Counting
the filtered side (each task counts its own rows) proves it small before the hint is
given; beyond the bound the join is left to the planner (sort-merge, with
adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast on a row count alone: a few columns of keys and a price, about 100 MB.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return F.broadcast(df) if df.count() <= max_rows else df
