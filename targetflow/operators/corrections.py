"""Corrected prices and customer shares, and the published slices that depend on them.

A correction is the new only row of its key. Published volumes and splits follow from the prices
and shares that promotion looks up, so only slices with a landing row that looks up a changed key
have to be published again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetflow.functions.codes import lower_in, share_period_code
from targetflow.functions.joins import broadcast_if_small
from targetflow.operators.targets import PRICE_KEYS, PRICED_TYPES, SHARED_CUSTOMER, promotable

SHARE_KEYS = ["customer", "period", "snapshot"]


def changed_keys(table: DataFrame, corrections: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keys of the corrections that ``table`` does not already hold as its only row of the key."""
    keys = list(keys)
    held = (table.join(broadcast_if_small(corrections.select(*keys)), keys, "left_semi")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.min(value).alias("_held")))
    same = F.coalesce((F.col("_rows") == 1) & (F.col("_held") == F.col(value)), F.lit(False))
    return corrections.join(held, keys, "left").filter(~same).select(*keys)


def corrected(table: DataFrame, corrections: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``table`` with every correction in place of all rows of its key; rows with NULL keys stay."""
    kept = table.join(broadcast_if_small(corrections.select(*keys)), list(keys), "left_anti")
    return kept.unionByName(corrections)


def affected_slices(landing: DataFrame, prices: DataFrame, shares: DataFrame) -> DataFrame:
    """Per (pillar, snapshot), the landing rows that look up one of the given price or share keys.

    ``prices`` and ``shares`` hold changed keys, each once. Slices without such a row are left out.
    """
    shared = F.col("customer") == F.lit(SHARED_CUSTOMER)
    rows = promotable(landing).filter(shared | lower_in("product_type", PRICED_TYPES))
    prices = prices.select(*[F.col(k).alias(f"_p_{k}") for k in PRICE_KEYS], F.lit(True).alias("_price"))
    shares = shares.filter(shared).select(F.col("snapshot").alias("_s_snapshot"), F.col("period").alias("_s_period"),
                                          F.lit(True).alias("_share"))
    rows = rows.join(broadcast_if_small(prices), [F.col(k) == F.col(f"_p_{k}") for k in PRICE_KEYS], "left")
    rows = rows.join(broadcast_if_small(shares),
                     shared & (F.col("snapshot") == F.col("_s_snapshot"))
                     & (share_period_code("period", "year") == F.col("_s_period")), "left")
    return (rows.filter(F.col("_price").isNotNull() | F.col("_share").isNotNull())
            .groupBy("pillar", "snapshot").agg(F.count(F.lit(1)).alias("corrected_rows")))
