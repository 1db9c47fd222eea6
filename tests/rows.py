"""Builders for small hand-made tables used by the edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from targetflow.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 5, 9, 30)


def target(pillar="VET", customer="VET_C1", category="CAT1", gsv="100.00", product_type="sellable",
           volume=None, year=2026, period="P05", target_period="2026P05", snapshot="2026P03",
           insert_time=T0, bag_size="10kg", species="DOG"):
    return (pillar, customer, category, bag_size, species,
            None if gsv is None else Decimal(gsv), product_type, volume, year, period,
            target_period, insert_time, snapshot)


def price(customer="VET_C1", category="CAT1", year=2026, period="P05", value="4.00"):
    return (customer, category, year, period, None if value is None else Decimal(value))


def share(period="P05Y26", snapshot="2026P03", percent="0.250000", customer="VET_EVET"):
    return (customer, period, snapshot, None if percent is None else Decimal(percent))


def frame(spark, table, rows, published=False):
    return spark.createDataFrame(rows, SCHEMAS[table])


def same_rows(left, right) -> bool:
    """The two DataFrames hold the same multiset of rows."""
    return sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, map(tuple, right.collect())))
