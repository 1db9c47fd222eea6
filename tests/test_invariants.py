"""Laws the promotion must keep, on random rows and on the odd tables."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from targetflow.operators import targets
from targetflow.sources.tables import SCHEMAS, read_table
from tests.compare import data_dir
from tests.rows import price, same_rows, share, target

money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                    allow_nan=False, allow_infinity=False)
fractions = st.decimals(min_value=Decimal("0"), max_value=Decimal("1"), places=6,
                        allow_nan=False, allow_infinity=False)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(money, st.integers(1, 13)), min_size=1, max_size=30), fractions)
def test_split_halves_sum_to_gsv(spark, rows, percent):
    landing = spark.createDataFrame(
        [target(customer="VET_EVET", gsv=str(g), period=f"P{p:02d}", target_period=f"2026P{p:02d}",
                snapshot="2025P13") for g, p in rows], SCHEMAS["landing_targets"])
    shares = spark.createDataFrame([share(period=f"P{p:02d}Y26", snapshot="2025P13", percent=str(percent))
                                    for p in range(1, 14)], SCHEMAS["customer_shares"])
    prices = spark.createDataFrame([price("VET_EVET")], SCHEMAS["product_prices"])
    out = targets.split_customer_share(landing, prices, shares, "2025P13")
    totals = {r["customer"]: r["s"] for r in out.groupBy("customer").agg(F.sum("gsv").alias("s")).collect()}
    assert totals["VET_EVET"] + totals["VET_EVET 100%"] == sum(g for g, _ in rows)
    assert out.count() == 2 * len(rows)


def test_promotion_is_idempotent_on_odd_rows(spark):
    base = data_dir("odd")
    published = read_table(spark, base, "published_targets")
    landing = read_table(spark, base, "landing_targets")
    prices = read_table(spark, base, "product_prices")
    shares = read_table(spark, base, "customer_shares")
    once = targets.promote_pillar(published, landing, prices, shares, "VET", "2026P12")
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = targets.promote_pillar(once, landing, prices, shares, "VET", "2026P12")
    assert same_rows(once, twice)
    untouched = published.filter(~F.coalesce((F.col("pillar") == "VET") & (F.col("snapshot") == "2026P12"),
                                             F.lit(False)))
    kept = once.filter(~F.coalesce((F.col("pillar") == "VET") & (F.col("snapshot") == "2026P12"),
                                   F.lit(False)))
    assert same_rows(untouched, kept)
