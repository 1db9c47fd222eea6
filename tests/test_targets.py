from decimal import Decimal

from pyspark.sql import functions as F

from targetflow.operators import quality, targets
from targetflow.sources.tables import SCHEMAS
from tests.rows import price, same_rows, share, target


def landing(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["landing_targets"])


def prices(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["product_prices"])


def shares(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["customer_shares"])


def published(spark, rows):
    df = spark.createDataFrame(rows, SCHEMAS["landing_targets"])
    return df.withColumn("gsv", F.col("gsv").cast("decimal(29,8)"))


def test_volume_from_price_zero_and_missing(spark):
    rows = [target(customer="A", category="C1"), target(customer="B", category="C1"),
            target(customer="C", category="C1"), target(customer="D", product_type="FG")]
    ps = [price("A", "C1", value="4.00"), price("B", "C1", value="0.00"), price("D", "CAT1", value="8")]
    got = {r["customer"]: r["volume"] for r in
           targets.priced_targets(landing(spark, rows), prices(spark, ps), "VET", "2026P03").collect()}
    assert got == {"A": 25.0, "B": 0.0, "C": None, "D": 12.5}


def test_repeated_price_key_repeats_row(spark):
    rows = [target(customer="A")]
    ps = [price("A", value="4"), price("A", value="5")]
    out = targets.priced_targets(landing(spark, rows), prices(spark, ps), "VET", "2026P03")
    assert sorted(r["volume"] for r in out.collect()) == [20.0, 25.0]


def test_scope_horizon_customer_and_type(spark):
    rows = [target(customer="A", target_period="2026P03"),   # not after the snapshot
            target(customer=None),                           # no customer
            target(customer="VET_EVET"),                     # shared customer is split instead
            target(customer="A", product_type="Other"),      # dropped type
            target(customer="A", product_type=" sellable"),  # not trimmed, so dropped
            target(customer="A", pillar="D2C"),              # other pillar
            target(customer="A", product_type="ANCP", volume=7.0)]
    land = landing(spark, rows)
    assert targets.priced_targets(land, prices(spark, [price("A")]), "VET", "2026P03").count() == 0
    passed = targets.passthrough_targets(land, "VET", "2026P03").collect()
    assert [(r["customer"], r["volume"]) for r in passed] == [("A", 7.0)]


def test_split_halves_sum_to_gsv(spark):
    rows = [target(customer="VET_EVET", product_type="ancp")]
    out = targets.split_customer_share(landing(spark, rows), prices(spark, [price("VET_EVET")]),
                                       shares(spark, [share()]), "2026P03").collect()
    got = {r["customer"]: (r["gsv"], r["volume"]) for r in out}
    assert got == {"VET_EVET": (Decimal("25.00000000"), 6.25),
                   "VET_EVET 100%": (Decimal("75.00000000"), 18.75)}


def test_missing_share_and_zero_price(spark):
    rows = [target(customer="VET_EVET", category="C4"), target(customer="VET_EVET", category="C0")]
    ps = [price("VET_EVET", "C4", value="4"), price("VET_EVET", "C0", value="0")]
    out = targets.split_customer_share(landing(spark, rows), prices(spark, ps),
                                       shares(spark, [share(period="P06Y26")]), "2026P03").collect()
    got = sorted((r["category_code"], r["customer"], r["gsv"], r["volume"]) for r in out)
    assert got == [("C0", "VET_EVET", None, 0.0), ("C0", "VET_EVET 100%", None, 0.0),
                   ("C4", "VET_EVET", None, None), ("C4", "VET_EVET 100%", None, None)]


def test_near_miss_share_customers_do_not_match(spark):
    rows = [target(customer="VET_EVET")]
    near = [share(customer="VET_EVET "), share(customer="vet_evet")]
    out = targets.split_customer_share(landing(spark, rows), prices(spark, [price("VET_EVET")]),
                                       shares(spark, near), "2026P03").collect()
    assert all(r["gsv"] is None for r in out) and len(out) == 2


def test_promotion_replaces_slice_and_is_idempotent(spark):
    pub = published(spark, [target(customer="OLD"), target(customer="OTHER", snapshot="2026P02"),
                            target(customer="NULLPILLAR", pillar=None)])
    land = landing(spark, [target(customer="A"), target(customer="VET_EVET"),
                           target(customer="VET_EVET", pillar="D2C")])
    ps, ss = prices(spark, [price("A"), price("VET_EVET")]), shares(spark, [share()])
    once = targets.promote_pillar(pub, land, ps, ss, "VET", "2026P03")
    customers = sorted(r["customer"] for r in once.collect())
    assert customers == ["A", "NULLPILLAR", "OTHER", "VET_EVET", "VET_EVET 100%"]
    twice = targets.promote_pillar(once, land, ps, ss, "VET", "2026P03")
    assert same_rows(once, twice)


def test_empty_reload_empties_slice(spark):
    pub = published(spark, [target(customer="OLD"), target(customer="KEEP", pillar="D2C")])
    land = landing(spark, [target(customer="X", pillar="D2C")])
    out = targets.promote_pillar(pub, land, prices(spark, []), shares(spark, []), "VET", "2026P03")
    assert [r["customer"] for r in out.collect()] == ["KEEP"]


def test_promote_all_equals_one_pillar_at_a_time(spark):
    pub = published(spark, [target(customer="OLD"), target(customer="OLD2", pillar="D2C"),
                            target(customer="STAY", pillar="GROCERY")])
    land = landing(spark, [target(customer="A"), target(customer="VET_EVET"),
                           target(customer="B", pillar="D2C", product_type="ancp")])
    ps, ss = prices(spark, [price("A"), price("VET_EVET")]), shares(spark, [share()])
    step = targets.promote_pillar(pub, land, ps, ss, "VET", "2026P03")
    step = targets.promote_pillar(step, land, ps, ss, "D2C", "2026P03")
    batch = targets.promote_all_pillars(pub, land, ps, ss, "2026P03")
    assert same_rows(step, batch)


def test_promote_customer_keeps_other_customers(spark):
    pub = published(spark, [target(customer="C", pillar="D2C"), target(customer="K", pillar="D2C")])
    land = landing(spark, [target(customer="C", pillar="D2C", product_type="other", volume=3.0),
                           target(customer="C", pillar="D2C", target_period="2026P01")])
    out = targets.promote_customer(pub, land, "D2C", "C", "2026P03").collect()
    assert sorted((r["customer"], r["product_type"], r["volume"]) for r in out) == [
        ("C", "other", 3.0), ("K", "sellable", None)]


def test_dropped_rows_reasons(spark):
    land = landing(spark, [target(target_period=None), target(customer=None),
                           target(customer="VET_EVET", pillar="D2C"), target(product_type=None),
                           target(customer="VET_EVET", product_type="other"), target(),
                           target(customer="VET_EVET", target_period="2026P01")])
    d2c = {r["reason"] for r in quality.dropped_landing_rows(land, "D2C", "2026P03").collect()}
    vet = sorted(r["reason"] for r in quality.dropped_landing_rows(land, "VET", "2026P03").collect())
    assert d2c == {"split_customer"}
    assert vet == ["no_customer", "not_future", "not_future", "other_type"]


def test_split_gsv_check_problems(spark):
    land = landing(spark, [target(customer="VET_EVET", period="P05"),
                           target(customer="VET_EVET", period="P06", target_period="2026P06"),
                           target(customer="VET_EVET", period="P07", target_period="2026P07")])
    ss = shares(spark, [share("P05Y26"), share("P06Y26", percent="0.1"), share("P06Y26", percent="0.2")])
    got = {r["period_code"]: (r["share_rows"], r["kept_gsv"], r["rest_gsv"], r["problem"])
           for r in quality.split_gsv_check(land, ss, "2026P03").collect()}
    assert got["P05Y26"] == (1, Decimal("25"), Decimal("75"), None)
    assert got["P06Y26"][0] == 2 and got["P06Y26"][3] == "several_shares"
    assert got["P07Y26"] == (0, None, None, "no_share")


def test_validation_reasons(spark):
    # Made-up rows with deliberately malformed codes, one per rejection reason.
    land = landing(spark, [target(snapshot="2026P3"), target(target_period="2026-P05"),
                           target(period="P06"), target(year=None), target(pillar=None), target()])
    got = [r["reject_reason"] for r in
           land.withColumn("reject_reason", quality.landing_reject_reason()).collect()]
    assert got == ["bad_snapshot", "bad_target_period", "period_mismatch", "period_mismatch",
                   "missing_key", None]


def test_share_without_percent_is_no_share(spark):
    land = landing(spark, [target(customer="VET_EVET")])
    got = quality.split_gsv_check(land, shares(spark, [share(percent=None)]), "2026P03").collect()
    assert [(r["share_rows"], r["kept_gsv"], r["problem"]) for r in got] == [(1, None, "no_share")]


def test_price_proposals(spark):
    land = landing(spark, [target(customer="A"), target(customer="A"), target(customer="B"),
                           target(customer="C"), target(customer="D", product_type="ancp")])
    ps = prices(spark, [price("A", period="P04", value="3"), price("A", period="P03", value="9"),
                        price("A", period="P04", value="5"), price("A", period="P06", value="7"),
                        price("A", value=None), price("B", period="P04", value="0"), price("C", value="0")])
    got = {r["customer"]: tuple(r)[4:] for r in quality.missing_price_proposals(land, ps).collect()}
    assert got == {"A": (Decimal("5.00"), 2026, "P04", 1, 2), "B": (None, None, None, 0, 1)}
