from targetflow.functions.joins import broadcast_if_small


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_broadcast_only_when_count_is_under_bound(spark, capsys):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(small, 100), "k"), capsys)
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_small(small, 5), "k"), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_hot_customer_slice_is_priced_without_a_shuffle(spark, capsys):
    from targetflow.operators import targets
    from targetflow.sources.tables import SCHEMAS
    from tests.rows import price, share, target
    # One customer holds nearly every row of the slice, the shared customer is split as well.
    rows = [target(customer="HOT", category=f"C{i % 3}") for i in range(600)]
    rows += [target(customer="COLD"), target(customer="VET_EVET")]
    landing = spark.createDataFrame(rows, SCHEMAS["landing_targets"])
    prices = spark.createDataFrame([price("HOT", f"C{i}") for i in range(3)] + [price("VET_EVET")],
                                   SCHEMAS["product_prices"])
    shares = spark.createDataFrame([share()], SCHEMAS["customer_shares"])
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = targets.replaced_rows(landing, prices, shares, "VET", "2026P03")
        plan = _plan(new, capsys)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert new.count() == 602 + 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
