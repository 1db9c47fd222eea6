from pyspark.sql import functions as F

from targetflow.plans import jobs
from targetflow.sources.store import overwrite_partition, write_table
from targetflow.sources.tables import read_table
from tests.rows import same_rows


def test_write_round_trip(spark, small_dir, scratch):
    pub = read_table(spark, small_dir, "published_targets")
    write_table(pub, f"{scratch}/published_targets.parquet")
    assert same_rows(pub, read_table(spark, scratch, "published_targets"))


def test_partition_overwrite_replaces_one_slice(spark, small_dir, scratch):
    pub = read_table(spark, small_dir, "published_targets").filter(
        F.col("snapshot").isNotNull() & F.col("pillar").isNotNull())
    table = f"{scratch}/published"
    write_table(pub, table, partition_by=["snapshot", "pillar"])
    in_slice = (F.col("snapshot") == "2026P12") & (F.col("pillar") == "VET")
    new_rows = pub.filter(in_slice).limit(3)
    expected = pub.filter(~in_slice).unionByName(new_rows)
    expected = spark.createDataFrame(expected.collect(), expected.schema)
    overwrite_partition(spark, new_rows, table, {"snapshot": "2026P12", "pillar": "VET"})
    after = spark.read.parquet(table).select(*pub.columns)
    assert same_rows(after, expected)
    overwrite_partition(spark, new_rows.limit(0), table, {"snapshot": "2026P12", "pillar": "VET"})
    emptied = spark.read.parquet(table).select(*pub.columns)
    assert emptied.filter(in_slice).count() == 0
    assert same_rows(emptied, pub.filter(~in_slice))


def test_slice_publication_matches_whole_table_promotion(spark, small_dir, scratch):
    from targetflow.operators import targets
    t_pub = read_table(spark, small_dir, "published_targets")
    table = f"{scratch}/published"
    jobs.write_published(spark, t_pub, table)
    in_place = jobs.publish_pillar_slice(spark, small_dir, table, "VET", "2026P12")
    landing = read_table(spark, small_dir, "landing_targets")
    prices = read_table(spark, small_dir, "product_prices")
    shares = read_table(spark, small_dir, "customer_shares")
    whole = targets.promote_pillar(t_pub, landing, prices, shares, "VET", "2026P12")
    assert same_rows(in_place, whole)
    # Promoting again leaves the table as it is.
    assert same_rows(jobs.publish_pillar_slice(spark, small_dir, table, "VET", "2026P12"), whole)


def test_all_slices_publication_matches_batch_promotion(spark, small_dir, scratch):
    from targetflow.operators import targets
    t_pub = read_table(spark, small_dir, "published_targets")
    table = f"{scratch}/published"
    jobs.write_published(spark, t_pub, table)
    in_place = jobs.publish_all_slices(spark, small_dir, table, "2026P12")
    landing = read_table(spark, small_dir, "landing_targets")
    whole = targets.promote_all_pillars(t_pub, landing, read_table(spark, small_dir, "product_prices"),
                                        read_table(spark, small_dir, "customer_shares"), "2026P12")
    assert same_rows(in_place, whole)


def test_all_slices_empty_a_pillar_that_keeps_nothing(spark, scratch):
    from targetflow.sources.tables import SCHEMAS
    from tests.rows import target, price
    base = f"{scratch}/tables"
    landing = spark.createDataFrame([target(customer="A"), target(pillar="D2C", customer="B",
                                                                  target_period="2026P01")],
                                    SCHEMAS["landing_targets"])
    write_table(landing, f"{base}/landing_targets.parquet")
    write_table(spark.createDataFrame([price("A")], SCHEMAS["product_prices"]),
                f"{base}/product_prices.parquet")
    write_table(spark.createDataFrame([], SCHEMAS["customer_shares"]), f"{base}/customer_shares.parquet")
    old = spark.createDataFrame([target(customer="OLD"), target(pillar="D2C", customer="OLD_D2C"),
                                 target(pillar="GROCERY", customer="KEEP")], SCHEMAS["landing_targets"])
    table = f"{scratch}/published"
    jobs.write_published(spark, old.withColumn("gsv", F.col("gsv").cast("decimal(29,8)")), table)
    out = jobs.publish_all_slices(spark, base, table, "2026P03")
    assert sorted(r["customer"] for r in out.collect()) == ["A", "KEEP"]


def test_partition_values_stay_text(spark, small_dir, scratch):
    rows = read_table(spark, small_dir, "published_targets").limit(5).withColumn("pillar", F.lit("007"))
    table = jobs.write_published(spark, rows, f"{scratch}/published")
    overwrite_partition(spark, rows.limit(2), table, {"snapshot": "2026P01", "pillar": "007"})
    assert {r.pillar for r in jobs.read_published(spark, table).select("pillar").collect()} == {"007"}


def test_customers_are_replaced_in_place(spark, scratch):
    from targetflow.sources.tables import SCHEMAS
    from tests.rows import target
    base, table = f"{scratch}/tables", f"{scratch}/published"
    d2c = {"pillar": "D2C", "snapshot": "2026P03"}
    write_table(spark.createDataFrame([target(customer="A", **d2c), target(customer="A", **d2c)],
                                      SCHEMAS["landing_targets"]), f"{base}/landing_targets.parquet")
    old = [target(customer="A", **d2c), target(customer="K", **d2c), target(customer="A"),
           target(customer="GONE", pillar="D2C", snapshot="2026P02")]
    jobs.write_published(spark, spark.createDataFrame(old, SCHEMAS["landing_targets"]), table)
    batch = spark.createDataFrame([("D2C", "A", "2026P03"), ("D2C", "A", "2026P03"), ("D2C", "GONE", "2026P02")],
                                  "pillar string, customer string, snapshot string")
    changes = jobs.promote_customers(spark, base, batch, table).collect()
    assert {r["customer"]: (r["removed_rows"], r["written_rows"]) for r in changes} == {"A": (1, 2), "GONE": (1, 0)}
    left = [(r["pillar"], r["customer"]) for r in jobs.read_published(spark, table).collect()]
    assert sorted(left) == [("D2C", "A"), ("D2C", "A"), ("D2C", "K"), ("VET", "A")]
    again = jobs.promote_customers(spark, base, batch, table).collect()
    assert all(r["removed_rows"] == r["written_rows"] for r in again)
