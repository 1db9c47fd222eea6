"""Steps that hold the rows of a whole task get more tasks as their tables grow."""

from pyspark.sql import functions as F

from targetflow.functions import spread as spreading
from targetflow.operators import analytics, quality
from targetflow.streaming import ingest

from .rows import frame, target


def many_targets(spark, table, copies):
    return frame(spark, table, [target(customer=None), target()]).withColumn(
        "customer", F.explode(F.transform(F.sequence(F.lit(1), F.lit(copies)), lambda i: F.concat(F.lit("C"), i))))


def test_spread_bounds_the_rows_of_a_task(spark):
    rows = spark.range(10_000).withColumn("k", F.col("id") % 5000)
    dealt = spreading.spread(rows, "k", rows=10_000, rows_per_task=1000)
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1500


def test_subtotals_and_duplicates_are_dealt_by_their_rows(spark, monkeypatch):
    published, counts = many_targets(spark, "published_targets", 2000), []

    def few(df, *keys, rows, rows_per_task=None):
        counts.append(rows)
        return spreading.spread(df, *keys, rows=rows, rows_per_task=500)
    monkeypatch.setattr(analytics, "spread", few)
    monkeypatch.setattr(quality, "spread", few)
    totals = analytics.target_subtotals(published).collect()
    assert len(totals) == 16 and {(r["rows"], r.customers, r.gsv) for r in totals} == {(4000, 2000, 400000)}
    found = quality.duplicate_rows(published).agg(F.count("*"), F.min("copies"), F.max("copies")).first()
    assert tuple(found) == (2000, 2, 2) and counts == [4000, 4000]


def test_large_upload_is_sorted_in_several_tasks(spark, scratch, monkeypatch):
    many_targets(spark, "landing_targets", 2000).coalesce(1).write.parquet(f"{scratch}/new")
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(ingest, "spread", lambda df, *keys, rows: spreading.spread(df, *keys, rows=rows, rows_per_task=500))
    target_dirs = ingest.IngestTarget.below(f"{scratch}/table", ingest.LANDING_CLUSTERING)
    loaded = ingest.load_table_files(spark, f"{scratch}/new", "landing_targets", target=target_dirs)
    assert loaded.count() == 4000 and len(loaded.inputFiles()) > 4
