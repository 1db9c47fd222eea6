"""Streams stopped and restarted part-way give the same result as one batch run."""

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from targetflow.operators import analytics, quality, reports, targets
from targetflow.plans import jobs, streams
from targetflow.sources.tables import SCHEMAS, read_table
from targetflow.streaming import ingest, publish, state
from tests.rows import same_rows


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files and return their paths, in a fixed order."""
    staged = os.path.join(folder, "staged")
    df.repartition(parts).write.parquet(staged)
    return sorted(glob.glob(os.path.join(staged, "*.parquet")))


def arrive(files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, source)


def same_rounded(left, right):
    """As ``same_rows``; volumes to nine digits."""
    return same_rows(*[df.withColumn("volume", F.format_string("%.9g", "volume")) for df in (left, right)])


def test_landing_ingest_restart(spark, small_dir, scratch):
    landing = read_table(spark, small_dir, "landing_targets")
    files = split_into_files(spark, landing, scratch, 4)
    source = os.path.join(scratch, "incoming")
    target = ingest.IngestTarget.below(f"{scratch}/out", ingest.LANDING_CLUSTERING)
    arrive(files[:2], source)
    ingest.run_ingest(ingest.landing_upload_stream(spark, source, max_files_per_trigger=1), target)
    arrive(files[2:], source)
    ingest.run_ingest(ingest.landing_upload_stream(spark, source, max_files_per_trigger=1), target)
    # A third run with nothing new must not add anything.
    ingest.run_ingest(ingest.landing_upload_stream(spark, source), target)
    loaded = ingest.ingested(spark, target, landing.columns, SCHEMAS["landing_targets"])
    expected = landing.withColumn("reject_reason", quality.landing_reject_reason())
    assert same_rows(loaded, expected)
    accepted = spark.read.option("recursiveFileLookup", "true").parquet(target.accepted_dir)
    assert accepted.count() == expected.filter(F.col("reject_reason").isNull()).count()
    # Each written file holds its rows in (snapshot, pillar) order.
    for path in glob.glob(os.path.join(target.accepted_dir, "load-*", "*.parquet")):
        keys = pq.read_table(path, columns=["snapshot", "pillar"]).to_pylist()
        pairs = [(k["snapshot"], k["pillar"]) for k in keys]
        assert pairs == sorted(pairs)
    one_slice = accepted.filter((F.col("snapshot") == "2026P12") & (F.col("pillar") == "VET"))
    assert one_slice.count() == expected.filter(
        F.col("reject_reason").isNull() & (F.col("snapshot") == "2026P12")
        & (F.col("pillar") == "VET")).count()


def test_loaders_add_to_a_table_that_holds_rows(spark, small_dir, scratch):
    prices = read_table(spark, small_dir, "product_prices")
    valid = prices.filter(quality.price_reject_reason().isNull())
    table = f"{scratch}/product_prices.parquet"
    prices.limit(1000).write.parquet(table)
    rows = 1000
    for loader in ("first", "second"):
        source = f"{scratch}/{loader}"
        prices.write.parquet(source)
        target = ingest.IngestTarget(table, f"{scratch}/rejected", f"{scratch}/{loader}-progress")
        ingest.run_ingest(ingest.price_upload_stream(spark, source), target)
        rows += valid.count()
        assert read_table(spark, scratch, "product_prices").count() == rows


def test_run_counts_from_a_new_checkpoint(spark, small_dir, scratch):
    runs = read_table(spark, small_dir, "run_log")
    source = f"{scratch}/incoming"
    arrive(split_into_files(spark, runs, scratch, 3), source)
    for progress in ("old", "new"):
        target = state.StateTarget(f"{scratch}/changes", f"{scratch}/{progress}")
        files = 1 if progress == "old" else None  # the old query ends with higher batch numbers
        stream = ingest.file_stream(spark, source, "run_log", max_files_per_trigger=files)
        state.run_aggregate(state.run_status_updates(stream), target)
        assert same_rows(state.run_status_table(spark, target), analytics.run_outcome_summary(runs))


def test_run_counts_restart(spark, small_dir, scratch):
    runs = read_table(spark, small_dir, "run_log")
    files = split_into_files(spark, runs, scratch, 3)
    source, target = os.path.join(scratch, "incoming"), state.StateTarget.below(f"{scratch}/out")
    arrive(files[:1], source)
    state.run_aggregate(state.run_status_updates(ingest.file_stream(spark, source, "run_log")), target)
    arrive(files[1:], source)
    state.run_aggregate(state.run_status_updates(ingest.file_stream(spark, source, "run_log")), target)
    assert same_rows(state.run_status_table(spark, target), analytics.run_outcome_summary(runs))


def test_milestones_late_rows_never_lower(spark, small_dir, scratch):
    log = read_table(spark, small_dir, "action_log")
    accounts = read_table(spark, small_dir, "account_map")
    newest_first = log.orderBy(F.col("create_dt").desc())
    files = split_into_files(spark, newest_first.coalesce(1), scratch, 1)
    late = split_into_files(spark, log, os.path.join(scratch, "late"), 2)
    source, target = os.path.join(scratch, "incoming"), state.StateTarget.below(f"{scratch}/out")
    arrive(files, source)
    state.run_aggregate(state.milestone_updates(ingest.file_stream(spark, source, "action_log")), target)
    # The same rows again as late arrivals: values stay where they are.
    arrive(late, source)
    state.run_aggregate(state.milestone_updates(ingest.file_stream(spark, source, "action_log")), target)
    assert same_rows(state.milestone_table(spark, target, accounts),
                     reports.milestone_matrix(accounts, log))


def test_latest_file_restart(spark, small_dir, scratch):
    files_table = read_table(spark, small_dir, "generated_files")
    files = split_into_files(spark, files_table, scratch, 3)
    source, target = os.path.join(scratch, "incoming"), state.StateTarget.below(f"{scratch}/out")
    for chunk in (files[:1], files[1:2], files[2:]):
        arrive(chunk, source)
        stream = ingest.file_stream(spark, source, "generated_files")
        state.run_aggregate(state.latest_file_updates(stream), target)
    assert same_rows(state.latest_file_table(spark, target), reports.latest_file_per_pillar(files_table))


def test_continuous_run_matches_available_now(spark, small_dir, scratch):
    query = streams.start_stream(spark, "stream_run_status_counts", small_dir, f"{scratch}/live")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    live = state.run_status_table(spark, state.StateTarget.below(f"{scratch}/live"))
    assert same_rows(live, analytics.run_outcome_summary(read_table(spark, small_dir, "run_log")))


def test_one_shot_loader_loads_each_file_once(spark, small_dir, scratch):
    prices = read_table(spark, small_dir, "product_prices")
    files = split_into_files(spark, prices, scratch, 2)
    source = os.path.join(scratch, "incoming")
    target = ingest.IngestTarget.below(f"{scratch}/out")
    arrive(files[:1], source)
    ingest.load_table_files(spark, source, "product_prices", target=target)
    arrive(files[1:], source)
    ingest.load_table_files(spark, source, "product_prices", target=target)
    again = ingest.load_table_files(spark, source, "product_prices", target=target)
    assert same_rows(again, prices.withColumn("reject_reason", quality.price_reject_reason()))


def test_loaded_landing_folder_reads_as_the_landing_table(spark, small_dir, scratch):
    landing = read_table(spark, small_dir, "landing_targets")
    files = split_into_files(spark, landing, scratch, 2)
    source = os.path.join(scratch, "incoming")
    arrive(files, source)
    tables = os.path.join(scratch, "tables")
    target = ingest.IngestTarget(os.path.join(tables, "landing_targets.parquet"),
                                 os.path.join(scratch, "quarantine"), os.path.join(scratch, "ck"),
                                 ingest.LANDING_CLUSTERING)
    ingest.run_ingest(ingest.landing_upload_stream(spark, source), target)
    accepted = landing.filter(quality.landing_reject_reason().isNull())
    assert same_rows(read_table(spark, tables, "landing_targets"), accepted)


def test_published_targets_follow_the_uploads(spark, small_dir, scratch):
    """Files in any order, a stop between them and a late start of a slice give the batch promotion."""
    names = ["published_targets", "product_prices", "customer_shares"]
    landing = read_table(spark, small_dir, "landing_targets")
    # A slice that uploads nothing to promote is emptied.
    late = landing.filter("pillar = 'D2C' AND snapshot = '2026P10'").limit(3).withColumns(
        {"target_period": F.lit("2026P01"), "year": F.lit(2026), "period": F.lit("P01"), "customer": F.lit("x")})
    uploads = landing.filter("NOT (pillar = 'D2C' AND snapshot = '2026P10')").unionByName(late)
    accepted = uploads.filter(quality.landing_reject_reason().isNull())
    files = split_into_files(spark, uploads, scratch, 4)
    base, root = f"{scratch}/tables", f"{scratch}/out"
    for name in names:
        read_table(spark, small_dir, name).write.parquet(f"{base}/{name}.parquet")
    for arriving in (files[2:], files[1:2], files[:1], []):
        arrive(arriving, f"{base}/landing_targets.parquet")
        out = streams.stream_publish_targets(spark, base, root)
    prices, shares, published = (read_table(spark, small_dir, n) for n in names[1:] + names[:1])
    expected = targets.republish(published, accepted, prices, shares)
    table = jobs.read_published(spark, spark.read.parquet(f"{root}/published_at").first()[0])
    assert same_rounded(table, expected)
    emptied = out.filter("pillar = 'D2C' AND snapshot = '2026P10'").collect()
    assert [(r.accepted_rows, r.published_rows, r.published_gsv) for r in emptied] == [(3, 0, None)]
    assert published.filter("pillar = 'D2C' AND snapshot = '2026P10'").count() > 0
    assert out.agg(F.sum("accepted_rows")).first()[0] == accepted.count()


def test_publishing_repeats_an_interrupted_batch(spark, small_dir, scratch, monkeypatch):
    """A batch that was stored but not published is published after the restart."""
    whole, root = publish.publish_slices, f"{scratch}/out"

    def stop(*_):
        raise RuntimeError("executor lost")
    monkeypatch.setattr(publish, "publish_slices", stop)
    with pytest.raises(Exception, match="executor lost"):
        streams.stream_publish_targets(spark, small_dir, root)
    monkeypatch.setattr(publish, "publish_slices", whole)
    again = streams.stream_publish_targets(spark, small_dir, root)
    assert same_rows(again, streams.stream_publish_targets(spark, small_dir))
