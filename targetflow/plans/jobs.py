"""Batch jobs over a folder of planning tables.

Each job reads only the tables it needs through ``Tables`` (so filters and
column pruning reach the scans), calls the operators and returns the result.
Jobs that change a table write its new version to ``output_dir`` (a fresh
folder below the session's scratch root when omitted) and return the table as
written. ``as_of`` is today unless given.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetflow.functions.joins import broadcast_if_small
from targetflow.operators import analytics, directory, fiscal, quality, repair, reports, targets, workflow
from targetflow.plans import defaults as D
from targetflow.session import fresh_folder
from targetflow.sources.store import (
    append_rows, overwrite_partition, overwrite_present_partitions, write_table,
)
from targetflow.sources.tables import SCHEMAS, TARGET_COLUMNS, Tables, conform


def _planning(t: Tables, as_of: dt.date | None) -> str | None:
    return fiscal.resolve_as_of(t.fiscal_calendar, as_of or dt.date.today())[1]


def _written(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Write ``df`` as table ``name`` and return it read back from disk."""
    path = output_dir or fresh_folder(spark, name)
    write_table(df, path)
    return conform(spark.read.parquet(path), name)


# Fiscal calendar -------------------------------------------------------------

def fiscal_period_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return fiscal.label_calendar(Tables(spark, base_dir).fiscal_calendar)


def planning_period_as_of(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return fiscal.planning_period_as_of(Tables(spark, base_dir).fiscal_calendar, as_of or dt.date.today())


def label_actions_fiscal_period(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fiscal.label_actions(t.action_log, t.fiscal_calendar)


def input_window_open(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return fiscal.input_window_open(t.input_control, _planning(t, as_of))


def fiscal_calendar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return fiscal.calendar_gaps(Tables(spark, base_dir).fiscal_calendar)


def input_window_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return fiscal.input_window_spans(Tables(spark, base_dir).input_control)


def input_window_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fiscal.input_window_history(t.input_control, t.fiscal_calendar)


# Account directory -----------------------------------------------------------

def manager_accounts_planning(spark: SparkSession, base_dir: str, uid: str | None = None) -> DataFrame:
    return directory.manager_accounts(Tables(spark, base_dir).account_map, directory.PLANNING, uid)


def manager_accounts_national(spark: SparkSession, base_dir: str, uid: str | None = None) -> DataFrame:
    return directory.manager_accounts(Tables(spark, base_dir).account_map, directory.NATIONAL, uid)


def manager_accounts_report(spark: SparkSession, base_dir: str, uid: str | None = None) -> DataFrame:
    return directory.manager_accounts(Tables(spark, base_dir).account_map, directory.REPORT, uid)


def manager_account_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    return directory.account_directory(Tables(spark, base_dir).account_map)


def distinct_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return directory.planning_accounts(Tables(spark, base_dir).account_map)


def idle_accounts(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    fiscal_period = fiscal.resolve_as_of(t.fiscal_calendar, as_of or dt.date.today())[0]
    return directory.idle_accounts(t.account_map, t.action_log, t.fiscal_calendar, fiscal_period)


# Target promotion ------------------------------------------------------------

def priced_targets(spark: SparkSession, base_dir: str, pillar: str = D.PILLAR,
                   snapshot: str = D.SNAPSHOT) -> DataFrame:
    t = Tables(spark, base_dir)
    return targets.priced_targets(t.landing_targets, t.product_prices, pillar, snapshot)


def passthrough_targets(spark: SparkSession, base_dir: str, pillar: str = D.PILLAR,
                        snapshot: str = D.SNAPSHOT) -> DataFrame:
    return targets.passthrough_targets(Tables(spark, base_dir).landing_targets, pillar, snapshot)


def split_customer_share(spark: SparkSession, base_dir: str, snapshot: str = D.SNAPSHOT) -> DataFrame:
    t = Tables(spark, base_dir)
    return targets.split_customer_share(t.landing_targets, t.product_prices, t.customer_shares,
                                        snapshot)


def promote_pillar(spark: SparkSession, base_dir: str, pillar: str = D.PILLAR,
                   snapshot: str = D.SNAPSHOT, output_dir: str | None = None) -> DataFrame:
    """Write the new published table with the (pillar, snapshot) slice replaced."""
    t = Tables(spark, base_dir)
    new = targets.promote_pillar(t.published_targets, t.landing_targets, t.product_prices,
                                 t.customer_shares, pillar, snapshot)
    return _written(spark, new, "published_targets", output_dir)


def promote_customer(spark: SparkSession, base_dir: str, pillar: str = D.CUSTOMER_PILLAR,
                     customer: str = D.CUSTOMER, snapshot: str = D.SNAPSHOT,
                     output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    new = targets.promote_customer(t.published_targets, t.landing_targets, pillar, customer, snapshot)
    return _written(spark, new, "published_targets", output_dir)


def promote_all_pillars(spark: SparkSession, base_dir: str, snapshot: str = D.SNAPSHOT,
                        output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    new = targets.promote_all_pillars(t.published_targets, t.landing_targets, t.product_prices,
                                      t.customer_shares, snapshot)
    return _written(spark, new, "published_targets", output_dir)


PUBLISHED_PARTITIONS = ("snapshot", "pillar")


def write_published(spark: SparkSession, published: DataFrame, table_dir: str) -> str:
    """Lay a published table out partitioned by (snapshot, pillar) for slice-wise promotion.

    Rows are first range-partitioned on (snapshot, pillar, customer,
    target_period): each task then holds a few neighbouring slices, so files
    stay few and large, while a very large slice is still cut into several
    tasks by its customers and periods.
    """
    ranged = published.repartitionByRange(*PUBLISHED_PARTITIONS, "customer", "target_period")
    return write_table(ranged, table_dir, partition_by=PUBLISHED_PARTITIONS)


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    # With the table's schema: types read off the folder names would turn a pillar '007' into 7.
    return conform(spark.read.schema(SCHEMAS["published_targets"]).parquet(table_dir), "published_targets")


def published_folder(spark: SparkSession, base_dir: str, root: str) -> str:
    """The published table that a job keeps below ``root``, laid out from the base table at its first start.

    Its place is noted once it is whole, so a start that was interrupted lays it out again elsewhere.
    """
    note = f"{root}/published_at"
    try:
        return spark.read.parquet(note).first()["folder"]
    except AnalysisException:
        folder = f"{root}/published-{uuid.uuid4().hex}"
    write_published(spark, Tables(spark, base_dir).published_targets, folder)
    write_table(spark.createDataFrame([(folder,)], "folder string"), note)
    return folder


def publish_pillar_slice(spark: SparkSession, base_dir: str, table_dir: str, pillar: str = D.PILLAR,
                         snapshot: str = D.SNAPSHOT) -> DataFrame:
    """Promote one slice into a partitioned published table, rewriting only that partition.

    Only the landing slice, its prices and the shares are read; the published
    table is not read at all, so the cost does not grow with its size.
    """
    t = Tables(spark, base_dir)
    rows = targets.replaced_rows(t.landing_targets, t.product_prices, t.customer_shares, pillar,
                                 snapshot)
    overwrite_partition(spark, rows, table_dir, {"snapshot": snapshot, "pillar": pillar})
    return read_published(spark, table_dir)


def publish_all_slices(spark: SparkSession, base_dir: str, table_dir: str,
                       snapshot: str = D.SNAPSHOT) -> DataFrame:
    """Promote every uploading pillar of a snapshot into a partitioned published table.

    One dynamic-partition overwrite replaces every pillar partition that has
    new rows; pillars that uploaded but keep no rows have their partition
    emptied one by one (usually none). The published table is not read.
    """
    t = Tables(spark, base_dir)
    staged = fresh_folder(spark, "promoted_slices")
    write_table(targets.replaced_rows(t.landing_targets, t.product_prices, t.customer_shares,
                                      snapshot=snapshot), staged)
    rows = conform(spark.read.parquet(staged), "published_targets")
    overwrite_present_partitions(spark, rows, table_dir, {"snapshot": snapshot}, ["pillar"])
    emptied = (targets.promoted_pillars(t.landing_targets, snapshot)
               .join(rows.select("pillar").distinct(), "pillar", "left_anti").collect())
    for row in emptied:
        overwrite_partition(spark, rows.filter(F.lit(False)), table_dir,
                            {"snapshot": snapshot, "pillar": row["pillar"]})
    return read_published(spark, table_dir)


def promote_customers(spark: SparkSession, base_dir: str, batch: DataFrame | None = None,
                      table_dir: str | None = None) -> DataFrame:
    """Replace the slices of a batch of (pillar, customer, snapshot) in the published table.

    ``table_dir`` is a published table laid out by ``write_published``; only its
    partitions named by the batch are read and rewritten. When omitted, the base
    folder's published table is laid out in a new folder first. The batch
    defaults to every customer uploaded for the D2C pillar. Returns one row per
    slice with the rows removed and written.
    """
    t = Tables(spark, base_dir)
    if batch is None:
        batch = t.landing_targets.filter(F.col("pillar") == D.CUSTOMER_PILLAR)
    if table_dir is None:
        table_dir = write_published(spark, t.published_targets, fresh_folder(spark, "published"))
    staged = fresh_folder(spark, "promoted_customers")
    write_table(batch.select(*targets.CUSTOMER_SLICE).dropna().distinct(), f"{staged}/batch")
    batch = spark.read.parquet(f"{staged}/batch")
    partitions = batch.select(*PUBLISHED_PARTITIONS).distinct()
    published = read_published(spark, table_dir).join(
        broadcast_if_small(partitions), list(PUBLISHED_PARTITIONS), "left_semi")
    new = targets.customer_rows(t.landing_targets, batch)
    write_table(targets.customer_changes(batch, published, new), f"{staged}/changes")
    kept = published.join(batch, targets.CUSTOMER_SLICE, "left_anti")
    write_table(kept.select(*TARGET_COLUMNS).unionByName(new), f"{staged}/rows")
    rows = conform(spark.read.parquet(f"{staged}/rows"), "published_targets")
    overwrite_present_partitions(spark, rows, table_dir, {}, list(PUBLISHED_PARTITIONS))
    emptied = partitions.join(rows, list(PUBLISHED_PARTITIONS), "left_anti").collect()
    for row in emptied:
        overwrite_partition(spark, rows.filter(F.lit(False)), table_dir, row.asDict())
    return spark.read.parquet(f"{staged}/changes")


def republish_all_snapshots(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the published table with every uploaded slice promoted anew; return each slice's change."""
    t = Tables(spark, base_dir)
    new = targets.republish(t.published_targets, t.landing_targets, t.product_prices, t.customer_shares)
    written = _written(spark, new, "published_targets", output_dir)
    return targets.slice_changes(targets.uploaded_slices(t.landing_targets), t.published_targets, written)


def split_gsv_check(spark: SparkSession, base_dir: str, snapshot: str = D.SNAPSHOT) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.split_gsv_check(t.landing_targets, t.customer_shares, snapshot)


def promotion_reconciliation(spark: SparkSession, base_dir: str, pillar: str = D.PILLAR,
                             snapshot: str = D.SNAPSHOT) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.promotion_reconciliation(t.landing_targets, t.published_targets, pillar, snapshot)


def dropped_landing_rows(spark: SparkSession, base_dir: str, pillar: str = D.PILLAR,
                         snapshot: str = D.SNAPSHOT) -> DataFrame:
    return quality.dropped_landing_rows(Tables(spark, base_dir).landing_targets, pillar, snapshot)


def unpriced_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.unpriced_targets(t.landing_targets, t.product_prices)


def propose_missing_prices(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Propose a price for every future target without one.

    Rows with a proposal are also written to ``output_dir`` as a price upload,
    ready for ``ingest_price_upload``.
    """
    t = Tables(spark, base_dir)
    staged = fresh_folder(spark, "price_proposals")
    write_table(quality.missing_price_proposals(t.landing_targets, t.product_prices), staged)
    proposals = spark.read.parquet(staged)
    upload = conform(proposals.filter(F.col("price").isNotNull()), "product_prices")
    write_table(upload, output_dir or fresh_folder(spark, "price_upload"))
    return proposals


def price_coverage_by_pillar(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.price_coverage(t.landing_targets, t.product_prices)


def missing_customer_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.missing_customer_shares(t.landing_targets, t.customer_shares)


# Upload checks ---------------------------------------------------------------

def late_landing_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.late_landing_uploads(t.landing_targets, t.fiscal_calendar)


def customer_share_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.customer_share_history(Tables(spark, base_dir).customer_shares)


def duplicate_landing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_rows(Tables(spark, base_dir).landing_targets.select(*TARGET_COLUMNS))


def retire_replaced_targets(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the landing table without rows that a later upload replaced or repeated; return the counts.

    Below ``output_dir``, ``landing_targets.parquet`` is the cleaned table and ``removed`` holds each
    removed row once, with the number of its rows that were replaced and repeated. The source table
    is not touched, so a stopped job loses nothing.
    """
    landing = Tables(spark, base_dir).landing_targets
    output = output_dir or fresh_folder(spark, "retired_targets")
    staged = write_table(repair.target_versions(landing), fresh_folder(spark, "target_versions"))
    versions, unnamed = spark.read.parquet(staged), landing.filter(~repair.is_named())
    write_table(versions.filter("rows > kept").select(*TARGET_COLUMNS, "replaced", "repeated"), f"{output}/removed")
    kept = versions.filter("kept > 0").select(*TARGET_COLUMNS)
    write_table(kept.unionByName(unnamed).sortWithinPartitions("snapshot", "pillar"), f"{output}/landing_targets.parquet")
    return repair.retirement_summary(versions, unnamed)


def duplicate_price_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_price_keys(Tables(spark, base_dir).product_prices)


def landing_upload_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.landing_upload_inventory(Tables(spark, base_dir).landing_targets)


# Workflow state --------------------------------------------------------------

def upsert_submissions(spark: SparkSession, base_dir: str, pillars: Sequence[str] | DataFrame,
                       as_of: dt.date | None = None, output_dir: str | None = None) -> DataFrame:
    """Write the new submissions table with the batch marked submitted for the planning period."""
    t = Tables(spark, base_dir)
    batch = pillars if isinstance(pillars, DataFrame) else spark.createDataFrame(
        [(p,) for p in pillars], "pillar string")
    new = workflow.upsert_submissions(t.submissions, batch, _planning(t, as_of))
    return _written(spark, new, "submissions", output_dir)


def submission_readiness_all(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return workflow.submission_readiness(t.submissions, _planning(t, as_of))


def submission_readiness_omni(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return workflow.submission_readiness(t.submissions, _planning(t, as_of), omni_only=True)


def readiness_by_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return workflow.readiness_by_snapshot(Tables(spark, base_dir).submissions)


def missing_submissions(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return workflow.missing_submissions(t.account_map, t.submissions, _planning(t, as_of))


def start_runs(spark: SparkSession, base_dir: str, starts: DataFrame, start_time: dt.datetime,
               output_dir: str | None = None) -> DataFrame:
    """Add one running row per start to the run log and return the whole log.

    The new rows are written to a folder of their own, ``output_dir``; existing rows are not written again.
    """
    log = Tables(spark, base_dir).run_log
    new = workflow.new_runs(starts, start_time, workflow.next_run_id(log))
    return log.unionByName(_written(spark, new, "run_log", output_dir))


def append_started_runs(spark: SparkSession, run_log_dir: str, starts: DataFrame,
                        start_time: dt.datetime) -> DataFrame:
    """Append one running row per start to a run log folder; existing files are not rewritten.

    Returns the appended rows. Assumes a single writer, as ids continue from
    the current greatest run_id.
    """
    current = conform(spark.read.parquet(run_log_dir), "run_log")
    new = workflow.new_runs(starts, start_time, workflow.next_run_id(current))
    staged = fresh_folder(spark, "run_starts")
    write_table(new, staged)
    appended = conform(spark.read.parquet(staged), "run_log")
    append_rows(appended, run_log_dir)
    return appended


def restore_submissions(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the submissions table repaired from the action log; return its rows with what changed."""
    t = Tables(spark, base_dir)
    staged = fresh_folder(spark, "restored_submissions")
    write_table(repair.restored_submissions(t.submissions, t.action_log, t.fiscal_calendar), staged)
    restored = spark.read.parquet(staged)
    _written(spark, conform(restored, "submissions"), "submissions", output_dir)
    return restored


def finish_runs(spark: SparkSession, base_dir: str, outcomes: DataFrame,
                output_dir: str | None = None) -> DataFrame:
    """Write the run log with the batch's outcomes applied to matching running rows."""
    new = workflow.finish_runs(Tables(spark, base_dir).run_log, outcomes)
    return _written(spark, new, "run_log", output_dir)


RUN_LOG_PARTITIONS = ("snapshot",)


def write_run_log(spark: SparkSession, run_log: DataFrame, table_dir: str) -> str:
    """Lay a run log out partitioned by snapshot, so outcome batches rewrite only their snapshots."""
    ranged = run_log.repartitionByRange("snapshot", "pillar", "uid")
    return write_table(ranged, table_dir, partition_by=RUN_LOG_PARTITIONS)


def read_run_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_dir), "run_log")


def finish_runs_in_place(spark: SparkSession, table_dir: str, outcomes: DataFrame) -> DataFrame:
    """Apply a batch of outcomes to a snapshot-partitioned run log, rewriting only its snapshots.

    The snapshots named by the batch are read (partition pruning keeps the
    rest closed), updated, staged, then swapped in with a dynamic partition
    overwrite; every other snapshot's files stay as they are.
    """
    named = outcomes.select("snapshot").filter(F.col("snapshot").isNotNull()).distinct()
    affected = read_run_log(spark, table_dir).join(broadcast_if_small(named), "snapshot", "left_semi")
    staged = fresh_folder(spark, "finished_runs")
    write_table(workflow.finish_runs(affected, outcomes), staged)
    overwrite_present_partitions(spark, conform(spark.read.parquet(staged), "run_log"), table_dir,
                                 {}, list(RUN_LOG_PARTITIONS))
    return read_run_log(spark, table_dir)


def active_runs(spark: SparkSession, base_dir: str, pillar: str = D.PILLAR) -> DataFrame:
    return workflow.active_runs(Tables(spark, base_dir).run_log, pillar)


def duplicate_active_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_active_runs(Tables(spark, base_dir).run_log)


def run_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.run_outcome_summary(Tables(spark, base_dir).run_log)


def latest_run_per_pillar(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.latest_run_per_pillar(Tables(spark, base_dir).run_log)


# Activity reports ------------------------------------------------------------

def _entries(t: Tables, as_of: dt.date | None) -> DataFrame:
    return reports.activity_entries(t.run_log, t.action_log, _planning(t, as_of))


def activity_timeline(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return reports.activity_timeline(_entries(Tables(spark, base_dir), as_of))


def activity_timeline_flat(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return reports.activity_timeline_flat(_entries(Tables(spark, base_dir), as_of))


def milestone_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.milestone_matrix(t.account_map, t.action_log)


def latest_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_submissions(Tables(spark, base_dir).action_log)


def latest_submissions_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_submissions_flat(Tables(spark, base_dir).action_log)


def outdated_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.outdated_submissions(t.action_log, t.fiscal_calendar)


def cycle_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.cycle_status(t.account_map, t.landing_targets, t.published_targets, t.run_log,
                                t.generated_files, t.submissions)


def milestones_out_of_order(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.milestones_out_of_order(t.action_log, t.fiscal_calendar)


def user_activity_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return analytics.user_activity_by_period(t.action_log, t.fiscal_calendar)


def approx_distinct_users_by_pillar_period(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return analytics.approx_distinct_users(t.action_log, t.fiscal_calendar)


def active_users_by_period_range(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store a summary of users per pillar and period, and answer every range of periods from the summaries."""
    t = Tables(spark, base_dir)
    stored = write_table(analytics.user_summaries(t.action_log, t.fiscal_calendar),
                         output_dir or fresh_folder(spark, "user_summaries"))
    return analytics.users_in_ranges(spark.read.parquet(stored))


# File catalogue --------------------------------------------------------------

def file_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.file_tree(Tables(spark, base_dir).generated_files)


def file_tree_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.file_tree_flat(Tables(spark, base_dir).generated_files)


def missing_generated_files(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.missing_generated_files(t.account_map, t.generated_files, _planning(t, as_of))


def latest_file_per_pillar(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_file_per_pillar(Tables(spark, base_dir).generated_files)


def latest_registered_file(spark: SparkSession, base_dir: str, label: str = D.FILE_LABEL) -> DataFrame:
    return reports.latest_registered_file(Tables(spark, base_dir).file_registry, label)


def latest_file_per_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_file_per_label(Tables(spark, base_dir).file_registry)


# Published-target analytics --------------------------------------------------

def published_slice_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.published_slice_summary(Tables(spark, base_dir).published_targets)


def target_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.target_subtotals(Tables(spark, base_dir).published_targets)


def approx_target_gsv_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_gsv_quantiles(Tables(spark, base_dir).published_targets)


def top_customers_by_gsv(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_customers_by_gsv(Tables(spark, base_dir).published_targets, k)


def published_gsv_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.published_gsv_revisions(Tables(spark, base_dir).published_targets)


def snapshot_target_changes(spark: SparkSession, base_dir: str, snapshot_a: str = D.PREVIOUS_SNAPSHOT,
                            snapshot_b: str = D.SNAPSHOT) -> DataFrame:
    return analytics.snapshot_target_changes(Tables(spark, base_dir).published_targets,
                                             snapshot_a, snapshot_b)
