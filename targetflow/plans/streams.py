"""Ingest and streaming jobs over a folder of tables.

Each job treats the table's files as the files that have arrived so far, runs
its stream until everything available is processed (``available_now``), and
returns the resulting table. Output and progress go to a fresh folder below
the session's scratch root unless ``root`` is given; running again with the
same ``root`` resumes from the saved progress. ``start_stream`` runs the same
jobs continuously instead and returns the running query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from targetflow.plans.jobs import published_folder, read_published
from targetflow.session import fresh_folder
from targetflow.sources.tables import SCHEMAS, Tables, stream_source
from targetflow.streaming import ingest, overdue, publish, state

UPLOAD_STREAMS = {"landing_targets": ingest.landing_upload_stream,
                  "product_prices": ingest.price_upload_stream,
                  "customer_shares": ingest.share_upload_stream}


def _run_upload(spark: SparkSession, base_dir: str, table: str, root: str,
                available_now: bool) -> tuple[ingest.IngestTarget, StreamingQuery]:
    source, glob = stream_source(spark, base_dir, table)
    clustering = ingest.LANDING_CLUSTERING if table == "landing_targets" else ()
    target = ingest.IngestTarget.below(root, clustering)
    return target, ingest.run_ingest(UPLOAD_STREAMS[table](spark, source, glob), target, available_now)


def _ingest(spark: SparkSession, base_dir: str, table: str, root: str | None) -> DataFrame:
    target, _ = _run_upload(spark, base_dir, table, root or fresh_folder(spark, f"ingest_{table}"),
                            True)
    return ingest.ingested(spark, target, SCHEMAS[table].fieldNames(), SCHEMAS[table])


def ingest_landing_upload(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load landing files: accepted rows to the landing table, the rest to quarantine."""
    return _ingest(spark, base_dir, "landing_targets", root)


def ingest_price_upload(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return _ingest(spark, base_dir, "product_prices", root)


def ingest_customer_shares(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return _ingest(spark, base_dir, "customer_shares", root)


def stream_landing_uploads(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The continuous landing loader, run until the files present are loaded."""
    return _ingest(spark, base_dir, "landing_targets", root or fresh_folder(spark, "landing_stream"))


def _run_actions(spark: SparkSession, base_dir: str, root: str, available_now: bool
                 ) -> tuple[ingest.IngestTarget, StreamingQuery]:
    source, glob = stream_source(spark, base_dir, "action_log")
    target = ingest.IngestTarget.below(root)
    stream = ingest.action_stream(spark, source, Tables(spark, base_dir).fiscal_calendar, glob)
    return target, ingest.run_ingest(stream, target, available_now)


def stream_action_log_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    target, _ = _run_actions(spark, base_dir, root or fresh_folder(spark, "action_stream"), True)
    return ingest.ingested(spark, target, ingest.ACTION_COLUMNS + ["fiscal_period"])


def _run_publishing(spark: SparkSession, base_dir: str, root: str, available_now: bool
                    ) -> tuple[ingest.IngestTarget, str, StreamingQuery]:
    source, glob = stream_source(spark, base_dir, "landing_targets")
    target, t = ingest.IngestTarget.below(root, ingest.LANDING_CLUSTERING), Tables(spark, base_dir)
    published = published_folder(spark, base_dir, root)
    uploads = ingest.landing_upload_stream(spark, source, glob)
    return target, published, publish.run_publishing(uploads, target, published, t.product_prices, t.customer_shares, available_now)


def stream_publish_targets(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store arriving uploads and promote every slice they touch; one row per slice with its totals."""
    target, published, _ = _run_publishing(spark, base_dir, root or fresh_folder(spark, "publish_stream"), True)
    return publish.published_state(publish.stored_targets(spark, target), read_published(spark, published))


def _run_overdue(spark: SparkSession, base_dir: str, root: str, available_now: bool,
                 limit: dt.timedelta = overdue.LIMIT) -> StreamingQuery:
    source, glob = stream_source(spark, base_dir, "run_log")
    return overdue.run_overdue_reports(ingest.file_stream(spark, source, "run_log", glob), root, limit, available_now)


def stream_overdue_runs(spark: SparkSession, base_dir: str, root: str | None = None,
                        limit: dt.timedelta = overdue.LIMIT) -> DataFrame:
    """Report generation runs that have no outcome within ``limit``."""
    root = root or fresh_folder(spark, "overdue_stream")
    _run_overdue(spark, base_dir, root, True, limit)
    return overdue.overdue_runs(spark, root, limit)


AGGREGATES = {
    "stream_milestone_matrix": ("action_log", state.milestone_updates),
    "stream_run_status_counts": ("run_log", state.run_status_updates),
    "stream_latest_file_per_pillar": ("generated_files", state.latest_file_updates),
}


def _run_aggregate(spark: SparkSession, base_dir: str, job: str, root: str, available_now: bool
                   ) -> tuple[state.StateTarget, StreamingQuery]:
    table, build = AGGREGATES[job]
    source, glob = stream_source(spark, base_dir, table)
    target = state.StateTarget.below(root)
    stream = build(ingest.file_stream(spark, source, table, glob))
    return target, state.run_aggregate(stream, target, available_now)


def stream_milestone_matrix(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    target, _ = _run_aggregate(spark, base_dir, "stream_milestone_matrix",
                               root or fresh_folder(spark, "milestone_stream"), True)
    return state.milestone_table(spark, target, Tables(spark, base_dir).account_map)


def stream_run_status_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    target, _ = _run_aggregate(spark, base_dir, "stream_run_status_counts",
                               root or fresh_folder(spark, "run_status_stream"), True)
    return state.run_status_table(spark, target)


def stream_latest_file_per_pillar(spark: SparkSession, base_dir: str,
                                  root: str | None = None) -> DataFrame:
    target, _ = _run_aggregate(spark, base_dir, "stream_latest_file_per_pillar",
                               root or fresh_folder(spark, "file_stream"), True)
    return state.latest_file_table(spark, target)


def start_stream(spark: SparkSession, job: str, base_dir: str, root: str) -> StreamingQuery:
    """Start a stream job continuously (30-second micro-batches) and return the running query.

    ``job`` is one of the loaders (``ingest_landing_upload``, ``ingest_price_upload``,
    ``ingest_customer_shares``, ``stream_landing_uploads``, ``stream_action_log_ingest``), ``stream_publish_targets``,
    ``stream_overdue_runs``, or one of the aggregates (``stream_milestone_matrix``, ``stream_run_status_counts``,
    ``stream_latest_file_per_pillar``). Stop it with ``query.stop()``; starting it
    again with the same ``root`` resumes where it stopped. The tables are then
    read with ``ingest.ingested`` or the ``state`` readers on ``root``.
    """
    uploads = {"ingest_landing_upload": "landing_targets", "stream_landing_uploads": "landing_targets",
               "ingest_price_upload": "product_prices", "ingest_customer_shares": "customer_shares"}
    if job in uploads:
        return _run_upload(spark, base_dir, uploads[job], root, False)[1]
    if job == "stream_action_log_ingest":
        return _run_actions(spark, base_dir, root, False)[1]
    if job == "stream_publish_targets":
        return _run_publishing(spark, base_dir, root, False)[2]
    if job == "stream_overdue_runs":
        return _run_overdue(spark, base_dir, root, False)
    if job in AGGREGATES:
        return _run_aggregate(spark, base_dir, job, root, False)[1]
    raise ValueError(f"{job} is not a stream job")
