"""Composite workflow jobs: submit-and-check, and closing a planning cycle end to end."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetflow.operators import fiscal, targets, workflow
from targetflow.plans import defaults as D
from targetflow.session import fresh_folder
from targetflow.sources.store import write_table
from targetflow.sources.tables import Tables, conform, table_path

COMPLETED, COMPLETED_CODE = "completed", "200"


def _batch(spark: SparkSession, pillars: Sequence[str] | DataFrame) -> DataFrame:
    if isinstance(pillars, DataFrame):
        return pillars.select("pillar")
    return spark.createDataFrame([(p,) for p in pillars], "pillar string")


def submit_and_check(spark: SparkSession, base_dir: str, pillars: Sequence[str] | DataFrame,
                     as_of: dt.date | None = None, output_dir: str | None = None) -> DataFrame:
    """Record the batch as submitted, write the table, then report readiness on what was written.

    Two rows: scope 'ALL' and scope 'OMNI_ALL'.
    """
    t = Tables(spark, base_dir)
    as_of = as_of or dt.date.today()
    planning = fiscal.resolve_as_of(t.fiscal_calendar, as_of)[1]
    path = output_dir or fresh_folder(spark, "submissions")
    write_table(workflow.upsert_submissions(t.submissions, _batch(spark, pillars), planning), path)
    updated = conform(spark.read.parquet(path), "submissions")
    everyone = workflow.submission_readiness(updated, planning)
    omni = workflow.submission_readiness(updated, planning, omni_only=True)
    return (everyone.select(F.lit("ALL").alias("scope"), "*")
            .unionByName(omni.select(F.lit("OMNI_ALL").alias("scope"), "*")))


def planning_cycle_close(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                         uid: str = D.CYCLE_UID, run_time: dt.datetime | None = None,
                         output_root: str | None = None) -> DataFrame:
    """Close the planning cycle of ``as_of``.

    1. Check the input window: the newest control row must name the planning
       period. When it does not, nothing is written and every pillar is
       reported as 'window_closed'.
    2. Promote every pillar that uploaded for the planning period.
    3. Log one generation run per promoted pillar, started and completed.
    4. Record those pillars as submitted.

    The new published table, run log and submissions table are written below
    ``output_root``; the result has one row per promoted pillar with what was
    published and recorded for it.
    """
    t = Tables(spark, base_dir)
    as_of = as_of or dt.date.today()
    planning = fiscal.resolve_as_of(t.fiscal_calendar, as_of)[1]
    run_time = run_time or dt.datetime.combine(as_of, dt.time(23, 59, 59))
    window = fiscal.input_window_open(t.input_control, planning).collect()[0]
    pillars = targets.promoted_pillars(t.landing_targets, planning)
    if not window["is_open"]:
        return pillars.select("pillar", F.lit(planning).cast("string").alias("snapshot"),
                              F.lit("window_closed").alias("state"),
                              F.lit(None).cast("long").alias("published_rows"),
                              F.lit(None).cast("decimal(38,8)").alias("published_gsv"),
                              F.lit(None).cast("string").alias("run_status"),
                              F.lit(None).cast("int").alias("is_submit"))

    root = output_root or fresh_folder(spark, "planning_cycle")
    published = targets.promote_all_pillars(t.published_targets, t.landing_targets,
                                            t.product_prices, t.customer_shares, planning)
    write_table(published, table_path(root, "published_targets"))

    starts = pillars.select("pillar", F.lit(uid).alias("uid"),
                            F.lit(planning).cast("string").alias("snapshot"))
    started = workflow.start_runs(t.run_log, starts, run_time)
    outcomes = starts.select("uid", "pillar", "snapshot", F.lit(COMPLETED).alias("status"),
                             F.lit(COMPLETED_CODE).alias("status_code"))
    write_table(workflow.finish_runs(started, outcomes), table_path(root, "run_log"))
    write_table(workflow.upsert_submissions(t.submissions, pillars, planning),
                table_path(root, "submissions"))

    written = Tables(spark, root)
    slice_totals = (written.published_targets.filter(F.col("snapshot") == F.lit(planning))
                    .groupBy("pillar").agg(F.count(F.lit(1)).alias("published_rows"),
                                           F.sum("gsv").cast("decimal(38,8)").alias("published_gsv")))
    started_at = F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz")
    runs = (written.run_log.filter((F.col("uid") == F.lit(uid)) & (F.col("snapshot") == F.lit(planning))
                                   & (F.col("insert_dt") == started_at))
            .groupBy("pillar").agg(F.max("status").alias("run_status")))
    subs = (written.submissions.filter(F.col("snapshot") == F.lit(planning))
            .select("pillar", "is_submit"))
    return (pillars.join(slice_totals, "pillar", "left").join(runs, "pillar", "left")
            .join(subs, "pillar", "left")
            .select("pillar", F.lit(planning).cast("string").alias("snapshot"),
                    F.lit("closed").alias("state"),
                    F.coalesce("published_rows", F.lit(0)).cast("long").alias("published_rows"),
                    "published_gsv", "run_status", "is_submit"))
