"""Workflow state: submissions per pillar and planning period, and generation runs.

State changes arrive in batches (a DataFrame of requests) and are merged with
joins, so one job records any number of submissions or run outcomes. Each
operator returns the whole new table; ``targetflow.sources.store`` writes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from targetflow.functions.codes import lower_is
from targetflow.functions.joins import broadcast_if_small
from targetflow.operators.directory import planning_accounts

# Readiness scope for the omni-channel group: pillars starting with this prefix, plus these names.
OMNI_PREFIX = "OMNI"
OMNI_EXTRA = ("DOUYIN",)
RUNNING = "running"
RUN_KEYS = ["uid", "pillar", "snapshot"]


def is_omni(pillar: Column | str = "pillar") -> Column:
    p = F.col(pillar) if isinstance(pillar, str) else pillar
    return p.startswith(OMNI_PREFIX) | p.isin(list(OMNI_EXTRA))


def upsert_submissions(submissions: DataFrame, pillars: DataFrame, planning_period: str | None
                       ) -> DataFrame:
    """Set (pillar, planning_period) submitted for each distinct non-NULL pillar of the batch.

    Existing rows of those keys are replaced by one submitted row, missing ones
    are added, and every other row is unchanged; applying a batch twice gives
    the same table.
    """
    batch = (pillars.select(F.col("pillar").cast("string").alias("pillar"))
             .filter(F.col("pillar").isNotNull()).distinct()
             .select("pillar", F.lit(1).cast("int").alias("is_submit"),
                     F.lit(planning_period).cast("string").alias("snapshot")))
    keys = batch.select(F.col("pillar").alias("_b_pillar"), F.col("snapshot").alias("_b_snapshot"))
    same_key = (F.col("pillar") == F.col("_b_pillar")) & F.col("snapshot").eqNullSafe(F.col("_b_snapshot"))
    kept = submissions.join(broadcast_if_small(keys), same_key, "left_anti")
    return kept.unionByName(batch)


def _readiness_columns(submitted: Column, pillars: Column) -> list[Column]:
    submitted = submitted.cast("long")
    return [submitted.alias("submitted"), pillars.cast("long").alias("pillars"),
            (submitted == pillars).alias("ready")]


def submission_readiness(submissions: DataFrame, planning_period: str | None,
                         omni_only: bool = False) -> DataFrame:
    """One row: submitted flags against distinct pillars with a row for the period.

    Pillars without a row cannot block readiness; no rows gives NULL.
    """
    rows = submissions.filter(F.col("snapshot") == F.lit(planning_period))
    if omni_only:
        rows = rows.filter(is_omni())
    return rows.agg(*_readiness_columns(F.sum("is_submit"), F.count_distinct("pillar"))).select(
        F.lit(planning_period).cast("string").alias("planning_period"),
        "submitted", "pillars", "ready")


def readiness_by_snapshot(submissions: DataFrame) -> DataFrame:
    """Readiness of scope ALL and OMNI_ALL for every snapshot, from one aggregation."""
    omni = is_omni()
    per_snapshot = (submissions.filter(F.col("snapshot").isNotNull()).groupBy("snapshot")
                    .agg(F.sum("is_submit").alias("_all_sub"),
                         F.count_distinct("pillar").alias("_all_n"),
                         F.sum(F.when(omni, F.col("is_submit"))).alias("_omni_sub"),
                         F.count_distinct(F.when(omni, F.col("pillar"))).alias("_omni_n")))

    def scope(name: str, sub: str, n: str) -> Column:
        return F.struct(F.lit(name).alias("scope"), *_readiness_columns(F.col(sub), F.col(n)))

    return per_snapshot.select("snapshot", F.inline(F.array(
        scope("ALL", "_all_sub", "_all_n"), scope("OMNI_ALL", "_omni_sub", "_omni_n"))))


def missing_submissions(account_map: DataFrame, submissions: DataFrame,
                        planning_period: str | None) -> DataFrame:
    """Planning accounts not submitted for the period: 'no_row' or 'not_submitted'."""
    state = (submissions.filter(F.col("snapshot") == F.lit(planning_period)).groupBy("pillar")
             .agg(F.max(F.coalesce(F.col("is_submit") == 1, F.lit(False))).alias("_submitted")))
    accounts = planning_accounts(account_map, keep_null=False)
    joined = accounts.join(state, "pillar", "left")
    return (joined.filter(~F.coalesce(F.col("_submitted"), F.lit(False)))
            .select("pillar", F.lit(planning_period).cast("string").alias("planning_period"),
                    F.when(F.col("_submitted").isNull(), F.lit("no_row"))
                    .otherwise(F.lit("not_submitted")).alias("state")))


def new_runs(starts: DataFrame, start_time: dt.datetime, first_id: int) -> DataFrame:
    """Running rows for a batch of starts, with ids from ``first_id`` upwards.

    Ids add a distributed unique offset (``monotonically_increasing_id``) to
    ``first_id``, so no single task numbers the batch; they are unique but not
    consecutive.
    """
    return starts.select(
        (F.lit(first_id) + F.monotonically_increasing_id()).cast("long").alias("run_id"),
        F.col("pillar").cast("string"), F.col("uid").cast("string"),
        F.lit(RUNNING).alias("status"), F.lit(None).cast("string").alias("status_code"),
        F.col("snapshot").cast("string"),
        F.lit(start_time.isoformat(sep=" ")).cast("timestamp_ntz").alias("insert_dt"))


def next_run_id(run_log: DataFrame) -> int:
    return (run_log.agg(F.max("run_id")).first()[0] or 0) + 1


def start_runs(run_log: DataFrame, starts: DataFrame, start_time: dt.datetime) -> DataFrame:
    """The run log with one running row appended per start (no duplicate check)."""
    return run_log.unionByName(new_runs(starts, start_time, next_run_id(run_log)))


def finish_runs(run_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every running row of an outcome's (uid, pillar, snapshot) takes its status and code.

    Keys compare exactly and NULL keys never match; finished rows keep their
    values, and run_id and insert_dt never change. One outcome per key is used.
    """
    batch = (outcomes.dropDuplicates(RUN_KEYS)
             .select(*[F.col(k).alias(f"_o_{k}") for k in RUN_KEYS],
                     F.col("status").alias("_o_status"), F.col("status_code").alias("_o_code")))
    cond = [F.col(k) == F.col(f"_o_{k}") for k in RUN_KEYS]
    joined = run_log.join(broadcast_if_small(batch), cond, "left")
    hit = F.col("_o_uid").isNotNull() & F.coalesce(lower_is("status", RUNNING), F.lit(False))
    return joined.select(
        "run_id", "pillar", "uid",
        F.when(hit, F.col("_o_status")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_o_code")).otherwise(F.col("status_code")).alias("status_code"),
        "snapshot", "insert_dt")


def active_runs(run_log: DataFrame, pillar: str) -> DataFrame:
    """Running rows of one pillar, any user or snapshot."""
    return run_log.filter((F.col("pillar") == F.lit(pillar)) & lower_is("status", RUNNING))


def with_first_outcome(runs: DataFrame) -> DataFrame:
    """Running rows of a run log with ``outcome_dt``, the time of the first outcome at or after them.

    An outcome is any other row of the same user, pillar and snapshot; NULL keys have none. Rows are
    ordered within an hour only, and hours are linked through their first outcomes, so a key that
    holds much of the log is spread over many tasks.
    """
    rows = runs.withColumns({"_start": F.coalesce(lower_is("status", RUNNING), F.lit(False)),
                             "_hour": F.col("insert_dt").cast("string").substr(1, 13)})
    has_key = F.lit(True)
    for key in [*RUN_KEYS, "insert_dt"]:
        has_key = has_key & F.col(key).isNotNull()
    outcome = F.when(~F.col("_start"), F.col("insert_dt"))
    hour = [*RUN_KEYS, "_hour"]
    keyed = rows.filter(has_key)
    # Without a frame, a window includes all rows of the same time.
    same_hour = F.min(outcome).over(Window.partitionBy(*hour).orderBy(F.desc("insert_dt")))
    starts = keyed.withColumn("_same_hour", same_hour).filter("_start")
    later_hours = Window.partitionBy(*RUN_KEYS).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    later = keyed.groupBy(*hour).agg(F.min(outcome).alias("_first")).select(
        *hour, F.min("_first").over(later_hours).alias("_later"))
    found = starts.join(later, hour).withColumn("outcome_dt", F.coalesce("_same_hour", "_later"))
    alone = rows.filter(~has_key & F.col("_start")).withColumn("outcome_dt", F.lit(None).cast("timestamp_ntz"))
    columns = [*runs.columns, "outcome_dt"]
    return found.select(*columns).unionByName(alone.select(*columns))
