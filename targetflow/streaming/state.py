"""Aggregates kept current as rows stream in: milestones, run counts, newest files.

Each is a streaming ``groupBy`` whose state (one row per key) lives in the
checkpoint, so a restart resumes with the totals already counted. In update
mode every micro-batch emits the keys it changed with their current values;
``foreachBatch`` writes those to ``<query id>/batch_id=<n>`` folders of a changelog.
The current table is the latest change per key that the checkpoint's own query
wrote, which ``current_rows`` reads: a new checkpoint counts all input again, so
changes written from an earlier one no longer apply.
State holds one row per key (pillar, or pillar x snapshot x status), so it
grows with the number of keys, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from targetflow.functions.codes import lower_is
from targetflow.functions.ranking import latest_by
from targetflow.operators.directory import planning_accounts
from targetflow.operators.reports import MILESTONES
from targetflow.streaming.ingest import query_id


@dataclass(frozen=True)
class StateTarget:
    """Changelog folder and checkpoint of one aggregate."""

    changes_dir: str
    checkpoint_dir: str

    @classmethod
    def below(cls, root: str) -> "StateTarget":
        return cls(f"{root}/changes", f"{root}/checkpoint")


def run_aggregate(aggregated: DataFrame, target: StateTarget,
                  available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in update mode, writing each batch's changed keys.

    A replayed batch overwrites its own folder, so the changelog never holds a
    batch twice. With ``available_now`` the call returns once all input is in.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        own = query_id(batch.sparkSession, target.checkpoint_dir)
        batch.write.mode("overwrite").parquet(f"{target.changes_dir}/{own}/batch_id={batch_id}")

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", target.checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_rows(spark: SparkSession, target: StateTarget, keys: Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """The latest value of every key in the changelog."""
    changes = (spark.read.parquet(f"{target.changes_dir}/{query_id(spark, target.checkpoint_dir)}")
               .withColumn("batch_id", F.col("batch_id").cast("long")))
    return latest_by(changes, keys, ["batch_id"], values).select(*keys, *values)


def milestone_updates(actions: DataFrame) -> DataFrame:
    """Per pillar, the latest time of each milestone; a max never goes down for late rows."""
    names = [name.lower() for _, name in MILESTONES]
    rows = actions.filter(F.lower("action").isin(names) & F.col("pillar").isNotNull())
    return rows.groupBy("pillar").agg(
        *[F.max(F.when(lower_is("action", name), F.col("create_dt"))).alias(col)
          for col, name in MILESTONES])


def milestone_table(spark: SparkSession, target: StateTarget, account_map: DataFrame) -> DataFrame:
    """The current matrix: every planning account with its milestones (NULL if none yet)."""
    cols = [c for c, _ in MILESTONES]
    latest = current_rows(spark, target, ["pillar"], cols).withColumnRenamed("pillar", "_pillar")
    accounts = planning_accounts(account_map)
    return (accounts.join(latest, F.col("pillar") == F.col("_pillar"), "left")
            .select("pillar", *cols))


RUN_KEYS = ["pillar", "snapshot", "status"]


def run_status_updates(runs: DataFrame) -> DataFrame:
    return runs.groupBy("pillar", "snapshot", F.lower("status").alias("status")).agg(
        F.count(F.lit(1)).alias("runs"), F.max("insert_dt").alias("last_dt"))


def run_status_table(spark: SparkSession, target: StateTarget) -> DataFrame:
    return current_rows(spark, target, RUN_KEYS, ["runs", "last_dt"])


FILE_FIELDS = ["insert_time", "p_file", "p_year", "p_period"]


def latest_file_updates(files: DataFrame) -> DataFrame:
    """Newest file per pillar by (time, file, year, period); older late rows never win."""
    rows = files.filter(F.col("pillar").isNotNull() & F.col("insert_time").isNotNull())
    return rows.groupBy("pillar").agg(F.max(F.struct(*FILE_FIELDS)).alias("best")).select(
        "pillar", *[F.col(f"best.{c}").alias(c) for c in FILE_FIELDS])


def latest_file_table(spark: SparkSession, target: StateTarget) -> DataFrame:
    return current_rows(spark, target, ["pillar"], FILE_FIELDS).select(
        "pillar", "p_year", "p_period", "insert_time", "p_file")
