"""Report generation runs without an outcome in time, while the run log streams in.

Every micro-batch is added to a stored log. Time is that of the log: its end is the newest entry so
far. A run becomes due when the end passes its time limit, or on arrival if the end was past it
already, so it is examined in exactly one micro-batch and reported there if it has no outcome yet.
Only log rows from the earliest run examined onwards are read for that, found by time through the
statistics of the sorted files.

An outcome may arrive late and clear a report. ``overdue_runs`` therefore holds the reports against
all outcomes that have arrived, which gives the same rows whatever order the log came in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from targetflow.operators.workflow import RUNNING, with_first_outcome
from targetflow.sources.tables import SCHEMAS
from targetflow.streaming.ingest import query_id, start_batches

LIMIT = dt.timedelta(hours=24)
LOG = StructType([*SCHEMAS["run_log"].fields]).add("batch_id", LongType())
END = "log_end timestamp_ntz, batch_id long"


def _checkpoint(root: str) -> str:
    return f"{root}/checkpoint"


def stored(spark: SparkSession, root: str, part: str, schema: StructType | str = LOG) -> DataFrame:
    """What the stream with progress below ``root`` has written: its log, reports or ends."""
    return spark.read.schema(schema).parquet(f"{root}/{part}/{query_id(spark, _checkpoint(root))}")


def _late(limit: dt.timedelta) -> Column:
    """The first outcome came after the limit, or has not come."""
    return F.col("outcome_dt").isNull() | (F.col("outcome_dt") > F.col("insert_dt") + F.lit(limit))


def run_overdue_reports(runs: DataFrame, root: str, limit: dt.timedelta = LIMIT,
                        available_now: bool = True) -> StreamingQuery:
    """Store a stream of run log rows below ``root`` and report runs as they become overdue.

    A micro-batch that is repeated after a stop replaces what it had written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = query_id(spark, _checkpoint(root))

        def put(df: DataFrame, part: str) -> None:
            df.write.mode("overwrite").parquet(f"{root}/{part}/{own}/batch_id={batch_id}")

        put(batch.sortWithinPartitions("insert_dt"), "log")
        log = stored(spark, root, "log").filter(F.col("batch_id") <= batch_id)
        new = F.col("batch_id") == batch_id
        first, newest = log.filter(new).agg(F.min("insert_dt"), F.max("insert_dt")).first()
        try:
            before = stored(spark, root, "ends", END).filter(F.col("batch_id") < batch_id).agg(F.max("log_end")).first()[0]
        except AnalysisException:  # the first micro-batch
            before = None
        times = [t for t in (before, newest) if t is not None]
        end = max(times) if times else None
        if end is not None:
            earliest = min(t for t in (first, before and before - limit) if t is not None)
            due = F.col("insert_dt") < F.lit(end - limit)
            if before is not None:
                due = due & (new | (F.col("insert_dt") >= F.lit(before - limit)))
            examined = with_first_outcome(log.filter(F.col("insert_dt") >= F.lit(earliest))).filter(due)
            put(examined.filter(_late(limit)).select(*SCHEMAS["run_log"].fieldNames()), "reports")
        put(spark.createDataFrame([(end,)], "log_end timestamp_ntz"), "ends")
    return start_batches(runs, write, _checkpoint(root), available_now)


def overdue_runs(spark: SparkSession, root: str, limit: dt.timedelta = LIMIT) -> DataFrame:
    """Every reported run that still has no outcome within the limit, with its first later outcome."""
    try:
        reports = stored(spark, root, "reports")
    except AnalysisException:  # nothing has arrived
        reports = spark.createDataFrame([], LOG)
        return _report(with_first_outcome(reports), limit)
    outcomes = stored(spark, root, "log").filter(~F.coalesce(F.lower("status") == RUNNING, F.lit(False)))
    return _report(with_first_outcome(reports.unionByName(outcomes)), limit)


def _report(runs: DataFrame, limit: dt.timedelta) -> DataFrame:
    return runs.filter(_late(limit)).select("run_id", "pillar", "uid", "snapshot", F.col("insert_dt").alias("started"), "outcome_dt")
