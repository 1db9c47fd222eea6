"""Load arriving upload files into a table, quarantining rows that fail validation.

``load_table_files`` reads new files of one table from a folder with the table's
schema, tags each row with ``reject_reason`` (NULL when accepted), and per
micro-batch writes accepted rows to the table folder and rejected rows, with
their reason, to the quarantine folder. ``run_ingest`` with ``available_now``
loads whatever arrived since the last run and stops; without it the query
keeps running and picks up files as they land.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from targetflow.functions.spread import ROWS_PER_TASK, spread
from targetflow.operators.fiscal import label_by_day
from targetflow.operators.quality import landing_reject_reason, price_reject_reason, share_reject_reason
from targetflow.session import fresh_folder
from targetflow.sources.tables import SCHEMAS, conform

REASON = "reject_reason"
# Files per micro-batch, so a large backlog is loaded in bounded batches rather than one.
MAX_FILES_PER_TRIGGER = 1000
ACTION_COLUMNS = ["action_id", "pillar", "action", "module", "uid", "create_dt"]


@dataclass(frozen=True)
class IngestTarget:
    """Where one ingest job keeps its output and progress.

    ``cluster_by`` sorts each task's accepted rows by key columns before they
    are written. Every Parquet row group then spans few key values, so a
    reader's filter on those keys (pushed to the scan) skips the other row
    groups by their min/max statistics. Sorting within tasks adds few files,
    unlike partition folders, which would make each task write one small file
    per key it meets. Only large batches are shuffled, into tasks of bounded size.
    """

    accepted_dir: str
    quarantine_dir: str
    checkpoint_dir: str
    cluster_by: tuple[str, ...] = ()

    @classmethod
    def below(cls, root: str, cluster_by: tuple[str, ...] = ()) -> "IngestTarget":
        return cls(f"{root}/accepted", f"{root}/quarantine", f"{root}/checkpoint", cluster_by)


# Promotion reads landing rows one (snapshot, pillar) slice at a time.
LANDING_CLUSTERING = ("snapshot", "pillar")


def file_stream(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream of the rows of files arriving in ``source_dir``, read with the table schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(source_dir), table)


def query_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that a stream keeps for as long as it resumes from this checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]


def batch_folder(spark: SparkSession, batch_id: int, target: IngestTarget) -> str:
    """Name of the folder that holds a micro-batch's rows."""
    return f"load-{query_id(spark, target.checkpoint_dir)}-{batch_id}"


def write_batch(batch: DataFrame, batch_id: int, target: IngestTarget) -> None:
    """Write a micro-batch's accepted and rejected rows to their folders.

    Each batch has a folder of its own, named for the stream and the batch: a
    replayed batch replaces its own rows only, and rows that were in the table
    before, or that other loaders add, stay. The names hold no ``=``, so they
    are no partition folders; read the table with ``recursiveFileLookup``.

    The two writes each read the batch's files again instead of caching the
    batch: re-reading compressed Parquet costs less than caching every row,
    and validation is deterministic, so both passes see the same reasons.
    """
    accepted = batch.filter(F.col(REASON).isNull()).drop(REASON)
    if target.cluster_by:
        # A task of a large file would sort millions of rows at once.
        rows = batch.count()
        if rows > ROWS_PER_TASK:
            accepted = spread(accepted, *accepted.columns, rows=rows)
        accepted = accepted.sortWithinPartitions(*target.cluster_by)
    folder = batch_folder(batch.sparkSession, batch_id, target)
    accepted.write.mode("overwrite").parquet(f"{target.accepted_dir}/{folder}")
    (batch.filter(F.col(REASON).isNotNull())
     .write.mode("overwrite").parquet(f"{target.quarantine_dir}/{folder}"))


def start_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str,
                  available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Hand every micro-batch to ``write``; with ``available_now`` wait until all input is handled."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_ingest(validated: DataFrame, target: IngestTarget, available_now: bool = True,
               query_name: str | None = None) -> StreamingQuery:
    """Start the ingest query; with ``available_now`` wait until it has loaded every file."""
    return start_batches(validated, lambda batch, batch_id: write_batch(batch, batch_id, target),
                         target.checkpoint_dir, available_now, query_name)


def ingested(spark: SparkSession, target: IngestTarget, columns: Sequence[str],
             schema: StructType | None = None) -> DataFrame:
    """The table (reason NULL) and the quarantined rows, as one DataFrame.

    With ``schema`` (the table's columns and types) the files are read with
    those types rather than the ones found in their footers.
    """
    def read(folder: str, extra: list[StructField]) -> DataFrame:
        reader = spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(StructType([*schema.fields, *extra]))
        return reader.parquet(folder)

    accepted = read(target.accepted_dir, []).withColumn(REASON, F.lit(None).cast("string"))
    rejected = read(target.quarantine_dir, [StructField(REASON, StringType())])
    return accepted.select(*columns, REASON).unionByName(rejected.select(*columns, REASON))


def validate(rows: DataFrame, reason: Column) -> DataFrame:
    return rows.withColumn(REASON, reason)


def landing_upload_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    rows = file_stream(spark, source_dir, "landing_targets", file_glob, max_files_per_trigger)
    return validate(rows, landing_reject_reason())


def price_upload_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    rows = file_stream(spark, source_dir, "product_prices", file_glob, max_files_per_trigger)
    return validate(rows, price_reject_reason())


def share_upload_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    rows = file_stream(spark, source_dir, "customer_shares", file_glob, max_files_per_trigger)
    return validate(rows, share_reject_reason())


def action_stream(spark: SparkSession, source_dir: str, calendar: DataFrame,
                  file_glob: str | None = None,
                  max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Actions labelled with the fiscal period of their day; late rows are ordinary rows.

    The calendar is a static table joined to every micro-batch (broadcast).
    Rows without a time or pillar are quarantined.
    """
    rows = file_stream(spark, source_dir, "action_log", file_glob, max_files_per_trigger)
    labelled = label_by_day(rows, F.to_date("create_dt"), calendar, ("fiscal_period",))
    reason = (F.when(F.col("create_dt").isNull(), F.lit("no_time"))
              .when(F.col("pillar").isNull(), F.lit("no_pillar")))
    return validate(labelled.select(*ACTION_COLUMNS, "fiscal_period"), reason)


def load_table_files(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
                     target: IngestTarget | None = None) -> DataFrame:
    """Load the files of ``table`` that arrived in ``source_dir`` since the last run; return the table.

    For a query that keeps running, see ``targetflow.plans.streams.start_stream``.
    """
    streams = {"landing_targets": landing_upload_stream, "product_prices": price_upload_stream,
               "customer_shares": share_upload_stream}
    clustering = LANDING_CLUSTERING if table == "landing_targets" else ()
    target = target or IngestTarget.below(fresh_folder(spark, f"ingest_{table}"), clustering)
    run_ingest(streams[table](spark, source_dir, file_glob), target, available_now=True)
    return ingested(spark, target, SCHEMAS[table].fieldNames(), SCHEMAS[table])
