"""Keep the published targets current while upload files arrive.

Every micro-batch is validated and stored like any upload. Then each (pillar, snapshot) slice it
touched is promoted anew from all rows stored so far, and replaces its partition of the published
table. A slice is thus always the promotion of the rows that have arrived, whatever files they came
in and in whatever order; a batch that is repeated after a stop stores and publishes the same rows.

Stored rows are sorted by snapshot and pillar, so reading the touched slices skips most of the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from targetflow.functions.joins import broadcast_if_small
from targetflow.operators import targets
from targetflow.session import fresh_folder
from targetflow.sources.store import replace_slices, write_table
from targetflow.sources.tables import SCHEMAS, conform
from targetflow.streaming.ingest import IngestTarget, batch_folder, start_batches, write_batch

# Partition columns of the published table.
SLICE = ["snapshot", "pillar"]


def stored_targets(spark: SparkSession, target: IngestTarget) -> DataFrame:
    """All upload rows accepted so far."""
    return (spark.read.schema(SCHEMAS["landing_targets"]).option("recursiveFileLookup", "true")
            .parquet(target.accepted_dir))


def publish_slices(spark: SparkSession, landing: DataFrame, slices: DataFrame, prices: DataFrame, shares: DataFrame,
                   published_dir: str) -> None:
    """Promote the given (snapshot, pillar) slices of ``landing`` into a partitioned published table."""
    staged = fresh_folder(spark, "published_slices")
    write_table(slices.select(*SLICE).distinct(), f"{staged}/slices")
    slices = spark.read.parquet(f"{staged}/slices")
    first, last = slices.agg(F.min("snapshot"), F.max("snapshot")).first()
    if first is None:
        return
    # The range reaches the scan and skips files of other snapshots.
    own = landing.filter(F.col("snapshot").between(first, last)).join(broadcast_if_small(slices), SLICE, "left_semi")
    write_table(targets.replaced_rows(own, prices, shares), f"{staged}/rows")
    rows = conform(spark.read.parquet(f"{staged}/rows"), "published_targets")
    replace_slices(spark, rows, slices, published_dir)


def run_publishing(validated: DataFrame, target: IngestTarget, published_dir: str, prices: DataFrame, shares: DataFrame,
                   available_now: bool = True) -> StreamingQuery:
    """Store and publish a stream of validated uploads; with ``available_now`` until every file is in."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, batch_id, target)
        arrived = spark.read.schema(SCHEMAS["landing_targets"]).parquet(f"{target.accepted_dir}/{batch_folder(spark, batch_id, target)}")
        publish_slices(spark, stored_targets(spark, target), arrived, prices, shares, published_dir)
    return start_batches(validated, write, target.checkpoint_dir, available_now)


def published_state(landing: DataFrame, published: DataFrame) -> DataFrame:
    """Per uploaded slice: accepted rows, published rows and their gsv."""
    accepted = landing.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("accepted_rows"))
    totals = published.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("published_rows"),
                                           F.sum("gsv").cast("decimal(38,8)").alias("published_gsv"))
    return (accepted.join(totals, SLICE, "left").fillna(0, ["published_rows"])
            .select("pillar", "snapshot", "accepted_rows", "published_rows", "published_gsv"))
