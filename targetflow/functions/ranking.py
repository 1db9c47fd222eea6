"""Per-group "latest row" and "position in order" without putting a group in one task.

A pillar or customer can hold a large share of all rows. A window partitioned by
that key would send the whole group to a single task, so these helpers avoid it:

* ``latest_by`` reduces each group with ``max(struct(...))``, an ordinary
  aggregate that Spark combines map-side before the shuffle.
* ``positions_within`` range-partitions on (group, order) so a hot group is cut
  into several balanced partitions, numbers rows inside each partition, and adds
  the row counts of the group's earlier partitions (a small table with one row
  per group and partition). The numbered rows are checkpointed once, so the
  counts and the rows come from the same computation and the input is read and
  shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from targetflow.session import ensure_checkpoint_dir


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              payload: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row greatest in ``order`` (fields compared left to right, NULL lowest).

    Returns the key columns, the order columns and the payload columns of that row.
    """
    fields = [*order, *[p for p in payload if p not in order]]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def positions_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``keys`` following ``order``.

    Group keys may be NULL; a NULL key forms its own group. Rows that tie on
    every ordering field get consecutive positions in an arbitrary order. With
    no keys the whole input is one group: the rows are still numbered across
    all partitions, and only the count table (one row per partition) is
    gathered in one place to compute the offsets.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = (df.repartitionByRange(n, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_row_id", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftrightunsigned("_row_id", 33)))
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    # Per (group, partition): how many rows, and the id of the first one.
    counts = ranged.groupBy(*keys, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first_id"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    renamed = offsets.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                             F.col("_part").alias("_key_part"), "_offset", "_first_id")
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = ranged.join(renamed, cond + [F.col("_part") == F.col("_key_part")], "inner")
    position = (F.col("_row_id") - F.col("_first_id") + F.col("_offset") + 1).cast("int")
    return joined.select(*df.columns, position.alias(name))
