"""Writing planning tables.

Two ways to publish a new state:

* ``write_table`` writes a whole new table version to a folder that does not
  exist yet. Jobs that read a table and produce its next state use it, since
  Spark cannot overwrite a path that the same plan is reading.
* ``overwrite_partition`` replaces one slice of a table partitioned on disk
  (for example ``snapshot=.../pillar=...``) with a static ``INSERT OVERWRITE``.
  Spark clears exactly that partition, even when the new rows are empty, and
  leaves every other partition untouched, so a promotion rewrites one slice,
  not the table. Rerunning it with the same rows gives the same table.

Both assume a single writer per table; plain Parquet offers no transactions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    return write_table(df, path, partition_by, mode="append")


def _sql_literal(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _insert_overwrite(spark: SparkSession, rows: DataFrame, table_dir: str,
                      static: dict[str, str], dynamic: Sequence[str], mode: str) -> None:
    if any(v is None for v in static.values()):
        raise ValueError("partition values must not be NULL")
    view, source = f"_target_{uuid.uuid4().hex}", f"_rows_{uuid.uuid4().hex}"
    inference = "spark.sql.sources.partitionColumnTypeInference.enabled"
    inferred = spark.conf.get(inference)
    spark.conf.set(inference, "false")  # folder names are text: '007' is not 7
    try:
        spark.sql(f"CREATE TEMPORARY VIEW {view} USING parquet OPTIONS (path {_sql_literal(table_dir)})")
    finally:
        spark.conf.set(inference, inferred)
    data_columns = [c for c in spark.table(view).columns if c not in static and c not in dynamic]
    rows.select(*data_columns, *dynamic).createOrReplaceTempView(source)
    spec = ", ".join([f"{k} = {_sql_literal(v)}" for k, v in static.items()] + list(dynamic))
    columns = ", ".join(f"`{c}`" for c in [*data_columns, *dynamic])
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {view} PARTITION ({spec}) SELECT {columns} FROM {source}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.catalog.dropTempView(view)
        spark.catalog.dropTempView(source)


def overwrite_partition(spark: SparkSession, rows: DataFrame, table_dir: str,
                        partition: dict[str, str]) -> None:
    """Replace the partition ``partition`` of a partitioned Parquet table with ``rows``.

    ``rows`` holds the table's data columns (partition columns are ignored if
    present). Partition values must not be NULL. The partition is emptied when
    ``rows`` is empty.
    """
    _insert_overwrite(spark, rows, table_dir, partition, (), "static")


def overwrite_present_partitions(spark: SparkSession, rows: DataFrame, table_dir: str,
                                 static: dict[str, str], dynamic: Sequence[str]) -> None:
    """Replace, below ``static``, every partition that ``rows`` has values for, in one job.

    Partitions with no rows in ``rows`` are left as they are; empty them with
    ``overwrite_partition``.
    """
    _insert_overwrite(spark, rows, table_dir, static, dynamic, "dynamic")


def replace_slices(spark: SparkSession, rows: DataFrame, slices: DataFrame, table_dir: str) -> None:
    """Replace the partitions named by ``slices`` with ``rows``; those without rows are emptied.

    The columns of ``slices`` are the table's partition columns. All partitions with rows are
    replaced by one job; one that has to be emptied takes a small job of its own. The table may
    still be without any row.
    """
    keys = slices.columns
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(table_dir)
    held = spark.read.schema(rows.schema).parquet(table_dir)
    for emptied in slices.join(rows, keys, "left_anti").join(held, keys, "left_semi").toLocalIterator():
        overwrite_partition(spark, rows.limit(0), table_dir, emptied.asDict())
