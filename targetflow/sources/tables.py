"""Schemas of the planning tables and a reader that enforces them.

Every table is a Parquet dataset named ``<name>.parquet`` below a base folder
(one file or a folder of files). Reads go through ``read_table`` so that column
types are fixed even if an upload wrote, say, an integer where a long belongs;
a cast to the type already stored is removed by the optimizer, so filters and
column pruning still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()
TS = TimestampNTZType()
MONEY_IN = DecimalType(18, 2)
MONEY_OUT = DecimalType(29, 8)
FRACTION = DecimalType(9, 6)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TARGET_COLUMNS = [
    "pillar", "customer", "category_code", "bag_size", "animal_species", "gsv",
    "product_type", "volume", "year", "period", "target_period", "insert_time", "snapshot",
]


def _target_schema(gsv_type: DecimalType) -> StructType:
    types = {"gsv": gsv_type, "volume": D, "year": I, "insert_time": TS}
    return _struct(*[(c, types.get(c, S)) for c in TARGET_COLUMNS])


SCHEMAS: dict[str, StructType] = {
    "fiscal_calendar": _struct(("date", DateType()), ("p_year", I), ("p_value", I)),
    "account_map": _struct(("ka_name", S), ("tab_name", S), ("ka_manager_uid", S),
                           ("type", I), ("index", I)),
    "landing_targets": _target_schema(MONEY_IN),
    "published_targets": _target_schema(MONEY_OUT),
    "product_prices": _struct(("customer", S), ("category_code", S), ("year", I),
                              ("period", S), ("price", MONEY_IN)),
    "customer_shares": _struct(("customer", S), ("period", S), ("snapshot", S),
                               ("percent", FRACTION)),
    "submissions": _struct(("pillar", S), ("is_submit", I), ("snapshot", S)),
    "run_log": _struct(("run_id", L), ("pillar", S), ("uid", S), ("status", S),
                       ("status_code", S), ("snapshot", S), ("insert_dt", TS)),
    "action_log": _struct(("action_id", L), ("pillar", S), ("action", S), ("module", S),
                          ("uid", S), ("create_dt", TS)),
    "generated_files": _struct(("pillar", S), ("p_year", I), ("p_period", S), ("p_file", S),
                               ("insert_time", TS)),
    "file_registry": _struct(("file_name", S), ("meta_name", S), ("insert_dt", TS)),
    "input_control": _struct(("current_period", S), ("insert_dt", TS)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the table's columns in schema order, cast to the schema types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS[name].fields])


# Tables that jobs add to, each load or generation in a folder of its own below the table's.
LOADED = {"landing_targets", "product_prices", "customer_shares", "action_log", "run_log", "generated_files"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", str(name in LOADED).lower())
    return conform(reader.parquet(table_path(base_dir, name)), name)


class Tables:
    """Lazy accessor for the tables of one base folder: ``Tables(spark, d).landing_targets``.

    Each table is opened once per accessor, so a job that uses a table in
    several branches lists its files once.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.base_dir, name)
        return self._opened[name]


def stream_source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter under which new files of a table arrive.

    A table stored as a folder of files streams from that folder; a table
    stored as a single file streams from its parent folder, filtered to the
    file's name.
    """
    path = table_path(base_dir, name)
    # With a schema, as the folder may still be empty.
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))
    if single:
        return base_dir.rstrip("/"), f"{name}.parquet"
    return path, None
