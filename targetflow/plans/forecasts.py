"""Generate the forecast files of a planning cycle, with its run log and file catalogue in step.

Each step is written before the next begins:

1. a running run per pillar in the run log,
2. each pillar's published targets, in a folder of its own,
3. an entry in the file catalogue for every folder that is complete,
4. the outcome of each run: completed, or failed where the folder isn't complete.

All pillars are written by one Spark job. If it fails, the last two steps still run before the error
is reported, so no run stays open and no partial file is listed. If the application itself is lost,
``finish_generation`` takes these steps later, from what is on disk.

A generation adds folders of its own to the tables' folders, so other rows are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from targetflow.operators import fiscal, workflow
from targetflow.plans import defaults as D
from targetflow.session import fresh_folder
from targetflow.sources.store import write_table
from targetflow.sources.tables import SCHEMAS, TARGET_COLUMNS, Tables, conform, table_path

PLAN = "pillar string, snapshot string, p_year int, p_period string, p_file string, rows long, gsv decimal(38,8)"


def _pillar_key() -> Column:
    """Folder-safe form of a pillar, which may hold any character."""
    return F.hex(F.encode("pillar", "utf-8"))


def _slice(published: DataFrame, snapshot: str) -> DataFrame:
    return published.filter((F.col("snapshot") == F.lit(snapshot)) & F.col("pillar").isNotNull())


def plan_files(published: DataFrame, snapshot: str, folder: str) -> DataFrame:
    """One row per pillar with targets in the snapshot: the path of its file, its rows and gsv."""
    return (_slice(published, snapshot).groupBy("pillar", "snapshot")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("gsv").cast("decimal(38,8)").alias("gsv"))
            .select("pillar", "snapshot", F.substring("snapshot", 1, 4).cast("int").alias("p_year"),
                    F.substring("snapshot", 5, 3).alias("p_period"),
                    F.concat(F.lit(f"{folder}/pillar_key="), _pillar_key()).alias("p_file"), "rows", "gsv"))


def write_files(published: DataFrame, snapshot: str, folder: str) -> None:
    """Write each pillar's targets to its folder; many tasks share a large pillar."""
    rows = _slice(published, snapshot).select(*TARGET_COLUMNS, _pillar_key().alias("pillar_key"))
    write_table(rows.repartitionByRange("pillar_key", "customer", "target_period"), folder, ["pillar_key"])


def complete_files(spark: SparkSession, plan: DataFrame, folder: str) -> DataFrame:
    """The planned files that hold all their rows."""
    # The parent folder exists even if no file was written.
    files = (spark.read.schema(SCHEMAS["published_targets"]).option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").parquet(folder.rsplit("/", 1)[0])
             .filter(F.col("_metadata.file_path").contains(f"{folder.rsplit('/', 1)[1]}/pillar_key=")))
    written = files.groupBy(F.col("pillar").alias("_pillar")).agg(F.count(F.lit(1)).alias("_rows"))
    return plan.join(written, (F.col("pillar") == F.col("_pillar")) & (F.col("rows") == F.col("_rows"))).drop("_pillar", "_rows")


def _paths(output_dir: str, generation: str) -> dict[str, str]:
    root = f"{output_dir.rstrip('/')}/forecasts/{generation}"
    return {"plan": f"{root}/plan", "starts": f"{root}/starts", "files": f"{root}/files",
            "log": f"{table_path(output_dir, 'run_log')}/{generation}",
            "catalogue": f"{table_path(output_dir, 'generated_files')}/{generation}"}


def finish_generation(spark: SparkSession, output_dir: str, generation: str,
                      time: dt.datetime | None = None) -> DataFrame:
    """List a generation's complete files and set the outcome of its runs; return the listed files.

    It may be repeated, also after a stop at any point: both steps replace what they wrote before.
    """
    paths = _paths(output_dir, generation)
    plan = spark.read.schema(PLAN).parquet(paths["plan"])
    done = complete_files(spark, plan, paths["files"])
    stamp = F.lit((time or dt.datetime.now()).isoformat(sep=" ")).cast("timestamp_ntz")
    conform(done.withColumn("insert_time", stamp), "generated_files").write.mode("overwrite").parquet(paths["catalogue"])
    listed = spark.read.schema(SCHEMAS["generated_files"]).parquet(paths["catalogue"]).select("p_file")
    done = plan.join(listed, "p_file", "left_semi").select(*plan.columns)
    ended = done.select(F.col("pillar").alias("_pillar"))
    starts = spark.read.schema(SCHEMAS["run_log"]).parquet(paths["starts"])
    finished = F.col("_pillar").isNotNull()
    log = (starts.join(ended, F.col("pillar") == F.col("_pillar"), "left")
           .withColumn("status", F.when(finished, "completed").otherwise("failed"))
           .withColumn("status_code", F.when(finished, "200").otherwise("500")))
    conform(log, "run_log").write.mode("overwrite").parquet(paths["log"])
    return done


def generate_forecast_files(spark: SparkSession, base_dir: str, uid: str = D.CYCLE_UID, as_of: dt.date | None = None,
                            output_dir: str | None = None, time: dt.datetime | None = None) -> DataFrame:
    """Write the published targets of the planning period of ``as_of`` (today unless given) as files, one per pillar.

    Files, catalogue entries and runs go below ``output_dir``, a folder of tables such as ``base_dir``
    itself, or a new folder when omitted. Returns one row per file with its pillar, period, path, rows
    and gsv; without published targets nothing is written and the result is empty.
    """
    t = Tables(spark, base_dir)
    as_of, time = as_of or dt.date.today(), time or dt.datetime.now()
    snapshot = fiscal.resolve_as_of(t.fiscal_calendar, as_of)[1]
    if snapshot is None:
        raise ValueError(f"date {as_of.isoformat()} has no planning period")
    output_dir, generation = output_dir or fresh_folder(spark, "forecast_files"), f"generation-{uuid.uuid4().hex}"
    paths = _paths(output_dir, generation)
    write_table(plan_files(t.published_targets, snapshot, paths["files"]), paths["plan"])
    plan = spark.read.schema(PLAN).parquet(paths["plan"])
    if plan.isEmpty():
        return plan
    top = t.run_log.agg(F.max("run_id")).first()[0] or 0
    starts = workflow.new_runs(plan.withColumn("uid", F.lit(uid)), time, top + 1)
    write_table(conform(starts, "run_log"), paths["starts"])
    write_table(spark.read.schema(SCHEMAS["run_log"]).parquet(paths["starts"]), paths["log"])
    try:
        write_files(t.published_targets, snapshot, paths["files"])
    except Exception:
        finish_generation(spark, output_dir, generation)
        raise
    return finish_generation(spark, output_dir, generation)
