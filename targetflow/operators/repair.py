"""Repairs of planning tables: replaced or repeated uploads, and submission flags lost from the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from targetflow.functions.codes import lower_is
from targetflow.operators.fiscal import label_by_day
from targetflow.sources.tables import TARGET_COLUMNS

SUBMIT_ACTION, SUBMIT_MODULE = "submit", "pdmr"
# What an upload may change about a target without naming another one.
VERSION_COLUMNS = ["gsv", "volume", "insert_time"]


def is_named(customer: str = "customer", snapshot: str = "snapshot"):
    """The landing row names a target; without a customer or snapshot it does not."""
    return F.col(customer).isNotNull() & F.col(snapshot).isNotNull()


def target_versions(landing: DataFrame) -> DataFrame:
    """Named landing rows, each once, with how many of them stay, were replaced or are repeats.

    A target keeps the rows of its newest upload, each value once. Equal rows are counted before
    they are sent, so a target uploaded very often takes one row per version, not per upload.
    """
    versions = landing.filter(is_named()).groupBy(*TARGET_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    names = [F.lower("product_type") if c == "product_type" else F.col(c) for c in TARGET_COLUMNS if c not in VERSION_COLUMNS]
    age = F.rank().over(Window.partitionBy(*names).orderBy(F.col("insert_time").desc_nulls_last()))
    copy = F.row_number().over(Window.partitionBy(*names, *VERSION_COLUMNS).orderBy("product_type"))
    ranked = versions.withColumns({"_newest": age == 1, "_first": copy == 1})
    kept = F.when(F.col("_newest") & F.col("_first"), 1).otherwise(0).cast("long")
    return ranked.select(*TARGET_COLUMNS, "rows", kept.alias("kept"),
                         F.when(F.col("_newest"), 0).otherwise(F.col("rows")).alias("replaced"),
                         F.when(F.col("_newest"), F.col("rows") - kept).otherwise(0).alias("repeated"))


def retirement_summary(versions: DataFrame, unnamed: DataFrame) -> DataFrame:
    """Rows and gsv of every (pillar, snapshot) before and after older and repeated rows are removed."""
    stay = unnamed.groupBy("pillar", "snapshot", "gsv").agg(F.count(F.lit(1)).alias("rows")).select(
        "pillar", "snapshot", "gsv", "rows", F.col("rows").alias("kept"), F.lit(0).alias("replaced"), F.lit(0).alias("repeated"))
    rows = versions.select(*stay.columns).unionByName(stay)

    def total(count: str):
        value = F.when(F.col(count) > 0, F.col("gsv") * F.col(count).cast("decimal(18,0)"))
        return F.sum(value).cast("decimal(38,2)")

    return rows.groupBy("pillar", "snapshot").agg(
        F.sum("rows").alias("old_rows"), F.sum("replaced").cast("long").alias("replaced_rows"),
        F.sum("repeated").cast("long").alias("repeated_rows"), F.sum("kept").alias("new_rows"),
        total("rows").alias("old_gsv"), total("kept").alias("new_gsv"))


def restored_submissions(submissions: DataFrame, action_log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every submission row as the action log says it should be, beside its old flag and the evidence.

    A logged submission sets the flag of its pillar and planning period, and adds the row if it is
    missing. Flags that no logged submission explains stay and are named 'unlogged'.
    """
    logged = action_log.filter(lower_is("action", SUBMIT_ACTION) & lower_is("module", SUBMIT_MODULE)
                               & F.col("pillar").isNotNull()).select("pillar", "create_dt")
    logged = (label_by_day(logged, F.to_date("create_dt"), calendar, ("planning_period",))
              .filter(F.col("planning_period").isNotNull())
              .groupBy("pillar", F.col("planning_period").alias("snapshot"))
              .agg(F.count(F.lit(1)).alias("_logged"), F.max("create_dt").alias("last_logged")))
    rows = submissions.withColumnRenamed("is_submit", "old_is_submit").withColumn("_held", F.lit(True))
    both = rows.join(logged, ["pillar", "snapshot"], "full").withColumn("logged", F.coalesce("_logged", F.lit(0)))
    submitted = F.coalesce(F.col("old_is_submit") == 1, F.lit(False))
    state = (F.when(F.col("_held").isNull(), "added").when((F.col("logged") > 0) & ~submitted, "set")
             .when((F.col("logged") == 0) & submitted, "unlogged").otherwise("unchanged"))
    return both.select("pillar", "snapshot",
                       F.when(F.col("logged") > 0, 1).otherwise(F.col("old_is_submit")).cast("int").alias("is_submit"),
                       "old_is_submit", "logged", "last_logged", state.alias("state"))
