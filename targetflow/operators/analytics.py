"""Summaries planners read: landing and published totals, run outcomes, user activity.

Every report is a grouped aggregate with map-side combining, so a hot pillar or
customer only costs one partial row per task before the shuffle. Approximate
reports use HyperLogLog++ and Greenwald-Khanna sketches, which also merge
map-side and stay small however many rows a group holds.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from targetflow.functions.ranking import latest_by
from targetflow.functions.spread import spread
from targetflow.operators.fiscal import label_by_day

MONEY_SUM = "decimal(38,8)"
# Relative standard deviation of the distinct-user estimate and rank accuracy of quantiles.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
# A stored sketch of users has 2 ** SKETCH_BITS registers; its relative standard error is about 1.1%.
SKETCH_BITS = 13


def landing_upload_inventory(landing: DataFrame) -> DataFrame:
    future = F.coalesce(F.col("target_period") > F.col("snapshot"), F.lit(False))
    return landing.groupBy("pillar", "snapshot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(future, F.lit(1))).alias("future_rows"),
        F.count_distinct("customer").alias("customers"),
        F.sum("gsv").alias("gsv"),
        F.min("insert_time").alias("first_insert"), F.max("insert_time").alias("last_insert"))


def published_slice_summary(published: DataFrame) -> DataFrame:
    return published.groupBy("pillar", "snapshot", "target_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer").alias("customers"),
        F.sum("gsv").cast(MONEY_SUM).alias("gsv"),
        F.sum("volume").alias("volume"))


def run_outcome_summary(run_log: DataFrame) -> DataFrame:
    return run_log.groupBy("pillar", "snapshot", F.lower("status").alias("status")).agg(
        F.count(F.lit(1)).alias("runs"), F.max("insert_dt").alias("last_dt"))


def latest_run_per_pillar(run_log: DataFrame) -> DataFrame:
    """The newest run per pillar (ties by greatest run_id), reduced map-side."""
    rows = run_log.filter(F.col("pillar").isNotNull() & F.col("insert_dt").isNotNull())
    best = latest_by(rows, ["pillar"], ["insert_dt", "run_id"],
                     ["uid", "status", "status_code", "snapshot"])
    return best.select("run_id", "pillar", "uid", "status", "status_code", "snapshot", "insert_dt")


def labelled_actions(action_log: DataFrame, calendar: DataFrame) -> DataFrame:
    return label_by_day(action_log, F.to_date("create_dt"), calendar, ("fiscal_period",))


def user_activity_by_period(action_log: DataFrame, calendar: DataFrame) -> DataFrame:
    rows = labelled_actions(action_log.select("pillar", "action", "uid", "create_dt"), calendar)
    return rows.groupBy("fiscal_period", "pillar", F.lower("action").alias("action")).agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("uid").alias("users"))


def approx_distinct_users(action_log: DataFrame, calendar: DataFrame,
                          rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = labelled_actions(action_log.select("pillar", "uid", "create_dt"), calendar)
    return rows.groupBy("fiscal_period", "pillar").agg(
        F.count(F.lit(1)).alias("actions"),
        F.approx_count_distinct("uid", rsd).alias("users"))


def user_summaries(action_log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per pillar and fiscal period, the number of actions and a sketch of the users behind them.

    Sketches of several periods merge into one that counts a user of all of them once.
    """
    rows = labelled_actions(action_log.select("pillar", "uid", "create_dt"), calendar)
    return rows.dropna(subset=["pillar", "fiscal_period"]).groupBy("pillar", "fiscal_period").agg(
        F.count(F.lit(1)).alias("actions"), F.hll_sketch_agg("uid", F.lit(SKETCH_BITS)).alias("users"))


def users_in_ranges(summaries: DataFrame) -> DataFrame:
    """Actions and estimated distinct users of each pillar in every range of its periods.

    Ranges with the same first period are built up period by period, so each needs one more merge.
    """
    first = summaries.select("pillar", F.col("fiscal_period").alias("first_period"))
    ranges = first.join(summaries, "pillar").filter(F.col("first_period") <= F.col("fiscal_period"))
    so_far = Window.partitionBy("pillar", "first_period").orderBy("fiscal_period")
    return ranges.select("pillar", "first_period", F.col("fiscal_period").alias("last_period"),
                         F.sum("actions").over(so_far).alias("actions"),
                         F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)).alias("users"))


def approx_gsv_quantiles(published: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    value = F.col("gsv").cast("double")
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return (published.filter(F.col("gsv").isNotNull())
            .groupBy("pillar", "snapshot")
            .agg(F.count(value).alias("rows"), q.alias("_q"))
            .select("pillar", "snapshot", "rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def top_customers_by_gsv(published: DataFrame, k: int = 10) -> DataFrame:
    """Per (pillar, snapshot) the k customers with the largest summed gsv.

    Totals are one row per customer, so the ranking window only sees those;
    Spark also limits each window group before the sort.
    """
    totals = (published.filter(F.col("pillar").isNotNull() & F.col("snapshot").isNotNull()
                               & F.col("customer").isNotNull())
              .groupBy("pillar", "snapshot", "customer")
              .agg(F.sum("gsv").cast(MONEY_SUM).alias("gsv")))
    w = Window.partitionBy("pillar", "snapshot").orderBy(F.col("gsv").desc_nulls_last(),
                                                         F.col("customer").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("pillar", "snapshot", "rank", "customer", "gsv"))


def snapshot_target_changes(published: DataFrame, snapshot_a: str, snapshot_b: str) -> DataFrame:
    """gsv and volume per (pillar, customer, target period) in two snapshots, in one aggregation."""
    rows = published.filter(F.col("snapshot").isin(snapshot_a, snapshot_b))
    in_a, in_b = F.col("snapshot") == F.lit(snapshot_a), F.col("snapshot") == F.lit(snapshot_b)
    sums = rows.groupBy("pillar", "customer", "target_period").agg(
        F.sum(F.when(in_a, F.col("gsv"))).cast(MONEY_SUM).alias("gsv_a"),
        F.sum(F.when(in_a, F.col("volume"))).alias("volume_a"),
        F.sum(F.when(in_b, F.col("gsv"))).cast(MONEY_SUM).alias("gsv_b"),
        F.sum(F.when(in_b, F.col("volume"))).alias("volume_b"))
    zero = F.lit(0).cast(MONEY_SUM)
    change = (F.coalesce("gsv_b", zero) - F.coalesce("gsv_a", zero)).cast(MONEY_SUM)
    return sums.withColumn("gsv_change", change)


def published_gsv_revisions(published: DataFrame) -> DataFrame:
    """Per (pillar, customer, target period) and snapshot: gsv, and the change from the snapshot before.

    Totals are aggregated first (map-side), so the window per key only sees
    one row per snapshot that published the key, however many rows it held.
    NULL keys group together; a key's first snapshot has no previous values.
    """
    keys = ["pillar", "customer", "target_period"]
    totals = (published.filter(F.col("snapshot").isNotNull())
              .groupBy(*keys, "snapshot")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("gsv").cast(MONEY_SUM).alias("gsv")))
    before = Window.partitionBy(*keys).orderBy("snapshot")
    return totals.select(
        *keys, "snapshot", "rows", "gsv",
        F.lag("snapshot").over(before).alias("previous_snapshot"),
        F.lag("gsv").over(before).alias("previous_gsv"),
    ).withColumn("gsv_change", (F.col("gsv") - F.col("previous_gsv")).cast(MONEY_SUM))


# Published rows a task; it holds up to sixteen sums for each.
SUBTOTAL_ROWS = 100_000
SUBTOTAL_FIELDS = ["pillar", "product_type", "animal_species", "target_period"]


def target_subtotals(published: DataFrame) -> DataFrame:
    """Rows, customers, gsv and volume of every snapshot at each level of SUBTOTAL_FIELDS.

    A level is a subset of the fields, named in ``level``; fields outside it are NULL, like values
    that are NULL themselves. All rows of a customer in a snapshot meet in one task, which sums them by
    all fields, repeats these sums for the sixteen levels and adds them up, so that customers are
    counted without another shuffle.
    """
    keys = ["snapshot", "customer"]
    rows = published.select(*keys, *SUBTOTAL_FIELDS, "gsv", "volume").withColumn("product_type", F.lower("product_type"))

    def sums(df: DataFrame, *by: str) -> DataFrame:
        return df.groupBy(*by).agg(F.sum("rows").alias("rows"), F.sum("gsv").cast(MONEY_SUM).alias("gsv"), F.sum("volume").alias("volume"))
    finest = sums(spread(rows.withColumn("rows", F.lit(1)), *keys, rows=published.count(), rows_per_task=SUBTOTAL_ROWS),
                  *keys, *SUBTOTAL_FIELDS)
    levels = [",".join(fields) for size in range(len(SUBTOTAL_FIELDS) + 1) for fields in combinations(SUBTOTAL_FIELDS, size)]
    repeated = finest.withColumn("level", F.explode(F.array(*map(F.lit, levels)))).withColumns(
        {c: F.when(F.array_contains(F.split("level", ","), c), F.col(c)) for c in SUBTOTAL_FIELDS})
    by_customer = sums(repeated, *keys, "level", *SUBTOTAL_FIELDS)
    return by_customer.groupBy("snapshot", "level", *SUBTOTAL_FIELDS).agg(
        F.sum("rows").alias("rows"), F.count("customer").alias("customers"),
        F.sum("gsv").cast(MONEY_SUM).alias("gsv"), F.sum("volume").alias("volume"))
