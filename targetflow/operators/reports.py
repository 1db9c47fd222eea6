"""Activity, milestone and file-catalogue reports.

Lists per account are inherently one row per account; they are built with
partial aggregation (``collect_list`` combines map-side) and offered in a flat
form with positions for accounts whose lists are too long for one row. The
flat positions come from ``positions_within``, which never puts a whole
account in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetflow.functions.codes import lower_in, lower_is
from targetflow.functions.joins import broadcast_if_small
from targetflow.functions.ranking import latest_by, positions_within
from targetflow.operators.directory import planning_accounts
from targetflow.operators.fiscal import label_by_day

# Workflow milestones: output column and the action name that records it (compared ignoring case).
MILESTONES = (("sa_upload", "SA Upload"), ("mkt_upload", "MKT Upload"),
              ("pdmr_generate", "PDMR Generate"), ("submit", "submit"))
SUBMIT_ACTION = "submit"
WORKFLOW_MODULE = "pdmr"
DEFAULT_FILE_LABEL = "GSV Forecast table"
ENTRY_ORDER = ("date", "message", "uid", "status_code")


def submit_actions(action_log: DataFrame) -> DataFrame:
    return action_log.filter(lower_is("action", SUBMIT_ACTION) & lower_is("module", WORKFLOW_MODULE))


def activity_entries(run_log: DataFrame, action_log: DataFrame, planning_period: str | None
                     ) -> DataFrame:
    """Runs of the planning period and all submissions, as (pillar, message, date, uid, status_code)."""
    runs = run_log.filter(F.col("snapshot") == F.lit(planning_period)).select(
        "pillar", F.col("status").alias("message"), F.col("insert_dt").alias("date"), "uid",
        F.col("status_code").cast("string").alias("status_code"))
    submits = submit_actions(action_log).select(
        "pillar", F.lit(SUBMIT_ACTION).alias("message"), F.col("create_dt").alias("date"), "uid",
        F.lit("").alias("status_code"))
    return runs.unionByName(submits)


def activity_timeline(entries: DataFrame) -> DataFrame:
    """One row per account with its entries ordered by date, message, uid, code (NULLs first)."""
    grouped = entries.groupBy("pillar").agg(
        F.sort_array(F.collect_list(F.struct(*ENTRY_ORDER))).alias("_sorted"))
    shaped = F.transform("_sorted", lambda e: F.struct(
        e["message"].alias("message"), e["date"].alias("date"), F.col("pillar").alias("pillar"),
        e["uid"].alias("uid"), e["status_code"].alias("status_code")))
    return grouped.select("pillar", shaped.alias("entries"))


def activity_timeline_flat(entries: DataFrame) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in ENTRY_ORDER]
    ranked = positions_within(entries, ["pillar"], order)
    return ranked.select("pillar", "position", "message", "date", "uid", "status_code")


def milestone_matrix(account_map: DataFrame, action_log: DataFrame) -> DataFrame:
    """Latest time of each milestone per planning account; a pivot as conditional maxima."""
    names = [name.lower() for _, name in MILESTONES]
    actions = action_log.filter(F.lower("action").isin(names) & F.col("pillar").isNotNull())
    latest = actions.groupBy(F.col("pillar").alias("_pillar")).agg(
        *[F.max(F.when(lower_is("action", name), F.col("create_dt"))).alias(col)
          for col, name in MILESTONES])
    accounts = planning_accounts(account_map)
    joined = accounts.join(latest, F.col("pillar") == F.col("_pillar"), "left")
    return joined.select("pillar", *[col for col, _ in MILESTONES])


def latest_submission_rows(action_log: DataFrame) -> DataFrame:
    """All submissions at each pillar's greatest time (ties kept).

    The per-pillar maximum is a small aggregate joined back on (pillar, time),
    so a busy pillar's rows are never gathered into one task.
    """
    rows = submit_actions(action_log).filter(
        F.col("pillar").isNotNull() & F.col("create_dt").isNotNull())
    latest = rows.groupBy(F.col("pillar").alias("_pillar")).agg(F.max("create_dt").alias("_latest"))
    return rows.join(latest, (F.col("pillar") == F.col("_pillar"))
                     & (F.col("create_dt") == F.col("_latest")), "left_semi")


def latest_submissions_flat(action_log: DataFrame) -> DataFrame:
    return latest_submission_rows(action_log).select(
        "pillar", "action_id", F.lit(SUBMIT_ACTION).alias("message"),
        F.col("create_dt").alias("date"), "uid")


def latest_submissions(action_log: DataFrame) -> DataFrame:
    rows = latest_submissions_flat(action_log)
    grouped = rows.groupBy("pillar").agg(
        F.sort_array(F.collect_list(F.struct("uid", "message", "date"))).alias("_sorted"))
    shaped = F.transform("_sorted", lambda e: F.struct(
        e["message"].alias("message"), e["date"].alias("date"), F.col("pillar").alias("pillar"),
        e["uid"].alias("uid")))
    return grouped.select("pillar", shaped.alias("entries"))


def _sorted_files(column: str = "p_file"):
    """Sorted list of a column keeping NULLs (first): collect structs, then unwrap."""
    return F.transform(F.sort_array(F.collect_list(F.struct(F.col(column).alias("f")))),
                       lambda e: e["f"])


def file_tree_flat(generated_files: DataFrame) -> DataFrame:
    grouped = generated_files.groupBy("pillar", "p_year", "p_period").agg(
        _sorted_files().alias("files"))
    return grouped.withColumn("file_count", F.size("files").cast("long"))


def file_tree(generated_files: DataFrame) -> DataFrame:
    """pillar -> {year -> {period -> sorted files}}, with '' standing for NULL keys.

    Built bottom-up: files per (pillar, year, period), then a period map per
    (pillar, year), then a year map per pillar.
    """
    keyed = generated_files.select(
        F.coalesce("pillar", F.lit("")).alias("pillar"),
        F.coalesce(F.col("p_year").cast("string"), F.lit("")).alias("_year"),
        F.coalesce("p_period", F.lit("")).alias("_period"), "p_file")
    leaves = keyed.groupBy("pillar", "_year", "_period").agg(_sorted_files().alias("_files"))
    periods = leaves.groupBy("pillar", "_year").agg(
        F.map_from_entries(F.collect_list(F.struct("_period", "_files"))).alias("_periods"))
    return periods.groupBy("pillar").agg(
        F.map_from_entries(F.collect_list(F.struct("_year", "_periods"))).alias("tree"))


def latest_file_per_pillar(generated_files: DataFrame) -> DataFrame:
    """Newest file per pillar; ties by greatest file, then year, then period (NULL lowest)."""
    rows = generated_files.filter(F.col("pillar").isNotNull() & F.col("insert_time").isNotNull())
    best = latest_by(rows, ["pillar"], ["insert_time", "p_file", "p_year", "p_period"])
    return best.select("pillar", "p_year", "p_period", "insert_time", "p_file")


def latest_registered_file(file_registry: DataFrame, label: str = DEFAULT_FILE_LABEL) -> DataFrame:
    """The newest file with the label (exact); ties by greatest name; no row if none."""
    rows = file_registry.filter((F.col("meta_name") == F.lit(label)) & F.col("insert_dt").isNotNull())
    return (rows.orderBy(F.col("insert_dt").desc(), F.col("file_name").desc_nulls_last())
            .select("file_name", "insert_dt").limit(1))


def latest_file_per_label(file_registry: DataFrame) -> DataFrame:
    timed = F.when(F.col("insert_dt").isNotNull(), F.struct("insert_dt", "file_name"))
    return (file_registry.filter(F.col("meta_name").isNotNull()).groupBy("meta_name")
            .agg(F.max(timed).alias("_best"), F.count(F.lit(1)).alias("files"))
            .select("meta_name", F.col("_best.file_name").alias("file_name"),
                    F.col("_best.insert_dt").alias("insert_dt"), "files"))


def missing_generated_files(account_map: DataFrame, generated_files: DataFrame,
                            planning_period: str | None) -> DataFrame:
    """Planning accounts with no generated file for the planning period.

    Files carry their fiscal year and period ('2026', 'P12' for 2026P12). state
    is 'no_files' for an account that never had a file, else
    'none_for_period'; last_insert is its newest file time over all periods.
    One aggregation over the file table, reduced per pillar map-side.
    """
    year = int(planning_period[:4]) if planning_period else None
    period = planning_period[4:] if planning_period else None
    hit = F.coalesce((F.col("p_year") == F.lit(year)) & (F.col("p_period") == F.lit(period)),
                     F.lit(False))
    per_pillar = (generated_files.filter(F.col("pillar").isNotNull())
                  .groupBy(F.col("pillar").alias("_pillar"))
                  .agg(F.max(hit).alias("_has"), F.max("insert_time").alias("last_insert")))
    accounts = planning_accounts(account_map, keep_null=False)
    joined = accounts.join(per_pillar, F.col("pillar") == F.col("_pillar"), "left")
    return (joined.filter(~F.coalesce(F.col("_has"), F.lit(False)))
            .select("pillar", F.lit(planning_period).cast("string").alias("planning_period"),
                    F.when(F.col("_pillar").isNull(), F.lit("no_files"))
                    .otherwise(F.lit("none_for_period")).alias("state"),
                    "last_insert"))


def outdated_submissions(action_log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per pillar and fiscal period, changes made after the latest submission.

    The latest submission per group is a small aggregate joined back to the
    changes, so a busy pillar's rows are never gathered into one task.
    """
    changes = [name for _, name in MILESTONES if name != SUBMIT_ACTION]
    actions = action_log.filter(F.col("pillar").isNotNull()
                                & lower_in("action", [*changes, SUBMIT_ACTION]))
    dated = label_by_day(actions.select("pillar", "action", "uid", "create_dt"), F.to_date("create_dt"),
                         calendar, ("fiscal_period",)).filter(F.col("fiscal_period").isNotNull())
    group = ["pillar", "fiscal_period"]
    latest = (dated.filter(lower_is("action", SUBMIT_ACTION)).groupBy(*group)
              .agg(F.max("create_dt").alias("last_submit")))
    later = (dated.filter(lower_in("action", changes)).join(latest, group)
             .filter(F.col("create_dt") > F.col("last_submit")))
    return later.groupBy(*group, "last_submit").agg(
        F.count(F.lit(1)).alias("later_changes"), F.min("create_dt").alias("first_change"),
        F.max("create_dt").alias("last_change"), F.count_distinct("uid").alias("users"))


def cycle_status(account_map: DataFrame, landing: DataFrame, published: DataFrame, run_log: DataFrame,
                 generated_files: DataFrame, submissions: DataFrame) -> DataFrame:
    """How far every planning account got in every snapshot: one row per combination.

    Each table is first reduced to one row per pillar and snapshot. Only the
    lists of accounts and of snapshots are combined with each other; the report
    itself has that size.
    """
    key = ["pillar", "snapshot"]

    def runs(status: str) -> Column:
        return F.count_if(lower_is("status", status))

    uploads = landing.filter(F.col("target_period") > F.col("snapshot")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("uploaded_rows"), F.max("insert_time").alias("last_upload"))
    targets = published.groupBy(*key).agg(F.count(F.lit(1)).alias("published_rows"),
                                          F.sum("gsv").cast("decimal(38,8)").alias("published_gsv"))
    generations = run_log.groupBy(*key).agg(runs("running").alias("running_runs"),
                                            runs("completed").alias("completed_runs"))
    files = generated_files.groupBy("pillar", F.concat("p_year", "p_period").alias("snapshot")).agg(
        F.count(F.lit(1)).alias("files"))
    submitted = submissions.filter(F.col("is_submit") == 1).select(*key).distinct().withColumn(
        "submitted", F.lit(True))
    snapshots = (landing.select("snapshot").distinct().union(published.select("snapshot").distinct())
                 .union(run_log.select("snapshot").distinct()).union(submissions.select("snapshot"))
                 .dropna().distinct())
    status = planning_accounts(account_map).crossJoin(snapshots)
    for part in (uploads, targets, generations, files, submitted):
        status = status.join(part, key, "left")
    counts = ["uploaded_rows", "published_rows", "running_runs", "completed_runs", "files"]
    return status.fillna(0, counts).fillna(False, ["submitted"]).select(
        *key, "uploaded_rows", "last_upload", "published_rows", "published_gsv", "running_runs",
        "completed_runs", "files", "submitted")


ORDERED_STEPS = {"upload": ["sa upload", "mkt upload"], "generation": ["pdmr generate"], "submission": ["submit"]}


def milestones_out_of_order(action_log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Accounts and fiscal periods in which targets were generated before any upload, or submitted before a generation.

    Only a generation later than the first upload counts as one that a submission may follow. An equal
    time is not later. There is one row of first times per account and period, so these are joined to
    the log instead of sorting it.
    """
    keys = ["pillar", "fiscal_period"]
    step = None
    for name, actions in ORDERED_STEPS.items():
        found = lower_in("action", actions)
        step = F.when(found, name) if step is None else step.when(found, name)
    rows = (label_by_day(action_log, F.to_date("create_dt"), calendar, ("fiscal_period",))
            .select(*keys, "create_dt", step.alias("step")).dropna(subset=[*keys, "step"]))

    def first(rows: DataFrame, name: str, after: Column) -> DataFrame:
        """Add the first time of a step, of those that meet a condition."""
        times = rows.groupBy(*keys).agg(F.min(F.when((F.col("step") == name) & after, F.col("create_dt"))).alias(f"first_{name}"))
        return rows.join(broadcast_if_small(times), keys)

    timed = first(first(rows, "upload", F.lit(True)), "generation", F.col("create_dt") > F.col("first_upload"))

    def early(name: str, before: str) -> Column:
        return F.count(F.when((F.col("step") == name) & F.coalesce(F.col("create_dt") <= F.col(before), F.lit(True)), F.lit(1)))
    return (timed.groupBy(*keys, "first_upload", "first_generation")
            .agg(early("generation", "first_upload").alias("early_generations"),
                 early("submission", "first_generation").alias("early_submissions"))
            .filter((F.col("early_generations") > 0) | (F.col("early_submissions") > 0)))
