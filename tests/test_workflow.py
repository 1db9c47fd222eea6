import datetime as dt
import glob

from pyspark.sql import functions as F

from targetflow.operators import workflow
from targetflow.sources.tables import SCHEMAS
from tests.rows import same_rows

T = dt.datetime(2026, 3, 1, 8, 0)


def subs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["submissions"])


def runs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["run_log"])


def test_upsert_inserts_sets_and_is_idempotent(spark):
    table = subs(spark, [("VET", 0, "2026P02"), ("D2C", 0, "2026P01"), ("OMNI_A", 1, "2026P02")])
    batch = spark.createDataFrame([("VET",), ("GROCERY",), ("GROCERY",), (None,)], "pillar string")
    once = workflow.upsert_submissions(table, batch, "2026P02")
    got = sorted((r["pillar"], r["is_submit"], r["snapshot"]) for r in once.collect())
    assert got == [("D2C", 0, "2026P01"), ("GROCERY", 1, "2026P02"), ("OMNI_A", 1, "2026P02"),
                   ("VET", 1, "2026P02")]
    assert same_rows(once, workflow.upsert_submissions(once, batch, "2026P02"))


def test_readiness_true_false_and_empty(spark):
    ready = workflow.submission_readiness(subs(spark, [("A", 1, "S"), ("B", 1, "S")]), "S").collect()[0]
    assert (ready["submitted"], ready["pillars"], ready["ready"]) == (2, 2, True)
    not_ready = workflow.submission_readiness(subs(spark, [("A", 1, "S"), ("B", 0, "S")]), "S").collect()[0]
    assert not_ready["ready"] is False
    empty = workflow.submission_readiness(subs(spark, [("A", 1, "T")]), "S").collect()[0]
    assert (empty["submitted"], empty["pillars"], empty["ready"]) == (None, 0, None)


def test_omni_scope_is_case_sensitive(spark):
    table = subs(spark, [("OMNI_A", 1, "S"), ("omni_b", 0, "S"), ("DOUYIN", 1, "S"), ("VET", 0, "S")])
    row = workflow.submission_readiness(table, "S", omni_only=True).collect()[0]
    assert (row["submitted"], row["pillars"], row["ready"]) == (2, 2, True)
    by_snapshot = {r["scope"]: r["ready"] for r in workflow.readiness_by_snapshot(table).collect()}
    assert by_snapshot == {"ALL": False, "OMNI_ALL": True}


def test_finish_runs_changes_only_running_rows(spark):
    log = runs(spark, [(1, "VET", "u1", "running", None, "S", T), (2, "VET", "u1", "Running", None, "S", T),
                       (3, "VET", "u1", "completed", "200", "S", T), (4, None, "u1", "running", None, "S", T),
                       (5, "VET", "u2", "running", None, "S", T)])
    outcomes = spark.createDataFrame([("u1", "VET", "S", "failed", "500")],
                                     "uid string, pillar string, snapshot string, status string, status_code string")
    got = {r["run_id"]: (r["status"], r["status_code"]) for r in workflow.finish_runs(log, outcomes).collect()}
    assert got == {1: ("failed", "500"), 2: ("failed", "500"), 3: ("completed", "200"),
                   4: ("running", None), 5: ("running", None)}


def test_start_runs_appends_unique_ids(spark):
    log = runs(spark, [(7, "VET", "u1", "completed", "200", "S", T)])
    starts = spark.createDataFrame([("VET", "u1", "S"), ("VET", "u1", "S"), ("D2C", "u2", "S")],
                                   "pillar string, uid string, snapshot string").repartition(3)
    out = workflow.start_runs(log, starts, T).collect()
    ids = [r["run_id"] for r in out]
    assert len(out) == 4 and len(set(ids)) == 4 and min(ids) == 7
    assert sum(1 for r in out if r["status"] == "running" and r["status_code"] is None) == 3


def test_missing_submissions_states(spark):
    accounts = spark.createDataFrame([("VET", "t", "m", 1, 1), ("D2C", "t", "m", 1, 2), ("OMNI_A", "t", "m", 1, 3),
                                      ("GROCERY", "t", "m", 2, 4)], SCHEMAS["account_map"])
    table = subs(spark, [("VET", 1, "S"), ("D2C", 0, "S")])
    got = {r["pillar"]: r["state"] for r in workflow.missing_submissions(accounts, table, "S").collect()}
    assert got == {"D2C": "not_submitted", "OMNI_A": "no_row"}


def test_append_started_runs_keeps_existing_files(spark, scratch):
    from targetflow.plans import jobs
    from targetflow.sources.store import write_table
    log = runs(spark, [(7, "VET", "u1", "completed", "200", "S", T)])
    folder = f"{scratch}/run_log"
    write_table(log, folder)
    starts = spark.createDataFrame([("VET", "u1", "S"), ("D2C", "u2", "S")],
                                   "pillar string, uid string, snapshot string")
    appended = jobs.append_started_runs(spark, folder, starts, T)
    assert appended.count() == 2
    table = spark.read.parquet(folder).collect()
    assert len(table) == 3 and len({r["run_id"] for r in table}) == 3
    assert {r["run_id"] for r in table if r["status"] == "running"} == {r["run_id"] for r in appended.collect()}


def test_start_time_is_kept_as_wall_clock(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        log = runs(spark, [(1, "VET", "u1", "completed", "200", "S", T)])
        starts = spark.createDataFrame([("VET", "u1", "S")], "pillar string, uid string, snapshot string")
        out = workflow.start_runs(log, starts, dt.datetime(2026, 12, 31, 12, 0)).collect()
        assert {r["insert_dt"] for r in out if r["run_id"] > 1} == {dt.datetime(2026, 12, 31, 12, 0)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_upsert_is_idempotent_without_a_planning_period(spark):
    table = subs(spark, [("VET", 1, "2026P02")])
    batch = spark.createDataFrame([("VET",)], "pillar string")
    once = workflow.upsert_submissions(table, batch, None)
    twice = workflow.upsert_submissions(once, batch, None)
    assert once.count() == 2 and same_rows(once, twice)


def test_finish_runs_in_place_rewrites_only_named_snapshots(spark, small_dir, scratch):
    from targetflow.plans import jobs
    from targetflow.sources.tables import read_table
    log = read_table(spark, small_dir, "run_log")
    table = f"{scratch}/run_log"
    jobs.write_run_log(spark, log, table)
    running = log.filter(F.lower("status") == "running").filter(F.col("snapshot") == "2026P12")
    outcomes = (running.select("uid", "pillar", "snapshot").distinct()
                .withColumn("status", F.lit("failed")).withColumn("status_code", F.lit("500")))
    outcomes = spark.createDataFrame(outcomes.collect(), outcomes.schema)
    other_files = sorted(p for p in glob.glob(f"{table}/snapshot=2026P11/*.parquet"))
    updated = jobs.finish_runs_in_place(spark, table, outcomes)
    assert same_rows(updated, workflow.finish_runs(log, outcomes))
    assert sorted(glob.glob(f"{table}/snapshot=2026P11/*.parquet")) == other_files
