import datetime as dt
import random

from pyspark.sql import functions as F

from targetflow.functions.ranking import positions_within
from targetflow.operators import reports
from targetflow.sources.tables import SCHEMAS

T = dt.datetime(2026, 3, 1, 8, 0)


def actions(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["action_log"])


def test_latest_submissions_keep_ties(spark):
    log = actions(spark, [(1, "VET", "submit", "pdmr", "u2", T), (2, "VET", "Submit", "PDMR", "u1", T),
                          (3, "VET", "submit", "Pdmr", "u3", T - dt.timedelta(days=1)),
                          (4, "VET", "submit", "sa", "u4", T + dt.timedelta(days=1)),
                          (5, None, "submit", "pdmr", "u5", T)])
    flat = sorted(r["action_id"] for r in reports.latest_submissions_flat(log).collect())
    assert flat == [1, 2]
    nested = reports.latest_submissions(log).collect()
    assert [e["uid"] for e in nested[0]["entries"]] == ["u1", "u2"]


def test_latest_file_tie_breaks(spark):
    files = spark.createDataFrame([("VET", 2026, "P01", "b.csv", T), ("VET", 2026, "P02", "a.csv", T),
                                   ("VET", 2026, "P03", None, T), ("VET", 2027, "P01", "z.csv", None)],
                                  SCHEMAS["generated_files"])
    row = reports.latest_file_per_pillar(files).collect()[0]
    assert (row["p_file"], row["p_period"]) == ("b.csv", "P01")


def test_file_tree_keeps_repeats_and_null_keys(spark):
    files = spark.createDataFrame([("VET", 2026, "P01", "b", T), ("VET", 2026, "P01", "b", T),
                                   ("VET", 2026, "P01", "a", T), (None, None, None, "x", T)],
                                  SCHEMAS["generated_files"])
    tree = {r["pillar"]: r["tree"] for r in reports.file_tree(files).collect()}
    assert tree["VET"] == {"2026": {"P01": ["a", "b", "b"]}}
    assert tree[""] == {"": {"": ["x"]}}


def test_milestones_for_idle_and_null_accounts(spark):
    accounts = spark.createDataFrame([("VET", "t", "m", 1, 1), ("IDLE", "t", "m", 1, 2), (None, "t", "m", 1, 3)],
                                     SCHEMAS["account_map"])
    log = actions(spark, [(1, "VET", "sa upload", "x", "u", T), (2, "VET", "SA Upload", "x", "u", T + dt.timedelta(1)),
                          (3, "vet", "submit", "pdmr", "u", T)])
    got = {r["pillar"]: tuple(r)[1:] for r in reports.milestone_matrix(accounts, log).collect()}
    assert got["VET"] == (T + dt.timedelta(1), None, None, None)
    assert got["IDLE"] == (None, None, None, None) and got[None] == (None, None, None, None)


def test_positions_match_brute_force_under_skew(spark):
    rng = random.Random(7)
    # One hot group with most rows, several small ones, a NULL group and exact ties.
    rows = [("HOT", rng.randint(0, 50), rng.choice(["a", "b", None])) for _ in range(3000)]
    rows += [(f"G{i}", rng.randint(0, 5), "a") for i in range(40) for _ in range(rng.randint(1, 9))]
    rows += [(None, 1, "a"), (None, 0, None)]
    df = spark.createDataFrame(rows, "g string, v int, s string")
    order = [F.col("v").asc_nulls_first(), F.col("s").asc_nulls_first()]
    got = positions_within(df, ["g"], order, partitions=7).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["position"], r["v"], "" if r["s"] is None else "~" + r["s"]))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(1, len(items) + 1)), g
        keys = [(v, s) for _, v, s in items]
        assert keys == sorted(keys), g


def test_timeline_keeps_old_submissions_and_orders_entries(spark):
    runs = spark.createDataFrame([(1, "VET", "u1", "running", None, "2026P12", T),
                                  (2, "VET", "u1", "completed", "200", "2026P11", T)],
                                 SCHEMAS["run_log"])
    log = actions(spark, [(9, "VET", "Submit", "PDMR", "u2", T - dt.timedelta(days=400)),
                          (10, "VET", "submit", "sa", "u3", T)])
    entries = reports.activity_entries(runs, log, "2026P12")
    timeline = reports.activity_timeline(entries).collect()[0]["entries"]
    assert [(e["message"], e["uid"], e["status_code"]) for e in timeline] == [
        ("submit", "u2", ""), ("running", "u1", None)]
    flat = reports.activity_timeline_flat(entries).collect()
    assert sorted((r["position"], r["message"]) for r in flat) == [(1, "submit"), (2, "running")]
