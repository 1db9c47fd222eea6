import datetime as dt
import random

from targetflow.plans import sql, streams
from targetflow.sources.tables import read_table
from targetflow.streaming import overdue
from tests.compare import diff
from tests.rows import T0, frame, same_rows
from tests.test_streaming import arrive, split_into_files


def run(run_id, hours, status="running", uid="u1", pillar="VET", snapshot="2026P03"):
    return run_id, pillar, uid, status, None, snapshot, None if hours is None else T0 + dt.timedelta(hours=hours)


def test_limit_ties_and_nulls(spark, scratch):
    rows = [run(1, 0), run(2, 24, "failed"),                            # exactly at the limit
            run(3, 30), run(4, 54.5, None),                             # half an hour late; no status is an outcome
            run(5, 60, "RUNNING", uid="u2"), run(6, 60, "done", uid="u2"),  # at the same time
            run(7, 10, uid=None), run(8, 10, "done", uid=None),         # NULL matches nothing
            run(9, None), run(10, 76), run(11, 100, "done", uid="u3")]  # the log ends exactly 24 hours after run 10
    frame(spark, "run_log", rows).write.parquet(f"{scratch}/run_log.parquet")
    found = {r.run_id: r.outcome_dt for r in streams.stream_overdue_runs(spark, scratch).collect()}
    assert found == {3: T0 + dt.timedelta(hours=54.5), 7: None}


def test_any_order_of_arrival_gives_the_same_runs_each_reported_once(spark, small_dir, scratch):
    log = read_table(spark, small_dir, "run_log")
    whole = streams.stream_overdue_runs(spark, small_dir)
    assert whole.count() > 0
    for seed in (1, 2):
        base, root = f"{scratch}/{seed}", f"{scratch}/{seed}/out"
        files = split_into_files(spark, log if seed == 1 else log.orderBy("insert_dt"), f"{scratch}/{seed}-files", 4)
        random.Random(seed).shuffle(files)
        for file in files:
            arrive([file], f"{base}/run_log.parquet")
            found = streams.stream_overdue_runs(spark, base, root)
        assert same_rows(found, whole)
        reports = overdue.stored(spark, root, "reports")
        assert reports.count() == reports.select("run_id").distinct().count() >= whole.count()


def test_other_limits(spark, odd_dir):
    statement = sql.render("stream_overdue_runs").replace("24 HOUR", "2 HOUR")
    assert diff(streams.stream_overdue_runs(spark, odd_dir, limit=dt.timedelta(hours=2)), statement, odd_dir) is None
