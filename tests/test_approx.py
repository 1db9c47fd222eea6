import math

import pytest
from pyspark.sql import functions as F

from targetflow.operators import analytics
from targetflow.plans import jobs
from targetflow.sources.tables import read_table
from tests.compare import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_within_tolerance(spark, folder):
    base = data_dir(folder)
    log, cal = read_table(spark, base, "action_log"), read_table(spark, base, "fiscal_calendar")
    approx = {(r["fiscal_period"], r["pillar"]): (r["actions"], r["users"])
              for r in analytics.approx_distinct_users(log, cal).collect()}
    exact = {(r["fiscal_period"], r["pillar"]): (r["a"], r["u"]) for r in
             analytics.labelled_actions(log, cal).groupBy("fiscal_period", "pillar")
             .agg(F.count(F.lit(1)).alias("a"), F.count_distinct("uid").alias("u")).collect()}
    assert approx.keys() == exact.keys()
    for key, (actions, users) in approx.items():
        assert actions == exact[key][0]
        assert abs(users - exact[key][1]) <= max(2, 0.05 * exact[key][1])


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_tolerance(spark, folder):
    pub = read_table(spark, data_dir(folder), "published_targets")
    got = analytics.approx_gsv_quantiles(pub).collect()
    values = {}
    for r in pub.filter(F.col("gsv").isNotNull()).select("pillar", "snapshot", "gsv").collect():
        values.setdefault((r["pillar"], r["snapshot"]), []).append(float(r["gsv"]))
    assert len(got) == len(values)
    for r in got:
        data = sorted(values[(r["pillar"], r["snapshot"])])
        n = len(data)
        assert r["rows"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(data) if v == value]
            assert any(abs(rank - target) <= slack for rank in ranks), (r, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_users_of_any_range_of_periods(spark, folder):
    base = data_dir(folder)
    log, cal = read_table(spark, base, "action_log"), read_table(spark, base, "fiscal_calendar")
    users, counts = {}, {}
    for r in analytics.labelled_actions(log, cal).collect():
        if r.pillar is not None and r.fiscal_period is not None:
            users.setdefault(r.pillar, {}).setdefault(r.fiscal_period, set()).add(r.uid)
            counts[r.pillar, r.fiscal_period] = counts.get((r.pillar, r.fiscal_period), 0) + 1
    expected = {}
    for pillar, periods in users.items():
        for first in periods:
            for last in (p for p in periods if p >= first):
                inside = [p for p in periods if first <= p <= last]
                distinct = set().union(*[periods[p] for p in inside]) - {None}
                expected[pillar, first, last] = sum(counts[pillar, p] for p in inside), len(distinct)
    found = {(r.pillar, r.first_period, r.last_period): (r.actions, r.users)
             for r in jobs.active_users_by_period_range(spark, base).collect()}
    assert found.keys() == expected.keys()
    for key, (actions, estimate) in found.items():
        assert actions == expected[key][0]
        assert abs(estimate - expected[key][1]) <= max(2, 0.05 * expected[key][1])
