"""Accounts of managers, running runs and registered files, with rows written out by hand."""

import datetime as dt

from targetflow.operators import directory, reports, workflow
from targetflow.sources.tables import SCHEMAS
from tests.rows import T0, frame

ACCOUNTS = [("VET", "Vet", "m1", 1, 2), ("D2C", "Direct", "m1", 1, 1), ("VET", "Vet", "m2", 1, 1), ("NAT", "National", "m1", 2, 1),
            ("REP", "Report", "m1", 3, 1), ("vet", "Lower", "m1", 1, 3), (None, "None", "m2", 1, None), ("NAT", "National", "m1", 2, 1)]


def test_accounts_of_each_type_in_display_order(spark):
    accounts = frame(spark, "account_map", ACCOUNTS)
    listed = {kind: [(r.ka_manager_uid, r.ka_name) for r in directory.manager_accounts(accounts, kind).collect()] for kind in (1, 2, 3)}
    assert listed == {1: [("m1", "D2C"), ("m1", "VET"), ("m1", "vet"), ("m2", None), ("m2", "VET")],
                      2: [("m1", "NAT"), ("m1", "NAT")], 3: [("m1", "REP")]}
    own = directory.manager_accounts(accounts, 1, "m2").collect()
    assert [(r.ka_name, r.tab_name, r["index"]) for r in own] == [(None, "None", None), ("VET", "Vet", 1)]


def test_distinct_accounts_compare_exactly(spark):
    names = directory.planning_accounts(frame(spark, "account_map", ACCOUNTS)).collect()
    assert sorted(map(repr, (r.pillar for r in names))) == ["'D2C'", "'VET'", "'vet'", "None"]


def test_active_runs_of_one_pillar(spark):
    rows = [(1, "VET", "u1", "running", None, "S", T0), (2, "VET", None, "RUNNING", None, None, T0), (3, "VET", "u1", "done", "200", "S", T0),
            (4, "vet", "u1", "running", None, "S", T0), (5, None, "u1", "running", None, "S", T0), (6, "VET", "u1", None, None, "S", T0)]
    found = workflow.active_runs(spark.createDataFrame(rows, SCHEMAS["run_log"]), "VET").collect()
    assert sorted(r.run_id for r in found) == [1, 2]


def test_newest_registered_file_of_a_label(spark):
    later = T0 + dt.timedelta(seconds=1)
    files = frame(spark, "file_registry", [("old", "prices", T0), ("new", "prices", later), ("other", "Prices", later + dt.timedelta(1)),
                                           ("undated", "prices", None)])
    assert [r.file_name for r in reports.latest_registered_file(files, "prices").collect()] == ["new"]
    assert reports.latest_registered_file(files, "shares").count() == 0
