import datetime as dt

import pytest

from targetflow.operators import fiscal
from targetflow.sources.tables import SCHEMAS


def calendar(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["fiscal_calendar"])


def test_codes_pad_and_roll_over(spark):
    cal = calendar(spark, [
        (dt.date(2024, 1, 2), 2024, 1), (dt.date(2024, 9, 20), 2024, 10),
        (dt.date(2024, 10, 10), 2024, 11), (dt.date(2024, 12, 30), 2024, 13),
        (dt.date(2024, 3, 1), 2024, 3),
    ])
    got = {r["date"]: (r["fiscal_period"], r["planning_period"])
           for r in fiscal.label_calendar(cal).collect()}
    assert got[dt.date(2024, 1, 2)] == ("2024P01", "2023P13")
    assert got[dt.date(2024, 9, 20)] == ("2024P10", "2024P09")
    assert got[dt.date(2024, 10, 10)] == ("2024P11", "2024P10")
    assert got[dt.date(2024, 12, 30)] == ("2024P13", "2024P12")
    assert got[dt.date(2024, 3, 1)] == ("2024P03", "2024P02")


def test_null_and_zero_periods(spark):
    cal = calendar(spark, [(dt.date(2024, 1, 1), None, 3), (dt.date(2024, 1, 2), 2024, None),
                           (dt.date(2024, 1, 3), 2024, 0)])
    got = {r["date"]: (r["fiscal_period"], r["planning_period"])
           for r in fiscal.label_calendar(cal).collect()}
    assert got[dt.date(2024, 1, 1)] == (None, None)
    assert got[dt.date(2024, 1, 2)] == (None, None)
    assert got[dt.date(2024, 1, 3)] == ("2024P00", None)


def test_planning_is_previous_fiscal_code(spark, small_dir):
    from targetflow.sources.tables import read_table
    labels = fiscal.label_calendar(read_table(spark, small_dir, "fiscal_calendar")).toPandas()
    labels = labels.sort_values("date").dropna()
    codes = labels["fiscal_period"].tolist()
    plans = labels["planning_period"].tolist()
    for i in range(1, len(codes)):
        if codes[i] != codes[i - 1]:
            assert plans[i] == codes[i - 1]


def test_unknown_date_fails(spark):
    cal = calendar(spark, [(dt.date(2024, 1, 2), 2024, 1)])
    with pytest.raises(fiscal.UnknownDateError):
        fiscal.resolve_as_of(cal, dt.date(2030, 1, 1))
    with pytest.raises(Exception, match="not in the fiscal calendar"):
        fiscal.planning_period_as_of(cal, dt.date(2030, 1, 1)).collect()
    row = fiscal.planning_period_as_of(cal, dt.date(2024, 1, 2)).collect()[0]
    assert (row["fiscal_period"], row["planning_period"]) == ("2024P01", "2023P13")


def control(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["input_control"])


def test_input_window_ties_and_nulls(spark):
    t = dt.datetime(2026, 5, 1, 10)
    rows = [("2026P04", t), (None, t), ("2026P03", t - dt.timedelta(hours=1)), ("2026P09", None)]
    row = fiscal.input_window_open(control(spark, rows), "2026P04").collect()[0]
    assert row["control_period"] == "2026P04" and row["is_open"] is True
    row = fiscal.input_window_open(control(spark, rows), "2026p04").collect()[0]
    assert row["is_open"] is False
    only_null = control(spark, [(None, t)])
    row = fiscal.input_window_open(only_null, None).collect()[0]
    assert row["control_period"] is None and row["is_open"] is True


def test_input_window_empty_control_fails(spark):
    empty = control(spark, [("2026P04", None)])
    with pytest.raises(Exception, match="no row with an insert time"):
        fiscal.input_window_open(empty, "2026P04").collect()


def test_calendar_gaps(spark):
    cal = calendar(spark, [(dt.date(2024, 1, 1), 2024, 1), (dt.date(2024, 1, 4), 2024, 14),
                           (dt.date(2024, 1, 5), 2024, 1)])
    got = sorted((r["day"], r["issue"]) for r in fiscal.calendar_gaps(cal).collect())
    assert got == [(dt.date(2024, 1, 2), "missing"), (dt.date(2024, 1, 3), "missing"),
                   (dt.date(2024, 1, 4), "bad_period")]


def test_input_window_spans_with_ties_and_nulls(spark):
    t = [dt.datetime(2026, 5, d, 9) for d in range(1, 5)]
    rows = [("2026P04", t[0]), ("2026P04", t[1]), (None, t[2]), ("2026P05", t[3]), ("2026P04", t[3]),
            ("2026P09", None)]
    got = sorted(((r["opened"], r["current_period"] or ""), r["closed"], r["control_rows"])
                 for r in fiscal.input_window_spans(control(spark, rows)).collect())
    assert got == [((t[0], "2026P04"), t[2], 2), ((t[2], ""), t[3], 1),
                   ((t[3], "2026P04"), t[3], 1), ((t[3], "2026P05"), None, 1)]
