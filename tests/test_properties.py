"""Column expressions against plain-Python statements of the same rules, on random input."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from targetflow.functions.codes import (
    PERIOD_CODE_PATTERN, fiscal_code, is_period_code, planning_code, share_period_code,
)
from targetflow.operators.quality import price_reject_reason

CODE = re.compile(r"[0-9]{4}P(0[1-9]|1[0-3])")


def py_fiscal(year, value):
    if year is None or value is None:
        return None
    return f"{year}P{value:02d}"


def py_planning(year, value):
    if year is None or value is None or value < 1:
        return None
    return py_fiscal(year - 1, 13) if value == 1 else py_fiscal(year, value - 1)


years = st.one_of(st.none(), st.integers(1990, 2100))
values = st.one_of(st.none(), st.integers(-3, 20))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(years, values), min_size=1, max_size=60))
def test_codes_follow_the_rule(spark, rows):
    df = spark.createDataFrame(rows, "y int, v int")
    got = df.select("y", "v", fiscal_code("y", "v").alias("f"), planning_code("y", "v").alias("p")).collect()
    for r in got:
        assert r["f"] == py_fiscal(r["y"], r["v"])
        assert r["p"] == py_planning(r["y"], r["v"])


# Made-up code-like text, well-formed or deliberately broken (short, padded, stray characters).
texts = st.one_of(
    st.none(),
    st.from_regex(r"[0-9]{4}P[0-9]{1,2}", fullmatch=True),
    st.from_regex(r"[0-9]{4}P[0-9]{2}[ \n]?", fullmatch=True),
    st.text(alphabet="0123456789P-Y \n", max_size=9),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_period_code_check_is_a_full_match(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    for r in df.select("c", is_period_code("c", PERIOD_CODE_PATTERN).alias("ok")).collect():
        expected = r["c"] is not None and CODE.fullmatch(r["c"]) is not None
        assert r["ok"] == expected, r["c"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.from_regex(r"P[0-9]{2}", fullmatch=True)),
                          st.one_of(st.none(), st.integers(1990, 2100))), min_size=1, max_size=40))
def test_share_code(spark, rows):
    df = spark.createDataFrame(rows, "p string, y int")
    for r in df.select("p", "y", share_period_code("p", "y").alias("c")).collect():
        expected = None if r["p"] is None or r["y"] is None else f"{r['p']}Y{str(r['y'])[-2:]}"
        assert r["c"] == expected


prices = st.one_of(st.none(), st.decimals(min_value=-5, max_value=50, places=2, allow_nan=False))
periods = st.one_of(st.none(), st.sampled_from(["P00", "P01", "P09", "P13", "P14", "p05", "P5", "P05 "]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", None]), periods, prices), min_size=1, max_size=40))
def test_price_reasons(spark, rows):
    df = spark.createDataFrame([(c, "K", 2026, p, v) for c, p, v in rows],
                               "customer string, category_code string, year int, period string, "
                               "price decimal(18,2)")
    for r in df.select("*", price_reject_reason().alias("why")).collect():
        if r["customer"] is None or r["period"] is None:
            expected = "missing_key"
        elif re.fullmatch(r"P(0[1-9]|1[0-3])", r["period"]) is None:
            expected = "bad_period"
        elif r["price"] is None or r["price"] < 0:
            expected = "bad_price"
        else:
            expected = None
        assert r["why"] == expected, r


def py_spans(rows):
    timed = sorted((r for r in rows if r[1] is not None),
                   key=lambda r: (r[1], r[0] is not None, r[0] or ""))
    spans = []
    for period, at in timed:
        if not spans or spans[-1][0] != period:
            spans.append([period, at, None, 0])
        spans[-1][3] += 1
    for i in range(len(spans) - 1):
        spans[i][2] = spans[i + 1][1]
    return sorted((repr(s[0]), s[1], s[2], s[3]) for s in spans)


control_rows = st.lists(st.tuples(st.sampled_from([None, "2026P01", "2026P02", "2026P03"]),
                                  st.one_of(st.none(), st.integers(0, 6))), min_size=1, max_size=25)


@settings(max_examples=4, deadline=None)
@given(control_rows)
def test_input_window_spans_match_a_plain_walk(spark, rows):
    import datetime as dt

    from targetflow.operators.fiscal import input_window_spans
    from targetflow.sources.tables import SCHEMAS
    stamped = [(p, None if h is None else dt.datetime(2026, 1, 1, h)) for p, h in rows]
    df = spark.createDataFrame(stamped, SCHEMAS["input_control"])
    got = sorted((repr(r["current_period"]), r["opened"], r["closed"], r["control_rows"])
                 for r in input_window_spans(df).collect())
    assert got == py_spans(stamped)
