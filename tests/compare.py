"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import ROUND_HALF_UP, Context, Decimal

import duckdb

from targetflow.sources.tables import SCHEMAS


NINE_DIGITS = Context(prec=9, rounding=ROUND_HALF_UP)


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, ...)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in SCHEMAS:
        path = os.path.join(base_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value):
    """Comparable form: decimals exact, doubles to 9 significant digits, nesting kept in order."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", value.normalize())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        # In two steps, so that sums added up in another order round alike where a digit 5 follows.
        return ("num", NINE_DIGITS.create_decimal(f"{value:.13g}").normalize())
    if isinstance(value, int):
        return ("num", Decimal(value))
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value["key"], list):
            value = dict(zip(value["key"], value["value"]))
        return ("map", tuple(sorted((repr(normalise(k)), normalise(v)) for k, v in value.items())))
    if hasattr(value, "asDict"):
        return normalise(value.asDict(recursive=True))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(normalise(v) for v in value))
    if isinstance(value, (dt.datetime, dt.date, str)):
        return value
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = df.collect()
    return cols, [tuple(normalise(_struct_to_dict(r[c])) for c in cols) for r in rows]


def _struct_to_dict(v):
    if hasattr(v, "asDict"):
        return {k: _struct_to_dict(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_struct_to_dict(x) for x in v]
    if isinstance(v, dict):
        return {k: _struct_to_dict(x) for k, x in v.items()}
    return v


def diff(df, sql: str, base_dir: str, limit: int = 5) -> str | None:
    """None when the multisets of rows agree, else a short description of the difference."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, base_dir)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    d_rows = [tuple(normalise(v) for v in r) for r in d_rows]
    key = repr
    if sorted(s_rows, key=key) == sorted(d_rows, key=key):
        return None
    sc, dc = Counter(map(key, s_rows)), Counter(map(key, d_rows))
    only_s = list((sc - dc).elements())[:limit]
    only_d = list((dc - sc).elements())[:limit]
    return (f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}")
