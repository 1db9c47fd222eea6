import numpy as np
import pytest
from pyspark.sql import functions as F

from targetflow.llm import nearest


def brute_force(rows, k):
    good = [(i, np.floor(64 * np.array(v, dtype=float)).astype(int)) for i, v in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for n, (i, v) in enumerate(good):
        if i % 20 == 0:
            scores = sorted((-int(v @ w), j) for m, (j, w) in enumerate(good) if m != n and len(w) == len(v))
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile, fan_in", [(8192, 64), (30, 2)])
def test_lists_equal_brute_force(spark, monkeypatch, tile, fan_in):
    monkeypatch.setattr(nearest, "FAN_IN", fan_in)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(0, 0.1, 8).round(1)]) for i in range(300)]  # rounded, so scores tie
    rows += [(20, rows[20][1]), (320, None), (340, []), (360, [1.0, None]), (380, [float("nan")] * 8),
             (400, [float("inf")] * 8), (None, [0.5] * 8), (420, [1.0, 2.0]), (421, [3.0, 1.0]), (440, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, size int")
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    found = nearest.top_k(table, F.col("vec_id") % 20 == 0, tile=tile)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 20)


def test_no_rows_and_large_components(spark):
    schema = "vec_id long, embedding array<double>"
    assert nearest.top_k(spark.createDataFrame([], schema), F.col("vec_id") % 20 == 0).count() == 0
    large = spark.createDataFrame([(0, [2.0**24, 1.0]), (1, [2.0**24, 1 / 64]), (2, [2.0**24, 2 / 64])], schema)
    found = nearest.top_k(large, F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 2**60 + 128), (1, 2**60 + 64)]
