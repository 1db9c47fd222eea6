"""Exact nearest vectors by inner product: tiled matrix products, partial selection, tree merging.

Queries and vectors are dealt into groups of about ``TILE`` rows, and every pair of a query group
with a vector group is one tile: a matrix product in numpy, of which each query keeps its k best.
With tiles of both sides' width, the rows sent around are the fewest that a task's memory allows.
The short lists of a query's tiles are then merged in steps, so no task gathers more than a
bounded number of them.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE = 8192
# Queries multiplied at once within a tile: bounds the scores in memory to this times TILE.
SLICE = 512
# Lists of a query merged at once.
FAN_IN = 64
TILE_SCHEMA = "query_row long, query_id long, tile int, vec_id long, score long"


def quantise(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component, or NULL if the vector has none, a null or a non-finite one."""
    x = F.transform(vector, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.when((F.size(x) > 0) & finite, F.transform(x, lambda v: F.floor(v * scale)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy()
    return flat.reshape(len(column), -1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products in the fastest type that holds every sum."""
    most = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def _select(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k greatest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _tile(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], [], [], []]
        if queries.num_rows and vectors.num_rows:
            q, v = _matrix(queries["vector"]), _matrix(vectors["other_vector"])
            q_row, q_id = queries["row"].to_numpy(), queries["vec_id"].to_numpy()
            v_row, v_id = vectors["other_row"].to_numpy(), vectors["other_id"].to_numpy()
            tile = vectors["vector_tile"][0].as_py()
            for lo in range(0, len(q), SLICE):
                scores = _product(q[lo:lo + SLICE], v)
                for i, line in enumerate(scores, lo):
                    at = _select(line, v_id, k + 1)
                    at = at[v_row[at] != q_row[i]][:k]
                    for part, values in zip(out, (np.full(len(at), q_row[i]), np.full(len(at), q_id[i]),
                                                  np.full(len(at), tile), v_id[at], line[at])):
                        part.append(values)
        names = ("query_row", "query_id", "tile", "vec_id", "score")
        kinds = (np.int64, np.int64, np.int32, np.int64, np.int64)
        return pa.table({n: np.concatenate(p or [np.zeros(0)]).astype(t) for n, p, t in zip(names, out, kinds)})
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding", tile: int = TILE) -> DataFrame:
    """The k greatest integer inner products of each query with all other rows, ties to smaller ids.

    Returns query_id, rank (from 1), vec_id and score; fewer than k rows where there are fewer
    candidates. ``is_query`` is a condition on the columns of ``vectors``. Rows without an id, and
    vectors that are null, empty or hold a null or non-finite component, take no part. Only vectors
    of the same length are compared. A repeated row is a candidate of its copies, and repeated
    query rows each get their own list.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), quantise(F.col(vector_col), scale).alias("vector"),
                           is_query.alias("is_query"), F.monotonically_increasing_id().alias("row"))
            .filter(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
            .withColumn("size", F.size("vector")))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    query_tiles, vector_tiles = ceil(max(counts.queries, 1) / tile), ceil(max(counts.rows, 1) / tile)

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["size", "query_tile", "vector_tile"]
    queries = rows.filter("is_query").select("vec_id", "vector", "row", "size", dealt(query_tiles).alias("query_tile"),
                                             every(vector_tiles).alias("vector_tile"))
    others = rows.select(F.col("vec_id").alias("other_id"), F.col("vector").alias("other_vector"), F.col("row").alias("other_row"),
                         F.col("size").alias("size"), every(query_tiles).alias("query_tile"),
                         dealt(vector_tiles).alias("vector_tile"))
    lists = queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(_tile(k), TILE_SCHEMA)
    order = [F.col("score").desc(), F.col("vec_id")]
    while vector_tiles > FAN_IN:
        vector_tiles = ceil(vector_tiles / FAN_IN)
        lists = lists.withColumn("tile", F.floor(F.col("tile") / FAN_IN).cast("int"))
        best = F.row_number().over(Window.partitionBy("query_row", "tile").orderBy(*order))
        lists = lists.withColumn("rank", best).filter(F.col("rank") <= k).drop("rank")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(*order))
    return lists.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
