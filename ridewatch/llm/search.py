"""Exact search for the vectors with the highest inner product."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.llm.tables import stored
from ridewatch.session import run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Queries that are broadcast at a time.
BLOCK = 4096
#: Numbers of segments, coarse to fine.
LEVELS = (4, 16)
MATCHES = "key bigint, query_id bigint, vec_id bigint, score bigint"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component as floor(scale * x); null for vectors that are null or have a null or non-finite component."""
    x = F.transform(vector, lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(fine, F.transform(x, lambda v: F.floor(v * scale)))


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


class Segments:
    """Means and deviations of equal segments of some vectors, for each level."""

    def __init__(self, x: np.ndarray, levels=LEVELS):
        self.levels = []
        for n in levels:
            size = -(-x.shape[1] // n)
            parts = np.pad(x, ((0, 0), (0, n * size - x.shape[1]))).reshape(len(x), n, size)
            means = parts.mean(axis=2)
            self.levels.append((means * np.sqrt(size), np.linalg.norm(parts - means[:, :, None], axis=2)))

    def bound(self, level: int, rows, other: Segments) -> np.ndarray:
        """No inner product of ``rows`` with the other's vectors is higher.

        A segment adds the product of its means, times its size, and at most the
        product of its deviations: the lower bound of a distance, turned round.
        """
        (mean, spread), (means, spreads) = self.levels[level], other.levels[level]
        top = mean[rows] @ means.T + spread[rows] @ spreads.T
        return top + 1e-9 * (np.abs(top) + 1) + 1e-6


def best_matches(queries, query_ids, ids, x, k: int, width: int):
    """``(query, id, score)`` of each query's ``k`` highest inner products in ``x``, ties to smaller ids.

    ``query`` is its place in ``queries``. Rows with both its id and its vector are left out.
    After the first rows have set a mark for each query, segment bounds rule out
    most others, level by level, and only the rest are multiplied out.
    """
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    own, other = Segments(queries), Segments(x)
    first = min(len(x), 16 * k)
    start = queries @ x[:first].T
    for q, i in zip(*np.nonzero(query_ids[:, None] == ids[None, :first])):
        if (queries[q] == x[i]).all():
            start[q, i] = -np.inf
    marks = np.sort(start, axis=1)[:, -k] if first > k else np.full(len(queries), -np.inf)
    out = []
    for at in range(0, len(queries), 256):
        rows = np.arange(at, min(at + 256, len(queries)))
        may = own.bound(0, rows, other) >= marks[rows, None]
        for level in range(1, len(LEVELS)):
            may &= own.bound(level, rows, other) >= marks[rows, None]
        for q, left in zip(rows.tolist(), may):
            own_rows = np.flatnonzero(ids == query_ids[q])
            left[own_rows[(x[own_rows] == queries[q]).all(axis=1)]] = False
            left = np.flatnonzero(left)
            scores = x[left] @ queries[q]
            if width * np.abs(queries[q]).max(initial=0) * np.abs(x[left]).max(initial=0) > 2**52:
                scores = np.array([sum(int(a) * int(b) for a, b in zip(v, queries[q])) for v in x[left]], object)
            top = np.argsort(-scores, kind="stable")[:k]
            out += [(q, int(ids[left[i]]), min(max(int(scores[i]), -(2**63)), 2**63 - 1)) for i in top]
    return out


def _search(shared, k: int):
    def run(batches):
        query_ids, vectors, keys = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.array(v, np.float64) for v in batch["numbers"].to_pylist()]
            width = max(1, *map(len, rows), *map(len, vectors))
            queries, x = _matrix(vectors, width), _matrix(rows, width)
            found = best_matches(queries, query_ids, batch["id"].to_numpy(), x, k, width)
            found = [(keys[q], int(query_ids[q]), i, score) for q, i, score in found]
            columns = [pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), (), (), ()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "query_id", "vec_id", "score"])

    return run


def _blocks(queries: DataFrame, size: int):
    """The queries ``(id, numbers, key)`` in blocks; one block at a time is held by the driver."""
    ids, vectors, keys = [], [], []
    for row in queries.toLocalIterator():
        ids.append(row["id"])
        vectors.append(np.array(row["numbers"], np.float64))
        keys.append(row["key"])
        if len(ids) == size:
            yield np.array(ids, np.int64), vectors, keys
            ids, vectors, keys = [], [], []
    if ids:
        yield np.array(ids, np.int64), vectors, keys


def top_matches(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", block: int = BLOCK
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` rows with the highest inner product.

    Vectors are compared as :func:`whole_numbers`, those it gives null for and
    rows without an id take no part; shorter vectors count as ending in zeros. A
    query is matched with every row but its own, ties go to the smaller id. Fewer
    other rows than ``k`` give fewer matches. A repeated row is a match each time,
    also of its own copy; as a query it is searched and returned once. A product
    beyond the range of a long counts as the end of that range.

    Each block of queries is broadcast to all rows, so rows are never shuffled.
    The block's matches, ``k`` a query and batch of rows, are stored before the
    next one starts, and ranked together at the end.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), whole_numbers(F.col(vector_col)).alias("numbers"), is_query.alias("asks"))
    rows = rows.dropna(subset=["id", "numbers"])
    spark = vectors.sparkSession
    queries = rows.where("asks").groupBy("id", "numbers").agg(F.count("*").alias("copies"))
    queries = stored(queries.withColumn("key", F.xxhash64("id", "numbers")), "queries")
    # Searches leave out all rows like the query; its copies are matches with its own product.
    square = F.aggregate("numbers", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    exact = F.aggregate(F.when(square < 2.0**62, F.col("numbers")), F.lit(0).cast("bigint"), lambda s, x: s + x * x)
    own = queries.where("copies > 1").select(
        "key",
        F.col("id").alias("query_id"),
        F.col("id").alias("vec_id"),
        F.coalesce(exact, F.lit(2**63 - 1)).alias("score"),
        F.explode(F.sequence(F.lit(2).cast("bigint"), F.least("copies", F.lit(k + 1)))).alias("copy"),
    )
    path = run_dir(spark, "matches")
    own.drop("copy").write.parquet(path)
    for found in _blocks(queries.select("id", "numbers", "key"), block):
        shared = spark.sparkContext.broadcast(found)
        rows.select("id", "numbers").mapInArrow(_search(shared, k), MATCHES).write.mode("append").parquet(path)
        shared.unpersist()
    rank = F.row_number().over(Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id"))
    matches = spark.read.schema(MATCHES).parquet(path).withColumn("rank", rank)
    return matches.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
