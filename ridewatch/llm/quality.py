"""Document quality from text statistics: a kernel ridge classifier with calibrated scores."""

from __future__ import annotations

import math
import operator
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = 192
RIDGE = 1e-3
SEED = 7
#: Tasks whose sums meet in one place.
ADDED = 256
#: Scores are calibrated in steps of this width.
STEP = 0.002

CLASSES = np.zeros((256, 7))
for _row, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b" \t\r", b"\n")):
    CLASSES[list(_bytes), _row] = 1
CLASSES[[b for b in range(33, 127) if not chr(b).isalnum() and not CLASSES[b].any()], 6] = 1


def statistics(text: bytes) -> list[float]:
    """Length, word lengths, repetition and the shares of character kinds of a text in UTF-8."""
    words = text.split()
    n, size = len(words), max(1, len(text))
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CLASSES / size if text else np.zeros(7)
    lengths = np.fromiter(map(len, words), np.float64, n) if n else np.zeros(1)
    different = len(set(words))
    lines = text.split(b"\n")
    n = max(1, n)
    return [
        math.log1p(len(text)),
        float(lengths.mean()),
        float(lengths.std()),
        different / n,
        math.log1p(different) / math.log1p(n),
        sum(map(operator.eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        *np.sqrt(kinds).tolist(),
    ]


WIDTH = len(statistics(b""))


def text_statistics(text: Column) -> Column:
    """:func:`statistics` of a text column; null counts as empty."""

    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py() or b"") for t in texts], pa.list_(pa.float64()))

    return run(text.cast("binary"))


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _fourier(x: np.ndarray, mean, scale, n: int) -> np.ndarray:
    """Random Fourier features of the standardised statistics, and a constant."""
    draw = np.random.default_rng(SEED)
    waves = draw.normal(0, 1 / math.sqrt(x.shape[1]), (x.shape[1], n))
    shift = draw.uniform(0, 2 * np.pi, n)
    z = np.cos(np.clip((x - mean) / scale, -8, 8) @ waves + shift) * math.sqrt(2 / n)
    return np.hstack([z, np.ones((len(x), 1))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence with the least weighted squared distance to ``values``."""
    blocks: list[list[float]] = []
    for v, w in zip(values.tolist(), weights.tolist()):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


class QualityModel:
    """Weights for the Fourier features and the calibration of their sum to a probability."""

    def __init__(self, spark: SparkSession, mean, scale, weights, at, share):
        self.shared = spark.sparkContext.broadcast((mean, scale, weights, at, share))

    def score(self, stats: Column) -> Column:
        """The probability of label 1 for :func:`text_statistics`; one half if nothing could be learned."""
        shared = self.shared

        @F.arrow_udf("double")
        def run(rows: pa.Array) -> pa.Array:
            mean, scale, weights, at, share = shared.value
            if weights is None or not len(rows):
                return pa.array(np.full(len(rows), 0.5))
            raw = _fourier(_matrix(rows), mean, scale, len(weights) - 1) @ weights
            return pa.array(np.interp(raw, at, share) if len(at) else np.clip(raw, 0, 1))

        return run(stats)


def fit_quality(rows: DataFrame, stats_col: str = "stats", label_col: str = "label", n: int = FEATURES) -> QualityModel:
    """Fit to all labelled rows of :func:`text_statistics`; rows without a label are ignored.

    Each task sums the normal equations of its rows. The sums are added row by
    row of the matrix, first those of ``ADDED`` tasks at a time. Four
    fifths of the rows, drawn by a hash of their statistics, fit the weights; an
    isotonic regression of the others' labels on their scores calibrates them.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(stats_col).alias("stats"), F.col(label_col).cast("double").alias("label")).dropna()
    fold = F.pmod(F.xxhash64("stats"), F.lit(5))
    items = [F.element_at("stats", i + 1) for i in range(WIDTH)]
    moments = rows.agg(F.count("*"), *(F.avg(x) for x in items), *(F.stddev_pop(x) for x in items)).first()
    if not moments[0]:
        return QualityModel(spark, None, None, None, [], [])
    mean = np.array(moments[1 : WIDTH + 1])
    scale = np.maximum(np.array(moments[WIDTH + 1 :]), 1e-6)

    def sums(batches):
        total = np.zeros((n + 1, n + 2))
        for b in batches:
            z = _fourier(_matrix(b["stats"]), mean, scale, n)
            total += z.T @ np.hstack([z, b["label"].to_numpy()[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array(range(n + 1), pa.int32()), pa.array(list(total))], ["i", "sums"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": rows["i"].iloc[:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

    kind = "i int, sums array<double>"
    parts = rows.where(fold > 0).mapInArrow(sums, kind).withColumn("tasks", F.floor(F.spark_partition_id() / ADDED))
    parts = parts.groupBy("i", "tasks").applyInPandas(added, kind).groupBy("i").applyInPandas(added, kind).collect()
    total = np.array([r["sums"] for r in sorted(parts, key=lambda r: r["i"])]).reshape(-1, n + 2)
    if not len(total):
        total = np.zeros((n + 1, n + 2))
    count = max(1.0, total[-1, n])
    weights = np.linalg.solve(total[:, :-1] + RIDGE * count / n * np.eye(n + 1), total[:, -1])

    raw = QualityModel(spark, mean, scale, weights, [], [])
    step = F.floor(raw.score(F.col("stats")) / STEP).alias("step")
    bins = rows.where(fold == 0).select("label", step).groupBy("step").agg(F.avg("label"), F.count("*")).collect()
    bins = np.array(sorted(tuple(b) for b in bins), np.float64).reshape(-1, 3)
    at = (bins[:, 0] + 0.5) * STEP
    return QualityModel(spark, mean, scale, weights, at, isotonic(bins[:, 1], bins[:, 2]))
