"""A detector of its own for each group of rows, such as one per vendor.

Forests of any number of groups are grown in one job, and rows are scored beside
the trees of their group, so neither trees nor rows pass through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.functions.features import feature_columns
from ridewatch.operators import kernels
from ridewatch.operators.forest import DEFAULT_SAMPLE_SIZE, DEFAULT_SEED, DEFAULT_TREES, NODE_COLUMNS, NODE_SCHEMA

#: Rows that one task scores with the forest of their group.
SLICE = 200_000


def fit_group_forests(
    rows: DataFrame,
    by: str,
    key_cols: list[str],
    features: list[str],
    n_trees: int = DEFAULT_TREES,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The tree nodes of one forest per value of ``by``, each as :func:`forest.fit_forest` grows it on that group's rows.

    Every group needs at least ``sample_size`` rows with finite features. Its
    trees share the n_trees x sample_size rows with the smallest seeded hash;
    larger groups are cut down by that hash before they are ranked.
    """
    columns = [*key_cols, *features]
    data = rows.select(F.col(by).alias("of"), *key_cols, *feature_columns(features))
    data = data.withColumn("_h", F.xxhash64(F.lit(int(seed)), *columns))
    most = n_trees * sample_size
    sizes = data.groupBy("of").agg(F.least(F.count("*"), F.lit(most)).alias("m"), F.count("*").alias("n"))
    data = data.join(F.broadcast(sizes), "of")
    # Twice the rows wanted, on average, and so never fewer than wanted.
    likely = (F.col("n") <= 2 * most) | (F.col("_h") / 2.0**64 + 0.5 < 2 * most / F.col("n"))
    place = F.row_number().over(Window.partitionBy("of").orderBy("_h", *columns)) - 1
    pool = data.where(likely).withColumn("pool_rank", place).where("pool_rank < m")
    trees = F.filter(
        F.sequence(F.lit(0), F.lit(n_trees - 1)),
        lambda t: F.pmod(F.col("pool_rank") - t * sample_size, F.col("m")) < sample_size,
    )
    dealt = pool.select("of", F.explode(trees).alias("tree_id"), "pool_rank", *features)
    grow = kernels.tree_grower(features, seed, kernels.depth_limit(sample_size))

    def grow_one(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        return grow(sample).assign(of=key[0])

    nodes = dealt.groupBy("of", "tree_id").applyInPandas(
        grow_one, T.StructType([*NODE_SCHEMA.fields, T.StructField("of", data.schema["of"].dataType)])
    )
    return nodes.select(F.col("of").alias(by), *NODE_COLUMNS).withColumn("split", F.nullif("split", F.lit(float("nan"))))


def score_by_group(
    rows: DataFrame, nodes: DataFrame, by: str, keep: list[str], features: list[str], sample_size: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """``(by, keep, anomaly_score)`` of every row, scored with the forest in ``nodes`` of its own group.

    A large group is dealt to several tasks, each with the group's trees.
    """
    slices = rows.groupBy(by).agg(F.ceil(F.count("*") / SLICE).alias("slices"))
    rows = rows.select(by, *keep, *feature_columns(features)).join(F.broadcast(slices), by)
    rows = rows.withColumn("slice", F.pmod(F.xxhash64(*keep), F.col("slices"))).drop("slices")
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice")
    nodes = nodes.join(F.broadcast(slices), by).select(by, copies, *NODE_COLUMNS)
    index = {f: i for i, f in enumerate(features)}
    pack, walk = kernels.pack_forest, kernels.forest_scores

    def score(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        named = [index.get(f, -1) for f in nodes["feature"]]
        columns = [nodes[c].to_numpy() for c in ("tree_id", "node_id", "depth", "size")]
        forest = pack(*columns, named, nodes["split"].to_numpy(np.float64), nodes["tree_id"].nunique())
        parts = np.array_split(rows[features].to_numpy(np.float64), len(rows) // 10_000 + 1)
        scores = np.concatenate([walk(x, forest, sample_size) for x in parts]) if len(rows) else np.zeros(0)
        return rows[[by, *keep]].assign(anomaly_score=scores)

    schema = T.StructType([rows.schema[c] for c in (by, *keep)]).add("anomaly_score", T.DoubleType())
    return rows.groupBy(by, "slice").cogroup(nodes.groupBy(by, "slice")).applyInPandas(score, schema)
