"""Isolation Forest on Spark: fit, score, threshold, save and load.

The model is a node table ``(tree_id, node_id, depth, size, feature, split)``
with heap-numbered nodes (root 1, children 2n and 2n + 1, rows with
``value <= split`` go left) plus metadata (tree count, sample size psi, depth
cap, seed, contamination, threshold, feature names in order).

Scale notes:

* Fitting never collects the training table and never multiplies it by the
  tree count. One pass keeps the ``n_trees * psi`` rows with the smallest
  seeded hash (a cheap hash pre-filter, then a bounded top-k), those rows are
  dealt to trees, and ``groupBy('tree_id').applyInPandas`` grows the trees on
  executors. Only the node table (at most ``n_trees * (2 psi - 1)`` rows)
  reaches the driver.
* Scoring broadcasts the packed forest (size checked against
  ``MAX_MODEL_NODES``) and walks all trees with one vectorised NumPy kernel in
  an Arrow-batched ``pandas_udf``; only the feature columns go to Python.
* The threshold is an exact interpolated quantile found by histogram
  refinement (see :mod:`ridewatch.operators.quantiles`), so no single task
  ever holds all scores.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.functions.features import TRIP_FEATURES, all_finite, feature_columns, finite_vector
from ridewatch.functions.records import fence
from ridewatch.operators import kernels
from ridewatch.operators.kernels import forest_scores
from ridewatch.operators.quantiles import interpolated_quantile
from ridewatch.session import stored

cloudpickle.register_pickle_by_value(kernels)

DEFAULT_TREES = 100
DEFAULT_SAMPLE_SIZE = 256
DEFAULT_SEED = 42
DEFAULT_CONTAMINATION = 0.05

# Largest forest that may be broadcast: 4M nodes, about 160 MB of packed arrays.
# 100 trees grown on 256 rows have at most 51,100 nodes.
MAX_MODEL_NODES = 4_000_000

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("split", T.DoubleType()),
    ]
)
NODE_COLUMNS = [f.name for f in NODE_SCHEMA.fields]


class ModelError(RuntimeError):
    """A model is missing, unfitted or malformed."""


@dataclass
class ForestModel:
    """A fitted or loaded isolation forest. ``nodes`` is a small pandas frame."""

    features: list[str]
    n_trees: int
    sample_size: int
    max_depth: int
    seed: int
    contamination: float
    threshold: float | None
    nodes: pd.DataFrame
    model_id: int | None = None
    _broadcast: object = field(default=None, repr=False, compare=False)

    # ------------------------------------------------------------------ checks
    def check(self) -> "ForestModel":
        """Fail early on a model that cannot score: no nodes, a tree without root, broken links."""
        nodes = self.nodes
        if nodes is None or len(nodes) == 0:
            raise ModelError(f"model {self.model_id}: no nodes")
        roots = set(nodes.loc[nodes["node_id"] == 1, "tree_id"].astype(int))
        missing = [t for t in range(self.n_trees) if t not in roots]
        if missing:
            raise ModelError(f"model {self.model_id}: trees without root: {missing[:10]}")
        bad_trees = set(nodes["tree_id"].astype(int)) - set(range(self.n_trees))
        if bad_trees:
            raise ModelError(f"model {self.model_id}: tree ids out of range: {sorted(bad_trees)[:10]}")
        unknown = set(nodes["feature"].dropna()) - set(self.features)
        if unknown:
            raise ModelError(f"model {self.model_id}: unknown features {sorted(unknown)}")
        keys = set(zip(nodes["tree_id"].astype(int), nodes["node_id"].astype(int)))
        inner = nodes[nodes["feature"].notna()]
        for t, n in zip(inner["tree_id"].astype(int), inner["node_id"].astype(int)):
            if (t, 2 * n) not in keys or (t, 2 * n + 1) not in keys:
                raise ModelError(f"model {self.model_id}: node {n} of tree {t} lacks a child")
        return self

    # ----------------------------------------------------------------- scoring
    def packed(self):
        """Compact node arrays of the forest (see :func:`kernels.pack_forest`)."""
        nodes = self.nodes
        if len(nodes) > MAX_MODEL_NODES:
            raise ModelError(f"model {self.model_id}: {len(nodes)} nodes exceed the broadcast limit")
        index = {name: i for i, name in enumerate(self.features)}
        feat_idx = [index[f] if isinstance(f, str) else -1 for f in nodes["feature"]]
        return kernels.pack_forest(
            nodes["tree_id"].to_numpy(),
            nodes["node_id"].to_numpy(),
            nodes["depth"].to_numpy(),
            nodes["size"].to_numpy(),
            feat_idx,
            nodes["split"].to_numpy(dtype=np.float64, na_value=np.nan),
            self.n_trees,
        )

    def broadcast(self, spark: SparkSession):
        """The packed forest as a broadcast variable, created once per model."""
        if self._broadcast is None:
            self._broadcast = spark.sparkContext.broadcast(self.packed())
        return self._broadcast

    def score_column(
        self,
        spark: SparkSession,
        columns: list[Column] | None = None,
        vector: str | None = None,
        where: Column | None = None,
    ) -> Column:
        """Column expression of the anomaly score (in [-1, 0), lower is more anomalous).

        ``columns`` default to the model's feature names, cast to double. With
        ``vector``, the features are the elements of that array column, in order.
        Rows of feature columns for which ``where`` does not hold are not scored: null.
        """
        if vector is not None:
            return _vector_scorer(self.broadcast(spark), self.sample_size, len(self.features))(F.col(vector))
        cols = columns if columns is not None else feature_columns(self.features)
        scorer = _scorer(self.broadcast(spark), self.sample_size, len(cols))
        chosen = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
        return scorer(F.struct(*[c.alias(f"f{i}") for i, c in enumerate(cols)], chosen.alias("chosen")))

    def flag_column(self, score: Column) -> Column:
        """True when ``score`` is strictly below the model's threshold."""
        if self.threshold is None:
            raise ModelError("model has no threshold; fit it or set one")
        return score < F.lit(float(self.threshold))

    def metadata(self) -> dict:
        """Parameters saved with the node table: sizes, seed, contamination, threshold, features."""
        return {
            "model_id": self.model_id,
            "n_trees": self.n_trees,
            "sample_size": self.sample_size,
            "max_depth": self.max_depth,
            "seed": self.seed,
            "contamination": self.contamination,
            "threshold": self.threshold,
            "features": list(self.features),
        }


def _scorer(bc, sample_size: int, width: int):
    """An Arrow-batched pandas UDF scoring the chosen rows of a struct of ``width`` feature columns and ``chosen``."""

    @F.pandas_udf(T.DoubleType())
    def score(rows: pd.DataFrame) -> pd.Series:
        chosen = rows["chosen"].to_numpy(dtype=bool)
        x = rows.iloc[:, :width].to_numpy(dtype=np.float64, na_value=np.nan)
        scores = np.full(len(rows), np.nan)
        scores[chosen] = forest_scores(x[chosen], bc.value, sample_size)
        return pd.Series(scores)

    return score.asNondeterministic()


def _vector_scorer(bc, sample_size: int, width: int):
    """An Arrow-batched pandas UDF scoring an array column of ``width`` doubles."""

    @F.pandas_udf(T.DoubleType())
    def score(vectors: pd.Series) -> pd.Series:
        x = np.concatenate(vectors.to_list()).reshape(-1, width) if len(vectors) else np.empty((0, width))
        return pd.Series(forest_scores(x, bc.value, sample_size))

    return score.asNondeterministic()


# ---------------------------------------------------------------------- loading
def load_model(models: DataFrame, nodes: DataFrame, model_id: int = 1) -> ForestModel:
    """Load one saved model from a models table and a node table, and check it.

    Fails at once when the model id is unknown, has no nodes or is malformed,
    so a job never starts scoring with a broken model. The node read is
    bounded by the model's own tree count and sample size, and by the size that
    may be broadcast.
    """
    meta_rows = models.filter(F.col("model_id") == F.lit(model_id)).limit(2).collect()
    if not meta_rows:
        raise ModelError(f"unknown model_id {model_id}")
    if len(meta_rows) > 1:
        raise ModelError(f"model_id {model_id} is not unique")
    meta = meta_rows[0].asDict()
    bound = min(int(meta["n_trees"]) * (2 * int(meta["sample_size"]) - 1), MAX_MODEL_NODES)
    picked = nodes.filter(F.col("model_id") == F.lit(model_id)).select(*NODE_COLUMNS)
    pdf = picked.limit(bound + 1).toPandas()
    if len(pdf) > bound:
        raise ModelError(f"model {model_id} has more than {bound} nodes, the most its trees or a broadcast can hold")
    model = ForestModel(
        features=list(meta["features"]),
        n_trees=int(meta["n_trees"]),
        sample_size=int(meta["sample_size"]),
        max_depth=int(meta["max_depth"]),
        seed=int(meta["seed"]),
        contamination=float(meta["contamination"]),
        threshold=None if meta.get("threshold") is None else float(meta["threshold"]),
        nodes=pdf,
        model_id=model_id,
    )
    return model.check()


def model_ids(models: DataFrame) -> list[int]:
    """Ids of the saved models (the models table holds one row per version)."""
    return sorted(int(r[0]) for r in models.select("model_id").distinct().collect())


# ---------------------------------------------------------------------- fitting
def _hash_cut(fraction: float) -> int:
    """The signed 64-bit value below which a uniform 64-bit hash falls with ``fraction``."""
    return int(-(2**63) + min(fraction, 1.0) * (2**64 - 1))


def training_pool(
    data: DataFrame, features: list[str], n_trees: int, sample_size: int, seed: int, n_rows: int | None = None
):
    """Deal training rows to trees: each tree gets psi = min(sample_size, n) distinct rows.

    The pool is the m = min(n, n_trees * psi) rows with the smallest seeded hash
    of their values; a hash pre-filter keeps the top-k cheap at any size. Pool
    rows are ranked by that hash and tree t takes ranks (t psi + j) mod m,
    j < psi, so trees are disjoint when the data is large and overlap evenly
    when it is small. The result depends only on the rows and the seed, never
    on partitioning. Returns (pool DataFrame with tree_id and pool_rank, psi, n).
    """
    key = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in data.columns])
    hashed = data.withColumn("_h", key)
    # One pass gives the row count and, for a ladder of cut points (fractions
    # 1/2, 1/4, ... of the hash range), how many rows hash below each.
    ladder = [_hash_cut(2.0**-k) for k in range(1, 48)]
    stats = hashed.agg(
        F.count("*").alias("n"), *[F.count_if(F.col("_h") < F.lit(c)).alias(f"c{i}") for i, c in enumerate(ladder)]
    ).first()
    n = int(stats["n"] if n_rows is None else n_rows)
    if n == 0:
        raise ModelError("no training rows")
    psi = min(sample_size, n)
    m = min(n, n_trees * psi)
    order = [F.col("_h")] + [F.col(c) for c in data.columns]
    if m < n:
        # The tightest cut that still keeps at least m rows: between m and about 2m candidates.
        cut = None
        for i, c in enumerate(ladder):
            if stats[f"c{i}"] >= m:
                cut = c
        cand = hashed.filter(F.col("_h") < F.lit(cut)) if cut is not None else hashed
        pool = cand.orderBy(*order).limit(m)
    else:
        pool = hashed
    # The pool is bounded by n_trees * psi rows, so one ordered window is cheap.
    ranked = pool.withColumn("pool_rank", F.row_number().over(Window.orderBy(*order)) - 1)
    trees = F.filter(
        F.sequence(F.lit(0), F.lit(n_trees - 1)),
        lambda t: F.pmod(F.col("pool_rank") - t * psi, F.lit(m)) < psi,
    )
    dealt = ranked.withColumn("tree_id", F.explode(trees)).select(
        F.col("tree_id").cast("int"), "pool_rank", *features
    )
    return dealt, psi, n


def _drawn_copies(data: DataFrame, wanted: int, seed: int) -> tuple[DataFrame, int]:
    """About twice ``wanted`` rows of a table without a key, each numbered among its equals, and the table's size.

    Equal rows are counted, then each distinct row gets its share of the draw,
    rounded up or down by a hash, so that repeated values are neither all drawn
    nor all left out. The result does not depend on partitioning.
    """
    n = data.count()
    kinds = data.groupBy(*data.columns).agg(F.count("*").alias("_n"))
    share = min(1.0, (2 * wanted + 1000) / max(n, 1))
    chance = F.pmod(F.xxhash64(F.lit(int(seed)), F.lit("copies"), *data.columns), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(F.col("_n") * share + (chance if share < 1 else 0)).cast("long")
    drawn = kinds.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    return drawn.drop("_n"), n


def fit_forest(
    spark: SparkSession,
    df: DataFrame,
    features: list[str] | None = None,
    n_trees: int = DEFAULT_TREES,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    contamination: float | None = DEFAULT_CONTAMINATION,
    key_cols: list[str] | None = None,
    model_id: int | None = None,
    vector: str | None = None,
) -> ForestModel:
    """Fit an unsupervised isolation forest on the feature columns of ``df``.

    Rows with a null or non-finite feature are left out. ``key_cols`` (for
    example a trip id) join the features in the sampling hash so that equal
    feature rows of different records are drawn independently. With a
    ``contamination``, the threshold is set to that exact quantile of the
    training scores (see :func:`set_threshold`). With ``vector``, the features
    are the elements of that array column, named in order by ``features``; it
    stays one column throughout.
    """
    names = list(features or TRIP_FEATURES)
    keys = list(key_cols or [])
    columns = [F.col(vector).cast("array<double>").alias(vector)] if vector else feature_columns(names)
    # Fenced so the finite-feature filter is not pushed into (and does not
    # re-expand) the caller's feature expressions.
    picked = fence(df.select(*[F.col(k) for k in keys], *columns))
    train = picked.filter(finite_vector(vector, len(names)) if vector else all_finite(names))
    n_rows = None
    if not keys:
        train, n_rows = _drawn_copies(train, n_trees * sample_size, seed)
    dealt, psi, n = training_pool(train, [vector] if vector else names, n_trees, sample_size, seed, n_rows)
    max_depth = kernels.depth_limit(psi)
    grow = kernels.tree_grower(names, seed, max_depth, vector)
    node_df = dealt.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)
    pdf = node_df.toPandas().sort_values(["tree_id", "node_id"], kind="mergesort").reset_index(drop=True)
    model = ForestModel(
        features=names,
        n_trees=n_trees,
        sample_size=psi,
        max_depth=max_depth,
        seed=seed,
        contamination=DEFAULT_CONTAMINATION if contamination is None else float(contamination),
        threshold=None,
        nodes=pdf,
        model_id=model_id,
    ).check()
    if contamination is not None:
        set_threshold(spark, model, train, contamination, vector)
    return model


def node_table(spark: SparkSession, model: ForestModel) -> DataFrame:
    """The model's nodes as a DataFrame, ordered by tree and node."""
    pdf = model.nodes[NODE_COLUMNS].copy()
    pdf["split"] = pdf["split"].astype("float64")
    nodes = spark.createDataFrame(pdf, NODE_SCHEMA)
    # Leaves carry no split: pandas holds them as NaN, the table as null.
    return nodes.withColumn("split", F.when(~F.isnan("split"), F.col("split")))


# -------------------------------------------------------------------- threshold
def set_threshold(
    spark: SparkSession, model: ForestModel, train: DataFrame, contamination: float, vector: str | None = None
) -> dict:
    """Set the cut-off to the ``contamination`` quantile of the training scores.

    Linear interpolation between order statistics at p = q (n - 1), found
    exactly without gathering all scores in one task. Only the scores are
    cached. Returns rows, threshold and the number of training rows strictly below it.
    """
    scores = train.select(model.score_column(spark, vector=vector).alias("s")).persist()
    try:
        q = float(contamination)
        result = interpolated_quantile(scores, "s", q)
        model.contamination = q
        model.threshold = result["value"]
        flagged = scores.filter(F.col("s") < F.lit(result["value"])).count() if result["rows"] else 0
        return {"rows": result["rows"], "threshold": result["value"], "flagged": flagged}
    finally:
        scores.unpersist()


def score_and_calibrate(
    spark: SparkSession,
    model: ForestModel,
    rows: DataFrame,
    keep: list[str],
    contamination: float | None = None,
    vector: str | None = None,
) -> DataFrame:
    """Score ``rows`` once, set the model's threshold from those scores and flag them.

    Returns the ``keep`` columns with ``anomaly_score`` and ``is_anomaly``. Only
    these are written, once, to the shared folder, so that the quantile passes
    and the returned rows reuse one forest walk.
    """
    q = model.contamination if contamination is None else float(contamination)
    scored = stored(spark, rows.select(*keep, model.score_column(spark, vector=vector).alias("anomaly_score")), "scored")
    model.contamination = q
    model.threshold = interpolated_quantile(scored, "anomaly_score", q)["value"]
    return scored.withColumn("is_anomaly", model.flag_column(F.col("anomaly_score")))


def approximate_threshold(scores: DataFrame, col: str, q: float, accuracy: int = 100_000) -> float:
    """The ``q`` quantile of ``col`` by Spark's mergeable sketch: one pass, bounded memory.

    Rank error is at most n / accuracy, far inside 0.001 n at the default.
    """
    row = scores.agg(F.percentile_approx(col, F.lit(float(q)), F.lit(accuracy)).alias("t")).first()
    return None if row is None else row["t"]


# -------------------------------------------------------------------- save/load
def save_model(spark: SparkSession, model: ForestModel | None, path: str) -> None:
    """Persist a model: node table as Parquet and metadata as JSON below ``path``.

    Both parts are replaced if present; missing folders are created. Saving
    without a fitted or loaded model is an error and writes nothing.
    """
    if model is None or model.nodes is None or len(model.nodes) == 0:
        raise ModelError("no fitted or loaded model to save")
    model.check()
    base = path.rstrip("/")
    node_table(spark, model).coalesce(1).write.mode("overwrite").parquet(f"{base}/nodes")
    meta = json.dumps(model.metadata(), sort_keys=True)
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{base}/metadata"
    )


def read_saved_model(spark: SparkSession, path: str) -> ForestModel:
    """Load a model written by :func:`save_model`; fails early when it is missing or broken."""
    base = path.rstrip("/")
    try:
        lines = spark.read.text(f"{base}/metadata").limit(2).collect()
    except Exception as exc:
        raise ModelError(f"no saved model at {base}") from exc
    if len(lines) != 1:
        raise ModelError(f"saved model at {base} has no single metadata record")
    meta = json.loads(lines[0]["value"])
    bound = int(meta["n_trees"]) * (2 * int(meta["sample_size"]) - 1)
    pdf = spark.read.schema(NODE_SCHEMA).parquet(f"{base}/nodes").limit(bound + 1).toPandas()
    if len(pdf) > bound:
        raise ModelError(f"saved model at {base} has more nodes than its trees can hold")
    return ForestModel(
        features=list(meta["features"]),
        n_trees=int(meta["n_trees"]),
        sample_size=int(meta["sample_size"]),
        max_depth=int(meta["max_depth"]),
        seed=int(meta["seed"]),
        contamination=float(meta["contamination"]),
        threshold=meta.get("threshold"),
        nodes=pdf.sort_values(["tree_id", "node_id"], kind="mergesort").reset_index(drop=True),
        model_id=meta.get("model_id"),
    ).check()


# -------------------------------------------------------------------- integrity
def integrity_report(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per saved model: tree, node and leaf counts, deepest leaf, and whether the forest is well formed.

    Well formed: as many trees as ``n_trees``; every tree has node 1 at depth 0
    with ``sample_size`` rows; every inner node has both children one level
    deeper whose sizes add up to its own; leaves have no split and lie within
    ``max_depth``; every feature is one of the model's features. Nodes of
    models not in ``models`` are ignored. Everything is joins and grouped
    aggregates on the node table, so no model is collected.
    """
    meta = models.select("model_id", "n_trees", "sample_size", "max_depth", "features")
    n = nodes.join(meta, "model_id", "inner")
    children = (
        nodes.filter(F.col("node_id") > 1)
        .groupBy("model_id", "tree_id", F.floor(F.col("node_id") / 2).alias("parent"))
        .agg(
            F.count_if(F.col("node_id") % 2 == 0).alias("n_left"),
            F.count_if(F.col("node_id") % 2 == 1).alias("n_right"),
            F.sum("size").alias("child_size"),
            F.min("depth").alias("child_min_depth"),
            F.max("depth").alias("child_max_depth"),
        )
    )
    joined = n.join(
        children,
        (n["model_id"] == children["model_id"]) & (n["tree_id"] == children["tree_id"]) & (n["node_id"] == children["parent"]),
        "left",
    ).select(n["*"], "n_left", "n_right", "child_size", "child_min_depth", "child_max_depth")
    leaf = F.col("feature").isNull()
    inner_ok = (
        (F.col("n_left") == 1)
        & (F.col("n_right") == 1)
        & (F.col("child_size") == F.col("size"))
        & (F.col("child_min_depth") == F.col("depth") + 1)
        & (F.col("child_max_depth") == F.col("depth") + 1)
        & F.array_contains(F.col("features"), F.col("feature"))
    )
    leaf_ok = F.col("split").isNull() & (F.col("depth") <= F.col("max_depth"))
    node_ok = F.coalesce(F.when(leaf, leaf_ok).otherwise(inner_ok), F.lit(False))
    good_root = (F.col("node_id") == 1) & (F.col("depth") == 0) & (F.col("size") == F.col("sample_size"))
    per_model = joined.groupBy("model_id").agg(
        F.countDistinct("tree_id").alias("trees"),
        F.count("*").alias("nodes"),
        F.count_if(leaf).alias("leaves"),
        F.max(F.when(leaf, F.col("depth"))).alias("max_leaf_depth"),
        F.count_if(~node_ok).alias("_bad_nodes"),
        F.countDistinct(F.when(good_root, F.col("tree_id"))).alias("_good_roots"),
        F.first("n_trees").alias("_n_trees"),
    )
    out = meta.select("model_id").join(per_model, "model_id", "left")
    consistent = (
        (F.col("trees") == F.col("_n_trees"))
        & (F.col("_good_roots") == F.col("_n_trees"))
        & (F.col("_bad_nodes") == 0)
    )
    return out.select(
        F.col("model_id").cast("int"),
        F.coalesce(F.col("trees"), F.lit(0)).cast("long").alias("trees"),
        F.coalesce(F.col("nodes"), F.lit(0)).cast("long").alias("nodes"),
        F.coalesce(F.col("leaves"), F.lit(0)).cast("long").alias("leaves"),
        F.col("max_leaf_depth").cast("int"),
        F.coalesce(consistent, F.lit(False)).alias("is_consistent"),
    )
