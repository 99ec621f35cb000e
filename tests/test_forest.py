import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridewatch.functions.features import TRIP_FEATURES
from ridewatch.operators import forest as fo
from ridewatch.operators import kernels


def c(k):
    if k <= 1:
        return 0.0
    if k == 2:
        return 1.0
    return 2 * (math.log(k - 1) + 0.5772156649) - 2 * (k - 1) / k


def brute_force_scores(nodes: pd.DataFrame, features, x: np.ndarray, n_trees: int, psi: int):
    """Walk every tree row by row with plain dictionaries."""
    table = {(int(r.tree_id), int(r.node_id)): r for r in nodes.itertuples()}
    out = []
    for row in x:
        total = 0.0
        for t in range(n_trees):
            node = 1
            while True:
                r = table[(t, node)]
                if not isinstance(r.feature, str):
                    total += r.depth + c(r.size)
                    break
                v = row[features.index(r.feature)]
                node = 2 * node if v <= r.split else 2 * node + 1
        out.append(-(2 ** (-(total / n_trees) / c(psi))))
    return np.array(out)


def hand_model():
    # Two trees over features a, b; grown on 4 rows.
    nodes = pd.DataFrame(
        [
            (0, 1, 0, 4, "a", 5.0),
            (0, 2, 1, 3, None, None),
            (0, 3, 1, 1, None, None),
            (1, 1, 0, 4, "b", 1.0),
            (1, 2, 1, 2, "a", 2.0),
            (1, 3, 1, 2, None, None),
            (1, 4, 2, 1, None, None),
            (1, 5, 2, 1, None, None),
        ],
        columns=["tree_id", "node_id", "depth", "size", "feature", "split"],
    )
    return fo.ForestModel(["a", "b"], 2, 4, 2, 0, 0.05, -0.5, nodes)


def test_average_path_length():
    assert kernels.average_path_length(1) == 0.0
    assert kernels.average_path_length(2) == 1.0
    assert abs(kernels.average_path_length(256) - 10.244771) < 1e-6
    assert abs(kernels.average_path_length(210) - 9.848624) < 1e-6


def test_hand_computed_tree():
    model = hand_model().check()
    x = np.array([[1.0, 0.5], [9.0, 3.0]])
    got = kernels.forest_scores(x, model.packed(), 4)
    # Row 1: tree 0 -> node 2 (depth 1 + c(3)); tree 1 -> node 2 -> node 4 (depth 2 + c(1)).
    h1 = ((1 + c(3)) + (2 + 0.0)) / 2
    # Row 2: tree 0 -> node 3 (1 + c(1)); tree 1 -> node 3 (1 + c(2)).
    h2 = ((1 + 0.0) + (1 + 1.0)) / 2
    expected = [-(2 ** (-h1 / c(4))), -(2 ** (-h2 / c(4)))]
    assert np.allclose(got, expected, rtol=0, atol=1e-15)


def test_malformed_models_fail_early():
    model = hand_model()
    missing_child = model.nodes[model.nodes["node_id"] != 5]
    with pytest.raises(fo.ModelError):
        fo.ForestModel(["a", "b"], 2, 4, 2, 0, 0.05, -0.5, missing_child).check()
    no_root = model.nodes[~((model.nodes["tree_id"] == 1) & (model.nodes["node_id"] == 1))]
    with pytest.raises(fo.ModelError):
        fo.ForestModel(["a", "b"], 2, 4, 2, 0, 0.05, -0.5, no_root).check()
    with pytest.raises(fo.ModelError):
        fo.ForestModel(["a", "b"], 2, 4, 2, 0, 0.05, -0.5, model.nodes.iloc[0:0]).check()


def gaussian_training(spark):
    rng = np.random.default_rng(42)
    normal = np.column_stack(
        [
            rng.normal(15, 5, 200),
            rng.normal(3, 1, 200),
            rng.normal(1200, 300, 200),
            rng.normal(2, 1, 200),
            rng.normal(2, 1, 200),
            rng.normal(5, 2, 200),
            rng.normal(0.8, 0.3, 200),
        ]
    )
    outliers = np.column_stack(
        [
            rng.normal(400, 50, 10),
            rng.normal(0.2, 0.1, 10),
            rng.normal(500, 100, 10),
            rng.normal(1, 0, 10),
            rng.normal(5, 2, 10),
            rng.normal(2000, 200, 10),
            rng.normal(50, 10, 10),
        ]
    )
    x = np.vstack([normal, outliers])
    pdf = pd.DataFrame(x, columns=TRIP_FEATURES)
    pdf.insert(0, "row_id", np.arange(len(pdf)))
    return spark.createDataFrame(pdf), x


def test_fit_invariants_and_detection(spark):
    df, x = gaussian_training(spark)
    model = fo.fit_forest(spark, df, TRIP_FEATURES, key_cols=["row_id"])
    nodes = model.nodes
    assert model.sample_size == 210 and model.max_depth == 8
    assert sorted(nodes["tree_id"].unique()) == list(range(100))
    roots = nodes[nodes["node_id"] == 1]
    assert (roots["size"] == 210).all() and (roots["depth"] == 0).all()
    keyed = nodes.set_index(["tree_id", "node_id"])
    inner = nodes[nodes["feature"].notna()]
    for r in inner.itertuples():
        left = keyed.loc[(r.tree_id, 2 * r.node_id)]
        right = keyed.loc[(r.tree_id, 2 * r.node_id + 1)]
        assert left["size"] + right["size"] == r.size
        assert left["depth"] == right["depth"] == r.depth + 1
        col = x[:, TRIP_FEATURES.index(r.feature)]
        assert col.min() <= r.split <= col.max()
    leaves = nodes[nodes["feature"].isna()]
    assert (leaves["depth"] <= 8).all() and leaves["split"].isna().all()

    # The vectorised scorer equals a brute-force walk.
    got = kernels.forest_scores(x, model.packed(), model.sample_size)
    want = brute_force_scores(nodes, TRIP_FEATURES, x, 100, 210)
    assert np.allclose(got, want, rtol=0, atol=1e-12)
    assert ((got >= -1) & (got < 0)).all()

    # Threshold: the interpolated 5 % quantile of the training scores.
    assert abs(model.threshold - np.quantile(got, 0.05)) < 1e-12

    trips = spark.createDataFrame(
        [
            (0, 15.0, 3.5, 1200.0, 2.0, 3.0, 15 / 3.5, 0.75),
            (1, 450.0, 0.2, 480.0, 2.0, 3.0, 2250.0, 56.25),
        ]
        + [(2 + i, 10.0 + i, 2 + 0.1 * i, 900.0, 1.0, 2.0, (10.0 + i) / (2 + 0.1 * i), (10.0 + i) / 15) for i in range(5)],
        ["row_id"] + TRIP_FEATURES,
    )
    scored = trips.withColumn("s", model.score_column(spark)).withColumn("flag", model.flag_column(F.col("s")))
    rows = {r.row_id: r for r in scored.collect()}
    assert len(rows) == 7
    assert not rows[0].flag and rows[0].s > -0.5
    assert rows[1].flag
    some = trips.withColumn("s", model.score_column(spark, where=F.when(F.col("row_id") > 1, F.col("row_id") % 2 == 0)))
    assert {r.row_id: r.s for r in some.collect()} == {i: r.s if i in (2, 4, 6) else None for i, r in rows.items()}


def test_fit_is_independent_of_partitioning(spark):
    df, _ = gaussian_training(spark)
    a = fo.fit_forest(spark, df.repartition(1), TRIP_FEATURES, key_cols=["row_id"], n_trees=20, contamination=None)
    b = fo.fit_forest(spark, df.repartition(7), TRIP_FEATURES, key_cols=["row_id"], n_trees=20, contamination=None)
    pd.testing.assert_frame_equal(a.nodes.reset_index(drop=True), b.nodes.reset_index(drop=True))


def test_large_pool_samples_disjoint_trees(spark):
    pdf = pd.DataFrame({"k": np.arange(5000), "v": np.random.default_rng(1).normal(size=5000)})
    df = spark.createDataFrame(pdf)
    dealt, psi, n = fo.training_pool(df, ["v"], n_trees=10, sample_size=64, seed=3)
    rows = dealt.toPandas()
    assert psi == 64 and n == 5000 and len(rows) == 640
    assert rows.groupby("tree_id")["pool_rank"].nunique().eq(64).all()
    assert rows["pool_rank"].nunique() == 640


def test_small_pool_overlaps_evenly(spark):
    df = spark.createDataFrame(pd.DataFrame({"k": np.arange(30), "v": np.arange(30.0)}))
    dealt, psi, n = fo.training_pool(df, ["v"], n_trees=5, sample_size=256, seed=3)
    rows = dealt.toPandas()
    assert psi == 30 and len(rows) == 150
    assert rows.groupby("tree_id")["pool_rank"].nunique().eq(30).all()


def test_save_and_load_round_trip(spark, scratch):
    df, x = gaussian_training(spark)
    model = fo.fit_forest(spark, df, TRIP_FEATURES, key_cols=["row_id"], n_trees=30)
    path = f"{scratch}/model"
    fo.save_model(spark, model, path)
    fo.save_model(spark, model, path)
    loaded = fo.read_saved_model(spark, path)
    assert loaded.threshold == model.threshold and loaded.features == model.features
    assert len(loaded.nodes) == len(model.nodes)
    a = kernels.forest_scores(x, model.packed(), model.sample_size)
    b = kernels.forest_scores(x, loaded.packed(), loaded.sample_size)
    assert np.max(np.abs(a - b)) < 1e-9
    with pytest.raises(fo.ModelError):
        fo.save_model(spark, None, f"{scratch}/nothing")
    with pytest.raises(fo.ModelError):
        fo.read_saved_model(spark, f"{scratch}/missing")


def test_unknown_model_id_is_an_error(spark):
    models = spark.createDataFrame(
        [(1, 2, 4, 2, 0, 0.05, -0.5, ["a", "b"])],
        "model_id int, n_trees int, sample_size int, max_depth int, seed long, contamination double, threshold double, features array<string>",
    )
    nodes = spark.createDataFrame(hand_model().nodes.assign(model_id=1))
    assert fo.load_model(models, nodes, 1).n_trees == 2
    with pytest.raises(fo.ModelError):
        fo.load_model(models, nodes, 9)


def test_spark_ml_estimator_pipeline_and_persistence(spark, scratch):
    from pyspark.ml import Pipeline

    from ridewatch.operators.ml import IsolationForest, IsolationForestModel

    df, x = gaussian_training(spark)
    estimator = IsolationForest(numTrees=30, keyCols=["row_id"], seed=11)
    fitted = Pipeline(stages=[estimator]).fit(df)
    model = fitted.stages[0]
    out = fitted.transform(df)
    assert {"anomaly_score", "is_anomaly"} <= set(out.columns)
    flagged = out.filter("is_anomaly").count()
    assert flagged == (out.filter(out.anomaly_score < model.threshold).count())
    assert abs(flagged - 0.05 * 210) <= 2
    model.write().overwrite().save(f"{scratch}/ml-model")
    loaded = IsolationForestModel.load(f"{scratch}/ml-model")
    a = sorted((r.row_id, r.anomaly_score) for r in model.transform(df).collect())
    b = sorted((r.row_id, r.anomaly_score) for r in loaded.transform(df).collect())
    assert all(abs(p[1] - q[1]) < 1e-12 for p, q in zip(a, b))


def test_missing_values_go_right():
    model = hand_model().check()
    x = np.array([[np.nan, 0.5], [9.0, 0.5]])
    got = kernels.forest_scores(x, model.packed(), 4)
    assert got[0] == got[1]


def test_inner_node_without_split_sends_rows_right():
    model = hand_model()
    nodes = model.nodes.copy()
    nodes.loc[(nodes["tree_id"] == 0) & (nodes["node_id"] == 1), "split"] = None
    broken = fo.ForestModel(["a", "b"], 2, 4, 2, 0, 0.05, -0.5, nodes).check()
    x = np.array([[1.0, 0.5]])
    got = kernels.forest_scores(x, broken.packed(), 4)
    # Tree 0 now ends in node 3 (depth 1 + c(1)); tree 1 as before (depth 2 + c(1)).
    h = ((1 + 0.0) + (2 + 0.0)) / 2
    assert abs(got[0] - (-(2 ** (-h / c(4))))) < 1e-15


def test_repeated_rows_without_a_key_are_drawn_by_their_share(spark):
    rows = spark.range(60_000).select((F.col("id") % 30).cast("double").alias("a"), (F.col("id") % 2).cast("double").alias("b"))
    model = fo.fit_forest(spark, rows, ["a", "b"], n_trees=10, sample_size=64, contamination=None)
    again = fo.fit_forest(spark, rows.repartition(7), ["a", "b"], n_trees=10, sample_size=64, contamination=None)
    splits = model.nodes[model.nodes["feature"].notna()].groupby("tree_id").size()
    assert len(splits) == 10 and splits.min() > 10
    assert model.nodes.equals(again.nodes)


def test_memory_of_scoring_does_not_grow_with_the_rows_of_a_call():
    import tracemalloc

    from ridewatch.operators.kernels import forest_scores, pack_forest

    trees = 200
    # Every tree splits once, at 0.5.
    ids, nodes = np.repeat(np.arange(trees), 3), np.tile([1, 2, 3], trees)
    inner = nodes == 1
    packed = pack_forest(
        ids, nodes, np.where(inner, 0, 1), np.where(inner, 3, nodes - 1), np.where(inner, 0, -1), np.where(inner, 0.5, np.nan), trees
    )
    x = np.random.default_rng(5).uniform(size=(10_000, 1))
    tracemalloc.start()
    scores = forest_scores(x, packed, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6
    assert (scores[:, None] == forest_scores(np.array([[0.2], [0.8]]), packed, 3))[np.arange(10_000), (x[:, 0] > 0.5).astype(int)].all()
