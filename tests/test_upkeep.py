"""Looking after a detector: reasons, drift, training sets, versions, settings."""

import math
import os
import statistics

import numpy as np
import pytest
from helpers import envelopes, trip
from pyspark.sql import functions as F

from ridewatch.functions.features import TRIP_FEATURES
from ridewatch.operators import forest as fo
from ridewatch.operators import generate as gen
from ridewatch.operators.monitor import feature_gaps, name_reasons, separation, usual_values
from ridewatch.operators.scoring import add_scores, history_rows, valid_trips
from ridewatch.operators.store import ModelStore
from ridewatch.plans import queries as q
from ridewatch.plans import upkeep


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def history(spark, base):
    return history_rows(q.reviewed_trips(spark, base)).persist()


def test_reasons_change_one_feature_at_a_time(spark, base, history):
    got = upkeep.anomaly_reasons(spark, base).collect()
    flagged = {(r.kafka_partition, r.kafka_offset): r.anomaly_score for r in q.filter_anomalies(spark, base).collect()}
    assert {(r.kafka_partition, r.kafka_offset): r.anomaly_score for r in got} == flagged
    normal = history.where("label = 'normal'").select(*TRIP_FEATURES).toPandas()
    usual = {f: statistics.median(normal[f].astype(float)) for f in TRIP_FEATURES}
    for r in got:
        best = max(r.scores_if_usual)
        first = next(i for i, s in enumerate(r.scores_if_usual) if s >= best - 1e-9)
        assert r.reason == TRIP_FEATURES[first]
        assert math.isclose(r.usual, usual[r.reason], rel_tol=1e-12)


def test_reason_of_an_obvious_trip(spark, history):
    model = fo.fit_forest(spark, history, key_cols=["trip_id"])
    usual = usual_values(history, TRIP_FEATURES)
    slow = trip(dropoff_datetime="2024-06-15T22:30:00", fare_amount=usual["fare_amount"])
    rows = add_scores(spark, valid_trips(envelopes(spark, [slow])), model)
    (r,) = name_reasons(spark, rows, model, usual).collect()
    assert r.reason == "duration_seconds" and r.value == 8 * 3600
    (r,) = name_reasons(spark, rows, model, dict.fromkeys(TRIP_FEATURES)).collect()
    assert r.reason is None and r.scores_if_usual is None


def test_feature_gaps_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    old = np.concatenate([rng.normal(0, 1, 3000), np.full(1500, 0.25)])
    new = np.concatenate([rng.normal(0.3, 1.2, 2500), np.full(400, 0.25)])
    a, b = (spark.createDataFrame([(float(v), 1.0) for v in x], "x double, same double") for x in (old, new))
    moved, same = feature_gaps(spark, a, b, ["x", "same"]).collect()
    at = np.union1d(old, new)
    share = [np.searchsorted(np.sort(x), at, "right") / len(x) for x in (old, new)]
    assert abs(moved.gap - np.abs(share[0] - share[1]).max()) < 0.005
    assert (moved.history_rows, moved.live_rows) == (len(old), len(new))
    assert same.gap == 0 and same.history_median == 1
    empty = feature_gaps(spark, a.limit(0), b, ["x"]).first()
    assert empty.gap is None and empty.history_median is None and empty.live_median is not None


def test_separation_equals_all_pairs(spark):
    rng = np.random.default_rng(7)
    rows = [("a", -float(s), bool(o)) for s, o in zip(rng.integers(300, 800, 400) / 1000, rng.random(400) < 0.2)]
    rows += [("b", -0.5, False), ("b", -0.4, False)]
    got = {r.by: r.auc for r in separation(spark.createDataFrame(rows, "by string, anomaly_score double, is_outlier boolean"), "by").collect()}
    outliers = [s for by, s, o in rows if by == "a" and o]
    normals = [s for by, s, o in rows if by == "a" and not o]
    won = sum((o < n) + (o == n) / 2 for o in outliers for n in normals)
    assert math.isclose(got["a"], won / len(outliers) / len(normals), abs_tol=1e-3)
    assert got["b"] is None


def test_tuned_settings_separate_later_trips(spark, base):
    rows = upkeep.tune_detector(spark, base).collect()
    assert {(r.n_trees, r.sample_size) for r in rows} == {(t, s) for t in (50, 100, 200) for s in (64, 256, 1024)}
    ranked = sorted(rows, key=lambda r: (-r.auc, r.n_trees, r.sample_size))
    assert [r.place for r in ranked] == list(range(1, 10))
    assert next(r.auc for r in rows if (r.n_trees, r.sample_size) == (100, 256)) >= 0.9


def test_history_mix(spark, base, history):
    mix = upkeep.history_training_mix(spark, base)
    rows = mix.collect()
    normal = {r.trip_id for r in history.where("label = 'normal'").select("trip_id").collect()}
    assert sorted(r.trip_id for r in rows if r.label == "normal") == sorted(normal)
    outliers = [r for r in rows if r.label != "normal"]
    assert len(outliers) == len({r.trip_id for r in outliers}) == len(normal) // 20
    assert {r.trip_id for r in outliers} <= normal
    for label in gen.PATTERNS:
        count = sum(r.label == label for r in outliers)
        assert abs(count - len(outliers) / 3) <= 2 * math.sqrt(len(outliers))
    assert len({r.shuffle_key for r in rows}) == len(rows)
    other = gen.history_mix(history.repartition(3, "fare_amount"))
    assert sorted(other.collect()) == sorted(rows)


def test_draw_exactly(spark):
    rows = spark.range(5000)
    for n in (0, 1, 777, 5000, 9000):
        drawn = [r.id for r in gen.draw_exactly(rows, n, 3, "id").collect()]
        assert len(drawn) == len(set(drawn)) == min(n, 5000)


def test_versions_are_kept_beside_each_other(spark, base, history, scratch):
    store = ModelStore(spark, f"{scratch}/models")
    with pytest.raises(fo.ModelError):
        store.load()
    store.add(q.read_table(spark, base, "forest_models"), q.read_table(spark, base, "forest_nodes"))
    with pytest.raises(fo.ModelError):
        store.add(q.read_table(spark, base, "forest_models"), q.read_table(spark, base, "forest_nodes"))
    (first,) = q.train_on_history(spark, base, store).collect()
    second = upkeep.retrain(spark, base, store)
    assert (first.model_id, second) == (4, 5)
    assert first.flagged_training_rows == math.ceil(0.05 * (first.training_rows - 1))
    newest = store.load()
    assert newest.model_id == 5 and newest.threshold != first.threshold
    assert store.load(4).threshold == first.threshold

    def scores(model):
        return sorted(r[0] for r in add_scores(spark, history, model).select("anomaly_score").collect())

    assert scores(store.load(1)) == scores(q.saved_model(spark, base, 1))
    hot = add_scores(spark, history.where("label = 'high_fare_low_dist'"), newest)
    assert hot.where("is_anomaly").count() >= 0.9 * hot.count()


def test_vector_features_score_like_columns(spark, history):
    columns = history.select("trip_id", *[F.col(f).cast("double").alias(f) for f in TRIP_FEATURES])
    vectors = columns.select("trip_id", F.array(*TRIP_FEATURES).alias("v"))
    bad = spark.createDataFrame([("x", [1.0] * 6), ("y", None), ("z", [math.nan] * 7)], "trip_id string, v array<double>")
    model = fo.fit_forest(spark, vectors.unionByName(bad), TRIP_FEATURES, key_cols=["trip_id"], vector="v")
    by_vector = {r[0]: r[1] for r in vectors.select("trip_id", model.score_column(spark, vector="v")).collect()}
    by_column = {r[0]: r[1] for r in columns.select("trip_id", model.score_column(spark)).collect()}
    assert by_vector == by_column and model.threshold < 0


def test_outliers_of_other_tables_are_a_twentieth(spark, base):
    for job in (q.lineitem_outliers, q.embedding_outliers):
        rows = job(spark, base)
        n, flagged = rows.count(), rows.where("is_anomaly").count()
        assert 0 < flagged <= math.ceil(0.05 * (n - 1))
        assert rows.where("anomaly_score >= 0 or anomaly_score < -1").count() == 0


def test_unreadable_exports_are_reported(spark, base, scratch):
    q.import_trips_json(spark, base, report=f"{scratch}/report")
    names = {r.file_name for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert names == {r.file_name for r in q.unreadable_exports(spark, base).collect()}
