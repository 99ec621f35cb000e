"""Jobs over the sample tables, compared with reference SQL (DuckDB) and checked for their laws."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ridewatch.plans import queries as q
from ridewatch.plans import reference_sql as ref

TABLES = ["trip_messages", "labelled_trips", "forest_models", "forest_nodes", "trip_exports"]


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def keyed(rows, key):
    return {tuple(r[k] for k in key): r for r in rows}


def test_forest_score_matches_reference(spark, base, duck):
    mine = {r.trip_id: r.anomaly_score for r in q.forest_score(spark, base).collect()}
    theirs = dict(duck.execute(ref.FOREST_SCORE).fetchall())
    assert mine.keys() == theirs.keys()
    assert max(abs(mine[k] - theirs[k]) for k in mine) < 1e-12


def test_forest_flag_matches_reference(spark, base, duck):
    mine = {r.trip_id: r.is_anomaly for r in q.forest_flag(spark, base).collect()}
    theirs = {r[0]: r[3] for r in duck.execute(ref.FOREST_FLAG).fetchall()}
    assert mine == theirs


def test_model_integrity_matches_reference(spark, base, duck):
    mine = sorted(tuple(r) for r in q.model_integrity_check(spark, base).collect())
    theirs = sorted(tuple(r) for r in duck.execute(ref.MODEL_INTEGRITY).fetchall())
    assert mine == theirs
    assert all(r[-1] for r in mine)


def same_rows(mine, theirs, tol=1e-12):
    """Equal as multisets of rows, doubles within ``tol``."""
    if len(mine) != len(theirs):
        return False

    def norm(row):
        return tuple(round(v, 9) if isinstance(v, float) else v for v in row)

    for a, b in zip(sorted(mine, key=norm), sorted(theirs, key=norm)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or abs(float(x) - float(y)) > tol:
                    return False
            elif x != y:
                return False
    return True


@pytest.mark.parametrize(
    "job, sql",
    [
        ("forest_threshold", ref.FOREST_THRESHOLD),
        ("contamination_sweep", ref.CONTAMINATION_SWEEP),
        ("score_history", ref.SCORE_HISTORY),
        ("detector_evaluation", ref.DETECTOR_EVALUATION),
        ("recall_by_pattern", ref.RECALL_BY_PATTERN),
        ("model_version_diff", ref.MODEL_VERSION_DIFF),
    ],
)
def test_model_reports_match_reference(spark, base, duck, job, sql):
    mine = [tuple(r) for r in getattr(q, job)(spark, base).collect()]
    theirs = [tuple(r) for r in duck.execute(sql).fetchall()]
    assert same_rows(mine, theirs)


def test_topic_reads_match_reference(spark, base, duck):
    assert q.topic_source(spark, base).count() == duck.execute(f"SELECT count(*) FROM ({ref.TOPIC_SOURCE})").fetchone()[0]
    mine = sorted((r.kafka_partition, r.kafka_offset) for r in q.read_from_offsets(spark, base).collect())
    theirs = sorted(duck.execute(f"SELECT kafka_partition, kafka_offset FROM ({ref.READ_FROM_OFFSETS})").fetchall())
    assert mine == theirs
    assert q.topic_source(spark, base, starting="latest").count() == 0
    assert q.read_from_offsets(spark, base, {"0": 0}).count() == q.topic_source(spark, base).count()
    (row,) = q.batch_total(spark, base).collect()
    assert (row.batch_id, row.total) == tuple(duck.execute(ref.BATCH_TOTAL).fetchone())


def test_validation_laws(spark, base):
    checked = q.validate_trips_query(spark, base)
    total = checked.count()
    valid = checked.filter("is_valid").count()
    rejected = q.quarantine_rejects(spark, base)
    assert rejected.count() + valid == total
    assert checked.filter(F.size("violations") == 0).count() == valid
    assert checked.filter(F.array_contains("violations", "payload") & (F.size("violations") > 1)).count() == 0
    summary = {r.violation: r.messages for r in q.rejection_summary(spark, base).collect()}
    assert sum(summary.values()) >= rejected.count()
    with pytest.raises(q.InvalidTripError):
        q.strict_validation(spark, base)


def test_scored_rows_split_into_anomalies_and_normals(spark, base):
    scored = q.score_trips(spark, base)
    n = scored.count()
    a = q.filter_anomalies(spark, base).count()
    b = q.filter_normals(spark, base).count()
    assert a + b == n
    features = q.trip_features(spark, base)
    assert features.count() == n
    assert features.filter(F.size("features") != 7).count() == 0
    (counts,) = q.batch_class_counts(spark, base).collect()
    assert counts.anomalies == a and counts.normals == b
    total = q.batch_total(spark, base).first().total
    assert counts.anomalies + counts.normals + counts.rejected == total
    (rate,) = q.batch_anomaly_rate(spark, base).collect()
    assert rate.total == total and rate.rate_pct == round(100 * a / total, 1)


def test_reports(spark, base):
    by_type = q.anomaly_counts_by_payment_type(spark, base).collect()
    assert sum(r.trips for r in by_type) == q.score_trips(spark, base).count()
    assert len({r.payment_type for r in by_type}) == len(by_type)
    top = q.top_anomalies(spark, base).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(top[i].anomaly_score <= top[i + 1].anomaly_score for i in range(len(top) - 1))
    deciles = [r.score for r in q.score_quantiles_approx(spark, base).orderBy("q").collect()]
    assert deciles == sorted(deciles) and len(deciles) == 9


def test_thresholds(spark, base):
    (exact,) = q.forest_threshold(spark, base).collect()
    assert exact.flagged <= math.ceil(exact.contamination * (exact.rows - 1)) + 1
    (approx,) = q.threshold_approx(spark, base).collect()
    assert approx.exact_rank_error <= 0.001 + 1 / exact.rows
    sweep = q.contamination_sweep(spark, base).orderBy("contamination").collect()
    assert [r.threshold for r in sweep] == sorted(r.threshold for r in sweep)
    assert [r.flagged for r in sweep] == sorted(r.flagged for r in sweep)


def test_history_reports(spark, base):
    evaluation = q.detector_evaluation(spark, base).collect()
    assert len(evaluation) == 3
    for r in evaluation:
        assert r.precision is None or 0 <= r.precision <= 1
    history = q.score_history(spark, base)
    assert history.count() == 3 * q.forest_score(spark, base).count()
    diff = q.model_version_diff(spark, base).collect()
    assert all(r.old_flag != r.new_flag for r in diff)


def test_model_round_trip_scores_identically(spark, base):
    direct = {r.trip_id: (r.anomaly_score, r.is_anomaly) for r in q.forest_flag(spark, base).collect()}
    loaded = {r.trip_id: (r.anomaly_score, r.is_anomaly) for r in q.model_load(spark, base).collect()}
    assert direct.keys() == loaded.keys()
    assert all(abs(direct[k][0] - loaded[k][0]) < 1e-9 and direct[k][1] == loaded[k][1] for k in direct)
    saved = sorted(tuple(r) for r in q.model_save(spark, base).collect())
    stored = spark.read.parquet(f"{base}/forest_nodes.parquet").filter("model_id = 1")
    assert saved == sorted(tuple(r) for r in stored.select("tree_id", "node_id", "depth", "size", "feature", "split").collect())


def test_fitted_node_table_shape(spark, base):
    nodes = q.forest_fit(spark, base)
    leaves = nodes.filter(F.col("feature").isNull())
    assert leaves.filter(F.col("split").isNotNull()).count() == 0
    assert nodes.filter(F.col("feature").isNotNull() & F.col("split").isNull()).count() == 0
    assert nodes.select("tree_id").distinct().count() == 100


def test_lake_jobs(spark, base):
    n = q.score_trips(spark, base).count()
    assert q.lake_append(spark, base).count() == n
    replayed = q.idempotent_lake_write(spark, base)
    assert replayed.count() == n
    assert replayed.select("kafka_partition", "kafka_offset").distinct().count() == n
    routed = q.batch_fan_out(spark, base)
    assert routed.count() == n and routed.filter(~F.col("in_lake")).count() == 0


def test_exports(spark, base):
    trips = spark.read.parquet(f"{base}/labelled_trips.parquet")
    back = q.export_trips_json(spark, base)
    assert sorted(back.collect()) == sorted(trips.collect())
    imported = q.import_trips_json(spark, base)
    assert imported.select("file_name", "position").distinct().count() == imported.count()
    assert q.score_exported_trips(spark, base).count() <= imported.count()


def test_odd_tables_run(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    assert q.score_trips(spark, odd).count() > 0
    assert q.forest_score(spark, odd).count() > 0
    assert q.import_trips_json(spark, odd).count() >= 0


def test_late_arrivals_bands(spark, scratch):
    import datetime as dt
    import json

    from helpers import trip

    # Messages made up for this test, with known arrival delays after dropoff.
    drop = dt.datetime(2025, 3, 2, 10, 0, 0)
    delays = [-30, 10, 3599, 3600, 7 * 3600, 30 * 3600, 60 * 3600]
    rows = []
    for i, d in enumerate(delays):
        payload = json.dumps(trip(dropoff_datetime=drop.isoformat(), pickup_datetime=(drop - dt.timedelta(minutes=20)).isoformat()))
        rows.append(("rides.inbound", 0, i, drop + dt.timedelta(seconds=d), "k", payload))
    rows.append(("rides.inbound", 0, 99, drop, "k", "not json"))
    schema = "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, msg_key string, msg_value string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/trip_messages.parquet")
    got = {(r.band, r.messages) for r in q.late_arrivals(spark, scratch).collect()}
    assert got == {
        ("before dropoff", 1),
        ("under 1 h", 2),
        ("1-6 h", 1),
        ("6-24 h", 1),
        ("24-48 h", 1),
        ("over 48 h", 1),
    }


def test_vendor_rate_drift_matches_brute_force(spark, base):
    scored_rows = q.score_trips(spark, base).select("vendor_id", "pickup_datetime", "is_anomaly").toPandas()
    scored_rows["day"] = scored_rows["pickup_datetime"].dt.date
    daily = scored_rows.groupby(["vendor_id", "day"]).agg(trips=("is_anomaly", "size"), anomalies=("is_anomaly", "sum"))
    expected = {}
    for vendor, part in daily.reset_index().groupby("vendor_id"):
        part = part.sort_values("day").reset_index(drop=True)
        for _, r in part.iterrows():
            prev = part[[0 < (r["day"] - d).days <= 7 for d in part["day"]]]
            trailing = prev["anomalies"].sum() / prev["trips"].sum() if len(prev) else None
            expected[(vendor, r["day"])] = (int(r["trips"]), int(r["anomalies"]), trailing)
    got = {(r.vendor_id, r.day): (r.trips, r.anomalies, r.trailing_rate) for r in q.vendor_rate_drift(spark, base).collect()}
    assert got.keys() == expected.keys()
    for k, (t, a, tr) in expected.items():
        gt, ga, gtr = got[k]
        assert (gt, ga) == (t, a)
        assert (gtr is None and tr is None) or abs(gtr - tr) < 1e-12


def _norm(v):
    import datetime as dt
    import decimal
    import math as m

    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if m.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


MESSAGE_JOBS = [
    ("decode_trips_query", ref.DECODE_TRIPS),
    ("coerce_trips_query", ref.COERCE_TRIPS),
    ("normalize_amounts", ref.NORMALIZE_AMOUNTS),
    ("parse_trip_times", ref.PARSE_TRIP_TIMES),
    ("assign_trip_ids_query", ref.ASSIGN_TRIP_IDS),
    ("validate_trips_query", ref.VALIDATE_TRIPS),
    ("quarantine_rejects", ref.QUARANTINE_REJECTS),
    ("rejection_summary", ref.REJECTION_SUMMARY),
    ("trip_duration_query", ref.TRIP_DURATION),
    ("fare_per_mile_query", ref.FARE_PER_MILE),
    ("fare_per_minute_query", ref.FARE_PER_MINUTE),
    ("trip_features", ref.TRIP_FEATURES),
    ("score_trips", ref.SCORE_TRIPS),
    ("filter_anomalies", ref.FILTER_ANOMALIES),
    ("filter_normals", ref.FILTER_NORMALS),
    ("anomaly_counts_by_payment_type", ref.ANOMALY_COUNTS_BY_PAYMENT_TYPE),
    ("anomaly_counts_by_vendor", ref.ANOMALY_COUNTS_BY_VENDOR),
    ("top_anomalies", ref.TOP_ANOMALIES),
    ("batch_class_counts", ref.BATCH_CLASS_COUNTS),
    ("batch_anomaly_rate", ref.BATCH_ANOMALY_RATE),
    ("lake_append", ref.LAKE_APPEND),
    ("idempotent_lake_write", ref.IDEMPOTENT_LAKE_WRITE),
    ("batch_fan_out", ref.BATCH_FAN_OUT),
    ("duplicate_deliveries", ref.DUPLICATE_DELIVERIES),
    ("late_arrivals", ref.LATE_ARRIVALS),
    ("vendor_rate_drift", ref.VENDOR_RATE_DRIFT),
    ("import_trips_json", ref.IMPORT_TRIPS_JSON),
    ("score_exported_trips", ref.SCORE_EXPORTED_TRIPS),
    ("model_save", ref.MODEL_SAVE),
    ("model_load", ref.MODEL_LOAD),
    ("export_trips_json", ref.EXPORT_TRIPS_JSON),
    ("unreadable_exports", ref.UNREADABLE_EXPORTS),
]


@pytest.mark.parametrize("job, sql", MESSAGE_JOBS, ids=[j for j, _ in MESSAGE_JOBS])
def test_message_jobs_match_reference(spark, base, duck, job, sql):
    from collections import Counter

    mine = Counter(tuple(_norm(v) for v in r) for r in getattr(q, job)(spark, base).collect())
    theirs = Counter(tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall())
    assert sum(mine.values()) == sum(theirs.values())
    assert mine == theirs, (list((mine - theirs).items())[:3], list((theirs - mine).items())[:3])


@pytest.mark.parametrize(
    "job, sql",
    [
        ("score_trips", ref.SCORE_TRIPS),
        ("forest_score", ref.FOREST_SCORE),
        ("score_history", ref.SCORE_HISTORY),
        ("model_integrity_check", ref.MODEL_INTEGRITY),
    ],
)
def test_odd_tables_match_reference(spark, data_dir, job, sql):
    """Nulls, repeated rows and models with missing splits give the same results as the SQL."""
    from collections import Counter

    odd = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    mine = Counter(tuple(_norm(v) for v in r) for r in getattr(q, job)(spark, odd).collect())
    theirs = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    assert mine == theirs


def test_daily_score_deciles_rank_error(spark, base):
    import numpy as np

    scores = q.score_trips(spark, base).select(F.col("pickup_datetime").cast("date").alias("day"), "anomaly_score").toPandas()
    got = q.daily_score_deciles(spark, base).toPandas()
    assert set(got["day"]) == set(scores["day"])
    for (day, qv), grp in got.groupby(["day", "q"]):
        values = np.sort(scores.loc[scores["day"] == day, "anomaly_score"].to_numpy())
        n = len(values)
        score = grp["score"].iloc[0]
        # Tied scores (repeated deliveries) occupy a run of ranks; one of them must be close.
        first = np.searchsorted(values, score, side="left") + 1
        last = np.searchsorted(values, score, side="right")
        assert score in set(values)
        target, tol = qv * n, 0.001 * n + 1
        assert first - tol <= target <= last + tol
        assert grp["trips"].iloc[0] == n
    ordered = got.sort_values(["day", "q"])
    assert (ordered.groupby("day")["score"].apply(lambda s: s.is_monotonic_increasing)).all()


def test_score_quantiles_rank_law(spark, base):
    import numpy as np

    values = np.sort(q.score_trips(spark, base).toPandas()["anomaly_score"].to_numpy())
    n = len(values)
    for r in q.score_quantiles_approx(spark, base).collect():
        rank = np.searchsorted(values, r.score, side="right")
        assert r.score in set(values)
        assert abs(rank - r.q * n) <= 0.001 * n
