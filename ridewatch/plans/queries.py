"""Named jobs over a deployment's tables, each a function of (spark, base_dir) -> DataFrame.

``base_dir`` holds the tables as ``{name}.parquet``: ``trip_messages`` (the
input topic as landed), ``labelled_trips`` (reviewed history),
``trip_exports`` (JSON export files), ``forest_models`` / ``forest_nodes``
(saved detectors) and any other table a job names. Jobs that write (lake,
topics, models) write below a fresh folder under ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.functions.encode import encode_messages
from ridewatch.functions.features import (
    TRIP_FEATURES,
    add_trip_features,
    all_finite,
    fare_per_mile,
    fare_per_minute,
    feature_vector,
    finite_vector,
    trip_duration,
)
from ridewatch.functions.records import (
    TRIP_FIELDS,
    WIRE_FIELDS,
    assign_trip_ids,
    coerce_trips,
    decode_trips,
    fence,
    normalize_amount,
    parse_iso_time,
    typed_trips,
    validate_trips,
)
from ridewatch.operators import forest as fo
from ridewatch.operators import generate as gen
from ridewatch.operators import metrics as mx
from ridewatch.operators.quantiles import interpolated_quantile, interpolated_quantiles
from ridewatch.operators.scoring import (
    POSITION,
    QUARANTINE_COLUMNS,
    SCORED_COLUMNS,
    add_scores,
    history_rows,
    result_records,
    scored_messages,
    valid_trips,
)
from ridewatch.operators.store import ModelStore
from ridewatch.session import run_dir
from ridewatch.sources import lake
from ridewatch.sources.json_files import (
    export_json_lines,
    parse_trip_files,
    read_json_array,
    read_json_lines,
    write_json_array,
)
from ridewatch.sources.tables import balanced, read_table
from ridewatch.sources.topic import ENVELOPE_COLUMNS, EARLIEST, LATEST, FileTopics, offsets_predicate, write_if_any
from ridewatch.streaming.detect import (
    ANOMALY_TOPIC,
    INPUT_TOPIC,
    NORMAL_TOPIC,
    Sinks,
    classify,
    handle_batch,
    lake_schema,
    read_detection_lake,
)

DEFAULT_MODEL = 1
CONTAMINATION_LEVELS = [0.01, 0.02, 0.05, 0.1]
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
REPLAY_OFFSETS = {"0": 1000, "3": 50000}


# ------------------------------------------------------------------- inputs
def messages(spark: SparkSession, base: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """The landed input topic as envelopes, spread over the cluster when it arrives in few files."""
    df = read_table(spark, base, "trip_messages").filter(F.col("topic") == F.lit(topic))
    return balanced(spark, df.select(*ENVELOPE_COLUMNS))


def saved_model(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> fo.ForestModel:
    """Load and check one saved model from the models and nodes tables (fails early if broken)."""
    return fo.load_model(read_table(spark, base, "forest_models"), read_table(spark, base, "forest_nodes"), model_id)


def reviewed_trips(spark: SparkSession, base: str) -> DataFrame:
    """The reviewed historical trips, spread over the cluster when they arrive in few files."""
    return balanced(spark, read_table(spark, base, "labelled_trips"))


def scored(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Scored trips of the input topic under one saved model."""
    return scored_messages(spark, messages(spark, base), saved_model(spark, base, model_id))


# ------------------------------------------------------------ topic source
def topic_source(spark: SparkSession, base: str, topic: str = INPUT_TOPIC, starting: str = EARLIEST) -> DataFrame:
    """Envelopes of one topic from ``earliest`` or ``latest``; nothing is parsed or filtered."""
    transport = FileTopics(root=base, tables={topic: f"{base.rstrip('/')}/trip_messages.parquet"})
    return transport.read(spark, topic, LATEST if starting == LATEST else EARLIEST)


def read_from_offsets(spark: SparkSession, base: str, offsets: dict | None = None) -> DataFrame:
    """Replay the input topic from per-partition starting offsets (others from the start)."""
    start = REPLAY_OFFSETS if offsets is None else offsets
    return messages(spark, base).filter(offsets_predicate(start))


# --------------------------------------------------------------- decoding
def decode_trips_query(spark: SparkSession, base: str) -> DataFrame:
    """Every message's payload as the fourteen wire fields, with decode_ok; undecodable payloads stay as rows."""
    decoded = decode_trips(messages(spark, base))
    return decoded.select(*POSITION, *WIRE_FIELDS, "decode_ok")


def coerce_trips_query(spark: SparkSession, base: str) -> DataFrame:
    """Every message as a typed trip record (no row dropped, nothing validated, ids not filled)."""
    typed = coerce_trips(decode_trips(messages(spark, base)))
    return typed.select(*POSITION, *TRIP_FIELDS)


def normalize_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Distance, fare and total of every message rounded to two decimals, half-even on the exact binary value."""
    decoded = decode_trips(messages(spark, base))
    return decoded.select(
        *POSITION,
        *[normalize_amount(F.col(c)).alias(c) for c in ("trip_distance", "fare_amount", "total_amount")],
    )


def parse_trip_times(spark: SparkSession, base: str) -> DataFrame:
    """Pickup and dropoff of every message as naive UTC timestamps; other spellings give null."""
    decoded = decode_trips(messages(spark, base))
    return decoded.select(
        *POSITION,
        parse_iso_time(F.col("pickup_datetime")).alias("pickup_datetime"),
        parse_iso_time(F.col("dropoff_datetime")).alias("dropoff_datetime"),
    )


def assign_trip_ids_query(spark: SparkSession, base: str) -> DataFrame:
    """The trip id of every decodable message, filled from its position where the payload has none."""
    filled = assign_trip_ids(decode_trips(messages(spark, base)))
    return filled.filter(F.col("payload_ok")).select(*POSITION, "trip_id", "id_filled")


def validate_trips_query(spark: SparkSession, base: str) -> DataFrame:
    """Every message with its validity and the names of the rules it breaks."""
    return typed_trips(messages(spark, base)).select(*POSITION, "is_valid", "violations")


def quarantine_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages with their raw envelope and reasons, written to a quarantine table and read back."""
    rejected = typed_trips(messages(spark, base)).filter(~F.col("is_valid")).select(*QUARANTINE_COLUMNS)
    path = run_dir(spark, "quarantine")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def rejection_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages per broken rule; a message breaking three rules counts under each."""
    msgs = messages(spark, base)
    total = msgs.count()
    rules = typed_trips(msgs).select(F.explode("violations").alias("violation"))
    return rules.groupBy("violation").agg(F.count("*").alias("messages")).withColumn(
        "share", F.col("messages") / F.lit(float(max(total, 1)))
    )


class InvalidTripError(ValueError):
    """Strict validation met an invalid message."""


def strict_trips(typed: DataFrame) -> DataFrame:
    """Typed trips if every message is valid; otherwise fail naming an offending message."""
    bad = typed.filter(~F.col("is_valid")).select(*POSITION, "violations").limit(1).collect()
    if bad:
        r = bad[0]
        raise InvalidTripError(
            f"invalid trip at partition {r['kafka_partition']} offset {r['kafka_offset']}: "
            f"{', '.join(r['violations'])}"
        )
    return typed.select(
        *POSITION, "trip_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
        "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type", "vendor_id",
    )


def strict_validation(spark: SparkSession, base: str) -> DataFrame:
    """Strict mode over the input topic: fails on the first invalid trip."""
    typed = coerce_trips(decode_trips(messages(spark, base)))
    return strict_trips(validate_trips(typed))


# ---------------------------------------------------------------- features
def trip_duration_query(spark: SparkSession, base: str) -> DataFrame:
    """Signed duration in seconds of every message, with fractions; null when a time is missing."""
    decoded = decode_trips(messages(spark, base))
    return decoded.select(
        *POSITION,
        trip_duration(parse_iso_time(F.col("pickup_datetime")), parse_iso_time(F.col("dropoff_datetime"))).alias(
            "duration_seconds"
        ),
    )


def fare_per_mile_query(spark: SparkSession, base: str) -> DataFrame:
    """Fare per mile of every valid message, distance floored at 0.01."""
    valid = valid_trips(messages(spark, base))
    return valid.select(*POSITION, fare_per_mile(F.col("fare_amount"), F.col("trip_distance")).alias("fare_per_mile"))


def fare_per_minute_query(spark: SparkSession, base: str) -> DataFrame:
    """Fare per minute of every valid message, minutes floored at 0.01."""
    valid = valid_trips(messages(spark, base))
    return valid.select(
        *POSITION, fare_per_minute(F.col("fare_amount"), F.col("duration_seconds")).alias("fare_per_minute")
    )


def trip_features(spark: SparkSession, base: str) -> DataFrame:
    """The seven-value feature vector of every valid message, in model order."""
    return valid_trips(messages(spark, base)).select(*POSITION, feature_vector(TRIP_FEATURES).alias("features"))


# ------------------------------------------------------------------ scoring
def score_trips(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Every valid message typed, scored and flagged with a saved model (default model 1)."""
    return scored(spark, base, model_id)


def anomaly_results(spark: SparkSession, base: str) -> DataFrame:
    """The result record per scored trip: id, flag, score, features and processing time."""
    model = saved_model(spark, base)
    return result_records(add_scores(spark, valid_trips(messages(spark, base)), model))


def filter_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Scored trips flagged as anomalous, all columns kept."""
    return scored(spark, base).filter(F.col("is_anomaly"))


def filter_normals(spark: SparkSession, base: str) -> DataFrame:
    """Scored trips not flagged as anomalous, all columns kept."""
    return scored(spark, base).filter(~F.col("is_anomaly"))


def encode_messages_query(spark: SparkSession, base: str) -> DataFrame:
    """Scored trips as topic messages: trip id as key, the row as one JSON object."""
    return encode_messages(scored(spark, base), keep=POSITION)


def _sink(spark: SparkSession, base: str, flagged: bool, topic: str) -> DataFrame:
    rows = scored(spark, base).filter(F.col("is_anomaly") if flagged else ~F.col("is_anomaly"))
    transport = FileTopics(root=run_dir(spark, "topics"))
    if write_if_any(transport, encode_messages(rows), topic):
        return transport.read(spark, topic).select("msg_key", "msg_value")
    return spark.createDataFrame([], "msg_key string, msg_value string")


def anomaly_topic_sink(spark: SparkSession, base: str) -> DataFrame:
    """Flagged trips sent to the alert topic (only when there are any), read back."""
    return _sink(spark, base, True, ANOMALY_TOPIC)


def normal_topic_sink(spark: SparkSession, base: str) -> DataFrame:
    """Unflagged valid trips sent to the normal topic (only when there are any), read back."""
    return _sink(spark, base, False, NORMAL_TOPIC)


# --------------------------------------------------------------- batch metrics
def batch_total(spark: SparkSession, base: str, batch_id: int = 0) -> DataFrame:
    """The number of messages of the input taken as one micro-batch."""
    return messages(spark, base).agg(F.count("*").alias("total")).select(
        F.lit(int(batch_id)).cast("long").alias("batch_id"), "total"
    )


def _batch_counts(spark: SparkSession, base: str) -> DataFrame:
    """One pass over a batch: totals, rejected, anomalous and normal messages."""
    classified = classify(spark, messages(spark, base), saved_model(spark, base))
    return classified.agg(
        F.count("*").alias("total"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
        F.count_if(F.col("is_valid") & F.col("is_anomaly")).alias("anomalies"),
        F.count_if(F.col("is_valid") & ~F.col("is_anomaly")).alias("normals"),
    )


def batch_class_counts(spark: SparkSession, base: str, batch_id: int = 0) -> DataFrame:
    """Anomalous, normal and rejected messages of the input taken as one micro-batch, in one pass."""
    return _batch_counts(spark, base).select(
        F.lit(int(batch_id)).cast("long").alias("batch_id"), "anomalies", "normals", "rejected"
    )


def batch_anomaly_rate(spark: SparkSession, base: str, batch_id: int = 0) -> DataFrame:
    """The batch metrics record, appended to a metrics table keyed by batch_id and read back."""
    record = _batch_counts(spark, base).select(
        F.lit(int(batch_id)).cast("long").alias("batch_id"),
        "total",
        "anomalies",
        mx.rate_percent(F.col("anomalies"), F.col("total")).alias("rate_pct"),
    )
    path = run_dir(spark, "metrics")
    record.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
    back = spark.read.schema("total long, anomalies long, rate_pct double, batch_id long").parquet(path)
    return back.select("batch_id", "total", "anomalies", "rate_pct")


def anomaly_counts_by_payment_type(spark: SparkSession, base: str) -> DataFrame:
    """Scored trips, anomalies and anomaly rate per exact payment type text."""
    return mx.counts_by(scored(spark, base), "payment_type").select("payment_type", "trips", "anomalies", "rate")


def anomaly_counts_by_vendor(spark: SparkSession, base: str) -> DataFrame:
    """Scored trips, anomalies, mean score and anomaly rate per exact vendor code."""
    return mx.counts_by(scored(spark, base), "vendor_id", mean_score=True).select(
        "vendor_id", "trips", "anomalies", "mean_score", "rate"
    )


def top_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """The 100 lowest-scored trips for triage, ranked from 1."""
    return mx.top_anomalies(scored(spark, base), 100)


def score_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles of the anomaly scores, to watch the score distribution drift."""
    return mx.approximate_quantiles(scored(spark, base), "anomaly_score", DECILES)


# ---------------------------------------------------------------------- lake
def lake_append(spark: SparkSession, base: str) -> DataFrame:
    """Scored trips appended to an empty lake folder partitioned by payment_type, read back."""
    path = run_dir(spark, "lake")
    rows = scored(spark, base).persist()
    try:
        lake.append(rows, path)
    finally:
        rows.unpersist()
    return lake.read(spark, path, lake_schema()).select(*SCORED_COLUMNS)


def idempotent_lake_write(spark: SparkSession, base: str) -> DataFrame:
    """Batch 3 written twice to an empty lake, as a replay would: read back once."""
    path = run_dir(spark, "lake")
    rows = scored(spark, base).persist()
    try:
        lake.write_batch(rows, path, 3)
        lake.write_batch(rows, path, 3)
        return read_detection_lake(spark, path)
    finally:
        rows.unpersist()


def batch_fan_out(spark: SparkSession, base: str, batch_id: int = 7) -> DataFrame:
    """All input as one micro-batch: scored once, metrics, lake, alert and normal topics; routing read back."""
    root = run_dir(spark, "fanout")
    sinks = Sinks(
        lake_path=f"{root}/lake",
        quarantine_path=f"{root}/quarantine",
        metrics_path=f"{root}/metrics",
        topics=FileTopics(root=f"{root}/topics"),
    )
    result = handle_batch(spark, messages(spark, base), batch_id, saved_model(spark, base), sinks)
    schema = "kafka_partition int, kafka_offset long, batch_id long, out_topic string, in_lake boolean"
    if result is None or result["anomalies"] + result["normals"] == 0:
        return spark.createDataFrame([], schema)
    stored = read_detection_lake(spark, sinks.lake_path)
    return stored.select(
        *POSITION,
        "batch_id",
        F.when(F.col("is_anomaly"), F.lit(ANOMALY_TOPIC)).otherwise(F.lit(NORMAL_TOPIC)).alias("out_topic"),
        F.lit(True).alias("in_lake"),
    )


# -------------------------------------------------------- saved-model reports
def forest_score(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Scores of the reviewed trips (one per trip id, finite features) under one saved model."""
    model = saved_model(spark, base, model_id)
    rows = history_rows(reviewed_trips(spark, base))
    return add_scores(spark, rows, model, flag=False).select("trip_id", "anomaly_score")


def forest_flag(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Scores of the reviewed trips flagged against the saved model's own threshold."""
    model = saved_model(spark, base, model_id)
    rows = add_scores(spark, history_rows(reviewed_trips(spark, base)), model)
    return rows.select("trip_id", "anomaly_score", F.lit(float(model.threshold)).alias("threshold"), "is_anomaly")


def forest_threshold(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The model's contamination quantile of its scores over the reviewed trips, exact."""
    model = saved_model(spark, base, model_id)
    rows = history_rows(reviewed_trips(spark, base))
    scores = rows.select(model.score_column(spark).alias("s")).persist()
    try:
        res = interpolated_quantile(scores, "s", model.contamination)
        flagged = scores.filter(F.col("s") < F.lit(res["value"])).count() if res["rows"] else 0
    finally:
        scores.unpersist()
    return spark.createDataFrame(
        [(model_id, float(model.contamination), int(res["rows"]), res["value"], int(flagged))],
        "model_id int, contamination double, rows long, threshold double, flagged long",
    )


def contamination_sweep(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Threshold and flag counts the model would get at several contamination levels."""
    model = saved_model(spark, base, model_id)
    rows = history_rows(reviewed_trips(spark, base))
    scores = rows.select("label", model.score_column(spark).alias("s")).persist()
    try:
        thresholds = interpolated_quantiles(scores, {"s": CONTAMINATION_LEVELS})["s"]["values"]
        counts = []
        for t in thresholds:
            below = F.col("s") < F.lit(t)
            outlier = F.col("label") != "normal"
            counts += [F.count_if(below), F.count_if(below & outlier), F.count_if(below & (F.col("label") == "normal"))]
        flagged = scores.agg(*(c.alias(f"n{i}") for i, c in enumerate(counts))).first()
    finally:
        scores.unpersist()
    out = [(q, t, *flagged[3 * i : 3 * i + 3]) for i, (q, t) in enumerate(zip(CONTAMINATION_LEVELS, thresholds))]
    return spark.createDataFrame(
        out, "contamination double, threshold double, flagged long, flagged_outliers long, flagged_normals long"
    )


def threshold_approx(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Contamination cut-off from a quantile sketch; the flag count is exact."""
    model = saved_model(spark, base, model_id)
    rows = history_rows(reviewed_trips(spark, base))
    scores = rows.select(model.score_column(spark).alias("s")).persist()
    try:
        q = float(model.contamination)
        t = fo.approximate_threshold(scores, "s", q)
        agg = scores.agg(F.count("*").alias("n"), F.count_if(F.col("s") < F.lit(t)).alias("flagged")).first()
    finally:
        scores.unpersist()
    n, flagged = int(agg["n"]), int(agg["flagged"])
    err = abs(flagged - q * n) / n if n else 0.0
    return spark.createDataFrame(
        [(model_id, t, flagged, err)], "model_id int, threshold double, flagged long, exact_rank_error double"
    )


def _scores_by_model(spark: SparkSession, base: str) -> DataFrame:
    """One row per reviewed trip and saved model: score and flag, one pass over the trips."""
    models_df = read_table(spark, base, "forest_models")
    nodes_df = read_table(spark, base, "forest_nodes")
    ids = fo.model_ids(models_df)
    rows = history_rows(reviewed_trips(spark, base))
    per_model = []
    for mid in ids:
        m = fo.load_model(models_df, nodes_df, mid)
        s = m.score_column(spark)
        per_model.append((mid, s, float(m.threshold)))
    cols = [F.struct(F.lit(mid).alias("model_id"), s.alias("anomaly_score"), F.lit(t).alias("threshold")) for mid, s, t in per_model]
    wide = rows.select("trip_id", "label", F.array(*cols).alias("_m"))
    long = wide.select("trip_id", "label", F.explode("_m").alias("_x"))
    return long.select(
        F.col("_x.model_id").cast("int").alias("model_id"),
        "trip_id",
        "label",
        F.col("_x.anomaly_score").alias("anomaly_score"),
        (F.col("_x.anomaly_score") < F.col("_x.threshold")).alias("is_anomaly"),
    )


def score_history(spark: SparkSession, base: str) -> DataFrame:
    """Scores and flags of every reviewed trip under every saved model."""
    return _scores_by_model(spark, base)


def detector_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts, precision and recall of each saved model against the reviewed labels."""
    return mx.confusion(_scores_by_model(spark, base))


def recall_by_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Share of each reviewed label that each saved model flags."""
    scored_rows = _scores_by_model(spark, base).filter(F.col("label").isNotNull())
    return (
        scored_rows.groupBy("model_id", "label")
        .agg(F.count("*").alias("rows"), F.count_if(F.col("is_anomaly")).alias("flagged"))
        .withColumn("share", F.col("flagged") / F.col("rows"))
    )


def model_version_diff(spark: SparkSession, base: str, old_id: int = 1, new_id: int = 2) -> DataFrame:
    """Trips whose flag differs between two model versions (one pass over the trips)."""
    old = saved_model(spark, base, old_id)
    new = saved_model(spark, base, new_id)
    rows = history_rows(reviewed_trips(spark, base))
    both = rows.select(
        "trip_id", "label", old.score_column(spark).alias("old_score"), new.score_column(spark).alias("new_score")
    )
    both = both.withColumn("old_flag", old.flag_column(F.col("old_score"))).withColumn(
        "new_flag", new.flag_column(F.col("new_score"))
    )
    return both.filter(F.col("old_flag") != F.col("new_flag")).select(
        "trip_id", "label", "old_score", "new_score", "old_flag", "new_flag"
    )


def model_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Tree, node and leaf counts of each saved model and whether its trees are well formed."""
    return fo.integrity_report(read_table(spark, base, "forest_models"), read_table(spark, base, "forest_nodes"))


def model_save(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Save model 1 twice to one target (the second replaces the first) and read the nodes back."""
    model = saved_model(spark, base, model_id)
    target = f"{run_dir(spark, 'models')}/model"
    fo.save_model(spark, model, target)
    fo.save_model(spark, model, target)
    return spark.read.schema(fo.NODE_SCHEMA).parquet(f"{target}/nodes")


def model_load(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Round-trip a model through save and load, then score the reviewed trips with the loaded copy."""
    target = f"{run_dir(spark, 'models')}/model"
    fo.save_model(spark, saved_model(spark, base, model_id), target)
    loaded = fo.read_saved_model(spark, target)
    rows = add_scores(spark, history_rows(reviewed_trips(spark, base)), loaded)
    return rows.select("trip_id", "anomaly_score", "is_anomaly")


# ------------------------------------------------------------------- fitting
def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Reviewed trips as unsupervised training rows: distinct ids, finite features; label kept aside."""
    return history_rows(reviewed_trips(spark, base))


def forest_fit(spark: SparkSession, base: str) -> DataFrame:
    """Node table of a forest fitted on the reviewed trips (100 trees, seed 42)."""
    rows = training_rows(spark, base)
    model = fo.fit_forest(spark, rows, TRIP_FEATURES, key_cols=["trip_id"], contamination=None)
    return fo.node_table(spark, model)


def model_store(spark: SparkSession, base: str) -> ModelStore:
    """A fresh model store that starts with the saved versions of the deployment's tables."""
    store = ModelStore(spark, run_dir(spark, "models"))
    store.add(read_table(spark, base, "forest_models"), read_table(spark, base, "forest_nodes"))
    return store


def train_on_history(spark: SparkSession, base: str, store: ModelStore | None = None) -> DataFrame:
    """Fit a new model version on reviewed trips and save it in the store, beside the existing versions."""
    store = store or model_store(spark, base)
    rows = training_rows(spark, base)
    model = fo.fit_forest(spark, rows, TRIP_FEATURES, key_cols=["trip_id"], contamination=None)
    fit = fo.set_threshold(spark, model, rows, fo.DEFAULT_CONTAMINATION)
    new_id = store.publish(model)
    return spark.createDataFrame(
        [(new_id, model.n_trees, model.sample_size, model.seed, model.contamination, model.threshold, fit["rows"], fit["flagged"])],
        "model_id int, n_trees int, sample_size int, seed long, contamination double, threshold double, "
        "training_rows long, flagged_training_rows long",
    )


def fit_and_flag(
    spark: SparkSession, rows: DataFrame, features: list[str], key_cols: list[str], vector: str | None = None
) -> DataFrame:
    """Fit a forest on ``rows`` (100 trees, seed 42), calibrate at 5 % and flag the same rows by their key.

    The rows are scored once; the threshold passes and the result reuse those scores.
    """
    model = fo.fit_forest(spark, rows, features, key_cols=key_cols, contamination=None, vector=vector)
    return fo.score_and_calibrate(spark, model, rows, key_cols, fo.DEFAULT_CONTAMINATION, vector)


def lineitem_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Isolation forest over order-line quantities, prices, discounts and taxes."""
    feats = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    items = balanced(spark, read_table(spark, base, "lineitem"))
    rows = items.select("l_orderkey", "l_linenumber", *feats).filter(all_finite(feats))
    return fit_and_flag(spark, rows, feats, ["l_orderkey", "l_linenumber"])


def embedding_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Isolation forest over stored embedding vectors of the table's most common length."""
    emb = balanced(spark, read_table(spark, base, "embeddings")).select("vec_id", "embedding")
    emb = emb.filter(F.col("embedding").isNotNull()).withColumn("_len", F.size("embedding"))
    top = emb.groupBy("_len").count().orderBy(F.desc("count"), F.asc("_len")).limit(1).collect()
    if not top:
        return spark.createDataFrame([], "vec_id long, anomaly_score double, is_anomaly boolean")
    dim = int(top[0]["_len"])
    rows = emb.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.filter(finite_vector("embedding", dim))
    return fit_and_flag(spark, rows, [f"e{i}" for i in range(dim)], ["vec_id"], vector="embedding")


# ---------------------------------------------------------------- generators
def _reviewed_count(spark: SparkSession, base: str) -> int:
    return reviewed_trips(spark, base).count()


def generate_trips_query(spark: SparkSession, base: str, seed: int = 42, profile: str = gen.TRAINING) -> DataFrame:
    """As many seeded trips as the reviewed table holds, in the requested profile."""
    n = _reviewed_count(spark, base)
    now = dt.datetime(2025, 3, 29) if profile == gen.FEED else None
    return gen.generate_trips(spark, n, seed, profile, now=now)


def inject_patterns_query(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Reviewed trips whose id ends in 0 turned into a labelled outlier pattern."""
    trips = reviewed_trips(spark, base).drop("label")
    return gen.inject_patterns(trips, seed, F.col("trip_id").endswith("0")).select(*TRIP_FIELDS, "injected")


def inject_fare_spikes_query(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Reviewed trips with about 5 % given an extreme fare over a very short distance."""
    trips = reviewed_trips(spark, base).drop("label")
    return gen.inject_fare_spikes(trips, seed).select(*TRIP_FIELDS, "spiked")


def build_training_mix(spark: SparkSession, base: str, n_normal: int = 5000, n_anomaly: int = 250, seed: int = 42) -> DataFrame:
    """The seeded labelled training set: 5,000 ordinary and 250 outlier trips with features."""
    return gen.training_mix(spark, n_normal, n_anomaly, seed).select("row_id", "shuffle_key", "label", "features")


def sample_trips(spark: SparkSession, n: int = 50, seed: int = 42) -> DataFrame:
    """Training-profile trips; every tenth (row 0, 10, ...) gets an outlier pattern."""
    trips = gen.generate_trips(spark, n, seed, gen.TRAINING)
    return gen.inject_patterns(trips, seed, F.col("row_id") % 10 == 0, key=F.col("row_id"))


def write_sample_file(spark: SparkSession, base: str, n: int = 50, seed: int = 42) -> DataFrame:
    """Write the demonstration array file (replacing any earlier one) and read it back in file order."""
    path = f"{run_dir(spark, 'sample')}/taxi_trips_sample"
    rows = sample_trips(spark, n, seed)
    write_json_array(spark, rows, "row_id", path, TRIP_FIELDS)
    write_json_array(spark, rows, "row_id", path, TRIP_FIELDS)
    back, _ = read_json_array(spark, path)
    labels = rows.select(F.col("row_id").cast("int").alias("position"), "injected")
    return back.join(labels, "position", "left").select("position", *TRIP_FIELDS, "injected")


def train_detector(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Sample file, seeded 5,000 + 250 mix, fit, exact threshold, save (overwriting)."""
    root = run_dir(spark, "train")
    write_json_array(spark, sample_trips(spark, 50, seed), "row_id", f"{root}/sample", TRIP_FIELDS)
    mix = gen.training_mix(spark, 5000, 250, seed)
    model = fo.fit_forest(spark, mix, TRIP_FEATURES, seed=seed, key_cols=["row_id"], contamination=None)
    fit = fo.set_threshold(spark, model, mix, fo.DEFAULT_CONTAMINATION)
    fo.save_model(spark, model, f"{root}/model")
    return spark.createDataFrame(
        [(model.n_trees, model.sample_size, model.max_depth, model.seed, model.contamination, model.threshold, fit["rows"], fit["flagged"])],
        "n_trees int, sample_size int, max_depth int, seed long, contamination double, threshold double, "
        "training_rows long, flagged_training_rows long",
    )


def publish_trips(spark: SparkSession, base: str, cap: int = 0) -> DataFrame:
    """Publish reviewed trips as keyed JSON trip messages (label withheld), read back."""
    trips = reviewed_trips(spark, base).select(*TRIP_FIELDS)
    if cap and cap > 0:
        trips = trips.limit(int(cap))
    transport = FileTopics(root=run_dir(spark, "topics"))
    transport.write(encode_messages(trips), INPUT_TOPIC)
    return transport.read(spark, INPUT_TOPIC).select("msg_key", "msg_value")


# --------------------------------------------------------------------- JSON
def export_trips_json(spark: SparkSession, base: str) -> DataFrame:
    """Reviewed trips written as JSON Lines and read back with the table's schema."""
    trips = reviewed_trips(spark, base)
    path = f"{run_dir(spark, 'export')}/trips"
    export_json_lines(trips, path)
    schema = T.StructType([f for f in read_table(spark, base, "labelled_trips").schema.fields])
    return read_json_lines(spark, path, schema)


def import_trips_json(spark: SparkSession, base: str, report: str | None = None) -> DataFrame:
    """Trip objects of the export files (arrays or JSON Lines), typed.

    Cut-off files yield no rows; their names are written to the table ``report``.
    """
    trips, unreadable = parse_trip_files(balanced(spark, read_table(spark, base, "trip_exports")))
    unreadable.write.parquet(report or f"{run_dir(spark, 'import')}/unreadable")
    return trips


def unreadable_exports(spark: SparkSession, base: str) -> DataFrame:
    """Export files whose body is not complete JSON (cut off), by name, with their write time."""
    exports = balanced(spark, read_table(spark, base, "trip_exports"))
    _, bad = parse_trip_files(exports)
    return bad.join(exports.select("file_name", "written_at"), "file_name", "left")


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Messages delivered more than once: same key and payload at a later position.

    One row per repeated delivery, pointing at the first delivery of the same
    message. Messages are identified by two independent 64-bit hashes of
    (key, payload), so only hashes and positions are shuffled, never payloads.
    The per-message aggregate is partially combined before the shuffle, and
    the join back is split by adaptive execution when one message repeats
    very often.
    """
    msgs = messages(spark, base).filter(F.col("msg_value").isNotNull())
    keyed = msgs.select(
        "kafka_partition",
        "kafka_offset",
        "msg_key",
        F.xxhash64(F.lit(1), "msg_key", "msg_value").alias("_h1"),
        F.xxhash64(F.lit(2), "msg_key", "msg_value").alias("_h2"),
    )
    first = (
        keyed.groupBy("_h1", "_h2")
        .agg(F.min(F.struct("kafka_partition", "kafka_offset")).alias("first"), F.count("*").alias("deliveries"))
        .filter(F.col("deliveries") > 1)
    )
    repeats = keyed.join(first, ["_h1", "_h2"]).filter(
        (F.col("kafka_partition") != F.col("first.kafka_partition"))
        | (F.col("kafka_offset") != F.col("first.kafka_offset"))
    )
    return repeats.select(
        "kafka_partition",
        "kafka_offset",
        "msg_key",
        F.col("first.kafka_partition").alias("first_partition"),
        F.col("first.kafka_offset").alias("first_offset"),
        "deliveries",
    )


EPOCH = dt.datetime(1970, 1, 1)
LATENESS_BANDS = [(0, "under 1 h"), (3600, "1-6 h"), (6 * 3600, "6-24 h"), (24 * 3600, "24-48 h"), (48 * 3600, "over 48 h")]


def _epoch_micros_ntz(c):
    """Microseconds since 1970-01-01 of a naive UTC timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", gen.naive_utc(EPOCH), c)


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """How long after dropoff messages reach the topic, per arrival day (UTC) and lateness band.

    Uses every message with a parseable dropoff time; messages stamped before
    their dropoff form their own band. One grouped aggregation.
    """
    decoded = decode_trips(messages(spark, base))
    dropoff = parse_iso_time(F.col("dropoff_datetime"))
    arrived_us = F.unix_micros(F.col("broker_ts"))
    late_s = (arrived_us - _epoch_micros_ntz(dropoff)) / F.lit(1e6)
    band = F.when(late_s < 0, F.lit("before dropoff"))
    for lower, name in reversed(LATENESS_BANDS):
        band = band.when(late_s >= lower, F.lit(name))
    arrival_day = F.timestamp_add("MICROSECOND", arrived_us, gen.naive_utc(EPOCH)).cast("date")
    rows = decoded.select(arrival_day.alias("arrival_day"), band.alias("band"), late_s.alias("late_s")).filter(
        F.col("late_s").isNotNull()
    )
    return rows.groupBy("arrival_day", "band").agg(
        F.count("*").alias("messages"), F.max("late_s").alias("max_seconds_late")
    )


def vendor_rate_drift(spark: SparkSession, base: str, trailing_days: int = 7) -> DataFrame:
    """Daily anomaly rate per vendor against its own trailing average, to spot sudden changes.

    Scored trips are first reduced to one row per vendor and pickup day
    (partially aggregated, so a hot vendor costs no more than the others);
    the trailing window then runs over those few rows.
    """
    daily = (
        scored(spark, base)
        .withColumn("day", F.col("pickup_datetime").cast("date"))
        .groupBy("vendor_id", "day")
        .agg(F.count("*").alias("trips"), F.count_if("is_anomaly").alias("anomalies"))
        .withColumn("rate", F.col("anomalies") / F.col("trips"))
    )
    w = Window.partitionBy("vendor_id").orderBy(F.unix_date("day")).rangeBetween(-int(trailing_days), -1)
    trailing = F.sum("anomalies").over(w) / F.sum("trips").over(w)
    return daily.withColumn("trailing_rate", trailing).withColumn("drift", F.col("rate") - F.col("trailing_rate"))


def daily_score_deciles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate score deciles per pickup day (UTC), to see the score distribution drift day by day.

    One grouped aggregation of mergeable quantile sketches: each task keeps a
    bounded sketch per day, so a busy day costs no more than a quiet one.
    """
    qs = F.array(*[F.lit(float(x)) for x in DECILES])
    per_day = (
        scored(spark, base)
        .groupBy(F.col("pickup_datetime").cast("date").alias("day"))
        .agg(F.count("*").alias("trips"), F.percentile_approx("anomaly_score", qs, F.lit(100_000)).alias("_s"))
    )
    exploded = per_day.select("day", "trips", F.posexplode("_s").alias("_i", "score"))
    return exploded.select("day", "trips", F.element_at(qs, F.col("_i") + 1).alias("q"), "score")


def score_exported_trips(spark: SparkSession, base: str) -> DataFrame:
    """Validate and score the trips held in export files, as a batch backfill."""
    trips, _ = parse_trip_files(balanced(spark, read_table(spark, base, "trip_exports")))
    checked = fence(validate_trips(trips.withColumn("payload_ok", F.lit(True))))
    valid = add_trip_features(checked.filter(F.col("is_valid")))
    out = add_scores(spark, valid, saved_model(spark, base))
    return out.select("file_name", "position", "trip_id", "anomaly_score", "is_anomaly")

