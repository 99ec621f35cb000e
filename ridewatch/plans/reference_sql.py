"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Tables are views named as the tables. Tests run these and compare with the
Spark jobs of :mod:`ridewatch.plans.queries`.
"""

# Messages in one batch.
BATCH_TOTAL = """
SELECT CAST(0 AS BIGINT) AS batch_id, count(*) AS total
FROM trip_messages WHERE topic = 'rides.inbound'
"""

# The input topic read from its first offset.
TOPIC_SOURCE = """
SELECT kafka_partition, kafka_offset, broker_ts, msg_key, msg_value
FROM trip_messages WHERE topic = 'rides.inbound'
"""

# Replay from partition 0 offset 1000 and partition 3 offset 50000; others from the start.
READ_FROM_OFFSETS = """
SELECT kafka_partition, kafka_offset, broker_ts, msg_key, msg_value
FROM trip_messages
WHERE topic = 'rides.inbound'
  AND kafka_offset >= CASE kafka_partition WHEN 0 THEN 1000 WHEN 3 THEN 50000 ELSE 0 END
"""

# Shape checks of every saved forest.
MODEL_INTEGRITY = """
WITH n AS (
  SELECT nd.*, m.n_trees, m.sample_size, m.max_depth, m.features
  FROM forest_nodes nd JOIN forest_models m USING (model_id)
), kids AS (
  SELECT model_id, tree_id, node_id // 2 AS parent,
         count(*) FILTER (WHERE node_id % 2 = 0) AS n_left,
         count(*) FILTER (WHERE node_id % 2 = 1) AS n_right,
         sum(size) AS child_size, min(depth) AS dmin, max(depth) AS dmax
  FROM forest_nodes WHERE node_id > 1 GROUP BY ALL
), checked AS (
  SELECT n.*,
         CASE WHEN feature IS NULL THEN split IS NULL AND depth <= max_depth
              ELSE coalesce(k.n_left = 1 AND k.n_right = 1 AND k.child_size = n.size
                            AND k.dmin = n.depth + 1 AND k.dmax = n.depth + 1
                            AND list_contains(features, feature), false) END AS ok
  FROM n LEFT JOIN kids k
    ON k.model_id = n.model_id AND k.tree_id = n.tree_id AND k.parent = n.node_id
), per AS (
  SELECT model_id, count(DISTINCT tree_id) AS trees, count(*) AS nodes,
         count(*) FILTER (WHERE feature IS NULL) AS leaves,
         max(depth) FILTER (WHERE feature IS NULL) AS max_leaf_depth,
         count(*) FILTER (WHERE NOT ok) AS bad,
         count(DISTINCT tree_id) FILTER (WHERE node_id = 1 AND depth = 0 AND size = sample_size) AS roots,
         any_value(n_trees) AS n_trees
  FROM checked GROUP BY model_id
)
SELECT m.model_id, coalesce(trees, 0) AS trees, coalesce(nodes, 0) AS nodes, coalesce(leaves, 0) AS leaves,
       CAST(max_leaf_depth AS INTEGER) AS max_leaf_depth,
       coalesce(trees = m.n_trees AND roots = m.n_trees AND bad = 0, false) AS is_consistent
FROM forest_models m LEFT JOIN per USING (model_id)
"""

# Reviewed trips as model input: one row per trip id, the seven features, all finite.
_HISTORY_FEATURES = """
trips AS (
  SELECT trip_id, fare_amount AS f_fare_amount, trip_distance AS f_trip_distance,
         dur AS f_duration_seconds, CAST(passenger_count AS DOUBLE) AS f_passenger_count,
         tip_amount AS f_tip_amount,
         fare_amount / greatest(trip_distance, 0.01) AS f_fare_per_mile,
         fare_amount / greatest(dur / 60.0, 0.01) AS f_fare_per_minute
  FROM (
    SELECT DISTINCT ON (trip_id) *,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS dur
    FROM labelled_trips
  )
), ok AS (
  SELECT * FROM trips
  WHERE isfinite(f_fare_amount) AND isfinite(f_trip_distance) AND isfinite(f_duration_seconds)
    AND isfinite(f_passenger_count) AND isfinite(f_tip_amount) AND isfinite(f_fare_per_mile)
    AND isfinite(f_fare_per_minute)
)"""

# Isolation-forest scores of the reviewed trips under model 1, walking every tree level by level.
FOREST_SCORE = f"""
WITH RECURSIVE {_HISTORY_FEATURES.strip()},
nodes AS (SELECT * FROM forest_nodes WHERE model_id = 1),
walk(trip_id, tree_id, node_id) AS (
  SELECT ok.trip_id, r.tree_id, CAST(1 AS BIGINT) FROM ok, (SELECT tree_id FROM nodes WHERE node_id = 1) r
  UNION ALL
  SELECT w.trip_id, w.tree_id,
         CASE WHEN (CASE n.feature
                      WHEN 'fare_amount' THEN o.f_fare_amount WHEN 'trip_distance' THEN o.f_trip_distance
                      WHEN 'duration_seconds' THEN o.f_duration_seconds
                      WHEN 'passenger_count' THEN o.f_passenger_count WHEN 'tip_amount' THEN o.f_tip_amount
                      WHEN 'fare_per_mile' THEN o.f_fare_per_mile WHEN 'fare_per_minute' THEN o.f_fare_per_minute
                    END) <= n.split THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END
  FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN ok o ON o.trip_id = w.trip_id
  WHERE n.feature IS NOT NULL
), leaves AS (
  SELECT w.trip_id,
         n.depth + CASE WHEN n.size <= 1 THEN 0 WHEN n.size = 2 THEN 1
                        ELSE 2 * (ln(n.size - 1) + 0.5772156649) - 2.0 * (n.size - 1) / n.size END AS h
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL
), psi AS (
  SELECT CASE WHEN sample_size <= 1 THEN 0 WHEN sample_size = 2 THEN 1
              ELSE 2 * (ln(sample_size - 1) + 0.5772156649) - 2.0 * (sample_size - 1) / sample_size END AS c,
         threshold
  FROM forest_models WHERE model_id = 1
)
SELECT trip_id, -pow(2, -avg(h) / any_value(psi.c)) AS anomaly_score
FROM leaves, psi GROUP BY trip_id
"""

# The same scores flagged against model 1's saved threshold.
FOREST_FLAG = f"""
WITH s AS ({FOREST_SCORE.strip()})
SELECT s.trip_id, s.anomaly_score, m.threshold, s.anomaly_score < m.threshold AS is_anomaly
FROM s, (SELECT threshold FROM forest_models WHERE model_id = 1) m
"""

# Scores and flags of the reviewed trips under every saved model.
SCORE_HISTORY = f"""
WITH RECURSIVE {_HISTORY_FEATURES.strip()},
walk(model_id, trip_id, tree_id, node_id) AS (
  SELECT r.model_id, ok.trip_id, r.tree_id, CAST(1 AS BIGINT)
  FROM ok, (SELECT model_id, tree_id FROM forest_nodes WHERE node_id = 1) r
  UNION ALL
  SELECT w.model_id, w.trip_id, w.tree_id,
         CASE WHEN (CASE n.feature
                      WHEN 'fare_amount' THEN o.f_fare_amount WHEN 'trip_distance' THEN o.f_trip_distance
                      WHEN 'duration_seconds' THEN o.f_duration_seconds
                      WHEN 'passenger_count' THEN o.f_passenger_count WHEN 'tip_amount' THEN o.f_tip_amount
                      WHEN 'fare_per_mile' THEN o.f_fare_per_mile WHEN 'fare_per_minute' THEN o.f_fare_per_minute
                    END) <= n.split THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END
  FROM walk w
  JOIN forest_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN ok o ON o.trip_id = w.trip_id
  WHERE n.feature IS NOT NULL
), leaves AS (
  SELECT w.model_id, w.trip_id,
         n.depth + CASE WHEN n.size <= 1 THEN 0 WHEN n.size = 2 THEN 1
                        ELSE 2 * (ln(n.size - 1) + 0.5772156649) - 2.0 * (n.size - 1) / n.size END AS h
  FROM walk w JOIN forest_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL
), scores AS (
  SELECT l.model_id, l.trip_id,
         -pow(2, -avg(h) / any_value(CASE WHEN m.sample_size <= 1 THEN 0 WHEN m.sample_size = 2 THEN 1
              ELSE 2 * (ln(m.sample_size - 1) + 0.5772156649) - 2.0 * (m.sample_size - 1) / m.sample_size END))
           AS anomaly_score,
         any_value(m.threshold) AS threshold
  FROM leaves l JOIN forest_models m USING (model_id)
  GROUP BY l.model_id, l.trip_id
), labels AS (SELECT DISTINCT ON (trip_id) trip_id, label FROM labelled_trips)
SELECT s.model_id, s.trip_id, labels.label, s.anomaly_score, s.anomaly_score < s.threshold AS is_anomaly
FROM scores s JOIN labels USING (trip_id)
"""

# Confusion counts of each model's flags against the reviewed labels.
DETECTOR_EVALUATION = f"""
WITH h AS ({SCORE_HISTORY.strip()}), c AS (
  SELECT model_id,
         count(*) FILTER (WHERE is_anomaly AND label <> 'normal') AS tp,
         count(*) FILTER (WHERE is_anomaly AND label = 'normal') AS fp,
         count(*) FILTER (WHERE NOT is_anomaly AND label <> 'normal') AS fn,
         count(*) FILTER (WHERE NOT is_anomaly AND label = 'normal') AS tn
  FROM h WHERE label IS NOT NULL GROUP BY model_id
)
SELECT model_id, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""

# Share of each reviewed label that each model flags.
RECALL_BY_PATTERN = f"""
WITH h AS ({SCORE_HISTORY.strip()})
SELECT model_id, label, count(*) AS rows, count(*) FILTER (WHERE is_anomaly) AS flagged,
       count(*) FILTER (WHERE is_anomaly) / count(*) AS share
FROM h WHERE label IS NOT NULL GROUP BY model_id, label
"""

# Trips whose flag changes from model 1 to model 2.
MODEL_VERSION_DIFF = f"""
WITH h AS ({SCORE_HISTORY.strip()})
SELECT o.trip_id, o.label, o.anomaly_score AS old_score, n.anomaly_score AS new_score,
       o.is_anomaly AS old_flag, n.is_anomaly AS new_flag
FROM h o JOIN h n ON o.trip_id = n.trip_id AND o.model_id = 1 AND n.model_id = 2
WHERE o.is_anomaly <> n.is_anomaly
"""

# Model 1's contamination quantile of its scores over the reviewed trips:
# s[floor(p)] + (p - floor(p)) (s[ceil(p)] - s[floor(p)]), p = q (n - 1), ranks from 0.
_INTERPOLATE = """
o AS (SELECT anomaly_score, row_number() OVER (ORDER BY anomaly_score) - 1 AS r, count(*) OVER () AS n FROM s),
interp AS (
  SELECT l.contamination, any_value(o.n) AS rows, any_value(l.contamination * (o.n - 1)) AS p,
         max(CASE WHEN o.r = floor(l.contamination * (o.n - 1)) THEN o.anomaly_score END) AS lo,
         max(CASE WHEN o.r = ceil(l.contamination * (o.n - 1)) THEN o.anomaly_score END) AS hi
  FROM levels l, o GROUP BY l.contamination
),
t AS (SELECT contamination, rows, lo + (p - floor(p)) * (hi - lo) AS threshold FROM interp)"""

FOREST_THRESHOLD = f"""
WITH s AS ({FOREST_SCORE.strip()}),
levels AS (SELECT contamination FROM forest_models WHERE model_id = 1),
{_INTERPOLATE.strip()}
SELECT CAST(1 AS INTEGER) AS model_id, t.contamination, t.rows, t.threshold,
       (SELECT count(*) FROM s WHERE s.anomaly_score < t.threshold) AS flagged
FROM t
"""

# Thresholds and flag counts of model 1 at contamination 0.01, 0.02, 0.05 and 0.1.
CONTAMINATION_SWEEP = f"""
WITH h AS ({SCORE_HISTORY.strip()}), s AS (SELECT * FROM h WHERE model_id = 1),
levels AS (SELECT unnest([0.01, 0.02, 0.05, 0.1]::DOUBLE[]) AS contamination),
{_INTERPOLATE.strip()}
SELECT t.contamination, t.threshold,
       count(*) FILTER (WHERE s.anomaly_score < t.threshold) AS flagged,
       count(*) FILTER (WHERE s.anomaly_score < t.threshold AND s.label IS NOT NULL AND s.label <> 'normal')
         AS flagged_outliers,
       count(*) FILTER (WHERE s.anomaly_score < t.threshold AND s.label = 'normal') AS flagged_normals
FROM t, s GROUP BY t.contamination, t.threshold
"""


# ----------------------------------------------------------------------------
# Message-level jobs: the same decode, typing and validation rules, stated in
# DuckDB SQL over trip_messages.

_STRING_FIELDS = ["trip_id", "pickup_datetime", "dropoff_datetime", "payment_type", "vendor_id"]
_NUMBER_FIELDS = [
    "fare_amount", "trip_distance", "passenger_count", "tip_amount", "total_amount",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
]
_WIRE_ORDER = [
    "trip_id", "pickup_datetime", "dropoff_datetime", "fare_amount", "trip_distance", "passenger_count",
    "tip_amount", "total_amount", "payment_type", "vendor_id",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
]
_TRIP_ORDER = [
    "trip_id", "pickup_datetime", "dropoff_datetime", "pickup_longitude", "pickup_latitude",
    "dropoff_longitude", "dropoff_latitude", "passenger_count", "trip_distance", "fare_amount",
    "tip_amount", "total_amount", "payment_type", "vendor_id",
]
_RULE_ORDER = _TRIP_ORDER[1:]
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"


def _wire(f: str) -> str:
    path = f"'$.{f}'"
    if f in _STRING_FIELDS:
        cond, value = f"json_type(doc, {path}) = 'VARCHAR'", f"json_extract_string(doc, {path})"
    else:
        cond = f"json_type(doc, {path}) IN {_NUMBER_TYPES}"
        value = f"CAST(json_extract_string(doc, {path}) AS DOUBLE)"
    return f"CASE WHEN {cond} THEN {value} END AS {f}"


def _wire_ok(f: str) -> str:
    path = f"'$.{f}'"
    wanted = "= 'VARCHAR'" if f in _STRING_FIELDS else f"IN {_NUMBER_TYPES}"
    return f"coalesce(json_type(doc, {path}) = 'NULL' OR json_type(doc, {path}) {wanted}, true)"


def _time(f: str) -> str:
    s = f"w.{f}"
    date = f"regexp_extract({s}, '{_TIME_PATTERN}', 1)"
    clock = f"regexp_extract({s}, '{_TIME_PATTERN}', 2)"
    off = f"regexp_extract({s}, '{_TIME_PATTERN}', 3)"
    minutes = (
        f"CASE WHEN {off} IN ('', 'Z') THEN 0 "
        f"WHEN CAST(substr({off}, 2, 2) AS INTEGER) <= 18 AND CAST(substr({off}, 5, 2) AS INTEGER) <= 59 "
        f"THEN (CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) "
        f"* (CAST(substr({off}, 2, 2) AS INTEGER) * 60 + CAST(substr({off}, 5, 2) AS INTEGER)) END"
    )
    return (
        f"CASE WHEN regexp_matches({s}, '{_TIME_PATTERN}') AND regexp_matches({clock}, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        f"THEN TRY_CAST({date} || ' ' || {clock} AS TIMESTAMP) - ({minutes}) * INTERVAL 1 MINUTE END"
    )


def _round2(x: str) -> str:
    return f"CASE WHEN isfinite({x}) THEN CAST(printf('%.2f', {x}) AS DOUBLE) + 0.0 ELSE {x} END"


def _rule(f: str) -> str:
    bad = f"{f} IS NULL"
    if f in _NUMBER_FIELDS:
        bad += f" OR NOT isfinite(CAST({f} AS DOUBLE))"
    if f == "passenger_count":
        bad += f" OR {f} < 1 OR {f} > 9"
    if f in ("trip_distance", "tip_amount"):
        bad += f" OR {f} < 0"
    return f"CASE WHEN {bad} THEN '{f}' END"


_MESSAGES = """
SELECT kafka_partition, kafka_offset, broker_ts, msg_key, msg_value
FROM trip_messages WHERE topic = 'rides.inbound'
"""

# Trip objects of readable export files: arrays as they are, JSON Lines joined into one array.
_FILE_OBJECTS = r"""
SELECT file_name, CAST(position AS INTEGER) AS position, CAST(0 AS INTEGER) AS kafka_partition,
       CAST(0 AS BIGINT) AS kafka_offset, CAST(json_extract(arr, '$[' || position || ']') AS VARCHAR) AS msg_value
FROM (
  SELECT file_name, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS position
  FROM (
    SELECT file_name,
           CASE WHEN file_name LIKE '%.jsonl'
                THEN '[' || regexp_replace(regexp_replace(body, '^\s+|\s+$', '', 'g'), '\s*
\s*', ',', 'g') || ']'
                ELSE body END AS arr
    FROM trip_exports
  )
  WHERE coalesce(CASE WHEN json_valid(arr) THEN json_type(arr) = 'ARRAY' END, false)
)
"""


def _typed(source: str) -> str:
    """CTEs decoding, typing and validating the JSON objects in ``msg_value`` of ``source``."""
    return f"""
base AS (
  SELECT src.*,
         coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false) AS is_object
  FROM ({source.strip()}) src
), docs AS (
  -- The JSON functions only ever see complete objects.
  SELECT *, CASE WHEN is_object THEN msg_value END AS doc FROM base
), wire AS (
  SELECT *, {", ".join(_wire(f) for f in _WIRE_ORDER)},
         is_object AND {" AND ".join(_wire_ok(f) for f in _WIRE_ORDER)} AS decode_ok
  FROM docs
), typed AS (
  SELECT w.* EXCLUDE (doc, trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
                      fare_amount, total_amount),
         w.trip_id AS raw_trip_id,
         CASE WHEN w.trip_id IS NULL AND w.is_object
              THEN 'TXN-' || lpad(hex(CAST(w.kafka_partition AS BIGINT)), 16, '0') || lpad(hex(w.kafka_offset), 16, '0')
              ELSE w.trip_id END AS trip_id,
         w.trip_id IS NULL AND w.is_object AS id_filled,
         {_time("pickup_datetime")} AS pickup_datetime,
         {_time("dropoff_datetime")} AS dropoff_datetime,
         CASE WHEN isfinite(w.passenger_count) AND trunc(w.passenger_count) BETWEEN -2147483648 AND 2147483647
              THEN CAST(trunc(w.passenger_count) AS INTEGER) END AS passenger_count,
         {_round2("w.trip_distance")} AS trip_distance,
         {_round2("w.fare_amount")} AS fare_amount,
         {_round2("w.total_amount")} AS total_amount
  FROM wire w
), checked AS (
  SELECT *,
         CASE WHEN is_object THEN list_filter([{", ".join(_rule(f) for f in _RULE_ORDER)}], lambda x: x IS NOT NULL)
              ELSE ['payload'] END AS violations
  FROM typed
), featured AS (
  SELECT *, len(violations) = 0 AS is_valid,
         (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS duration_seconds
  FROM checked
), valid AS (
  SELECT *, fare_amount / greatest(trip_distance, 0.01) AS fare_per_mile,
         fare_amount / greatest(duration_seconds / 60.0, 0.01) AS fare_per_minute
  FROM featured WHERE is_valid
)"""


def _scored(keys: list[str]) -> str:
    """CTEs walking model 1 over the rows of ``valid`` (identified by ``keys``) into ``scores``."""
    k = ", ".join(keys)
    wk = ", ".join(f"w.{c}" for c in keys)
    on = " AND ".join(f"v.{c} = w.{c}" for c in keys)
    return f"""
nodes AS (SELECT * FROM forest_nodes WHERE model_id = 1),
walk({k}, tree_id, node_id) AS (
  SELECT {", ".join(f"v.{c}" for c in keys)}, r.tree_id, CAST(1 AS BIGINT)
  FROM valid v, (SELECT tree_id FROM nodes WHERE node_id = 1) r
  UNION ALL
  SELECT {wk}, w.tree_id,
         CASE WHEN (CASE n.feature
                      WHEN 'fare_amount' THEN v.fare_amount WHEN 'trip_distance' THEN v.trip_distance
                      WHEN 'duration_seconds' THEN v.duration_seconds
                      WHEN 'passenger_count' THEN CAST(v.passenger_count AS DOUBLE) WHEN 'tip_amount' THEN v.tip_amount
                      WHEN 'fare_per_mile' THEN v.fare_per_mile WHEN 'fare_per_minute' THEN v.fare_per_minute
                    END) <= n.split THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END
  FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN valid v ON {on}
  WHERE n.feature IS NOT NULL
), leaves AS (
  SELECT {wk},
         n.depth + CASE WHEN n.size <= 1 THEN 0 WHEN n.size = 2 THEN 1
                        ELSE 2 * (ln(n.size - 1) + 0.5772156649) - 2.0 * (n.size - 1) / n.size END AS h
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL
), m AS (
  SELECT threshold,
         CASE WHEN sample_size <= 1 THEN 0 WHEN sample_size = 2 THEN 1
              ELSE 2 * (ln(sample_size - 1) + 0.5772156649) - 2.0 * (sample_size - 1) / sample_size END AS c
  FROM forest_models WHERE model_id = 1
), scores AS (
  SELECT {k}, -pow(2, -avg(h) / any_value(m.c)) AS anomaly_score
  FROM leaves, m GROUP BY {k}
)"""


# Every message decoded, typed and validated; valid ones with their features.
_TYPED = _typed(_MESSAGES)

DECODE_TRIPS = f"""
WITH {_TYPED.strip()}
SELECT kafka_partition, kafka_offset, {", ".join(_WIRE_ORDER)}, decode_ok FROM wire
"""

COERCE_TRIPS = f"""
WITH {_TYPED.strip()}
SELECT kafka_partition, kafka_offset, raw_trip_id AS trip_id, {", ".join(_TRIP_ORDER[1:])} FROM typed
"""

NORMALIZE_AMOUNTS = f"""
WITH {_TYPED.strip()}
SELECT kafka_partition, kafka_offset, trip_distance, fare_amount, total_amount FROM typed
"""

PARSE_TRIP_TIMES = f"""
WITH {_TYPED.strip()}
SELECT kafka_partition, kafka_offset, pickup_datetime, dropoff_datetime FROM typed
"""

ASSIGN_TRIP_IDS = f"""
WITH {_TYPED.strip()}
SELECT kafka_partition, kafka_offset, trip_id, id_filled FROM typed WHERE is_object
"""

VALIDATE_TRIPS = f"""
WITH {_TYPED.strip()}
SELECT kafka_partition, kafka_offset, is_valid, violations FROM featured
"""

QUARANTINE_REJECTS = f"""
WITH {_TYPED.strip()}
SELECT kafka_partition, kafka_offset, broker_ts, msg_key, msg_value, violations FROM featured WHERE NOT is_valid
"""

REJECTION_SUMMARY = f"""
WITH {_TYPED.strip()}, rules AS (SELECT unnest(violations) AS violation FROM featured)
SELECT violation, count(*) AS messages, count(*) / (SELECT count(*) FROM base) AS share FROM rules GROUP BY violation
"""

TRIP_DURATION = f"""
WITH {_TYPED.strip()}
SELECT kafka_partition, kafka_offset, duration_seconds FROM featured
"""

FARE_PER_MILE = f"""
WITH {_TYPED.strip()}
SELECT kafka_partition, kafka_offset, fare_per_mile FROM valid
"""

FARE_PER_MINUTE = f"""
WITH {_TYPED.strip()}
SELECT kafka_partition, kafka_offset, fare_per_minute FROM valid
"""

TRIP_FEATURES = f"""
WITH {_TYPED.strip()}
SELECT kafka_partition, kafka_offset,
       [fare_amount, trip_distance, duration_seconds, CAST(passenger_count AS DOUBLE), tip_amount,
        fare_per_mile, fare_per_minute] AS features
FROM valid
"""

# Valid messages scored and flagged with model 1 (walking each tree level by level).
SCORE_TRIPS = f"""
WITH RECURSIVE {_TYPED.strip()},
{_scored(["kafka_partition", "kafka_offset"]).strip()}
SELECT v.kafka_partition, v.kafka_offset, {", ".join("v." + f for f in _TRIP_ORDER)},
       v.duration_seconds, s.anomaly_score, s.anomaly_score < (SELECT threshold FROM m) AS is_anomaly
FROM valid v JOIN scores s USING (kafka_partition, kafka_offset)
"""

FILTER_ANOMALIES = f"WITH st AS ({SCORE_TRIPS.strip()}) SELECT * FROM st WHERE is_anomaly"

FILTER_NORMALS = f"WITH st AS ({SCORE_TRIPS.strip()}) SELECT * FROM st WHERE NOT is_anomaly"

ANOMALY_COUNTS_BY_PAYMENT_TYPE = f"""
WITH st AS ({SCORE_TRIPS.strip()})
SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       count(*) FILTER (WHERE is_anomaly) / count(*) AS rate
FROM st GROUP BY payment_type
"""

ANOMALY_COUNTS_BY_VENDOR = f"""
WITH st AS ({SCORE_TRIPS.strip()})
SELECT vendor_id, count(*) AS trips, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       avg(anomaly_score) AS mean_score, count(*) FILTER (WHERE is_anomaly) / count(*) AS rate
FROM st GROUP BY vendor_id
"""

TOP_ANOMALIES = f"""
WITH st AS ({SCORE_TRIPS.strip()})
SELECT CAST(row_number() OVER (ORDER BY anomaly_score, kafka_partition, kafka_offset) AS INTEGER) AS rank,
       kafka_partition, kafka_offset, trip_id, fare_amount, trip_distance, duration_seconds, anomaly_score
FROM st ORDER BY anomaly_score, kafka_partition, kafka_offset LIMIT 100
"""

BATCH_CLASS_COUNTS = f"""
WITH st AS ({SCORE_TRIPS.strip()})
SELECT CAST(0 AS BIGINT) AS batch_id,
       count(*) FILTER (WHERE is_anomaly) AS anomalies,
       count(*) FILTER (WHERE NOT is_anomaly) AS normals,
       (SELECT count(*) FROM trip_messages WHERE topic = 'rides.inbound') - count(*) AS rejected
FROM st
"""

# The batch metrics record: total messages, anomalies, rate to one decimal.
BATCH_ANOMALY_RATE = f"""
WITH st AS ({SCORE_TRIPS.strip()}),
c AS (SELECT (SELECT count(*) FROM trip_messages WHERE topic = 'rides.inbound') AS total,
             (SELECT count(*) FROM st WHERE is_anomaly) AS anomalies)
SELECT CAST(0 AS BIGINT) AS batch_id, total, anomalies,
       CAST(printf('%.1f', 100.0 * anomalies / greatest(total, 1)) AS DOUBLE) AS rate_pct
FROM c
"""

# The lake after one append: exactly the scored trips.
LAKE_APPEND = SCORE_TRIPS

# The lake after writing batch 3 twice: the scored trips once, with their batch.
IDEMPOTENT_LAKE_WRITE = f"WITH st AS ({SCORE_TRIPS.strip()}) SELECT *, CAST(3 AS BIGINT) AS batch_id FROM st"

# Where each valid message of batch 7 was routed.
BATCH_FAN_OUT = f"""
WITH st AS ({SCORE_TRIPS.strip()})
SELECT kafka_partition, kafka_offset, CAST(7 AS BIGINT) AS batch_id,
       CASE WHEN is_anomaly THEN 'rides.anomalies' ELSE 'rides.normal' END AS out_topic, true AS in_lake
FROM st
"""

# Repeated deliveries: same key and payload at a later position than the first delivery.
DUPLICATE_DELIVERIES = """
WITH m AS (
  SELECT kafka_partition, kafka_offset, msg_key, msg_value,
         first_value(kafka_partition) OVER w AS first_partition,
         first_value(kafka_offset) OVER w AS first_offset,
         count(*) OVER (PARTITION BY msg_key, msg_value) AS deliveries
  FROM trip_messages
  WHERE topic = 'rides.inbound' AND msg_value IS NOT NULL
  WINDOW w AS (PARTITION BY msg_key, msg_value ORDER BY kafka_partition, kafka_offset)
)
SELECT kafka_partition, kafka_offset, msg_key, first_partition, first_offset, deliveries
FROM m WHERE deliveries > 1 AND (kafka_partition, kafka_offset) <> (first_partition, first_offset)
"""

# Arrival delay after dropoff, per arrival day and band.
LATE_ARRIVALS = f"""
WITH {_TYPED.strip()},
l AS (
  SELECT CAST(make_timestamp(epoch_us(broker_ts)) AS DATE) AS arrival_day,
         (epoch_us(broker_ts) - epoch_us(dropoff_datetime)) / 1e6 AS late_s
  FROM typed WHERE dropoff_datetime IS NOT NULL
)
SELECT arrival_day,
       CASE WHEN late_s < 0 THEN 'before dropoff' WHEN late_s >= 172800 THEN 'over 48 h'
            WHEN late_s >= 86400 THEN '24-48 h' WHEN late_s >= 21600 THEN '6-24 h'
            WHEN late_s >= 3600 THEN '1-6 h' ELSE 'under 1 h' END AS band,
       count(*) AS messages, max(late_s) AS max_seconds_late
FROM l GROUP BY ALL
"""

# Daily anomaly rate per vendor against its trailing 7-day rate.
VENDOR_RATE_DRIFT = f"""
WITH st AS ({SCORE_TRIPS.strip()}),
d AS (
  SELECT vendor_id, CAST(pickup_datetime AS DATE) AS day, count(*) AS trips,
         count(*) FILTER (WHERE is_anomaly) AS anomalies
  FROM st GROUP BY ALL
), t AS (
  SELECT *, anomalies / trips AS rate,
         sum(anomalies) OVER w / sum(trips) OVER w AS trailing_rate
  FROM d WINDOW w AS (PARTITION BY vendor_id ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT vendor_id, day, trips, anomalies, rate, trailing_rate, rate - trailing_rate AS drift FROM t
"""

# Trip objects of the readable export files, typed, with their position in the file.
IMPORT_TRIPS_JSON = f"""
WITH {_typed(_FILE_OBJECTS).strip()}
SELECT file_name, position, raw_trip_id AS trip_id, {", ".join(_TRIP_ORDER[1:])} FROM typed
"""

# Valid trip objects of the export files, scored and flagged with model 1.
SCORE_EXPORTED_TRIPS = f"""
WITH RECURSIVE {_typed(_FILE_OBJECTS).strip()},
{_scored(["file_name", "position"]).strip()}
SELECT v.file_name, v.position, v.raw_trip_id AS trip_id, s.anomaly_score,
       s.anomaly_score < (SELECT threshold FROM m) AS is_anomaly
FROM valid v JOIN scores s USING (file_name, position)
"""

# A saved copy of model 1 holds exactly its nodes.
MODEL_SAVE = "SELECT tree_id, node_id, depth, size, feature, split FROM forest_nodes WHERE model_id = 1"

# Scoring with a saved and reloaded model 1 gives the scores and flags of the model itself.
MODEL_LOAD = f"WITH f AS ({FOREST_FLAG.strip()}) SELECT trip_id, anomaly_score, is_anomaly FROM f"

# Reviewed trips exported as JSON Lines and read back: the same rows.
EXPORT_TRIPS_JSON = "SELECT * FROM labelled_trips"

# Export files whose body is not complete JSON, with their write time.
UNREADABLE_EXPORTS = r"""
SELECT file_name, written_at
FROM (
  SELECT file_name, written_at,
         CASE WHEN file_name LIKE '%.jsonl'
              THEN '[' || regexp_replace(regexp_replace(body, '^\s+|\s+$', '', 'g'), '\s*\n\s*', ',', 'g') || ']'
              ELSE body END AS arr
  FROM trip_exports
)
WHERE NOT coalesce(CASE WHEN json_valid(arr) THEN json_type(arr) = 'ARRAY' END, false)
"""

# Fares of live trips against the median of normal reviewed trips on the same route.
_AREAS = ", ".join(
    f"floor(50 * {c}) AS {c}_area" for c in ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
)
_SAME_ROUTE = "pickup_longitude_area, pickup_latitude_area, dropoff_longitude_area, dropoff_latitude_area"
ROUTE_FARE_CHECK = f"""
WITH st AS ({SCORE_TRIPS.strip()}),
reviewed AS (SELECT DISTINCT ON (trip_id) * FROM labelled_trips WHERE label = 'normal'),
usual AS (SELECT {_AREAS}, fare_amount FROM reviewed
          WHERE isfinite(pickup_longitude) AND isfinite(pickup_latitude) AND isfinite(dropoff_longitude)
            AND isfinite(dropoff_latitude) AND isfinite(fare_amount)),
routes AS (SELECT {_SAME_ROUTE}, count(*) AS n, median(fare_amount) AS fare FROM usual GROUP BY {_SAME_ROUTE}),
live AS (SELECT kafka_partition, kafka_offset, fare_amount, {_AREAS} FROM st)
SELECT kafka_partition, kafka_offset, fare_amount, coalesce(n, 0) AS reviewed_trips, fare AS usual_fare,
       fare_amount / nullif(fare, 0) AS ratio
FROM live LEFT JOIN routes USING ({_SAME_ROUTE})
"""

# Every place between two scores of each model tried as its cut-off.
PROMOTE_MODEL = f"""
WITH s AS (SELECT model_id, anomaly_score, is_anomaly, label <> 'normal' AS outlier FROM ({SCORE_HISTORY.strip()}) WHERE label IS NOT NULL),
old AS (SELECT model_id, count(*) FILTER (outlier) AS outliers,
               2 * count(*) FILTER (outlier AND is_anomaly) / (count(*) FILTER (outlier) + count(*) FILTER (is_anomaly)) AS old_f1
        FROM s GROUP BY model_id),
steps AS (SELECT model_id, anomaly_score, count(*) AS n, count(*) FILTER (outlier) AS o FROM s GROUP BY ALL),
tried AS (SELECT model_id, anomaly_score, lead(anomaly_score) OVER w AS above, sum(n) OVER w AS flagged, sum(o) OVER w AS tp
          FROM steps WINDOW w AS (PARTITION BY model_id ORDER BY anomaly_score)),
best AS (SELECT DISTINCT ON (model_id) model_id, coalesce((anomaly_score + above) / 2, 0) AS threshold,
                2 * tp / (flagged + outliers) AS f1
         FROM tried JOIN old USING (model_id) ORDER BY model_id, 2 * tp / (flagged + outliers) DESC, flagged)
SELECT model_id, m.threshold AS old_threshold, old_f1, best.threshold, f1,
       row_number() OVER (ORDER BY f1 DESC, model_id) = 1 AS chosen
FROM forest_models m JOIN old USING (model_id) JOIN best USING (model_id)
"""
