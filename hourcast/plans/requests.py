"""Jobs over the windows clients post for scoring: checks, profile, batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import quality
from hourcast.operators.ranking import rank_within
from hourcast.session import scratch_path
from hourcast.sources.tables import read_scoring_requests


def check_and_route(requests: DataFrame, accepted_path: str, quarantine_path: str, window: int = 24) -> DataFrame:
    """Check every request, write accepted ones unchanged and rejects with their reason.

    Returns the check result ``(request_id, sent_at, accepted, reason)`` read
    back from the two written tables, so it reflects exactly what was stored.
    """
    checked = quality.conform(requests, window)
    checked.where("accepted").drop("accepted", "reason").write.mode("errorifexists").parquet(accepted_path)
    checked.where("NOT accepted").drop("accepted").write.mode("errorifexists").parquet(quarantine_path)
    spark = requests.sparkSession
    ok = spark.read.parquet(accepted_path).select(
        "request_id", "sent_at", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(quarantine_path).select(
        "request_id", "sent_at", F.lit(False).alias("accepted"), "reason")
    return ok.unionByName(bad)


def conform_windows(spark: SparkSession, folder: str, window: int = 24) -> DataFrame:
    """Check each posted window against the spec; store accepted and quarantined rows."""
    out = scratch_path(spark, "conform_windows")
    return check_and_route(read_scoring_requests(spark, folder), f"{out}/accepted", f"{out}/quarantine", window)


def _reason_sql(w: int = 24) -> str:
    parts = []
    for f in ("hour", "day_of_week", "day_of_month", "week_number", "month", "community_area", "n_trips"):
        parts.append(f"CASE WHEN {f} IS NULL THEN '{f}: missing' WHEN len({f}) <> {w} THEN '{f}: length' "
                     f"WHEN list_count({f}) < len({f}) THEN '{f}: null value' END")
    return "coalesce(" + ", ".join(parts) + ")"


CONFORM_WINDOWS_SQL = f"""
SELECT request_id, sent_at, {_reason_sql()} IS NULL AS accepted, {_reason_sql()} AS reason
FROM scoring_requests
"""


def nan_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: rows holding a NaN and the earliest request that holds one."""
    return quality.nan_scan(read_scoring_requests(spark, folder))


NAN_SCAN_SQL = """
WITH r AS (SELECT request_id, sent_at,
                  coalesce(list_bool_or(list_transform(n_trips, lambda x: isnan(x))), false) AS has FROM scoring_requests)
SELECT f.feature, (SELECT count(*) FROM scoring_requests) AS n_rows,
       CASE WHEN f.feature = 'n_trips' THEN (SELECT count(*) FILTER (WHERE has) FROM r) ELSE 0 END AS n_with_nan,
       CASE WHEN f.feature = 'n_trips' THEN (SELECT arg_min(request_id, (sent_at, request_id)) FILTER (WHERE has) FROM r)
       END AS first_request_id
FROM (VALUES ('hour'), ('day_of_week'), ('day_of_month'), ('week_number'), ('month'), ('community_area'),
             ('n_trips'), ('community_area_code')) f(feature)
"""


def profile_features(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, values per example and value statistics of every feature."""
    return quality.profile(read_scoring_requests(spark, folder))


def feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and deciles of every feature's values."""
    return quality.quantiles(read_scoring_requests(spark, folder))


def feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width buckets between each feature's minimum and maximum."""
    return quality.histograms(read_scoring_requests(spark, folder))


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Type, presence and value-count range of every feature."""
    return quality.infer_schema(read_scoring_requests(spark, folder))


_FEATURES = ("hour", "day_of_week", "day_of_month", "week_number", "month", "community_area", "n_trips",
             "community_area_code")


def _values_sql() -> str:
    parts = []
    for f in _FEATURES:
        arr = f"[{f}]" if f == "community_area_code" else f
        parts.append(f"SELECT '{f}' AS feature, CAST(v AS DOUBLE) AS value FROM "
                     f"(SELECT unnest({arr}) AS v FROM scoring_requests) WHERE v IS NOT NULL AND NOT isnan(v)")
    return " UNION ALL ".join(parts)


def _profile_sql() -> str:
    parts = []
    for f in _FEATURES:
        arr = f"CASE WHEN {f} IS NOT NULL THEN [{f}] END" if f == "community_area_code" else f
        parts.append(f"""
        SELECT '{f}' AS feature, count(*) AS n_examples, count(*) FILTER (WHERE a IS NULL) AS n_missing,
               min(len(a)) AS min_values, max(len(a)) AS max_values, avg(len(a)) AS avg_values
        FROM (SELECT {arr} AS a FROM scoring_requests)""")
    per_row = " UNION ALL ".join(parts)
    nan_parts = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, count(*) FILTER (WHERE isnan(v)) AS n_nan FROM "
        f"(SELECT unnest({('[' + f + ']') if f == 'community_area_code' else f}) AS v FROM scoring_requests)"
        for f in _FEATURES)
    return f"""
    WITH rows AS ({per_row}), vals AS ({_values_sql()}), nans AS ({nan_parts}),
    stats AS (SELECT feature, count(*) AS n_values, avg(value) AS mean, stddev_pop(value) AS std_dev,
                     count(*) FILTER (WHERE value = 0) AS num_zeros, min(value) AS min, max(value) AS max
              FROM vals GROUP BY 1)
    SELECT r.feature, r.n_examples, r.n_missing, r.min_values, r.max_values, r.avg_values,
           coalesce(s.n_values, 0) AS n_values, n.n_nan, s.mean, s.std_dev, coalesce(s.num_zeros, 0) AS num_zeros,
           s.min, s.max
    FROM rows r JOIN nans n USING (feature) LEFT JOIN stats s USING (feature)"""


PROFILE_FEATURES_SQL = _profile_sql()

FEATURE_HISTOGRAMS_SQL = f"""
WITH vals AS ({_values_sql()}),
b AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM vals GROUP BY 1),
buckets AS (SELECT feature, lo, hi, unnest(CASE WHEN hi = lo THEN [0] ELSE range(10) END) AS bucket FROM b),
counts AS (SELECT v.feature, CASE WHEN hi = lo THEN 0 ELSE least(floor((value - lo) / ((hi - lo) / 10)), 9) END AS bucket,
                  count(*) AS n
           FROM vals v JOIN b USING (feature) GROUP BY 1, 2)
SELECT feature, CAST(bucket AS INTEGER) AS bucket,
       CASE WHEN hi = lo THEN lo ELSE lo + bucket * ((hi - lo) / 10) END AS low,
       CASE WHEN hi = lo THEN hi ELSE lo + (bucket + 1) * ((hi - lo) / 10) END AS high,
       coalesce(n, 0) AS n
FROM buckets LEFT JOIN counts USING (feature, bucket)
"""


def _schema_sql() -> str:
    parts = []
    for f in _FEATURES:
        arr = f"CASE WHEN {f} IS NOT NULL THEN [{f}] END" if f == "community_area_code" else f
        typ = "FLOAT" if f == "n_trips" else "INT"
        parts.append(f"""
        SELECT '{f}' AS feature, '{typ}' AS type, count(*) FILTER (WHERE a IS NULL) = 0 AS required,
               min(len(a)) AS min_values, max(len(a)) AS max_values,
               coalesce(min(len(a)) = max(len(a)), false) AS fixed_shape
        FROM (SELECT {arr} AS a FROM scoring_requests)""")
    return " UNION ALL ".join(parts)


INFER_SCHEMA_SQL = _schema_sql()


def batches(requests: DataFrame, batch_size: int = 512, window: int = 24) -> DataFrame:
    """Accepted requests of each model cut into batches in sending order, the last partial."""
    accepted = quality.accepted_only(requests, window).select("model_name", "request_id", "sent_at")
    ranked = rank_within(accepted, ["model_name"], ["sent_at", "request_id"], "rank")
    return ranked.select(
        "model_name", "request_id", "sent_at",
        F.floor((F.col("rank") - 1) / F.lit(batch_size)).cast("long").alias("batch"),
        F.pmod(F.col("rank") - 1, F.lit(batch_size)).cast("int").alias("pos"))


def request_batches(spark: SparkSession, folder: str, batch_size: int = 512) -> DataFrame:
    """Accepted requests of each model in batches of ``batch_size`` by sending order."""
    return batches(read_scoring_requests(spark, folder), batch_size)


REQUEST_BATCHES_SQL = f"""
SELECT model_name, request_id, sent_at,
       CAST(floor((row_number() OVER (PARTITION BY model_name ORDER BY sent_at, request_id) - 1) / 512) AS BIGINT) AS batch,
       CAST((row_number() OVER (PARTITION BY model_name ORDER BY sent_at, request_id) - 1) % 512 AS INTEGER) AS pos
FROM scoring_requests WHERE {_reason_sql()} IS NULL
"""
