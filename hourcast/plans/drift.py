"""Jobs that hold served data against the data the forecaster learnt from, and trips against their late arrivals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import DEFAULT_RANGE, KEY, JobRange, TrainParams
from hourcast.functions.calendar import slot, slot_date
from hourcast.operators import quality, series
from hourcast.plans.requests import _reason_sql, _values_sql
from hourcast.plans.training import SCHEMA_COLUMNS, run_folder, validate
from hourcast.plans.windows import TRAINING_WINDOWS_SQL, eval_windows, raw_windows
from hourcast.session import finished_folders, scratch_path
from hourcast.sources.tables import read_scoring_requests, read_trips


def serving_skew(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Per feature, how far the values of posted windows differ in distribution from the training windows'."""
    train = raw_windows(read_trips(spark, folder), rng).where(F.col("split") == "train")
    return quality.value_skew(train, read_scoring_requests(spark, folder))


SERVING_SKEW_SQL = f"""
WITH train AS ({_values_sql().replace('FROM scoring_requests', 'FROM train_windows')}), serving AS ({_values_sql()}),
t AS (SELECT feature, value, count(*) AS n FROM train GROUP BY 1, 2),
s AS (SELECT feature, value, count(*) AS n FROM serving GROUP BY 1, 2),
both_sides AS (SELECT feature, value, coalesce(t.n, 0) AS n_t, coalesce(s.n, 0) AS n_s FROM t FULL JOIN s USING (feature, value)),
shares AS (SELECT *, sum(n_t) OVER (PARTITION BY feature) AS all_t, sum(n_s) OVER (PARTITION BY feature) AS all_s FROM both_sides)
SELECT feature, CAST(any_value(all_t) AS BIGINT) AS n_train, CAST(any_value(all_s) AS BIGINT) AS n_serving,
       max(abs(n_t / all_t - n_s / all_s)) AS distance,
       arg_max(value, (abs(n_t / all_t - n_s / all_s), value)) AS distance_value,
       sum(CASE WHEN n_t = 0 THEN n_s ELSE 0 END) / any_value(all_s) AS unseen_share
FROM shares GROUP BY 1
""".replace("WITH train AS", f"WITH train_windows AS (SELECT * FROM ({TRAINING_WINDOWS_SQL}) WHERE split = 'train'), train AS", 1)


def stored_schema(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """The schema that the validation job stored for this input; the job runs if there is none."""
    out = run_folder(spark, folder, rng, TrainParams())
    found = finished_folders(spark, out, "validated-", "schema")
    if found:
        return spark.read.schema(SCHEMA_COLUMNS).json(f"{found[0]}/schema")
    return validate(eval_windows(read_trips(spark, folder), rng), f"{out}/validated-{uuid.uuid4().hex[:12]}")


def schema_anomalies(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Judge posted windows by the stored schema of the prepared data; what deviates is written and returned."""
    out = f"{scratch_path(spark, 'anomalies')}/found"
    found = quality.anomalies(read_scoring_requests(spark, folder), stored_schema(spark, folder, rng), labels=("target",))
    found.coalesce(1).write.mode("errorifexists").json(out)
    return spark.read.schema(quality.ANOMALIES_SCHEMA).json(out)


def _anomalies_sql(w: int = 24) -> str:
    parts = []
    for name in quality.WINDOW_ARRAYS:
        parts.append(f"SELECT '{name}' AS feature, 'missing' AS anomaly, count(*) FILTER (WHERE {name} IS NULL) AS n_rows FROM scoring_requests")
        parts.append(f"SELECT '{name}', 'length', count(*) FILTER (WHERE len({name}) <> {w}) FROM scoring_requests")
    parts.append("SELECT 'community_area_code', 'missing', count(*) FILTER (WHERE community_area_code IS NULL) FROM scoring_requests")
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE n_rows > 0"


SCHEMA_ANOMALIES_SQL = _anomalies_sql()


def posted_hours(requests: DataFrame, window: int = 24) -> DataFrame:
    """How often each (community_area, slot, posted) occurs as a step of the accepted windows: ``n_steps``.

    A step has no year. It lies in the year the request was sent, or in the one before if it
    would otherwise begin later. Steps that name no real hour or hold a NaN are left out.
    """
    accepted = quality.accepted_only(requests, window)
    steps = accepted.select("community_area_code", "sent_at", F.explode(
        F.arrays_zip("month", "day_of_month", "hour", "n_trips")).alias("step"))
    month, day, hour = (F.col(f"step.{name}") for name in ("month", "day_of_month", "hour"))
    sent = F.struct(*[part("sent_at").cast("long") for part in (F.month, F.dayofmonth, F.hour)])
    year = F.year("sent_at") - F.when(F.struct(month, day, hour) > sent, 1).otherwise(0)
    begins = F.try_make_timestamp_ntz(year, *[part.try_cast("int") for part in (month, day, hour)], F.lit(0), F.lit(0))
    return steps.select(
        F.col("community_area_code").alias("community_area"), slot(begins).alias("slot"), F.col("step.n_trips").cast("double").alias("posted"),
    ).where(F.col("slot").isNotNull() & ~F.isnan("posted")).groupBy("community_area", "slot", "posted").agg(F.count(F.lit(1)).alias("n_steps"))


def drift_by_day(posted: DataFrame, counts: DataFrame, key: str = KEY) -> DataFrame:
    """Per area and date, the mean of posted and actual counts and of their absolute difference."""
    actual = counts.select(F.col(key).alias("community_area"), "slot", F.col("n_trips").alias("_actual"))
    joined = posted.join(actual, ["community_area", "slot"], "left").withColumn("_actual", F.coalesce("_actual", F.lit(0)))
    n = F.sum("n_steps")

    def mean(value):
        return F.sum(F.col("n_steps") * value) / n

    return joined.groupBy("community_area", slot_date(F.col("slot")).alias("date")).agg(
        n.alias("n_steps"), mean(F.col("posted")).alias("mean_posted"), mean(F.col("_actual")).alias("mean_actual"),
        mean(F.abs(F.col("posted") - F.col("_actual"))).alias("mean_abs_drift"))


def request_drift(spark: SparkSession, folder: str, window: int = 24) -> DataFrame:
    """Per area and day, how far the counts in posted windows drift from the trips of the same hours."""
    return drift_by_day(posted_hours(read_scoring_requests(spark, folder), window), series.slot_counts(read_trips(spark, folder)))


REQUEST_DRIFT_SQL = f"""
WITH steps AS (
  SELECT community_area_code AS area, sent_at, unnest(month) AS mo, unnest(day_of_month) AS d, unnest(hour) AS h,
         CAST(unnest(n_trips) AS DOUBLE) AS posted
  FROM scoring_requests WHERE {_reason_sql()} IS NULL),
hours AS (
  SELECT area, posted, try_strptime(format('{{:04d}}-{{:02d}}-{{:02d}} {{:02d}}', year(sent_at) - CASE WHEN
           (mo, d, h) > (month(sent_at), day(sent_at), hour(sent_at)) THEN 1 ELSE 0 END, mo, d, h), '%Y-%m-%d %H') AS ts
  FROM steps),
actual AS (
  SELECT pickup_community_area AS area, date_trunc('hour', trip_start_timestamp) AS ts, count(*) AS n
  FROM trips WHERE pickup_community_area IS NOT NULL AND trip_start_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT area AS community_area, CAST(ts AS DATE) AS date, count(*) AS n_steps, avg(posted) AS mean_posted,
       avg(coalesce(n, 0)) AS mean_actual, avg(abs(posted - coalesce(n, 0))) AS mean_abs_drift
FROM hours LEFT JOIN actual USING (area, ts) WHERE ts IS NOT NULL AND NOT isnan(posted) GROUP BY 1, 2
"""


def late_arrival_profile(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Per delivery delay, the trips and hourly counts that still change after the job's range has closed."""
    return series.late_arrivals(read_trips(spark, folder), rng.start, rng.end)


LATE_ARRIVAL_PROFILE_SQL = """
WITH kept AS (
  SELECT pickup_community_area AS area, date_trunc('hour', trip_start_timestamp) AS ts, loaded_at >= TIMESTAMP '2019-04-30' AS late,
         CASE WHEN loaded_at - trip_start_timestamp < INTERVAL 24 HOURS THEN 'same day'
              WHEN loaded_at - trip_start_timestamp < INTERVAL 264 HOURS THEN '1-10 days' ELSE 'weeks' END AS delay
  FROM trips WHERE pickup_community_area IS NOT NULL
    AND trip_start_timestamp >= TIMESTAMP '2019-04-01' AND trip_start_timestamp < TIMESTAMP '2019-04-30'),
per AS (SELECT delay, count(*) AS n, count(*) FILTER (WHERE late) AS n_late, count(DISTINCT (area, ts)) FILTER (WHERE late) AS changed
        FROM kept GROUP BY 1)
SELECT d.delay, coalesce(n, 0) AS n_trips, coalesce(n_late, 0) AS n_late_trips, coalesce(changed, 0) AS n_changed_counts,
       coalesce(n, 0) / nullif((SELECT count(*) FROM kept), 0) AS trip_share,
       coalesce(n_late, 0) / nullif((SELECT count(*) FROM kept), 0) AS late_trip_share,
       coalesce(changed, 0) / nullif((SELECT count(DISTINCT (area, ts)) FROM kept), 0) AS changed_count_share
FROM (VALUES ('same day'), ('1-10 days'), ('weeks')) d(delay) LEFT JOIN per USING (delay)
"""
