"""Reports on served forecasts: forecast table, errors, series, CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import DEFAULT_RANGE, JobRange
from hourcast.operators import forecasts
from hourcast.plans.scaling import SCALER_STATS_SQL, train_stats
from hourcast.session import scratch_path
from hourcast.sources import handoff
from hourcast.sources.tables import read_served_forecasts, read_trips

TABLE_COLUMNS = ["forecast_id", "model_version", "community_area", "date", "hour", "target", "target_norm",
                 "prediction_norm", "prediction"]


def _table(spark: SparkSession, folder: str, rng: JobRange) -> DataFrame:
    trips = read_trips(spark, folder)
    return forecasts.served_forecast_table(read_served_forecasts(spark, folder), forecasts.actual_counts(trips),
                                           train_stats(trips, rng))


def served_forecast_table(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Served scaled forecasts with the actual count of their hour, raw and scaled."""
    return _table(spark, folder, rng).select(*TABLE_COLUMNS)


SERVED_FORECAST_TABLE_SQL = f"""
WITH s AS ({SCALER_STATS_SQL}),
a AS (SELECT pickup_community_area, CAST(trip_start_timestamp AS DATE) AS date,
             CAST(hour(trip_start_timestamp) AS INTEGER) AS hour, count(*) AS n
      FROM trips WHERE pickup_community_area IS NOT NULL AND trip_start_timestamp IS NOT NULL GROUP BY 1, 2, 3),
t AS (
  SELECT f.forecast_id, f.model_version, f.community_area, f.date, f.hour, coalesce(a.n, 0) AS target,
         (coalesce(a.n, 0) - coalesce(s.mean, 0)) / coalesce(s.std, 1) AS target_norm, f.prediction_norm,
         TRY_CAST(round_even(coalesce(s.std, 1) * f.prediction_norm + coalesce(s.mean, 0), 0) AS BIGINT) AS prediction
  FROM served_forecasts f
  LEFT JOIN a ON a.pickup_community_area = f.community_area AND a.date = f.date AND a.hour = f.hour
  LEFT JOIN s ON s.pickup_community_area = f.community_area
  WHERE f.community_area IS NOT NULL AND f.prediction_norm IS NOT NULL AND lower(CAST(f.prediction_norm AS VARCHAR)) NOT LIKE '%nan%')
SELECT * FROM t
"""


def forecast_mse(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Scaled and raw mean squared error per model version."""
    return forecasts.mse_by(_table(spark, folder, rng), ["model_version"])


FORECAST_MSE_SQL = f"""
SELECT model_version, count(*) AS n, avg((target_norm - prediction_norm) ^ 2) AS mse_norm,
       avg(CAST((target - prediction) AS DOUBLE) ^ 2) AS mse
FROM ({SERVED_FORECAST_TABLE_SQL}) GROUP BY 1
"""


def forecast_vs_yardstick(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Per model version, its error beside that of the last-value forecast of the same hours."""
    return forecasts.mse_beside_last_value(_table(spark, folder, rng), forecasts.actual_counts(read_trips(spark, folder)),
                                           ["model_version"])


FORECAST_VS_YARDSTICK_SQL = f"""
WITH hourly AS (SELECT pickup_community_area, date_trunc('hour', trip_start_timestamp) AS ts, count(*) AS n
                FROM trips WHERE pickup_community_area IS NOT NULL AND trip_start_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT t.model_version, count(*) AS n, avg(CAST(t.target - t.prediction AS DOUBLE) ^ 2) AS mse,
       avg((t.target_norm - t.prediction_norm) ^ 2) AS mse_norm,
       avg(CAST(t.target - coalesce(h.n, 0) AS DOUBLE) ^ 2) AS last_value_mse,
       avg(((t.target - coalesce(h.n, 0)) / coalesce(s.std, 1)) ^ 2) AS last_value_mse_norm
FROM ({SERVED_FORECAST_TABLE_SQL}) t
LEFT JOIN hourly h ON h.pickup_community_area = t.community_area
                  AND h.ts = CAST(t.date AS TIMESTAMP) + to_hours(t.hour - 1)
LEFT JOIN ({SCALER_STATS_SQL}) s ON s.pickup_community_area = t.community_area
GROUP BY 1
"""


def evaluate(table: DataFrame, metrics_path: str | None = None) -> DataFrame:
    """Both error metrics per model version; optionally written as JSON objects."""
    result = forecasts.metrics_layout(forecasts.mse_by(table, ["model_version"]), ["model_version"])
    if metrics_path:
        result.write.mode("errorifexists").json(metrics_path)
    return result


def evaluate_forecasts(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Read the forecast table from CSV and publish its metrics per model version."""
    out = scratch_path(spark, "evaluate_forecasts")
    handoff.write_csv(_table(spark, folder, rng).select(*TABLE_COLUMNS), f"{out}/forecasts")
    table = handoff.read_csv(spark, f"{out}/forecasts")
    evaluate(table, f"{out}/metrics")
    return spark.read.schema("model_version string, metrics array<struct<name:string,numberValue:double,"
                             "format:string>>").json(f"{out}/metrics")


EVALUATE_FORECASTS_SQL = f"""
SELECT model_version, [{{'name': 'mse-norm', 'numberValue': mse_norm, 'format': 'RAW'}},
                       {{'name': 'mse', 'numberValue': mse, 'format': 'RAW'}}] AS metrics
FROM ({FORECAST_MSE_SQL})
"""


def forecast_series(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Actual and forecast counts per model version and area, in time order."""
    return forecasts.series_by(_table(spark, folder, rng), ["model_version", "community_area"])


FORECAST_SERIES_SQL = f"""
SELECT model_version, community_area, list(CAST(date AS TIMESTAMP) + to_hours(hour) ORDER BY date, hour, served_at, forecast_id) AS hours,
       list(target ORDER BY date, hour, served_at, forecast_id) AS targets,
       list(prediction ORDER BY date, hour, served_at, forecast_id) AS predictions
FROM (SELECT t.*, f.served_at FROM ({SERVED_FORECAST_TABLE_SQL}) t JOIN served_forecasts f USING (forecast_id)) GROUP BY 1, 2
"""


def forecast_csv_io(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Write the forecast table as CSV with a header and read it back typed."""
    out = scratch_path(spark, "forecast_csv")
    handoff.write_csv(_table(spark, folder, rng).select(*TABLE_COLUMNS), out)
    return handoff.read_csv(spark, out)


FORECAST_CSV_IO_SQL = SERVED_FORECAST_TABLE_SQL
