"""Reports on the per-area scaling statistics and their use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import DEFAULT_RANGE, KEY, JobRange
from hourcast.functions.calendar import slot_of_date
from hourcast.operators import series, stats
from hourcast.plans.demand import DENSE_COUNTS_SQL, _kept
from hourcast.sources.tables import read_served_forecasts, read_trips


def train_stats(trips: DataFrame, rng: JobRange) -> DataFrame:
    """Statistics ``(key, n_hours, mean, std)`` of the training range."""
    return stats.scaler_stats(series.slot_counts(trips, rng.start, rng.split))


def scaler_stats(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Per-area mean and sample std + 1 of the non-empty training hours."""
    return train_stats(read_trips(spark, folder), rng).select(KEY, "n_hours", "mean", "std")


TRAIN_COUNTS_SQL = f"""
SELECT pickup_community_area, CAST(trip_start_timestamp AS DATE) AS date,
       hour(trip_start_timestamp) AS hour, count(*) AS n_trips
{_kept('2019-04-01', '2019-04-20')}
GROUP BY 1, 2, 3
"""

SCALER_STATS_SQL = f"""
SELECT pickup_community_area, count(*) AS n_hours, avg(n_trips) AS mean,
       coalesce(stddev_samp(n_trips), 0) + 1 AS std
FROM ({TRAIN_COUNTS_SQL}) GROUP BY 1
"""


def pack_stats(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """The statistics as three aligned lists in ascending area order; one row."""
    return stats.pack_stats(train_stats(read_trips(spark, folder), rng))


PACK_STATS_SQL = f"""
SELECT list(CAST(pickup_community_area AS VARCHAR) ORDER BY pickup_community_area) AS pickup_community_area,
       list(mean ORDER BY pickup_community_area) AS mean,
       list(std ORDER BY pickup_community_area) AS std
FROM ({SCALER_STATS_SQL})
"""


def _dense(trips: DataFrame, rng: JobRange) -> DataFrame:
    return series.dense_counts(trips, series.key_domain(trips), rng.start, rng.end)


def lookup_stats(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Dense hourly series with each area's training mean and std (0 and 1 if none)."""
    trips = read_trips(spark, folder)
    joined = stats.lookup_stats(_dense(trips, rng), train_stats(trips, rng))
    return series.with_date_hour(joined).select(KEY, "date", "hour", "n_trips", "mean", "std")


LOOKUP_STATS_SQL = f"""
SELECT d.pickup_community_area, d.date, d.hour, d.n_trips,
       coalesce(s.mean, 0.0) AS mean, coalesce(s.std, 1.0) AS std
FROM ({DENSE_COUNTS_SQL}) d LEFT JOIN ({SCALER_STATS_SQL}) s USING (pickup_community_area)
"""


def lookup_stats_strict(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Hold-out hourly counts with training statistics; fails if an area to be forecast has none.

    An area is forecast when its counts fill a window, its target and the last window, which is
    dropped. Counts of smaller areas stay, with null statistics if there are none.
    """
    trips = read_trips(spark, folder)
    holdout = series.slot_counts(trips, rng.split, rng.end)
    joined = stats.lookup_stats_strict(holdout, train_stats(trips, rng), least_rows=rng.window + 2)
    return series.with_date_hour(joined).select(KEY, "date", "hour", "n_trips", "mean", "std")


HOLDOUT_COUNTS_SQL = f"""
SELECT pickup_community_area, CAST(trip_start_timestamp AS DATE) AS date,
       CAST(hour(trip_start_timestamp) AS INTEGER) AS hour, count(*) AS n_trips
{_kept('2019-04-20', '2019-04-30')}
GROUP BY 1, 2, 3
"""

LOOKUP_STATS_STRICT_SQL = f"""
SELECT h.pickup_community_area, h.date, h.hour, h.n_trips, s.mean, s.std
FROM ({HOLDOUT_COUNTS_SQL}) h LEFT JOIN ({SCALER_STATS_SQL}) s USING (pickup_community_area)
"""


def unknown_keys(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Areas with hold-out demand but no training hour."""
    counts = series.slot_counts(read_trips(spark, folder), rng.start, rng.end)
    return stats.unknown_keys(counts, slot_of_date(rng.split), slot_of_date(rng.end), slot_of_date(rng.start))


UNKNOWN_KEYS_SQL = f"""
SELECT pickup_community_area, count(*) AS n_hours, sum(n_trips) AS n_trips
FROM ({HOLDOUT_COUNTS_SQL}) h
WHERE pickup_community_area NOT IN (SELECT pickup_community_area FROM ({TRAIN_COUNTS_SQL}))
GROUP BY 1
"""


def zscore(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Dense hourly series scaled by each area's training statistics."""
    trips = read_trips(spark, folder)
    joined = stats.lookup_stats(_dense(trips, rng), train_stats(trips, rng))
    return series.with_date_hour(joined).select(
        KEY, "date", "hour", "n_trips", stats.zscore("n_trips").alias("n_trips_norm"))


ZSCORE_SQL = f"""
SELECT pickup_community_area, date, hour, n_trips, (n_trips - mean) / std AS n_trips_norm
FROM ({LOOKUP_STATS_SQL})
"""


def inverse_zscore(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Served scaled forecasts turned back into counts, rounded half to even."""
    served = read_served_forecasts(spark, folder)
    joined = stats.lookup_stats(served, train_stats(read_trips(spark, folder), rng),
                                key="community_area", stats_key=KEY)
    return joined.select(
        "forecast_id", "community_area", "date", "hour", "prediction_norm",
        F.when(F.col("community_area").isNull(), F.lit(None).cast("long"))
        .otherwise(stats.inverse_zscore("prediction_norm")).alias("prediction"))


INVERSE_ZSCORE_SQL = f"""
SELECT f.forecast_id, f.community_area, f.date, f.hour, f.prediction_norm,
       CASE WHEN f.community_area IS NULL OR f.prediction_norm IS NULL OR lower(CAST(f.prediction_norm AS VARCHAR)) LIKE '%nan%' THEN NULL
            ELSE TRY_CAST(round_even(coalesce(s.std, 1.0) * f.prediction_norm + coalesce(s.mean, 0.0), 0) AS BIGINT)
       END AS prediction
FROM served_forecasts f LEFT JOIN ({SCALER_STATS_SQL}) s ON f.community_area = s.pickup_community_area
"""
