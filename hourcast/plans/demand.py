"""Reports on the trip feed: ranges, hourly counts, key domain, grid, calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import DEFAULT_RANGE, KEY, PERIODS, TS, JobRange
from hourcast.functions.calendar import calendar_of_ts, cyclical, slot_of_date
from hourcast.operators import series
from hourcast.sources.tables import read_community_areas, read_trips


def scan_trips(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Start time and pickup area of every trip starting in [start, end); null areas kept."""
    trips = read_trips(spark, folder)
    return series.scan_range(trips, rng.start, rng.end).select("trip_key", TS, KEY)


SCAN_TRIPS_SQL = """
SELECT trip_key, trip_start_timestamp, pickup_community_area FROM trips
WHERE trip_start_timestamp >= TIMESTAMP '2019-04-01' AND trip_start_timestamp < TIMESTAMP '2019-04-30'
"""


def filter_range(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Trips that count as demand: key and start present, start in [start, end)."""
    trips = read_trips(spark, folder)
    return series.filter_range(trips, rng.start, rng.end).select("trip_key", TS, KEY, "loaded_at")


FILTER_RANGE_SQL = """
SELECT trip_key, trip_start_timestamp, pickup_community_area, loaded_at FROM trips
WHERE pickup_community_area IS NOT NULL
  AND trip_start_timestamp >= TIMESTAMP '2019-04-01' AND trip_start_timestamp < TIMESTAMP '2019-04-30'
"""

_KEPT = """
  FROM trips WHERE pickup_community_area IS NOT NULL
  AND trip_start_timestamp >= TIMESTAMP '{s}' AND trip_start_timestamp < TIMESTAMP '{e}'"""


def _kept(s: str = "2019-04-01", e: str = "2019-04-30") -> str:
    return _KEPT.format(s=s, e=e)


def hourly_counts(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Sparse hourly counts per area over [start, end)."""
    return series.hourly_counts(read_trips(spark, folder), rng.start, rng.end)


HOURLY_COUNTS_SQL = f"""
SELECT pickup_community_area, CAST(trip_start_timestamp AS DATE) AS date,
       CAST(hour(trip_start_timestamp) AS INTEGER) AS hour, count(*) AS n_trips
{_kept()}
GROUP BY 1, 2, 3
"""


def typed_counts(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Hourly counts typed for hand-off: key as text, count as double."""
    return series.typed_counts(hourly_counts(spark, folder, rng))


TYPED_COUNTS_SQL = f"""
SELECT CAST(pickup_community_area AS VARCHAR) AS pickup_community_area,
       CAST(trip_start_timestamp AS DATE) AS date,
       CAST(hour(trip_start_timestamp) AS INTEGER) AS hour, CAST(count(*) AS DOUBLE) AS n_trips
{_kept()}
GROUP BY 1, 2, 3
"""


def merge_counts(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Per-delivery-day partial counts merged into one total per area and hour."""
    return series.merge_partial_counts(read_trips(spark, folder), rng.start, rng.end)


MERGE_COUNTS_SQL = f"""
SELECT pickup_community_area, CAST(trip_start_timestamp AS DATE) AS date,
       CAST(hour(trip_start_timestamp) AS INTEGER) AS hour, count(*) AS n_trips,
       count(DISTINCT CAST(loaded_at AS DATE)) AS n_parts
{_kept()}
GROUP BY 1, 2, 3
"""


def key_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Every pickup area that ever occurs in the trip feed."""
    return series.key_domain(read_trips(spark, folder))


KEY_DOMAIN_SQL = """
SELECT DISTINCT pickup_community_area FROM trips WHERE pickup_community_area IS NOT NULL
"""


def _grid(spark, folder, rng: JobRange, include_end_day: bool) -> DataFrame:
    keys = series.key_domain(read_trips(spark, folder))
    grid = series.calendar_grid(keys, rng.start, rng.end, include_end_day=include_end_day)
    return series.with_date_hour(grid).select(KEY, "date", "hour")


def calendar_grid(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Every area by every hour of [start, end)."""
    return _grid(spark, folder, rng, False)


def calendar_grid_compat(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Every area by every hour of each date from start through the end date inclusive."""
    return _grid(spark, folder, rng, True)


_HOURS_SQL = """
(SELECT CAST(h AS DATE) AS date, CAST(hour(h) AS INTEGER) AS hour
 FROM range(TIMESTAMP '2019-04-01', TIMESTAMP '{stop}', INTERVAL 1 HOUR) t(h))"""

CALENDAR_GRID_SQL = f"""
SELECT k.pickup_community_area, g.date, g.hour
FROM ({KEY_DOMAIN_SQL}) k CROSS JOIN {_HOURS_SQL.format(stop='2019-04-30')} g
"""

CALENDAR_GRID_COMPAT_SQL = f"""
SELECT k.pickup_community_area, g.date, g.hour
FROM ({KEY_DOMAIN_SQL}) k CROSS JOIN {_HOURS_SQL.format(stop='2019-05-01')} g
"""


def fill_gaps(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Dense hourly series over [start, end): every area and hour, zero where empty."""
    trips = read_trips(spark, folder)
    dense = series.dense_counts(trips, series.key_domain(trips), rng.start, rng.end)
    return series.with_date_hour(dense).select(KEY, "date", "hour", "n_trips")


DENSE_COUNTS_SQL = f"""
SELECT g.pickup_community_area, g.date, g.hour, coalesce(c.n_trips, 0) AS n_trips
FROM ({CALENDAR_GRID_SQL}) g
LEFT JOIN ({HOURLY_COUNTS_SQL}) c USING (pickup_community_area, date, hour)
"""
FILL_GAPS_SQL = DENSE_COUNTS_SQL


def ordered_counts(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Hourly counts with their position in date, hour, area order."""
    return series.ordered_counts(hourly_counts(spark, folder, rng))


ORDERED_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY date, hour, pickup_community_area) AS pos,
       date, hour, pickup_community_area, n_trips
FROM ({HOURLY_COUNTS_SQL})
"""


def inactive_keys(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Areas of the key domain without any trip in [start, end)."""
    return series.inactive_keys(read_trips(spark, folder), rng.start, rng.end)


INACTIVE_KEYS_SQL = """
SELECT pickup_community_area, count(*) AS n_trips_all, max(trip_start_timestamp) AS last_start
FROM trips WHERE pickup_community_area IS NOT NULL
GROUP BY 1
HAVING count(*) FILTER (WHERE trip_start_timestamp >= TIMESTAMP '2019-04-01'
                          AND trip_start_timestamp < TIMESTAMP '2019-04-30') = 0
"""


def time_split(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Hourly counts labelled 'train' before the split date and 'eval' from it on."""
    counts = series.slot_counts(read_trips(spark, folder), rng.start, rng.end)
    labelled = series.time_split(counts, rng.split)
    return series.with_date_hour(labelled).select(KEY, "date", "hour", "n_trips", "split")


TIME_SPLIT_SQL = f"""
SELECT *, CASE WHEN date < DATE '2019-04-20' THEN 'train' ELSE 'eval' END AS split
FROM ({HOURLY_COUNTS_SQL})
"""


def unlisted_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Area codes found in only one of the trip feed and the published area list."""
    return series.unlisted_areas(read_trips(spark, folder), read_community_areas(spark, folder))


UNLISTED_AREAS_SQL = """
WITH used AS (SELECT pickup_community_area AS area_code, count(*) AS n FROM trips
              WHERE pickup_community_area IS NOT NULL GROUP BY 1),
     listed AS (SELECT DISTINCT area_id AS area_code FROM community_areas)
SELECT coalesce(u.area_code, l.area_code) AS area_code, l.area_code IS NOT NULL AS in_list,
       coalesce(u.n, 0) AS n_trips
FROM used u FULL OUTER JOIN listed l ON u.area_code = l.area_code
WHERE u.area_code IS NULL OR l.area_code IS NULL
"""


def date_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Date, hour of day and ISO date text of every trip start."""
    trips = read_trips(spark, folder)
    return trips.select(
        "trip_key", TS,
        F.to_date(TS).alias("date"),
        F.hour(TS).alias("hour"),
        F.date_format(F.to_date(TS), "yyyy-MM-dd").alias("date_text"),
    )


DATE_HOUR_SQL = """
SELECT trip_key, trip_start_timestamp, CAST(trip_start_timestamp AS DATE) AS date,
       CAST(hour(trip_start_timestamp) AS INTEGER) AS hour,
       strftime(CAST(trip_start_timestamp AS DATE), '%Y-%m-%d') AS date_text
FROM trips
"""


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, weekday (Monday 0), day of month, ISO week and month of each trip start."""
    trips = read_trips(spark, folder).where(F.col(TS).isNotNull())
    cal = calendar_of_ts(F.col(TS))
    return trips.select("trip_key", TS, *[cal[n].alias(n) for n in
                                          ("hour", "day_of_week", "day_of_month", "week_number", "month")])


CALENDAR_FEATURES_SQL = """
SELECT trip_key, trip_start_timestamp,
       CAST(hour(trip_start_timestamp) AS BIGINT) AS hour,
       CAST(isodow(trip_start_timestamp) - 1 AS BIGINT) AS day_of_week,
       CAST(day(trip_start_timestamp) AS BIGINT) AS day_of_month,
       CAST(weekofyear(trip_start_timestamp) AS BIGINT) AS week_number,
       CAST(month(trip_start_timestamp) AS BIGINT) AS month
FROM trips WHERE trip_start_timestamp IS NOT NULL
"""


def cyclical_features(spark: SparkSession, folder: str) -> DataFrame:
    """Sine and cosine of each calendar field of each trip start."""
    trips = read_trips(spark, folder).where(F.col(TS).isNotNull())
    cal = calendar_of_ts(F.col(TS))
    cols = []
    for name in ("hour", "day_of_week", "day_of_month", "week_number", "month"):
        s, c = cyclical(cal[name], PERIODS[name])
        cols += [s.alias(f"{name}_sin"), c.alias(f"{name}_cos")]
    return trips.select("trip_key", *cols)


def _cyc_sql(expr: str, period: int, name: str) -> str:
    return (f"sin(2 * pi() * ({expr}) / {period}) AS {name}_sin, "
            f"cos(2 * pi() * ({expr}) / {period}) AS {name}_cos")


CYCLICAL_FEATURES_SQL = f"""
SELECT trip_key,
  {_cyc_sql('hour(trip_start_timestamp)', 24, 'hour')},
  {_cyc_sql('isodow(trip_start_timestamp) - 1', 7, 'day_of_week')},
  {_cyc_sql('day(trip_start_timestamp)', 31, 'day_of_month')},
  {_cyc_sql('weekofyear(trip_start_timestamp)', 55, 'week_number')},
  {_cyc_sql('month(trip_start_timestamp)', 12, 'month')}
FROM trips WHERE trip_start_timestamp IS NOT NULL
"""

# Slot of the default split date, for reports that label by split.
DEFAULT_SPLIT_SLOT = slot_of_date(DEFAULT_RANGE.split)
