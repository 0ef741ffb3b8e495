"""Declared schemas of the input tables and readers that apply them.

Reading with a declared schema skips inference and fails fast when a file
does not match; the scan still prunes columns and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIPS_SCHEMA = T.StructType([
    T.StructField("trip_key", T.StringType()),
    T.StructField("taxi_id", T.StringType()),
    T.StructField("trip_start_timestamp", T.TimestampNTZType()),
    T.StructField("trip_end_timestamp", T.TimestampNTZType()),
    T.StructField("trip_seconds", T.LongType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("pickup_community_area", T.LongType()),
    T.StructField("dropoff_community_area", T.LongType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("extras", T.DoubleType()),
    T.StructField("trip_total", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

COMMUNITY_AREAS_SCHEMA = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("sq_miles", T.DoubleType()),
])

_LONGS = T.ArrayType(T.LongType())

SCORING_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("community_area_code", T.LongType()),
    T.StructField("hour", _LONGS),
    T.StructField("day_of_week", _LONGS),
    T.StructField("day_of_month", _LONGS),
    T.StructField("week_number", _LONGS),
    T.StructField("month", _LONGS),
    T.StructField("community_area", _LONGS),
    T.StructField("n_trips", T.ArrayType(T.FloatType())),
])

SERVED_FORECASTS_SCHEMA = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("community_area", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("prediction_norm", T.DoubleType()),
    T.StructField("served_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "community_areas": COMMUNITY_AREAS_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
    "served_forecasts": SERVED_FORECASTS_SCHEMA,
}


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table at ``path`` with its declared schema."""
    return spark.read.format(fmt).schema(SCHEMAS[name]).load(path)


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "trips"), "trips")


def read_community_areas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "community_areas"), "community_areas")


def read_scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "scoring_requests"), "scoring_requests")


def read_served_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "served_forecasts"), "served_forecasts")
