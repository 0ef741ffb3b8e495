"""Forecasts beyond the next hour: every hour of the next day from the latest counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import CALENDAR_FIELDS, DEFAULT_RANGE, KEY, JobRange
from hourcast.functions.calendar import calendar_of_slot, slot_date, slot_hour, slot_of_date
from hourcast.models.forecaster import ForecasterModel
from hourcast.operators import series, stats
from hourcast.plans.training import trained
from hourcast.sources.tables import read_trips


def latest_windows(trips: DataFrame, day: dt.date, window: int, steps: int) -> DataFrame:
    """Per area of the key domain, the counts of the ``window`` hours before ``day``, with a calendar for ``steps`` windows.

    Hours without trips count 0, so an area that fell silent is forecast as well.
    """
    first = slot_of_date(day)
    days = -(-window // 24)
    dense = series.dense_counts(trips, series.key_domain(trips), day - dt.timedelta(days=days), day)
    held = dense.where(F.col("slot") >= first - window).groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.struct("slot", "n_trips"))).alias("hours"))  # ``window`` hours for each area
    slots = F.sequence(F.lit(first - window).cast("long"), F.lit(first + steps - 2).cast("long"))

    def field(name):
        return F.transform(slots, lambda s: calendar_of_slot(s)[name]).alias(name)

    return held.select(
        F.col(KEY).alias("community_area_code"), *[field(name) for name in CALENDAR_FIELDS],
        F.array_repeat(F.col(KEY), window).alias("community_area"),
        F.transform("hours", lambda hour: hour["n_trips"].cast("float")).alias("n_trips"))


def forecast_hours(model: ForecasterModel, trips: DataFrame, day: dt.date, steps: int = 24) -> DataFrame:
    """Scaled and whole forecasts of the ``steps`` hours from 00:00 of ``day`` on, for every area."""
    raw = latest_windows(trips, day, model.scaler.window, steps)
    rolled = model.scaler.with_stats(model.roll_out(raw, ["community_area_code"], steps))
    slot = F.lit(slot_of_date(day)) + F.col("step")
    return rolled.select(
        F.col("community_area_code").alias("community_area"), slot_date(slot).alias("date"), slot_hour(slot).alias("hour"),
        "prediction_norm", stats.inverse_zscore("prediction_norm").alias("prediction"))


def day_ahead_forecast(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Forecast each hour of the day after the job's range; every forecast feeds the windows after it."""
    return forecast_hours(trained(spark, folder, rng)[0], read_trips(spark, folder), rng.end)
