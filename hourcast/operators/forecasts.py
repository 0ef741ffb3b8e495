"""Forecast tables and their error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import KEY
from hourcast.operators import series, stats


def actual_counts(trips: DataFrame, key: str = KEY) -> DataFrame:
    """Sparse ``(key, slot, n_trips)`` counts of all time; empty hours are absent."""
    return series.slot_counts(trips, key=key)


def served_forecast_table(served: DataFrame, actuals: DataFrame, train_stats: DataFrame,
                          key: str = KEY) -> DataFrame:
    """Served scaled forecasts beside the actual count, raw and scaled.

    Rows with no area or no usable forecast are left out; re-served rows stay.
    Actuals are joined on (area, hour) against the sparse counts, so the join
    is as large as the forecasts, not the trip feed.
    """
    usable = served.where(F.col("community_area").isNotNull() & F.col("prediction_norm").isNotNull()
                          & ~F.isnan("prediction_norm"))
    usable = series.with_slot(usable)
    acts = actuals.select(F.col(key).alias("community_area"), "slot", F.col("n_trips").alias("_actual"))
    joined = usable.join(acts, ["community_area", "slot"], "left")
    joined = stats.lookup_stats(joined, train_stats, key="community_area", stats_key=key)
    target = F.coalesce(F.col("_actual"), F.lit(0)).cast("long")
    return joined.select(
        "forecast_id", "model_version", "community_area", "date", "hour",
        target.alias("target"),
        stats.zscore(target).alias("target_norm"),
        "prediction_norm",
        stats.inverse_zscore("prediction_norm").alias("prediction"),
        "served_at", "std",
    )


def mse_beside_last_value(table: DataFrame, actuals: DataFrame, group_cols: list[str], key: str = KEY) -> DataFrame:
    """Both errors of the forecasts per group, beside those of repeating the count of the hour before.

    ``table`` comes from ``served_forecast_table``. An hour without trips counts as 0.
    """
    before = actuals.select(F.col(key).alias("community_area"), (F.col("slot") + 1).alias("slot"),
                            F.col("n_trips").alias("_before"))
    joined = series.with_slot(table).join(before, ["community_area", "slot"], "left")
    off = (F.col("target") - F.coalesce("_before", F.lit(0))).cast("double")
    return joined.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow((F.col("target") - F.col("prediction")).cast("double"), 2)).alias("mse"),
        F.avg(F.pow(F.col("target_norm") - F.col("prediction_norm"), 2)).alias("mse_norm"),
        F.avg(F.pow(off, 2)).alias("last_value_mse"),
        F.avg(F.pow(off / F.col("std"), 2)).alias("last_value_mse_norm"),
    )


def mse_by(table: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows, scaled MSE (unrounded forecast) and raw MSE (rounded forecast) per group."""
    return table.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("target_norm") - F.col("prediction_norm"), 2)).alias("mse_norm"),
        F.avg(F.pow((F.col("target") - F.col("prediction")).cast("double"), 2)).alias("mse"),
    )


def metrics_layout(mse: DataFrame, group_cols: list[str]) -> DataFrame:
    """The two metrics as a list of (name, numberValue, format) entries."""
    entry = "struct<name:string,numberValue:double,format:string>"
    metrics = F.array(
        F.struct(F.lit("mse-norm").alias("name"), F.col("mse_norm").alias("numberValue"), F.lit("RAW").alias("format")),
        F.struct(F.lit("mse").alias("name"), F.col("mse").alias("numberValue"), F.lit("RAW").alias("format")),
    ).cast(f"array<{entry}>")
    return mse.select(*group_cols, metrics.alias("metrics"))


def series_by(table: DataFrame, group_cols: list[str]) -> DataFrame:
    """Actual and forecast counts per group in time order (then served_at, forecast_id).

    One list per (version, area) holds one element per forecast of that area,
    bounded by the hours of the forecast range times re-serves.
    """
    pts = F.sort_array(F.collect_list(F.struct(
        "slot", "served_at", "forecast_id", "target", "prediction")))
    from hourcast.functions.calendar import slot_timestamp
    agg = series.with_slot(table).groupBy(*group_cols).agg(pts.alias("_pts"))
    return agg.select(*group_cols,
                      F.transform("_pts", lambda p: slot_timestamp(p["slot"])).alias("hours"),
                      F.transform("_pts", lambda p: p["target"]).alias("targets"),
                      F.transform("_pts", lambda p: p["prediction"]).alias("predictions"))
