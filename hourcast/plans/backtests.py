"""How far to trust the forecaster: errors by slice, over successive periods, on live data and by window size."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import DEFAULT_RANGE, KEY, LOADED_AT, TS, JobRange
from hourcast.functions.calendar import slot, slot_of_date
from hourcast.models.forecaster import ForecasterModel
from hourcast.operators import series, stats
from hourcast.plans.training import train_anew, trained
from hourcast.plans.windows import eval_windows
from hourcast.sources.tables import read_trips


def scored_errors(model: ForecasterModel, raw: DataFrame, keep: list[str]) -> DataFrame:
    """Score raw windows: ``keep``, and errors of the forecast and of repeating the last count.

    error_norm and last_norm are scaled by the area's training statistics, error and last
    are counts, with the forecast rounded half to even.
    """
    raw = raw.withColumns({"_target": F.col("target"), "_last": F.element_at("n_trips", -1)})
    keep = list(dict.fromkeys(["community_area_code", *keep]))
    scored = model.scaler.with_stats(model.score_raw(raw, [*keep, "_target", "_last"]))
    target, last = F.col("_target").cast("double"), F.col("_last").cast("double")
    return scored.select(
        *keep, (stats.zscore(target) - F.col("prediction_norm")).alias("error_norm"),
        (target - stats.inverse_zscore("prediction_norm")).alias("error"),
        ((target - last) / F.col("std")).alias("last_norm"), (target - last).alias("last"))


def _mean_square(column: str) -> F.Column:
    return F.avg(F.col(column) * F.col(column))


SLICES = {"community_area": "community_area_code", "hour": "target_hour", "day_of_week": "weekday(target_date)"}


def error_by_slice(errors: DataFrame, slices: dict[str, str]) -> DataFrame:
    """Windows and mean squared scaled error overall ("all", value 0) and for each value of every slice.

    ``slices`` names SQL expressions over the errors. All slices come from one pass over the errors, by grouping sets.
    """
    names = list(slices)
    rows = errors.select(*[F.expr(value).cast("long").alias(name) for name, value in slices.items()], "error_norm")
    grouped = rows.groupingSets([[], *[[F.col(name)] for name in names]], *[F.col(name) for name in names]).agg(
        F.grouping_id().alias("_id"), F.count(F.lit(1)).alias("n_windows"), _mean_square("error_norm").alias("mse_norm"))
    # In a grouping's id, the bit of a column that it groups by is 0.
    full = (1 << len(names)) - 1
    label, value = F.lit("all"), F.lit(0).cast("long")
    for place, name in enumerate(names):
        here = F.col("_id") == full - (1 << (len(names) - 1 - place))
        label, value = F.when(here, F.lit(name)).otherwise(label), F.when(here, F.col(name)).otherwise(value)
    return grouped.where("n_windows > 0").select(label.alias("slice"), value.alias("slice_value"), "n_windows", "mse_norm")


def analyse_model(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """The trained forecaster's hold-out error, overall and by area, hour of day and weekday."""
    raw = eval_windows(read_trips(spark, folder), rng)
    errors = scored_errors(trained(spark, folder, rng)[0], raw, ["target_date", "target_hour"])
    return error_by_slice(errors, SLICES)


def train_all(spark: SparkSession, folder: str, ranges: list[JobRange]) -> list[tuple]:
    """Train anew on each range; the runs are independent and share the cluster."""
    with ThreadPoolExecutor(min(4, len(ranges))) as pool:
        return list(pool.map(lambda rng: train_anew(spark, folder, rng), ranges))


FIRST_SPLIT = dt.date(2019, 4, 6)


def folds(first_split: dt.date, n_folds: int = 3, train_days: int = 19, test_days: int = 10, window: int = 24) -> list[JobRange]:
    """Successive ranges whose hold-out periods follow each other without a gap."""
    splits = [first_split + dt.timedelta(days=test_days * fold) for fold in range(n_folds)]
    return [JobRange(split - dt.timedelta(days=train_days), split, split + dt.timedelta(days=test_days), window) for split in splits]


def rolling_backtest(spark: SparkSession, folder: str, ranges: list[JobRange] | None = None) -> DataFrame:
    """Train anew before each of several successive hold-out periods; its errors beside those of the last value.

    Every fold has its own statistics, transform, window sets and checkpoints, so a
    stopped backtest goes on where it was.
    """
    trips, rows = read_trips(spark, folder), None
    ranges = ranges or folds(FIRST_SPLIT)
    for rng, (model, *_) in zip(ranges, train_all(spark, folder, ranges)):
        fold = scored_errors(model, eval_windows(trips, rng), []).agg(
            F.count(F.lit(1)).alias("n_windows"), _mean_square("error_norm").alias("mse_norm"), _mean_square("error").alias("mse"),
            _mean_square("last_norm").alias("last_value_mse_norm"), _mean_square("last").alias("last_value_mse"))
        fold = fold.select(F.lit(rng.split).alias("split_date"), "*")
        rows = fold if rows is None else rows.unionByName(fold)
    return rows


def without_late_trips(windows: DataFrame, trips: DataFrame, rng: JobRange, window: int) -> DataFrame:
    """The same windows with only the trips that had been delivered when their target hour began.

    The trips missing from a window are counted by hour of start and target hour, for those
    that arrived late alone, and taken off its counts.
    """
    kept = trips.where(F.col(KEY).isNotNull() & series.in_range(TS, rng.split, rng.end))
    # A trip can be used from the first hour on that begins after its delivery.
    counted = kept.groupBy(KEY, slot(F.col(TS)).alias("slot"), (slot(F.col(LOADED_AT)) + 1).alias("usable")).agg(
        F.count(F.lit(1)).alias("n"))
    last = F.least(F.col("usable") - 1, F.col("slot") + window)
    late = counted.where(last > F.col("slot")).select(
        F.col(KEY).alias("_key"), "slot", "n", F.explode(F.sequence(F.col("slot") + 1, last)).alias("_target"))
    by_hour = late.groupBy("_key", "_target", "slot").agg(F.sum("n").alias("n"))
    missing = by_hour.groupBy("_key", "_target").agg(  # up to ``window`` hours for each window
        F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("_missing"))
    joined = windows.join(missing, (F.col("community_area_code") == F.col("_key")) & (F.col("target_slot") == F.col("_target")), "left")
    left = F.transform("n_trips", lambda count, at: (count - F.coalesce(
        F.get(F.map_values(F.map_filter("_missing", lambda hour, _: hour == F.col("target_slot") - window + at)), F.lit(0)),
        F.lit(0))).cast("float"))
    return joined.withColumn("n_trips", F.when(F.col("_missing").isNull(), F.col("n_trips")).otherwise(left)).drop(
        "_key", "_target", "_missing")


def live_backtest(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Forecast every hold-out hour from complete counts and from those delivered by then: two rows."""
    trips = read_trips(spark, folder)
    model = trained(spark, folder, rng)[0]
    complete = eval_windows(trips, rng)
    views = {"complete": complete, "delivered": without_late_trips(complete, trips, rng, rng.window)}
    rows = None
    for view, windows in views.items():
        history = F.aggregate("n_trips", F.lit(0.0), lambda total, count: total + count)
        found = scored_errors(model, windows.withColumn("history", history), ["history"]).agg(
            F.count(F.lit(1)).alias("n_windows"), F.avg("history").alias("mean_history"),
            _mean_square("last").alias("last_value_mse"), _mean_square("error_norm").alias("mse_norm"))
        found = found.select(F.lit(view).alias("view"), "*")
        rows = found if rows is None else rows.unionByName(found)
    return rows


def tune_window_size(spark: SparkSession, folder: str, sizes: tuple[int, ...] = (6, 24), rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Train once per number of past hours, compare validation errors, and export the better size trained on the whole range.

    The training range is halved for validation. All sizes are validated on the same target
    hours, those that the longest window leaves. On a tie the smaller size is chosen.
    """
    trips, rows = read_trips(spark, folder), []
    middle = rng.start + dt.timedelta(days=rng.train_days // 2)
    first = slot_of_date(middle) + max(sizes)
    trials = [JobRange(rng.start, middle, rng.split, size) for size in sorted(sizes)]
    for trial, (model, _, _, sets) in zip(trials, train_all(spark, folder, trials)):
        errors = scored_errors(model, eval_windows(trips, trial).where(F.col("target_slot") >= first), [])
        n_validation, mse_norm = errors.agg(F.count(F.lit(1)), _mean_square("error_norm")).first()
        rows.append((trial.window, spark.read.parquet(sets["train"]).count(), n_validation, mse_norm))
    best = min(rows, key=lambda row: (float("inf") if row[3] is None else row[3], row[0]))
    train_anew(spark, folder, replace(rng, window=best[0]))
    return spark.createDataFrame([(*row, row is best) for row in rows],
                                 "window_size int, n_train bigint, n_validation bigint, mse_norm double, chosen boolean")
