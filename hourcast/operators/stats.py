"""Per-key scaling statistics and their lookups.

Statistics have one row per key. Joins against them are left to adaptive
execution, which broadcasts the statistics side once its measured size is
under the broadcast threshold and keeps a shuffle join otherwise, so a key
domain that grows with the data never overflows executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import KEY

DEFAULT_MEAN = 0.0
DEFAULT_STD = 1.0


def scaler_stats(counts: DataFrame, key: str = KEY) -> DataFrame:
    """Mean and sample standard deviation plus one of each key's non-empty hours.

    ``counts`` holds sparse hourly counts (empty hours absent). A key with a
    single hour has no sample deviation; it is taken as 0, giving std 1.
    """
    return counts.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(F.col("n_trips").cast("double")).alias("mean"),
        (F.coalesce(F.stddev_samp(F.col("n_trips").cast("double")), F.lit(0.0)) + F.lit(1.0)).alias("std"),
    )


def pack_stats(stats: DataFrame, key: str = KEY) -> DataFrame:
    """Three aligned lists (key as text, mean, std) in ascending key order; one row.

    The lists are the shipping form of the statistics and hold one element per
    key: this is only meant for key domains of bounded size.
    """
    packed = stats.groupBy().agg(F.sort_array(F.collect_list(F.struct(
        F.col(key).alias("k"), F.col("mean").alias("m"), F.col("std").alias("s")))).alias("rows"))
    return packed.select(
        F.transform("rows", lambda r: r["k"].cast("string")).alias(key),
        F.transform("rows", lambda r: r["m"]).alias("mean"),
        F.transform("rows", lambda r: r["s"]).alias("std"),
    )


def lookup_stats(df: DataFrame, stats: DataFrame, key: str = KEY, stats_key: str | None = None) -> DataFrame:
    """Attach ``mean`` and ``std`` by key; keys without statistics get 0 and 1."""
    stats_key = stats_key or key
    right = stats.select(F.col(stats_key).alias("_stats_key"), F.col("mean").alias("_mean"), F.col("std").alias("_std"))
    joined = df.join(right, df[key] == right["_stats_key"], "left")
    return (joined.withColumn("mean", F.coalesce("_mean", F.lit(DEFAULT_MEAN)))
            .withColumn("std", F.coalesce("_std", F.lit(DEFAULT_STD)))
            .drop("_stats_key", "_mean", "_std"))


class MissingStatisticsError(ValueError):
    """Raised when a key to be scaled back has no training statistics."""


def lookup_stats_strict(df: DataFrame, stats: DataFrame, key: str = KEY, stats_key: str | None = None,
                        least_rows: int = 1) -> DataFrame:
    """The same lookup, but a key with ``least_rows`` rows or more and without statistics stops the job.

    Rows of a key with fewer rows, or without a key, stay with null statistics. The
    check runs before anything is returned and names every offending key, in key
    order. The returned plan also raises if such a key appears, so it cannot yield a
    partial result even when the input changes underneath.
    """
    stats_key = stats_key or key
    known = stats.select(F.col(stats_key).alias("_key"), F.col("mean").alias("_mean"), F.col("std").alias("_std"))
    counted = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    right = counted.join(known, "_key", "left")
    offends = F.col("_std").isNull() & (F.col("_rows") >= least_rows)
    named = [str(r[0]) for r in right.where(offends).select("_key").orderBy("_key").collect()]
    if named:
        raise MissingStatisticsError(f"no training statistics for {key} {', '.join(named)}")
    guard = F.when(offends, F.raise_error(F.concat(F.lit(f"no training statistics for {key} "), F.col("_key").cast("string"))))
    joined = df.join(right, df[key] == right["_key"], "left")
    return (joined.withColumn("mean", F.coalesce(F.col("_mean"), guard.cast("double")))
            .withColumn("std", F.col("_std"))
            .drop("_key", "_rows", "_mean", "_std"))


def unknown_keys(events_counts: DataFrame, split_slot: int, end_slot: int, start_slot: int, key: str = KEY) -> DataFrame:
    """Keys with hold-out demand but none in training.

    ``events_counts`` are sparse ``(key, slot, n_trips)`` counts; ``n_hours`` and
    ``n_trips`` describe the hold-out range ``[split, end)``.
    """
    in_train = (F.col("slot") >= start_slot) & (F.col("slot") < split_slot)
    in_eval = (F.col("slot") >= split_slot) & (F.col("slot") < end_slot)
    per_key = events_counts.where(in_train | in_eval).groupBy(key).agg(
        F.count(F.when(in_train, True)).alias("_train_hours"),
        F.count(F.when(in_eval, True)).alias("n_hours"),
        F.coalesce(F.sum(F.when(in_eval, F.col("n_trips"))), F.lit(0)).cast("long").alias("n_trips"),
    )
    return per_key.where((F.col("_train_hours") == 0) & (F.col("n_hours") > 0)).select(key, "n_hours", "n_trips")


def zscore(value, mean="mean", std="std"):
    """``(value - mean) / std`` as a double column."""
    v = F.col(value) if isinstance(value, str) else value
    m = F.col(mean) if isinstance(mean, str) else mean
    s = F.col(std) if isinstance(std, str) else std
    return (v.cast("double") - m) / s


def inverse_zscore(value, mean="mean", std="std"):
    """``std * value + mean`` rounded half to even, as bigint; null for null or NaN."""
    v = F.col(value) if isinstance(value, str) else value
    m = F.col(mean) if isinstance(mean, str) else mean
    s = F.col(std) if isinstance(std, str) else std
    raw = s * v + m
    return F.when(v.isNull() | F.isnan(v), F.lit(None)).otherwise(F.bround(raw, 0)).cast("long")
