"""Hourly demand series: range filter, counts, key domain, grid and gap filling.

All counting is an aggregate that Spark computes partially before the
shuffle, so a key that holds a large share of the events costs one partial
row per task and hour, not one shuffled row per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import KEY, LOADED_AT, TS
from hourcast.functions.calendar import (
    slot, slot_date, slot_hour, slot_of, slot_of_date, ts_literal,
)


def in_range(ts: str, start: dt.date, end: dt.date):
    """``start <= ts < end`` on the raw timestamp, so the scan can prune."""
    return (F.col(ts) >= ts_literal(start)) & (F.col(ts) < ts_literal(end))


def scan_range(events: DataFrame, start: dt.date, end: dt.date, ts: str = TS) -> DataFrame:
    """Rows whose start lies in ``[start, end)``; nulls in other columns are kept."""
    return events.where(in_range(ts, start, end))


def filter_range(events: DataFrame, start: dt.date, end: dt.date, key: str = KEY, ts: str = TS) -> DataFrame:
    """Rows that count as demand: key and time present, time in ``[start, end)``.

    Every qualifying row stays, copies included.
    """
    return events.where(F.col(key).isNotNull() & in_range(ts, start, end))


def slot_counts(events: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                key: str = KEY, ts: str = TS) -> DataFrame:
    """Sparse counts ``(key, slot, n_trips)``: one row per key and non-empty hour.

    Without a range, every row with a key and a time counts.
    """
    rows = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    if start is not None:
        rows = rows.where(in_range(ts, start, end))
    return rows.groupBy(F.col(key).alias(key), slot(F.col(ts)).alias("slot")).agg(
        F.count(F.lit(1)).alias("n_trips"))


def with_date_hour(df: DataFrame, slot_col: str = "slot") -> DataFrame:
    """Add the ``date`` and ``hour`` of a slot column."""
    return df.withColumn("date", slot_date(F.col(slot_col))).withColumn("hour", slot_hour(F.col(slot_col)))


def hourly_counts(events: DataFrame, start: dt.date, end: dt.date, key: str = KEY, ts: str = TS) -> DataFrame:
    """Sparse hourly counts ``(key, date, hour, n_trips)`` over ``[start, end)``."""
    counts = slot_counts(events, start, end, key, ts)
    return with_date_hour(counts).select(key, "date", "hour", "n_trips")


def typed_counts(counts: DataFrame, key: str = KEY) -> DataFrame:
    """Hourly counts with the key as decimal text and the count as a double."""
    return counts.select(
        F.col(key).cast("string").alias(key),
        F.col("date"),
        F.col("hour").cast("int").alias("hour"),
        F.col("n_trips").cast("double").alias("n_trips"),
    )


def merge_partial_counts(events: DataFrame, start: dt.date, end: dt.date, key: str = KEY, ts: str = TS,
                         part: str = LOADED_AT) -> DataFrame:
    """Count per delivery day of the feed, then merge the partials per key and hour.

    ``n_parts`` is the number of delivery days that contributed to an hour.
    """
    kept = filter_range(events, start, end, key, ts)
    partials = kept.groupBy(
        F.col(key).alias(key), slot(F.col(ts)).alias("slot"), F.to_date(F.col(part)).alias("part"),
    ).agg(F.count(F.lit(1)).alias("n"))
    merged = partials.groupBy(key, "slot").agg(
        F.sum("n").alias("n_trips"), F.count("part").alias("n_parts"))
    return with_date_hour(merged).select(key, "date", "hour", "n_trips", "n_parts")


def key_domain(events: DataFrame, key: str = KEY) -> DataFrame:
    """Every distinct non-null key over the whole table, of any time."""
    return events.where(F.col(key).isNotNull()).select(key).distinct()


def grid_slots(start: dt.date, end: dt.date, include_end_day: bool = False) -> tuple[int, int]:
    """First slot and one past the last slot of a grid."""
    stop = end + dt.timedelta(days=1) if include_end_day else end
    return slot_of_date(start), slot_of_date(stop)


def calendar_grid(keys: DataFrame, start: dt.date, end: dt.date, key: str = KEY,
                  include_end_day: bool = False) -> DataFrame:
    """Every key by every hour of ``[start, end)``: ``(key, slot)``.

    Each key row generates its own hours, so there is no join and the grid
    is spread over the key partitions. With ``include_end_day`` the 24 hours of
    the end date are added as well.
    """
    first, stop = grid_slots(start, end, include_end_day)
    if stop <= first:
        return keys.select(key, F.lit(None).cast("long").alias("slot")).where(F.lit(False))
    return keys.select(key, F.explode(F.sequence(F.lit(first).cast("long"), F.lit(stop - 1).cast("long"))).alias("slot"))


def fill_gaps(grid: DataFrame, counts: DataFrame, key: str = KEY) -> DataFrame:
    """Lay sparse counts over a grid; hours without a count get 0."""
    return (grid.join(counts.select(key, "slot", "n_trips"), [key, "slot"], "left")
            .withColumn("n_trips", F.coalesce(F.col("n_trips"), F.lit(0).cast("long"))))


def dense_counts(events: DataFrame, keys: DataFrame, start: dt.date, end: dt.date, key: str = KEY,
                 ts: str = TS, include_end_day: bool = False) -> DataFrame:
    """Dense series ``(key, slot, n_trips)``: counts of ``[start, end)`` on the grid."""
    counts = slot_counts(events, start, end, key, ts)
    return fill_gaps(calendar_grid(keys, start, end, key, include_end_day), counts, key)


def ordered_counts(counts: DataFrame, key: str = KEY) -> DataFrame:
    """Sparse counts numbered 1, 2, ... by date, hour and key.

    A global row number would put every row in one task. Instead each row's
    position is the number of rows in earlier hours (a running sum over the
    per-hour table, one row per hour of the range) plus its rank by key
    within its own hour, so the work stays partitioned by hour.
    """
    from pyspark.sql import Window

    with_slots = counts if "slot" in counts.columns else with_slot(counts)
    per_hour = with_slots.groupBy("slot").agg(F.count(F.lit(1)).alias("_n"))
    before = per_hour.select(
        "slot",
        F.coalesce(F.sum("_n").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("slot").orderBy(key))
    return (with_slots.join(before, "slot")
            .withColumn("pos", (F.col("_before") + rank).cast("long"))
            .select("pos", "date", "hour", key, "n_trips"))


def time_split(counts: DataFrame, split: dt.date, split_col: str = "split") -> DataFrame:
    """Label counts 'train' before the split date and 'eval' from it on."""
    boundary = slot_of_date(split)
    return counts.withColumn(split_col, F.when(F.col("slot") < boundary, "train").otherwise("eval"))


def inactive_keys(events: DataFrame, start: dt.date, end: dt.date, key: str = KEY, ts: str = TS) -> DataFrame:
    """Domain keys with no event in ``[start, end)``, with their all-time count and last start."""
    per_key = events.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_trips_all"),
        F.max(ts).alias("last_start"),
        F.count(F.when(in_range(ts, start, end), True)).alias("_n_in_range"),
    )
    return per_key.where(F.col("_n_in_range") == 0).select(key, "n_trips_all", "last_start")


def unlisted_areas(events: DataFrame, areas: DataFrame, key: str = KEY, area_id: str = "area_id") -> DataFrame:
    """Codes found in only one of the trip feed and the published area list."""
    used = events.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("area_code")).agg(
        F.count(F.lit(1)).alias("n_trips"))
    listed = areas.select(F.col(area_id).alias("area_code")).distinct().withColumn("in_list", F.lit(True))
    both = used.join(listed, "area_code", "full_outer")
    return both.where(F.col("n_trips").isNull() | F.col("in_list").isNull()).select(
        "area_code",
        F.coalesce(F.col("in_list"), F.lit(False)).alias("in_list"),
        F.coalesce(F.col("n_trips"), F.lit(0).cast("long")).alias("n_trips"),
    )


def with_slot(df: DataFrame, date_col: str = "date", hour_col: str = "hour") -> DataFrame:
    """Add the slot of a (date, hour) pair."""
    return df.withColumn("slot", slot_of(F.col(date_col), F.col(hour_col)))


DELAYS = {"same day": 24, "1-10 days": 11 * 24, "weeks": None}  # hours that a delivery takes at most


def late_arrivals(events: DataFrame, start: dt.date, end: dt.date, key: str = KEY, ts: str = TS,
                  loaded: str = LOADED_AT) -> DataFrame:
    """Per delivery delay, the events of ``[start, end)`` and those that arrive once the range has closed.

    ``n_changed_counts`` are the hourly counts that such late events change. Each hour's
    events are counted by delay first, so one row for each key and hour is added up.
    """
    kept = filter_range(events, start, end, key, ts)
    delay = F.lit(None)
    for name, hours in reversed(DELAYS.items()):
        delay = F.lit(name) if hours is None else F.when(
            F.col(loaded) < F.col(ts) + F.expr(f"INTERVAL {hours} HOURS"), F.lit(name)).otherwise(delay)
    late = F.col(loaded) >= ts_literal(end)
    rows = kept.select(F.col(key).alias("_key"), slot(F.col(ts)).alias("slot"), delay.alias("delay"), late.alias("late"))
    per_hour = rows.groupBy("_key", "slot").agg(*[part for at, name in enumerate(DELAYS) for part in (
        F.count_if(F.col("delay") == name).alias(f"n{at}"), F.count_if((F.col("delay") == name) & F.col("late")).alias(f"late{at}"))])
    one = per_hour.agg(F.count(F.lit(1)).alias("_counts"), *[part for at in range(len(DELAYS)) for part in (
        F.coalesce(F.sum(f"n{at}"), F.lit(0)).alias(f"n{at}"), F.coalesce(F.sum(f"late{at}"), F.lit(0)).alias(f"late{at}"),
        F.count_if(F.col(f"late{at}") > 0).alias(f"changed{at}"))])
    total = sum((F.col(f"n{at}") for at in range(1, len(DELAYS))), F.col("n0"))
    stacked = F.stack(F.lit(len(DELAYS)), *[part for at, name in enumerate(DELAYS) for part in (
        F.lit(name), F.col(f"n{at}"), F.col(f"late{at}"), F.col(f"changed{at}"))])
    counted = one.select(F.when(total > 0, total).alias("_total"), F.when(F.col("_counts") > 0, F.col("_counts")).alias("_counts"),
                         stacked.alias("delay", "n_trips", "n_late_trips", "n_changed_counts"))
    return counted.select(
        "delay", "n_trips", "n_late_trips", "n_changed_counts", (F.col("n_trips") / F.col("_total")).alias("trip_share"),
        (F.col("n_late_trips") / F.col("_total")).alias("late_trip_share"),
        (F.col("n_changed_counts") / F.col("_counts")).alias("changed_count_share"))
