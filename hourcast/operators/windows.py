"""Sliding windows over hourly series: W past hours and the next hour as target.

Windows are cut with a window function over the rows of a series, ordered by
slot, with a ``ROWS BETWEEN W PRECEDING AND 1 PRECEDING`` frame: the row itself
is the target and the frame its history. Series are hourly aggregates, so a hot
key costs no more than any other. A series is cut into blocks of bounded length,
each with the W rows before it copied in, so one of many years is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.config import CALENDAR_FIELDS, KEY
from hourcast.functions.calendar import calendar_of_slot, slot_date, slot_hour

RAW_WINDOW_COLUMNS = (
    "hour", "day_of_week", "day_of_month", "week_number", "month", "community_area", "n_trips",
    "community_area_code", "target",
)


def _calendar_arrays(slots: F.Column) -> dict[str, F.Column]:
    """Calendar arrays of an array of slots, one element per slot."""
    def field(name):
        return lambda s: calendar_of_slot(s)[name]

    return {name: F.transform(slots, field(name)) for name in CALENDAR_FIELDS}


BLOCK_ROWS = 4096


def _in_blocks(series: DataFrame, parts: list[str], window: int, contiguous: bool, block: int) -> DataFrame:
    """Copy every row into each block that needs it: its own, that of the row before, and those it is history in.

    Adds ``_block``, and ``_own`` for the one copy that lies in its own block. Rows of a
    dense series are numbered by slot. Those of a sparse one are counted: rows of earlier
    spans of time, then rows within the span, so that no task numbers a whole series.
    """
    if contiguous:
        at = F.col("slot")
    else:
        series = series.withColumn("_span", F.floor(F.col("slot") / block))
        earlier = Window.partitionBy(*parts).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
        before = series.groupBy(*parts, "_span").agg(F.count(F.lit(1)).alias("_n")).withColumn(
            "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
        within = F.row_number().over(Window.partitionBy(*parts, "_span").orderBy("slot"))
        series = series.join(before, [*parts, "_span"]).withColumn("_at", F.col("_before") + within)
        at = F.col("_at")
    blocks = F.sequence(F.floor((at - 1) / block), F.floor((at + window) / block))
    return series.select("*", F.floor(at / block).alias("_home"), F.explode(blocks).alias("_block")).withColumn(
        "_own", F.col("_home") == F.col("_block"))


def sliding_windows(series: DataFrame, window: int, key: str = KEY, split: str | None = None,
                    contiguous: bool = True, drop_last: bool = False, block: int = BLOCK_ROWS) -> DataFrame:
    """Cut ``(key[, split], slot, n_trips)`` series into raw windows.

    contiguous: the series is dense; a window exists only when its W history
        hours are exactly the W hours before the target (default mode).
    drop_last: drop each series' last window (the compatibility mode, which
        also lets windows span gaps by passing ``contiguous=False``).
    block: rows of a series that one task handles at once; it doesn't change the result.

    Returns one row per window: key, [split,] target_date, target_hour,
    target_slot, the five calendar arrays of the history hours, the key
    repeated W times, the history counts as floats, community_area_code and
    the target count as a float.
    """
    parts = [key] + ([split] if split else [])
    series = _in_blocks(series, parts, window, contiguous, block)
    ordered = Window.partitionBy(*parts, "_block").orderBy("slot")
    frame = ordered.rowsBetween(-window, -1)
    hist = series.select(
        *parts, "slot", "n_trips", "_own",
        F.collect_list(F.col("n_trips").cast("float")).over(frame).alias("_counts"),
        (F.collect_list(F.col("slot")).over(frame) if not contiguous
         else F.min(F.col("slot")).over(frame)).alias("_hist_slots"),
        *([F.lead("slot").over(ordered).alias("_next")] if drop_last else []),
    )
    keep = F.col("_own") & (F.size("_counts") == window)
    if contiguous:
        keep = keep & (F.col("_hist_slots") == F.col("slot") - window)
    if drop_last:
        keep = keep & F.col("_next").isNotNull()
    hist = hist.where(keep)
    slots = (F.sequence(F.col("slot") - window, F.col("slot") - 1) if contiguous else F.col("_hist_slots"))
    cal = _calendar_arrays(slots)
    return hist.select(
        *parts,
        slot_date(F.col("slot")).alias("target_date"),
        slot_hour(F.col("slot")).alias("target_hour"),
        F.col("slot").alias("target_slot"),
        *[cal[name].alias(name) for name in CALENDAR_FIELDS],
        F.array_repeat(F.col(key).cast("long"), window).alias("community_area"),
        F.col("_counts").alias("n_trips"),
        F.col(key).cast("long").alias("community_area_code"),
        F.col("n_trips").cast("float").alias("target"),
    )


def window_count(n_hours: int, window: int, drop_last: bool = False) -> int:
    """Windows cut from a dense series of ``n_hours`` hours."""
    return max(n_hours - window - (1 if drop_last else 0), 0)
