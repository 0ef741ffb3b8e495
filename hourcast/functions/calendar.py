"""Calendar column expressions on wall-clock ``timestamp_ntz`` values.

Hours are handled as a *slot*: whole hours since 1970-01-01 00:00 of the
stored wall-clock value. Slots are plain integers, so grids, windows and
splits need no time zone and never skip or double an hour.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.config import PERIODS

_EPOCH = dt.date(1970, 1, 1)


def day_number(day: dt.date) -> int:
    """Days since 1970-01-01."""
    return (day - _EPOCH).days


def slot_of_date(day: dt.date) -> int:
    """Slot of 00:00 on ``day``."""
    return day_number(day) * 24


def ts_literal(day: dt.date) -> Column:
    """A ``timestamp_ntz`` literal for 00:00 of ``day``; folded to a constant."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def slot(ts: Column) -> Column:
    """Slot (hours since epoch) of a wall-clock timestamp."""
    return (F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)).cast("long")


def slot_date(s: Column) -> Column:
    """Calendar date of a slot."""
    return F.date_from_unix_date(F.floor(s / 24).cast("int"))


def slot_hour(s: Column) -> Column:
    """Hour of day 0-23 of a slot."""
    return F.pmod(s, F.lit(24)).cast("int")


def slot_of(date_col: Column, hour_col: Column) -> Column:
    """Slot of a (date, hour) pair."""
    return (F.unix_date(date_col).cast("long") * 24 + hour_col).cast("long")


def slot_timestamp(s: Column) -> Column:
    """The slot as a wall-clock ``timestamp_ntz``."""
    return F.make_timestamp_ntz(
        F.year(slot_date(s)), F.month(slot_date(s)), F.dayofmonth(slot_date(s)),
        slot_hour(s), F.lit(0), F.lit(0))


def calendar_of_date(d: Column) -> dict[str, Column]:
    """Weekday (Monday 0), day of month, ISO week and month of a date."""
    return {
        "day_of_week": F.weekday(d).cast("long"),
        "day_of_month": F.dayofmonth(d).cast("long"),
        "week_number": F.weekofyear(d).cast("long"),
        "month": F.month(d).cast("long"),
    }


def calendar_of_slot(s: Column) -> dict[str, Column]:
    """All five calendar fields of a slot, as bigint."""
    out = {"hour": slot_hour(s).cast("long")}
    out.update(calendar_of_date(slot_date(s)))
    return out


def calendar_of_ts(ts: Column) -> dict[str, Column]:
    """All five calendar fields of a wall-clock timestamp, as bigint."""
    out = {"hour": F.hour(ts).cast("long")}
    out.update(calendar_of_date(F.to_date(ts)))
    return out


def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """``sin`` and ``cos`` of ``2 pi value / period``."""
    angle = value.cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def cyclical_array(values: Column, period: float, as_float: bool = True) -> tuple[Column, Column]:
    """Element-wise cyclical encoding of an array column."""
    factor = F.lit(2.0 * math.pi / period)
    cast = "float" if as_float else "double"
    s = F.transform(values, lambda v: F.sin(v.cast("double") * factor).cast(cast))
    c = F.transform(values, lambda v: F.cos(v.cast("double") * factor).cast(cast))
    return s, c


def period_of(field: str) -> int:
    return PERIODS[field]
