"""Job parameters shared by the preparation, training and forecasting jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Column names of the trip feed.
KEY = "pickup_community_area"
TS = "trip_start_timestamp"
LOADED_AT = "loaded_at"

# Calendar features of a history step, in the order the model stacks them.
CALENDAR_FIELDS = ("hour", "day_of_week", "day_of_month", "week_number", "month")

# Period of each calendar field for its sine/cosine encoding. The 1-based
# fields are used without an offset, and weeks use 55, as the model expects.
PERIODS = {"hour": 24, "day_of_week": 7, "day_of_month": 31, "week_number": 55, "month": 12}

# Raw window features, in the order they are checked and profiled.
WINDOW_ARRAYS = (
    "hour", "day_of_week", "day_of_month", "week_number", "month", "community_area", "n_trips",
)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class JobRange:
    """Half-open training range [start, split) and hold-out range [split, end).

    Dates are wall-clock calendar dates; no time zone is ever applied.
    """

    start: dt.date = dt.date(2019, 4, 1)
    split: dt.date = dt.date(2019, 4, 20)
    end: dt.date = dt.date(2019, 4, 30)
    window: int = 24

    def __post_init__(self):
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "split", _as_date(self.split))
        object.__setattr__(self, "end", _as_date(self.end))
        if not (self.start <= self.split <= self.end):
            raise ValueError(f"expected start <= split <= end, got {self}")
        if self.window < 1:
            raise ValueError("window must be positive")

    @property
    def train_days(self) -> int:
        return (self.split - self.start).days

    @property
    def eval_days(self) -> int:
        return (self.end - self.split).days


@dataclass(frozen=True)
class TrainParams:
    """Training settings of the recurrent forecaster; ``max_steps`` ends a run before its last epoch is over."""

    model_name: str = "rnn_v1"
    batch_size: int = 128
    epochs: int = 10
    max_steps: int | None = None
    learning_rate: float = 5e-4
    seed: int = 42
    checkpoint_every: int = 1000
    units: int = 16
    dense_units: int = 8
    dropout: float = 0.1
    extra: dict = field(default_factory=dict)


DEFAULT_RANGE = JobRange()
