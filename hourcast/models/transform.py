"""The fitted feature transform: per-key scaling plus cyclical calendar encoding.

``WindowScaler.fit`` computes the scaling statistics from sparse hourly counts
of the training range; ``WindowScalerModel.transform`` turns raw windows into
model inputs with column expressions only (a join to the statistics and
element-wise array arithmetic), so it runs inside Spark's generated code.
The model saves its parameters and statistics to a folder and loads back
exactly.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.config import CALENDAR_FIELDS, KEY, PERIODS
from hourcast.operators.stats import DEFAULT_MEAN, DEFAULT_STD, lookup_stats, scaler_stats

TRANSFORMED_ARRAYS = tuple(f"{n}_{f}" for n in CALENDAR_FIELDS for f in ("sin", "cos"))

STATS_SCHEMA = T.StructType([
    T.StructField("community_area_code", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
])


class WindowScaler(Estimator):
    """Fits per-key mean and std (sample deviation + 1) of non-empty training hours."""

    def __init__(self, window: int = 24, key: str = KEY, periods: dict | None = None,
                 default_mean: float = DEFAULT_MEAN, default_std: float = DEFAULT_STD):
        super().__init__()
        self.window = window
        self.key = key
        self.periods = dict(periods or PERIODS)
        self.default_mean = default_mean
        self.default_std = default_std

    def _fit(self, dataset: DataFrame) -> "WindowScalerModel":
        stats = scaler_stats(dataset, self.key).select(
            F.col(self.key).cast("long").alias("community_area_code"), "mean", "std")
        return WindowScalerModel(stats, self.window, self.periods, self.default_mean, self.default_std)


class WindowScalerModel(Model):
    """Applies the fitted scaling and the calendar encoding to raw windows."""

    def __init__(self, stats: DataFrame, window: int = 24, periods: dict | None = None,
                 default_mean: float = DEFAULT_MEAN, default_std: float = DEFAULT_STD):
        super().__init__()
        self.stats = stats
        self.window = window
        self.periods = dict(periods or PERIODS)
        self.default_mean = default_mean
        self.default_std = default_std

    def with_stats(self, df: DataFrame, code: str = "community_area_code") -> DataFrame:
        """Attach ``mean`` and ``std`` by area code; unknown codes get the defaults."""
        joined = lookup_stats(df, self.stats, key=code, stats_key="community_area_code")
        if self.default_mean != DEFAULT_MEAN or self.default_std != DEFAULT_STD:
            raise ValueError("only the defaults mean 0 and std 1 are supported for unknown keys")
        return joined

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = self.with_stats(dataset)
        out = []
        replaced = (*CALENDAR_FIELDS, "n_trips", "community_area", "target")
        out += [F.col(c) for c in dataset.columns if c not in replaced]
        for name in CALENDAR_FIELDS:
            factor = F.lit(2.0 * 3.141592653589793 / self.periods[name])
            out.append(F.transform(name, lambda v: F.sin(v.cast("double") * factor).cast("float")).alias(f"{name}_sin"))
            out.append(F.transform(name, lambda v: F.cos(v.cast("double") * factor).cast("float")).alias(f"{name}_cos"))
        mean, std = F.col("mean"), F.col("std")
        out.append(F.transform("n_trips", lambda x: ((x.cast("double") - mean) / std).cast("float")).alias("n_trips"))
        out.append(F.col("community_area"))
        if "target" in dataset.columns:
            out.append(((F.col("target").cast("double") - mean) / std).cast("float").alias("target"))
        return df.select(*out)

    def params_json(self) -> str:
        return json.dumps({"window": self.window, "periods": self.periods,
                           "default_mean": self.default_mean, "default_std": self.default_std},
                          sort_keys=True)

    def save(self, path: str) -> None:
        """Write parameters (one JSON line) and statistics (Parquet) under ``path``."""
        spark = self.stats.sparkSession
        spark.createDataFrame([(self.params_json(),)], "value string").coalesce(1).write.mode(
            "errorifexists").text(f"{path}/params")
        self.stats.select("community_area_code", "mean", "std").write.mode("errorifexists").parquet(f"{path}/stats")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WindowScalerModel":
        line = spark.read.text(f"{path}/params").first()[0]
        params = json.loads(line)
        stats = spark.read.schema(STATS_SCHEMA).parquet(f"{path}/stats")
        return cls(stats, params["window"], params["periods"], params["default_mean"], params["default_std"])
