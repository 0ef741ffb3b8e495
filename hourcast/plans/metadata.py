"""The metadata job and round trips of its hand-off files and of the fitted transform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.config import DEFAULT_RANGE, JobRange
from hourcast.models.transform import WindowScalerModel
from hourcast.operators import series, stats
from hourcast.plans.demand import KEY_DOMAIN_SQL
from hourcast.plans.scaling import SCALER_STATS_SQL, train_stats
from hourcast.plans.windows import fit_scaler
from hourcast.session import scratch_path
from hourcast.sources import handoff
from hourcast.sources.tables import read_trips


def run_metadata(trips: DataFrame, rng: JobRange, out: str) -> DataFrame:
    """Write the all-time key domain and the training statistics under ``out``.

    ``out/key_domain`` holds one comma-separated line, ``out/stats`` one JSON
    object of three aligned lists. Returns the statistics read back as rows.
    """
    handoff.write_key_domain(series.key_domain(trips), f"{out}/key_domain")
    handoff.write_stats_json(stats.pack_stats(train_stats(trips, rng)), f"{out}/stats")
    return handoff.read_stats_json(trips.sparkSession, f"{out}/stats")


def prepare_metadata(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """The metadata job: store key domain and training statistics; return the statistics."""
    return run_metadata(read_trips(spark, folder), rng, scratch_path(spark, "metadata"))


PREPARE_METADATA_SQL = f"""
SELECT CAST(pickup_community_area AS VARCHAR) AS pickup_community_area, mean, std FROM ({SCALER_STATS_SQL})
"""
SCALER_STATS_IO_SQL = PREPARE_METADATA_SQL


def key_domain_io(spark: SparkSession, folder: str) -> DataFrame:
    """Write the key domain as one text line and read it back, one row per code."""
    out = scratch_path(spark, "key_domain")
    handoff.write_key_domain(series.key_domain(read_trips(spark, folder)), out)
    return handoff.read_key_domain(spark, out)


KEY_DOMAIN_IO_SQL = f"SELECT CAST(pickup_community_area AS VARCHAR) AS pickup_community_area FROM ({KEY_DOMAIN_SQL})"


def scaler_stats_io(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Write the training statistics as one JSON object of lists and read them back."""
    out = scratch_path(spark, "stats_json")
    handoff.write_stats_json(stats.pack_stats(train_stats(read_trips(spark, folder), rng)), out)
    return handoff.read_stats_json(spark, out)


def transform_io(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Save the fitted transform, reload it, and return the statistics it holds."""
    out = scratch_path(spark, "transform")
    fit_scaler(read_trips(spark, folder), rng).save(out)
    return WindowScalerModel.load(spark, out).stats.select("community_area_code", "mean", "std")


TRANSFORM_IO_SQL = f"""
SELECT pickup_community_area AS community_area_code, mean, std FROM ({SCALER_STATS_SQL})
"""

