"""Small hand-off files between jobs: key list, statistics JSON, forecast CSV.

Each writer produces one file through Spark (a single-partition write, fine
for these bounded tables) so it lands on the same storage as every other
output; each reader turns it back into a distributed DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.config import KEY


def write_key_domain(keys: DataFrame, path: str, key: str = KEY) -> None:
    """Write the keys as one comma-separated line of decimal codes."""
    line = keys.agg(F.array_join(F.sort_array(F.collect_list(F.col(key).cast("string"))), ",").alias("value"))
    line.coalesce(1).write.mode("errorifexists").text(path)


def read_key_domain(spark: SparkSession, path: str, key: str = KEY) -> DataFrame:
    """Read the key line back, one row per code, as text."""
    return (spark.read.text(path)
            .select(F.explode(F.split("value", ",")).alias(key))
            .where(F.col(key) != ""))


STATS_JSON_SCHEMA = T.StructType([
    T.StructField(KEY, T.ArrayType(T.StringType())),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("std", T.ArrayType(T.DoubleType())),
])


def write_stats_json(packed: DataFrame, path: str) -> None:
    """Write packed statistics (one row of three lists) as one JSON object."""
    packed.coalesce(1).write.mode("errorifexists").json(path)


def read_stats_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON object back and pair the lists up by position."""
    obj = spark.read.schema(STATS_JSON_SCHEMA).json(path)
    return obj.select(F.inline(F.arrays_zip(F.col(KEY), F.col("mean"), F.col("std")))).select(
        F.col(KEY), F.col("mean"), F.col("std"))


FORECAST_CSV_SCHEMA = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("community_area", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("target", T.LongType()),
    T.StructField("target_norm", T.DoubleType()),
    T.StructField("prediction_norm", T.DoubleType()),
    T.StructField("prediction", T.LongType()),
])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with one header line per file."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = FORECAST_CSV_SCHEMA) -> DataFrame:
    """Read a CSV table with a header, applying a declared schema."""
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
