"""Example-record jobs: scoring payloads, window shards written and read back."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import DEFAULT_RANGE, WINDOW_ARRAYS, JobRange
from hourcast.functions import example_record as er
from hourcast.operators import quality
from hourcast.plans.training import stored_sets
from hourcast.plans.windows import RAW_COLUMNS, TRANSFORMED_COLUMNS
from hourcast.session import scratch_path
from hourcast.sources import tfrecord
from hourcast.sources.tables import read_scoring_requests

REQUEST_FEATURES = [(name, er.FLOAT if name == "n_trips" else er.INT64) for name in WINDOW_ARRAYS] + [
    ("community_area_code", er.INT64)]


def encode_payloads(requests: DataFrame) -> DataFrame:
    """URL-safe base64 of one serialized example per request, without its null features; no target is included."""
    kinds = dict(REQUEST_FEATURES)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [er.to_urlsafe_base64(example) for example in er.encode_batch(batch, kinds, skip_nulls=True)]
            yield pa.record_batch({"request_id": batch.column("request_id"), "sent_at": batch.column("sent_at"),
                                   "payload": pa.array(payloads, pa.string())})

    return requests.select("request_id", "sent_at", *kinds).mapInArrow(
        encode, "request_id bigint, sent_at timestamp_ntz, payload string")


def encode_requests(spark: SparkSession, folder: str, window: int = 24) -> DataFrame:
    """Payload text of every accepted posted window."""
    return encode_payloads(quality.accepted_only(read_scoring_requests(spark, folder), window))


TRANSFORMED_RECORD = ["community_area_code", "target_date", "target_hour", *TRANSFORMED_COLUMNS[4:]]


def write_sets(spark: SparkSession, prepared: dict, out: str, names: tuple[str, ...] = ("train", "eval", "eval_raw")) -> DataFrame:
    """Write stored window sets as record shards under ``out``; count what was written."""
    tfrecord.register(spark)
    counts = []
    for name in names:
        df = spark.read.parquet(prepared[name])
        cols = [c for c in RAW_COLUMNS if c != "pickup_community_area"] if name == "eval_raw" else TRANSFORMED_RECORD
        df.select(*cols).write.format(tfrecord.FORMAT).mode("overwrite").save(f"{out}/{name}")
        counts.append((name, spark.read.format(tfrecord.FORMAT).schema(df.select(*cols).schema)
                       .load(f"{out}/{name}/*.tfrecord").count()))
    return spark.createDataFrame(counts, "set string, n_records bigint")


def write_examples(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Write the three window sets as record shards; one row per set with its record count."""
    return write_sets(spark, stored_sets(spark, folder, rng), scratch_path(spark, "records"))


def read_examples(spark: SparkSession, folder: str, rng: JobRange = DEFAULT_RANGE) -> DataFrame:
    """Read the training record shards back against the feature spec."""
    prepared, out = stored_sets(spark, folder, rng), scratch_path(spark, "records")
    write_sets(spark, prepared, out, ("train",))
    schema = spark.read.parquet(prepared["train"]).select(*TRANSFORMED_RECORD).schema
    df = (spark.read.format(tfrecord.FORMAT).schema(schema).option("array_length", rng.window)
          .load(f"{out}/train/*.tfrecord"))
    return df.select(F.lit("train").alias("split"), *TRANSFORMED_RECORD).select(*TRANSFORMED_COLUMNS)
