"""The serving job: forecasts for windows that clients post as text payloads."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions import example_record as er
from hourcast.models.forecaster import ForecasterModel
from hourcast.plans.examples import REQUEST_FEATURES
from hourcast.session import scratch_path

_AREA = "community_area_code"


def _well_formed(payload: str | None, window: int) -> dict | None:
    """The features of a payload, or None where it can't be read or one is missing or of another length."""
    try:
        found = er.decode_example(er.from_urlsafe_base64(payload or ""))
    except (ValueError, IndexError, TypeError, AttributeError, struct.error):
        return None
    for name, kind in REQUEST_FEATURES:
        have, values = found.get(name, (None, []))
        if have != kind or len(values) != (1 if name == _AREA else window):
            return None
    return {name: found[name][1] for name, _ in REQUEST_FEATURES}


def decode_payloads(payloads: DataFrame, window: int = 24) -> DataFrame:
    """One row per (request_id, sent_at, payload): whether it is accepted, and its features if so."""
    kinds = {name: pa.float32() if kind == er.FLOAT else pa.int64() for name, kind in REQUEST_FEATURES}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [_well_formed(text, window) for text in batch.column("payload").to_pylist()]
            columns = {"request_id": batch.column("request_id"), "sent_at": batch.column("sent_at"),
                       "accepted": pa.array([row is not None for row in read], pa.bool_())}
            for name, kind in kinds.items():
                if name == _AREA:
                    columns[name] = pa.array([row and row[name][0] for row in read], kind)
                else:
                    columns[name] = pa.array([row and row[name] for row in read], pa.list_(kind))
            yield pa.record_batch(columns)

    arrays = ", ".join(f"{name} {'bigint' if name == _AREA else 'array<float>' if kind == er.FLOAT else 'array<bigint>'}"
                       for name, kind in REQUEST_FEATURES)
    return payloads.select("request_id", "sent_at", "payload").mapInArrow(
        decode, f"request_id bigint, sent_at timestamp_ntz, accepted boolean, {arrays}")


def score_payloads(payloads: DataFrame, model: ForecasterModel, window: int = 24) -> DataFrame:
    """Decode payloads and forecast each accepted one; the others keep null features and no forecast.

    The decoded rows are stored with a row number first, since posted requests may repeat.
    """
    spark = payloads.sparkSession
    path = scratch_path(spark, "decoded-payloads")
    decode_payloads(payloads, window).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    decoded = spark.read.parquet(path)
    scored = model.score_raw(decoded.where("accepted"), ["_row"])
    return decoded.join(scored, "_row", "left").select(
        "request_id", "sent_at", "accepted", _AREA, *[name for name, _ in REQUEST_FEATURES if name != _AREA],
        "prediction_norm")
