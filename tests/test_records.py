"""Example records and record files: round trips, checksums, payloads of posted windows."""

import glob

import numpy as np
import pyarrow as pa
import pytest

from hourcast.functions import example_record as er
from hourcast.plans import examples
from hourcast.plans.examples import encode_payloads
from hourcast.plans.training import stored_sets
from hourcast.plans.windows import TRANSFORMED_COLUMNS
from hourcast.sources import tfrecord
from tests.compare import data_dir


def test_crc32c_published_vectors():
    assert er.crc32c(b"123456789") == 0xE3069283
    assert er.crc32c(bytes(32)) == 0x8A9136AA
    assert er.crc32c(bytes([0xFF] * 32)) == 0x62A8AB43


def test_example_round_trip_with_negative_and_nan():
    feats = {"a": (er.INT64, [1, -2, 2 ** 40]), "b": (er.FLOAT, [1.5, float("nan")]), "c": (er.BYTES, [b"x"])}
    back = er.decode_example(er.encode_example(feats))
    assert back["a"] == (er.INT64, [1, -2, 2 ** 40]) and back["c"] == (er.BYTES, [b"x"])
    assert back["b"][1][0] == 1.5 and np.isnan(back["b"][1][1])


def test_framing_detects_corruption():
    body = er.frame_many([b"abc", b"", b"0123456789"])
    assert er.unframe_all(body) == [b"abc", b"", b"0123456789"] == list(er.unframe(body))
    bad = bytearray(body)
    bad[14] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        er.unframe_all(bytes(bad))


def test_payloads_decode_to_the_row(spark):
    rows = [(7, None, [1] * 24, [0] * 24, [1] * 24, [14] * 24, [4] * 24, [8] * 24,
             [float(i) for i in range(23)] + [float("nan")], 8)]
    df = spark.createDataFrame(rows, "request_id bigint, sent_at timestamp_ntz, hour array<bigint>, "
                                     "day_of_week array<bigint>, day_of_month array<bigint>, "
                                     "week_number array<bigint>, month array<bigint>, "
                                     "community_area array<bigint>, n_trips array<float>, community_area_code bigint")
    payload = encode_payloads(df).first().payload
    assert "+" not in payload and "/" not in payload and "\n" not in payload
    back = er.decode_example(er.from_urlsafe_base64(payload))
    assert back["community_area_code"] == (er.INT64, [8]) and back["hour"] == (er.INT64, [1] * 24)
    assert back["n_trips"][1][:23] == [float(i) for i in range(23)] and np.isnan(back["n_trips"][1][23])
    assert "target" not in back


def test_record_files_round_trip(spark, scratch_dir):
    tfrecord.register(spark)
    rows = [(i, [float(i)] * 3, [i, -i, 0], "s") for i in range(50)]
    df = spark.createDataFrame(rows, "k bigint, x array<float>, y array<bigint>, s string").repartition(3)
    path = f"{scratch_dir}/records"
    df.write.format(tfrecord.FORMAT).mode("overwrite").save(path)
    back = spark.read.format(tfrecord.FORMAT).schema(df.schema).option("array_length", 3).load(f"{path}/*.tfrecord")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    with pytest.raises(Exception, match="values, expected 4"):
        spark.read.format(tfrecord.FORMAT).schema(df.schema).option("array_length", 4).load(path).collect()


def test_batches_encode_like_single_rows():
    batch = pa.record_batch({
        "codes": pa.array([[1, -2, 2 ** 40], [], [127, 128]], pa.list_(pa.int64())),
        "sizes": pa.array([[1.5], [float("nan"), 2.0], []], pa.list_(pa.float32())),
        "name": pa.array(["a", "", "é"]), "day": pa.array([0, 1, 18000], pa.int32()).cast(pa.date32())})
    kinds = {"codes": er.INT64, "sizes": er.FLOAT, "name": er.BYTES, "day": er.INT64}
    for part in (batch, batch.slice(1)):
        rows = part.set_column(3, "day", part.column("day").cast(pa.int32())).to_pylist()
        assert er.encode_batch(part, kinds) == [er.encode_example(
            {name: (kind, row[name] if isinstance(row[name], list) else [row[name]]) for name, kind in kinds.items()})
            for row in rows]
    with pytest.raises(ValueError, match="nulls"):
        er.encode_batch(pa.record_batch({"codes": pa.array([[1, None]])}), {"codes": er.INT64})


def test_batches_decode_like_single_records():
    records = [{"a": (er.INT64, [1, -2, 2 ** 40]), "b": (er.FLOAT, [1.5, 2.0]), "c": (er.BYTES, [b"x", b""])},
               {"b": (er.FLOAT, []), "c": (er.BYTES, []), "a": (er.INT64, [])},  # another order, and empty lists
               {"other": (er.INT64, [5]), "a": (er.INT64, [-(2 ** 63), 127, 128]), "b": (er.FLOAT, [0.25]), "c": (er.BYTES, ["é".encode()])}]
    kinds = {"a": er.INT64, "b": er.FLOAT, "c": er.BYTES}
    usual = [er.encode_example(record) for record in records]
    # The same value without packing, which readers of this format have to take as well.
    unpacked = er._field(1, er._field(1, er._field(1, b"a") + er._field(2, er._field(3, b"\x08\x07"))) + er._field(
        1, er._field(1, b"b") + er._field(2, er._field(2, b""))) + er._field(1, er._field(1, b"c") + er._field(2, er._field(1, b""))))
    for payloads in (usual, usual[::-1], usual[:1], [*usual, unpacked]):
        found = er.decode_batch(payloads, kinds)
        rows = [er.decode_example(payload) for payload in payloads]
        for name in kinds:
            values, counts = found[name]
            assert list(counts) == [len(row[name][1]) for row in rows]
            assert list(values) == [value for row in rows for value in row[name][1]]
    with pytest.raises(ValueError, match="feature other missing"):
        er.decode_batch(usual, {"other": er.INT64})
    with pytest.raises(ValueError, match="wrong type"):
        er.decode_batch(usual, {"a": er.FLOAT})
    assert er.decode_batch([], kinds)["a"][1].tolist() == []


def test_null_features_are_left_out():
    batch = pa.record_batch({"a": pa.array([[1], None, [2, 3]]), "b": pa.array([None, 5, 6])})
    found = [er.decode_example(payload) for payload in er.encode_batch(batch, {"a": er.INT64, "b": er.INT64}, skip_nulls=True)]
    assert found == [{"a": (er.INT64, [1])}, {"b": (er.INT64, [5])}, {"a": (er.INT64, [2, 3]), "b": (er.INT64, [6])}]


def test_damaged_records_fail(spark, scratch_dir):
    tfrecord.register(spark)
    path = f"{scratch_dir}/damaged"
    spark.range(40).coalesce(1).write.format(tfrecord.FORMAT).mode("append").save(path)
    (name,) = glob.glob(f"{path}/*.tfrecord")
    with open(name, "r+b") as out:  # deliberately corrupted for the test
        out.seek(30)
        out.write(b"?")
    with pytest.raises(Exception, match="checksum"):
        spark.read.format(tfrecord.FORMAT).schema("id long").load(path).collect()


def test_stored_windows_survive_record_files(spark):
    folder = data_dir("sf0.001")
    counts = {row["set"]: row.n_records for row in examples.write_examples(spark, folder).collect()}
    sets = stored_sets(spark, folder)
    assert counts == {name: spark.read.parquet(sets[name]).count() for name in ("train", "eval", "eval_raw")}
    back, stored = examples.read_examples(spark, folder), spark.read.parquet(sets["train"]).select(*TRANSFORMED_COLUMNS)
    assert back.schema.simpleString() == stored.schema.simpleString()
    assert back.exceptAll(stored).count() == stored.exceptAll(back).count() == 0


def test_overwriting_never_mixes_or_deletes_records(spark, scratch_dir):
    tfrecord.register(spark)
    df = spark.range(10)
    path = f"file:{scratch_dir}/kept"
    df.write.format(tfrecord.FORMAT).mode("overwrite").save(path)
    with pytest.raises(Exception, match="already holds record files"):
        df.write.format(tfrecord.FORMAT).mode("overwrite").save(path)
    read = spark.read.format(tfrecord.FORMAT).schema(df.schema)
    assert read.load(path).count() == 10
    df.write.format(tfrecord.FORMAT).mode("append").save(path)
    assert read.load(f"{path}/*.tfrecord").count() == 20


def test_failed_jobs_leave_no_records(spark, scratch_dir):
    tfrecord.register(spark)
    path = f"{scratch_dir}/failed"
    broken = spark.range(0, 100, 1, 4).selectExpr("if(id = 99, null, id) AS id")
    with pytest.raises(Exception, match="nulls"):
        broken.write.format(tfrecord.FORMAT).mode("append").save(path)
    with pytest.raises(Exception, match="no record files"):
        spark.read.format(tfrecord.FORMAT).schema("id long").load(path).count()
