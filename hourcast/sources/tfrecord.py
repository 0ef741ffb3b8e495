"""TFRecord files of serialized example records, as a Spark Python data source.

Paths may be plain or carry a scheme that Arrow's file systems know (``file``,
``hdfs``, ``viewfs``, ``s3a``, ``gs``); executors and driver must reach the same
store.

Writing: each task writes one shard file into a temporary folder under the
target, and only shards of tasks that succeeded move into the target when the
job commits. ``append`` adds shards. ``overwrite`` needs a target without record
files, as this source never deletes data of earlier jobs.

Reading: the path pattern is expanded to shard files, each file becomes one
input partition (record files cannot be split) and is read in chunks, column by
column. Every record's checksums are verified and every feature is checked
against the schema; any mismatch fails the read. Feature types follow the Spark schema: float arrays
and scalars as float lists, integer and date values as 64-bit integer lists
(dates as days since 1970-01-01), strings as bytes lists.
"""

from __future__ import annotations

import fnmatch
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import (
    ArrayType, DataType, DateType, DoubleType, FloatType, IntegerType, LongType, StringType, StructType,
)

from hourcast.functions import example_record as er

FORMAT = "hourcast_tfrecord"
SUFFIX = ".tfrecord"


def _kind(dtype: DataType) -> int:
    base = dtype.elementType if isinstance(dtype, ArrayType) else dtype
    if isinstance(base, (FloatType, DoubleType)):
        return er.FLOAT
    if isinstance(base, (LongType, IntegerType, DateType)):
        return er.INT64
    if isinstance(base, StringType):
        return er.BYTES
    raise TypeError(f"unsupported type {dtype}")


_ARROW = {FloatType: pa.float32(), DoubleType: pa.float64(), LongType: pa.int64(), IntegerType: pa.int32(),
          DateType: pa.date32(), StringType: pa.string()}


def _to_column(dtype: DataType, values, counts: np.ndarray) -> pa.Array:
    """A feature's values, one record after another, as a column of its type; dates are stored as days."""
    base = dtype.elementType if isinstance(dtype, ArrayType) else dtype
    if isinstance(base, StringType):
        flat = pa.array([value.decode() for value in values], pa.string())
    elif isinstance(base, DateType):
        flat = pa.array(values).cast(pa.int32()).cast(pa.date32())
    else:
        flat = pa.array(values).cast(_ARROW[type(base)])
    if isinstance(dtype, ArrayType):
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), flat)
    return flat


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path inside it."""
    if re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*:/", path) is None:
        return fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _record_files(path: str) -> list[str]:
    """Record files that a folder holds or a pattern matches, in order; none if the folder is missing."""
    store, inner = _store(path)
    if not re.search(r"[*?\[]", inner):
        if store.get_file_info(inner).type == fs.FileType.File:
            return [inner]
        inner = f"{inner.rstrip('/')}/*{SUFFIX}"
    parts = inner.split("/")
    fixed = next(at for at, part in enumerate(parts) if re.search(r"[*?\[]", part))
    found = store.get_file_info(fs.FileSelector("/".join(parts[:fixed]) or "/", allow_not_found=True,
                                                recursive=fixed < len(parts) - 1))
    return sorted(info.path for info in found if info.type == fs.FileType.File
                  and len(names := info.path.split("/")[-(len(parts) - fixed):]) == len(parts) - fixed
                  and len(info.path.split("/")) == len(parts)
                  and all(fnmatch.fnmatchcase(name, part) for name, part in zip(names, parts[fixed:])))


@dataclass
class _Shard(WriterCommitMessage):
    name: str


class TFRecordWriter(DataSourceArrowWriter):
    def __init__(self, options, schema: StructType, overwrite: bool):
        self.folder = options["path"].rstrip("/")
        self.kinds = {f.name: _kind(f.dataType) for f in schema.fields}
        self.job = uuid.uuid4().hex
        if overwrite and _record_files(self.folder):
            raise FileExistsError(f"{self.folder} already holds record files; write to a new folder, or append")

    def _waiting(self) -> tuple[fs.FileSystem, str, str]:
        store, folder = _store(self.folder)
        return store, folder, f"{folder}/_writing-{self.job}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Shard:
        from pyspark import TaskContext

        store, _, waiting = self._waiting()
        store.create_dir(waiting, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}{SUFFIX}"
        with store.open_output_stream(f"{waiting}/{name}") as out:
            for batch in batches:
                if batch.num_rows:
                    out.write(er.frame_many(er.encode_batch(batch, self.kinds)))
        return _Shard(name)

    def commit(self, messages):
        store, folder, waiting = self._waiting()
        for shard in messages:
            if shard is not None:
                store.move(f"{waiting}/{shard.name}", f"{folder}/{shard.name}")
        self.abort(messages)

    def abort(self, messages):
        """Remove this job's own temporary folder, with what failed tasks left in it."""
        store, _, waiting = self._waiting()
        if store.get_file_info(waiting).type == fs.FileType.Directory:
            store.delete_dir(waiting)


class TFRecordReader(DataSourceReader):
    def __init__(self, options, schema: StructType, lengths: dict):
        self.pattern = options["path"]
        self.schema = schema
        self.lengths = lengths

    def partitions(self):
        files = _record_files(self.pattern)
        if not files:
            raise FileNotFoundError(f"no record files match {self.pattern}")
        return [InputPartition(path) for path in files]

    def read(self, partition):
        kinds = {f.name: _kind(f.dataType) for f in self.schema.fields}
        store, _ = _store(self.pattern)
        with store.open_input_stream(partition.value, buffer_size=1 << 20) as source:
            for payloads in er.read_records(source):
                try:
                    found = er.decode_batch(payloads, kinds)
                except ValueError as error:
                    raise ValueError(f"{partition.value}: {error}") from error
                columns = {}
                for field in self.schema.fields:
                    values, counts = found[field.name]
                    want = self.lengths.get(field.name, None if isinstance(field.dataType, ArrayType) else 1)
                    if want is not None and (counts != want).any():
                        raise ValueError(f"{partition.value}: feature {field.name} has {counts[counts != want][0]} values, expected {want}")
                    columns[field.name] = _to_column(field.dataType, values, counts)
                yield pa.record_batch(columns)


class TFRecordSource(DataSource):
    """``spark.read/write.format("hourcast_tfrecord")``; option ``array_length`` fixes array sizes."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        raise ValueError("give the feature spec as a schema: spark.read.schema(...)")

    def reader(self, schema: StructType):
        n = self.options.get("array_length")
        lengths = {f.name: int(n) for f in schema.fields if n and isinstance(f.dataType, ArrayType)}
        return TFRecordReader(self.options, schema, lengths)

    def writer(self, schema: StructType, overwrite: bool):
        return TFRecordWriter(self.options, schema, overwrite)


def register(spark) -> None:
    spark.dataSource.register(TFRecordSource)
