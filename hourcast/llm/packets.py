"""Shuffle arrays instead of rows: each batch sends its sorted 64-bit codes to buckets by range.

A bucket holds an equal share of the range of hash codes. A batch sends a code at most once
to its bucket, so a very frequent code costs one entry a batch, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

MARK_BITS = 28
_MARK_PARTS = 64


def pack(*arrays: np.ndarray) -> bytes:
    """The arrays as one compressed value; bytes of equal weight lie together, as most of the high ones are zero."""
    parts = [np.array([len(values) for values in arrays], np.int64).tobytes()]
    parts += [np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T) for values in arrays]
    return zstandard.compress(b"".join(parts), 1)


def unpack(value: bytes, *kinds: type) -> list[np.ndarray]:
    data = np.frombuffer(zstandard.decompress(value), np.uint8)
    at, arrays = 8 * len(kinds), []
    for size, kind in zip(data[:at].view(np.int64), map(np.dtype, kinds)):
        end = at + size * kind.itemsize
        values = np.empty((size, kind.itemsize), np.uint8)
        for place in range(kind.itemsize):
            values[:, place] = data[at + place * size:at + (place + 1) * size]
        arrays.append(values.view(kind).ravel())
        at = end
    return arrays


def steps(values: np.ndarray) -> np.ndarray:
    """Differences of sorted values, the first one from 0; ``np.cumsum`` takes them back."""
    return np.diff(values, prepend=values.dtype.type(0))


def by_bucket(codes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Each bucket that sorted unsigned codes fall into, and where they lie."""
    owners = (codes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    first = np.flatnonzero(np.diff(owners, prepend=np.uint64(buckets)))
    for start, end in zip(first.tolist(), [*first[1:].tolist(), len(codes)]):
        yield int(owners[start]), slice(start, end)


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value lies in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def sorting_order(codes: np.ndarray) -> np.ndarray:
    """The order that sorts 64-bit hashes as unsigned numbers, equal ones by their place.

    Numbers sort many times faster than places by them. So the lowest bits give way to the
    place, and the few codes that differ in those alone are put right afterwards.
    """
    codes = codes.view(np.uint64)
    bits = np.uint64(len(codes).bit_length())
    keys = codes >> bits  # changed in place from here on, as batches have millions of codes
    keys <<= bits
    keys |= np.arange(len(codes), dtype=np.uint64)
    keys.sort()
    keys &= (np.uint64(1) << bits) - np.uint64(1)
    order = keys.view(np.int64)
    found = codes[order]
    return order if (found[1:] >= found[:-1]).all() else order[np.argsort(found, kind="stable")]


def groups(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the codes, and where in it each distinct one begins."""
    order = sorting_order(codes)
    return order, np.flatnonzero(np.diff(codes[order], prepend=~codes[order[:1]]))


def shorten(codes: np.ndarray, often: np.ndarray) -> np.ndarray:
    """The codes, those among the sorted ``often`` by their place there, which takes less room."""
    at, found = look_up(often, codes)
    return np.where(found, at.astype(np.uint64), codes)


def restore(shortened: np.ndarray, often: np.ndarray) -> np.ndarray:
    codes = shortened.copy()
    short = shortened < len(often)
    codes[short] = often[shortened[short]]
    return codes


def fetch(values: np.ndarray, at: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The values at places that ``look_up`` gave, and 0 where it found nothing."""
    return np.where(found, values[at], 0) if len(values) else np.zeros(len(at), values.dtype)


def deal(codes: np.ndarray, buckets: int, *values: np.ndarray) -> list[tuple[int, bytes]]:
    """For each bucket a packet of its codes, as steps, and their values."""
    order = sorting_order(codes)
    codes, values = codes[order], [part[order] for part in values]
    return [(bucket, pack(steps(codes[where]), *(part[where] for part in values))) for bucket, where in by_bucket(codes, buckets)]


def table(sent: list[tuple[int, bytes]]) -> pa.Table:
    return pa.table([pa.array([bucket for bucket, _ in sent], pa.int64()), pa.array([data for _, data in sent], pa.binary())], ["bucket", "data"])


def join(dealt: pa.ChunkedArray, *kinds: type) -> list[np.ndarray]:
    """Codes and values of all packets, end to end."""
    parts = [unpack(data.as_py(), np.uint64, *kinds) for data in dealt]
    if not parts:
        return [np.zeros(0, kind) for kind in (np.uint64, *kinds)]
    return [np.concatenate([np.cumsum(part[0]) for part in parts]), *(np.concatenate(values) for values in list(zip(*parts))[1:])]


def gather(batches: Iterator[pa.RecordBatch], rows: int = 1_000_000) -> Iterator[pa.Table]:
    """Join small batches into tables of about ``rows`` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def mark_codes(table: DataFrame, *kinds: type) -> np.ndarray:
    """A bit for each value of the upper ``MARK_BITS`` bits of the codes; its size is fixed, and no code is missed.

    The codes are the column ``code``, or with ``kinds`` those of packets with such values.
    These are read in the task that marks them: one Python process a core holds them, not two.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        if not kinds:
            yield from (found["code"].to_numpy().view(np.uint64) for found in gather(batches))
            return
        held, size = [], 0
        for batch in batches:
            for data in batch["data"]:
                held.append(np.cumsum(unpack(data.as_py(), np.uint64, *kinds)[0]))
                size += len(held[-1])
                if size >= 1_000_000:
                    yield np.concatenate(held)
                    held, size = [], 0
        if size:
            yield np.concatenate(held)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in read(batches):
            slots = np.sort(codes >> np.uint64(64 - MARK_BITS)) << np.uint64(64 - MARK_BITS)
            slots = slots[np.diff(slots, prepend=~slots[:1]) != 0]
            sent = [(part, pack(steps(slots[where] >> np.uint64(64 - MARK_BITS)))) for part, where in by_bucket(slots, _MARK_PARTS)]
            yield pa.record_batch([pa.array([part for part, _ in sent]), pa.array([data for _, data in sent], pa.binary())], ["bucket", "data"])

    def merge(packets: pa.Table) -> pa.Table:
        bucket = packets["bucket"][0].as_py()
        bits = np.zeros((1 << MARK_BITS) // _MARK_PARTS, bool)
        for data in packets["data"]:
            bits[np.cumsum(unpack(data.as_py(), np.uint64)[0]) - np.uint64(bucket * len(bits))] = True
        return pa.table({"bucket": [bucket], "data": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    found = table.select("data" if kinds else "code").mapInArrow(deal, "bucket long, data binary").groupBy("bucket").applyInArrow(
        merge, "bucket long, data binary").toArrow()
    marks = np.zeros((_MARK_PARTS, (1 << MARK_BITS) // _MARK_PARTS // 8), np.uint8)
    for bucket, data in zip(found["bucket"].to_pylist(), found["data"].to_pylist()):
        marks[bucket] = np.frombuffer(data, np.uint8)
    return marks.ravel()


def marked(marks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code may be in the table that was marked."""
    slot = codes.view(np.uint64) >> np.uint64(64 - MARK_BITS)
    return marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0
