"""Serialized example records (the ``tf.Example`` protocol-buffer layout) and record framing.

An example maps feature names to one of three lists: bytes (field 1), 32-bit
floats (field 2, packed) or 64-bit integers (field 3, packed varints). Files
of records frame each one as: length (8 bytes, little endian), masked CRC32C
of the length, the payload, masked CRC32C of the payload. These are small
per-row helpers used inside Spark tasks.
"""

from __future__ import annotations

import base64
import struct

import numpy as np
import pyarrow as pa

BYTES, FLOAT, INT64 = 1, 2, 3


def _varint(value: int) -> bytes:
    value &= (1 << 64) - 1
    out = bytearray()
    while True:
        byte = value & 0x7F
        value >>= 7
        if value:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result, shift = 0, 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _field(number: int, payload: bytes) -> bytes:
    return _varint((number << 3) | 2) + _varint(len(payload)) + payload


def encode_feature(kind: int, values) -> bytes:
    if kind == FLOAT:
        packed = np.asarray(values, dtype="<f4").tobytes()
        inner = _field(1, packed)
    elif kind == INT64:
        inner = _field(1, b"".join(_varint(int(v)) for v in values))
    else:
        inner = b"".join(_field(1, v if isinstance(v, bytes) else str(v).encode()) for v in values)
    return _field(kind, inner)


def encode_example(features: dict) -> bytes:
    """``features``: name -> (kind, values). Returns the serialized example."""
    entries = b"".join(_field(1, _field(1, name.encode()) + _field(2, encode_feature(kind, vals)))
                       for name, (kind, vals) in features.items())
    return _field(1, entries)


def _varints(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Varints of many integers in one byte string, and where each begins; the last entry is the end."""
    left = values.astype(np.int64).view(np.uint64)
    sizes = np.ones(len(left), np.int64)
    for bits in range(7, 64, 7):
        sizes += left >= np.uint64(1 << bits)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(begins[-1], np.uint8)
    for step in range(int(sizes.max(initial=0))):
        here = np.flatnonzero(sizes > step)
        more = np.where(sizes[here] > step + 1, 0x80, 0).astype(np.uint8)
        out[begins[here] + step] = ((left[here] >> np.uint64(7 * step)) & np.uint64(0x7F)).astype(np.uint8) | more
    return out.tobytes(), begins


def _column_lists(column: pa.Array, kind: int) -> list[bytes]:
    """The encoded value list of every row of a column, which holds lists or single values."""
    nested = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    values = column.flatten() if nested else column
    if column.null_count or (kind != FLOAT and values.null_count):
        raise ValueError("example records cannot hold nulls")
    ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]) if nested else np.arange(len(column) + 1)
    if kind == BYTES:
        items = [_field(1, text.encode()) for text in values.to_pylist()]
        return [b"".join(items[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    if kind == FLOAT:
        data, places = values.to_numpy(zero_copy_only=False).astype("<f4").tobytes(), ends * 4
    else:
        if pa.types.is_date32(values.type):
            values = values.cast(pa.int32())
        data, begins = _varints(values.to_numpy(zero_copy_only=False))
        places = begins[ends]
    places = places.tolist()
    return [_field(1, data[a:b]) for a, b in zip(places[:-1], places[1:])]


def encode_batch(batch: pa.RecordBatch, kinds: dict[str, int], skip_nulls: bool = False) -> list[bytes]:
    """One serialized example per row, with the named columns as features; dates count days since 1970-01-01.

    A null feature is left out of its row if ``skip_nulls`` is set, and an error otherwise.
    """
    columns = []
    for name, kind in kinds.items():
        label, column = _field(1, name.encode()), batch.column(name)
        there = column.is_valid().to_pylist() if skip_nulls and column.null_count else None
        entries = [_field(1, label + _field(2, _field(kind, values)))
                   for values in _column_lists(column.drop_null() if there else column, kind)]
        if there:
            held = iter(entries)
            entries = [next(held) if valid else b"" for valid in there]
        columns.append(entries)
    return [_field(1, b"".join(row)) for row in zip(*columns)]


class _Unusual(ValueError):
    """A valid record that isn't laid out as most writers do."""


def _read_varints(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lengths stored at many places, and the places after them."""
    value, more = np.zeros(len(at), np.int64), np.ones(len(at), bool)
    at = at.copy()
    for step in range(5):
        byte = data[np.minimum(at, len(data) - 1)].astype(np.int64)
        value += np.where(more, (byte & 0x7F) << (7 * step), 0)
        at += more
        more &= byte >= 0x80
        if not more.any():
            return value, at
    raise _Unusual("a length is out of range")


def _enter(data: np.ndarray, at: np.ndarray, end: np.ndarray, tag: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Field tags at many places, each of which must open a message, and where its content starts and ends."""
    found = data[np.minimum(at, len(data) - 1)]
    size, start = _read_varints(data, at + 1)
    if (at >= end).any() or (found & 7 != 2).any() or (tag is not None and (found != tag).any()) or (start + size > end).any():
        raise _Unusual("not the usual order of fields")
    return found, start, start + size


def _bytes_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sizes = end - start
    return data[np.arange(sizes.sum()) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)]


def _features_of(data: np.ndarray, bounds: np.ndarray) -> dict[bytes, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per feature name, the kind and the place of its value list in every record; kind 0 where a record lacks it.

    All records are walked in step, one feature at a time.
    """
    found, rows = {}, np.arange(len(bounds) - 1)
    _, at, end = _enter(data, bounds[:-1], bounds[1:], 0x0A)
    if (end != bounds[1:]).any():
        raise _Unusual("more than one set of features")
    while len(rows := rows[at[rows] < end[rows]]):
        _, entry, entry_end = _enter(data, at[rows], end[rows], 0x0A)
        _, name, name_end = _enter(data, entry, entry_end, 0x0A)
        _, feature, feature_end = _enter(data, name_end, entry_end, 0x12)
        tag, values, values_end = _enter(data, feature, feature_end, None)
        if (values_end != entry_end).any():
            raise _Unusual("a feature has several lists")
        left = np.arange(len(rows))
        while len(left):
            label = data[name[left[0]]:name_end[left[0]]]
            same = left[name_end[left] - name[left] == len(label)]
            same = same[(data[name[same][:, None] + np.arange(len(label))] == label).all(1)]
            kind, start, stop = found.setdefault(label.tobytes(), tuple(np.zeros(len(bounds) - 1, np.int64) for _ in range(3)))
            kind[rows[same]], start[rows[same]], stop[rows[same]] = tag[same] >> 3, values[same], values_end[same]
            left = np.setdiff1d(left, same, assume_unique=True)
        at[rows] = entry_end
    return found


def _list_values(data: np.ndarray, kind: int, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray | list, np.ndarray]:
    """The values of many lists of one kind, one list after another, and the number in each."""
    if kind == BYTES:
        lists = [[value for _, _, value in _fields(data[a:b].tobytes())] for a, b in zip(start, end)]
        return [value for values in lists for value in values], np.array([len(values) for values in lists], np.int64)
    full = np.flatnonzero(end > start)
    packed, packed_end = start.copy(), start.copy()
    if len(full):
        _, packed[full], packed_end[full] = _enter(data, start[full], end[full], 0x0A)
        if (packed_end[full] != end[full]).any():
            raise _Unusual("values aren't packed")
    held = _bytes_of(data, packed, packed_end)
    if kind == FLOAT:
        if ((packed_end - packed) % 4).any():
            raise ValueError("a float list is cut")
        return held.view("<f4"), (packed_end - packed) // 4
    last = held < 0x80
    edges = np.concatenate([[0], np.cumsum(packed_end - packed)])
    counts = np.diff(np.concatenate([[0], np.cumsum(last)])[edges])
    firsts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1]) if last.any() else np.zeros(0, np.int64)
    if (~last[edges[1:][np.diff(edges) > 0] - 1]).any():
        raise ValueError("an integer list is cut")
    place = np.arange(len(held)) - np.repeat(firsts, np.diff(np.concatenate([firsts, [len(held)]])))
    if (place > 9).any():
        raise ValueError("an integer is too long")
    parts = (held & np.uint8(0x7F)).astype(np.uint64) << (place * 7).astype(np.uint64)
    return (np.add.reduceat(parts, firsts) if len(firsts) else parts).view(np.int64), counts


def decode_batch(payloads: list[bytes], kinds: dict[str, int]) -> dict[str, tuple[np.ndarray | list, np.ndarray]]:
    """The named features of many serialized examples: all values of a feature in a row, and how many each example has.

    Raises ValueError if an example lacks one or holds it as another kind. Examples laid out
    in an unusual way are read one by one.
    """
    try:
        bounds = np.concatenate([[0], np.cumsum([len(payload) for payload in payloads])]).astype(np.int64)
        data = np.frombuffer(b"".join(payloads), np.uint8)
        if not len(data):
            raise _Unusual("no bytes")
        features = _features_of(data, bounds)
        out = {}
        for name, kind in kinds.items():
            have, start, end = features.get(name.encode(), (np.zeros(1), None, None))
            if (have == 0).any():
                raise ValueError(f"feature {name} missing")
            if (have != kind).any():
                raise ValueError(f"feature {name} has the wrong type")
            out[name] = _list_values(data, kind, start, end)
        return out
    except _Unusual:
        rows = [decode_example(payload) for payload in payloads]
    out = {}
    for name, kind in kinds.items():
        if any(name not in row for row in rows):
            raise ValueError(f"feature {name} missing")
        if any(row[name][0] != kind for row in rows):
            raise ValueError(f"feature {name} has the wrong type")
        values = [value for row in rows for value in row[name][1]]
        out[name] = (values if kind == BYTES else np.array(values, "<f4" if kind == FLOAT else np.int64),
                     np.array([len(row[name][1]) for row in rows], np.int64))
    return out


def _fields(buf: bytes):
    pos = 0
    while pos < len(buf):
        key, pos = _read_varint(buf, pos)
        number, wire = key >> 3, key & 7
        if wire == 2:
            length, pos = _read_varint(buf, pos)
            yield number, wire, buf[pos:pos + length]
            pos += length
        elif wire == 0:
            value, pos = _read_varint(buf, pos)
            yield number, wire, value
        elif wire == 5:
            yield number, wire, buf[pos:pos + 4]
            pos += 4
        elif wire == 1:
            yield number, wire, buf[pos:pos + 8]
            pos += 8
        else:
            raise ValueError(f"unsupported wire type {wire}")


def _signed(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def decode_example(buf: bytes) -> dict:
    """Serialized example -> name -> (kind, list of values)."""
    out = {}
    for n1, _, features in _fields(buf):
        if n1 != 1:
            continue
        for n2, _, entry in _fields(features):
            if n2 != 1:
                continue
            name, feature = None, b""
            for n3, _, v in _fields(entry):
                if n3 == 1:
                    name = v.decode()
                elif n3 == 2:
                    feature = v
            for kind, _, lst in _fields(feature):
                values = []
                for n4, wire, v in _fields(lst):
                    if kind == FLOAT:
                        values.extend(np.frombuffer(v, dtype="<f4").tolist() if wire == 2 else
                                      [struct.unpack("<f", v)[0]])
                    elif kind == INT64:
                        if wire == 2:
                            pos = 0
                            while pos < len(v):
                                x, pos = _read_varint(v, pos)
                                values.append(_signed(x))
                        else:
                            values.append(_signed(v))
                    else:
                        values.append(bytes(v))
                out[name] = (kind, values)
    return out


def to_urlsafe_base64(buf: bytes) -> str:
    return base64.urlsafe_b64encode(buf).decode("ascii")


def from_urlsafe_base64(text: str) -> bytes:
    return base64.urlsafe_b64decode(text.encode("ascii"))


# CRC-32C (Castagnoli), reflected polynomial 0x82F63B78, table built from the polynomial.
def _crc_table() -> list[int]:
    table = []
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ 0x82F63B78 if c & 1 else c >> 1
        table.append(c)
    return table


_TABLE = _crc_table()


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    table = _TABLE
    for b in data:
        crc = table[(crc ^ b) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> int:
    crc = crc32c(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    header = struct.pack("<Q", len(payload))
    return header + struct.pack("<I", masked_crc(header)) + payload + struct.pack("<I", masked_crc(payload))


def unframe(data: bytes):
    """Yield payloads of a framed record file; raises on a bad checksum or a cut record."""
    pos = 0
    while pos < len(data):
        if pos + 12 > len(data):
            raise ValueError("truncated record header")
        header = data[pos:pos + 8]
        (length,) = struct.unpack("<Q", header)
        (hcrc,) = struct.unpack("<I", data[pos + 8:pos + 12])
        if hcrc != masked_crc(header):
            raise ValueError(f"bad length checksum at byte {pos}")
        start, end = pos + 12, pos + 12 + length
        if end + 4 > len(data):
            raise ValueError("truncated record")
        payload = data[start:end]
        (pcrc,) = struct.unpack("<I", data[end:end + 4])
        if pcrc != masked_crc(payload):
            raise ValueError(f"bad payload checksum at byte {start}")
        yield payload
        pos = end + 4


_NP_TABLE = np.array(_TABLE, dtype=np.uint32)


def masked_crcs(payloads: list[bytes]) -> list[int]:
    """Masked CRC32C of many payloads at once: equal-length payloads advance together, one byte column per step."""
    out = [0] * len(payloads)
    by_len: dict[int, list[int]] = {}
    for i, p in enumerate(payloads):
        by_len.setdefault(len(p), []).append(i)
    for length, idx in by_len.items():
        crc = np.full(len(idx), 0xFFFFFFFF, dtype=np.uint32)
        if length:
            mat = np.frombuffer(b"".join(payloads[i] for i in idx), dtype=np.uint8).reshape(len(idx), length)
            for j in range(length):
                crc = _NP_TABLE[(crc ^ mat[:, j]) & 0xFF] ^ (crc >> np.uint32(8))
        crc = crc ^ np.uint32(0xFFFFFFFF)
        masked = ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
        for k, i in enumerate(idx):
            out[i] = int(masked[k])
    return out


def frame_many(payloads: list[bytes]) -> bytes:
    """Frame many payloads into one record-file body."""
    headers = [struct.pack("<Q", len(p)) for p in payloads]
    hcrc, pcrc = masked_crcs(headers), masked_crcs(payloads)
    return b"".join(h + struct.pack("<I", a) + p + struct.pack("<I", b)
                    for h, a, p, b in zip(headers, hcrc, payloads, pcrc))


def unframe_all(data: bytes) -> list[bytes]:
    """All payloads of a record file; checksums verified in bulk. Raises on any mismatch."""
    pos, headers, hsums, payloads, psums, starts = 0, [], [], [], [], []
    while pos < len(data):
        if pos + 12 > len(data):
            raise ValueError("truncated record header")
        header = data[pos:pos + 8]
        (length,) = struct.unpack("<Q", header)
        start, end = pos + 12, pos + 12 + length
        if end + 4 > len(data):
            raise ValueError("truncated record")
        headers.append(header)
        hsums.append(struct.unpack("<I", data[pos + 8:pos + 12])[0])
        payloads.append(data[start:end])
        psums.append(struct.unpack("<I", data[end:end + 4])[0])
        starts.append(start)
        pos = end + 4
    for got, want, where in zip(masked_crcs(headers), hsums, starts):
        if got != want:
            raise ValueError(f"bad length checksum before byte {where}")
    for got, want, where in zip(masked_crcs(payloads), psums, starts):
        if got != want:
            raise ValueError(f"bad payload checksum at byte {where}")
    return payloads


def read_records(source, chunk: int = 4096):
    """Yield the payloads of an open record file in lists of at most ``chunk``."""
    while True:
        parts = []
        for _ in range(chunk):
            header = source.read(12)
            if not header:
                break
            parts.append(header)
            if len(header) < 12:
                break
            length, checksum = struct.unpack("<QI", header)
            if checksum != masked_crc(header[:8]):
                raise ValueError("bad length checksum")
            parts.append(source.read(length + 4))
        if not parts:
            return
        yield unframe_all(b"".join(parts))
