"""Compress vectors of whole numbers to a few bytes each with one learnt codebook per part.

Every vector is cut into parts, and every part is coded by the nearest entry of the codebook
of its position. Codebooks are learnt by Lloyd's rounds over all vectors: assign each part,
then move every entry to the mean of its parts.

Most parts keep their entry, and bounds show that without a scan. For each part the distance
to its entry and to the nearest other one are kept, each with the round in which it was
measured. All earlier codebooks are kept as well, so a bound is corrected by how far an entry
has really moved since that round. That is never more than the sum of its single moves, as an
entry may wander back (Newling and Fleuret, 2016). Only where the corrected bounds overlap is
the distance measured anew, and only where that doesn't settle it are all entries compared.

Each round reads the table that the one before it wrote and then removes it. The driver holds
the codebooks and their sums, whose size doesn't depend on the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.vectors import finite_vectors, lists, matrix
from hourcast.session import hadoop_path, scratch_path
from hourcast.sources.tables import table_path

_EXACT = 1 << 22  # sums of products of numbers below this are exact as doubles, for parts of up to 512 numbers
_SLACK = 1e-9
_BOUNDS = ("near", "near_round", "far", "far_round")


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between all parts and all entries."""
    small = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) < _EXACT
    parts, entries = (values.astype(float if small else np.int64) for values in (parts, entries))
    return (parts * parts).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries * entries).sum(1)


def assign(parts: np.ndarray, history: list[np.ndarray], code: np.ndarray, near: np.ndarray, near_round: np.ndarray,
           far: np.ndarray, far_round: np.ndarray) -> int:
    """Bring the codes and bounds of the parts of one position up to date, in place; returns the number of full scans.

    ``history`` holds the codebooks of all rounds, the current one last. A negative round
    marks a part without bounds. Of equally near entries the first one is taken.
    """
    now, entries = len(history) - 1, history[-1]
    moved = np.stack([np.sqrt(((entries - old).astype(float) ** 2).sum(1)) for old in history])
    order = np.argsort(-moved, axis=1, kind="stable")
    most, next_most = (np.take_along_axis(moved, order[:, [min(place, len(entries) - 1)]], 1)[:, 0] for place in (0, 1))
    others = np.where(order[far_round, 0] == code, next_most[far_round], most[far_round])
    upper, lower = near + moved[near_round, code], far - others
    open_ = np.flatnonzero((near_round < 0) | (upper + _SLACK * (upper + far) >= lower))
    known = open_[near_round[open_] >= 0]
    near[known] = np.sqrt(((parts[known] - entries[code[known]]).astype(float) ** 2).sum(1))
    near_round[known] = now
    settled = np.zeros(len(parts), bool)
    settled[known] = near[known] + _SLACK * (near[known] + far[known]) < lower[known]
    scanned = open_[~settled[open_]]
    for chunk in np.array_split(scanned, max(1, len(scanned) // 4096)):
        squares = _squares(parts[chunk], entries)
        best = squares.argmin(1)
        rows = np.arange(len(chunk))
        code[chunk], near[chunk] = best, np.sqrt(squares[rows, best].astype(float))
        far[chunk] = np.inf
        if len(entries) > 1:
            squares = squares.astype(float)
            squares[rows, best] = np.inf
            far[chunk] = np.sqrt(squares.min(1))
        near_round[chunk] = far_round[chunk] = now
    return len(scanned)


def _cuts(width: int, parts: int) -> list[slice]:
    """Consecutive parts of equal width; the first ones are one longer if the width can't be divided."""
    sizes = [len(part) for part in np.array_split(np.arange(width), parts)]
    ends = np.cumsum(sizes)
    return [slice(int(end - size), int(end)) for end, size in zip(ends, sizes)]


def _assign_all(rows: DataFrame, history: list[np.ndarray], cuts: list[slice]) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(history)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("values"))
            if not len(values):
                continue
            state = {name: matrix(batch.column(name)).copy() for name in ("code", *_BOUNDS)}
            error = np.zeros(len(values), np.int64)
            for place, cut in enumerate(cuts):
                books = [book[:, cut] for book in shared.value]
                columns = {name: state[name][:, place].copy() for name in state}
                assign(values[:, cut], books, **columns)
                for name in state:
                    state[name][:, place] = columns[name]
                error += ((values[:, cut] - books[-1][columns["code"]]) ** 2).sum(1)
            yield pa.record_batch({name: pa.array(error) if name == "error" else lists(state[name]) if name in state else batch.column(name)
                                   for name in batch.schema.names})

    return rows.mapInArrow(run, rows.schema)


def _means(rows: DataFrame, book: np.ndarray, cuts: list[slice]) -> np.ndarray:
    """Every entry moved to the mean, rounded down, of the parts that it codes; unused entries stay."""
    entries, width = book.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((entries, width), np.int64), np.zeros((entries, width), np.int64)
        for batch in batches:
            values, codes = matrix(batch.column("values")), matrix(batch.column("code"))
            for place, cut in enumerate(cuts if len(values) else []):
                order = np.argsort(codes[:, place], kind="stable")
                used, first, count = np.unique(codes[order, place], return_index=True, return_counts=True)
                sums[used, cut] += np.add.reduceat(values[order, cut], first)
                counts[used, cut] += count[:, None]
        place = np.flatnonzero(counts)
        yield pa.record_batch({"place": pa.array(place), "total": pa.array(sums.ravel()[place]), "n": pa.array(counts.ravel()[place])})

    found = rows.select("values", "code").mapInArrow(run, "place long, total long, n long").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    moved = book.copy().ravel()
    moved[found["place"].to_numpy()] = found["total"].to_numpy() // found["n"].to_numpy()
    return moved.reshape(book.shape)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray, list[slice]]:
    """Code every vector; returns the coded rows, the codebooks and the place of each part in a vector.

    ``vectors`` has the columns vec_id and values, an array of longs of one length and without
    nulls, and may have others. The rows come back with ``code``, an entry for each part, and
    ``error``, the squared distance to what the code stands for; other columns stay. Row e of the
    codebooks holds entry e of all parts side by side. They start as the vectors with the smallest
    vec_ids; if there are fewer than ``entries``, so are the codebooks. Repeated rows each count.
    An empty table gives no rows and codebooks without entries.
    """
    spark = vectors.sparkSession
    first = vectors.orderBy("vec_id", "values").limit(entries).select("values").toArrow()
    book = matrix(first["values"]).astype(np.int64)
    cuts = _cuts(book.shape[1], parts)
    start = {"code": ("int", 0), "near": ("double", 0.0), "near_round": ("int", -1), "far": ("double", 0.0), "far_round": ("int", -1)}
    rows = vectors.withColumns({name: F.array_repeat(F.lit(value).cast(kind), parts) for name, (kind, value) in start.items()})
    rows = rows.withColumn("error", F.lit(0).cast("long"))
    history, path = [book], None
    for number in range(rounds + 1):
        written, path = path, scratch_path(spark, f"vector-codes-{number}")
        _assign_all(rows, history, cuts).write.parquet(path)
        if written:
            fs, old = hadoop_path(spark, written)
            fs.delete(old, True)
        rows = spark.read.schema(rows.schema).parquet(path)
        if number < rounds:
            history.append(_means(rows, history[-1], cuts))
    return rows.drop(*_BOUNDS), history[-1], cuts


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, on components scaled to whole numbers, with their errors.

    Embeddings that are null or hold a null or non-finite component are left out.
    ``label_error`` is the summed error of all rows with the same label.
    """
    rows = finite_vectors(spark.read.parquet(table_path(folder, "embeddings")), "vec_id", "embedding").select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x * 1024)).alias("values"))
    coded, book, cuts = compress(rows)
    numbers = ",".join(str(number) for cut in cuts for number in book[:, cut].ravel())
    code = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
