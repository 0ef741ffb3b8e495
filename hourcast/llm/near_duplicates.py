"""Exact Jaccard join of documents on word shingles, through a token-group matrix.

Two documents link when the sets of their word shingles have a Jaccard similarity
of at least a threshold. The join finds every link, in these steps:

1. Documents with equal sets become one class.
2. Each class is represented by its rarest shingles. Two sets that are similar
   enough share at least ``OVERLAP`` of these. What is rare comes from a sketch of
   fixed size that counts all shingles. Any common order keeps the join exact, so
   the sketch only decides how little has to be compared: passages that many
   documents share come last and bring no candidates.
3. Classes that share representatives are partitioned into groups of bounded size.
   The matrix holds, for every group, the union of its members' representatives.
4. The shingles that two groups have in common bound the overlap of any of their
   members. Only pairs of groups that reach the bound are opened, and their whole
   sets compared by matrix products.

Only a spanning forest of the links leaves step 4, so a group of copies yields one
row per member and never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import textarrays
from hourcast.llm.components import connected_components
from hourcast.session import scratch_path
from hourcast.sources.tables import table_path

OVERLAP = 12
GROUP_MEMBERS = 256
GROUP_SHINGLES = 200_000
BROADCAST_KEYS = 2_000_000
_SKETCH_BITS = 22
_SLICES = 64


def document_sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every document in ascending order, and each document's range."""
    data, offsets = textarrays.utf8(batch.column("text"))
    data = textarrays.LOWER[data]
    starts, ends, bounds = textarrays.word_spans(data, offsets)
    codes, rows = textarrays.shingle_hashes(textarrays.span_hashes(data, starts, ends), bounds, size)
    order = np.lexsort((codes, rows))
    codes, rows = codes[order], rows[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
    codes, rows = codes[new], rows[new]
    return codes, np.searchsorted(rows, np.arange(batch.num_rows + 1))


def set_ids(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id per set, equal for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(textarrays.mix(codes + np.uint64(1)), dtype=np.uint64)])
    return textarrays.mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)


def shingle_sketch(documents: DataFrame, size: int) -> np.ndarray:
    """About how many documents hold a shingle of each of 2**22 hash slots, over all documents.

    A task reports at most 255 per slot, which is enough to tell what is common.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _SKETCH_BITS, np.int64)
        for batch in textarrays.pieces(batches, "text"):
            total += np.bincount(_slot(document_sets(batch, size)[0]), minlength=len(total))
        packed = [zstandard.compress(part.tobytes()) for part in np.split(np.minimum(total, 255).astype(np.uint8), _SLICES)]
        yield pa.record_batch({"slice": pa.array(range(_SLICES), pa.int32()), "counts": pa.array(packed, pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                totals[part] = totals.get(part, 0) + np.frombuffer(zstandard.decompress(counts.as_py()), np.uint8).astype(np.int64)
        yield pa.record_batch({"slice": pa.array(list(totals), pa.int32()),
                               "counts": pa.array([part.tobytes() for part in totals.values()], pa.binary())})

    kind = "slice int, counts binary"
    rows = documents.select("text").mapInArrow(count, kind).repartition(_SLICES, "slice").mapInArrow(add, kind).collect()
    sketch = np.zeros((_SLICES, (1 << _SKETCH_BITS) // _SLICES), np.int64)
    for row in rows:
        sketch[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return sketch.ravel()


def _text_key() -> Column:
    """Tells apart the texts of a doc_id that has several, and those of rows without one."""
    return F.xxhash64("text").alias("text_key")


def represent(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: doc_id, a hash of its text, set size, set id, and its rarest shingles.

    A set of n shingles has n - ceil(percent * n / 100) + OVERLAP representatives
    (n at most), so that two similar sets share OVERLAP of them.
    """
    sketch = documents.sparkSession.sparkContext.broadcast(shingle_sketch(documents, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textarrays.pieces(batches, "text"):
            codes, bounds = document_sets(batch, size)
            counts = np.diff(bounds)
            keep = np.minimum(counts, counts + (-percent * counts) // 100 + OVERLAP)
            rows = np.repeat(np.arange(len(counts)), counts)
            order = np.lexsort((codes, sketch.value[_slot(codes)], rows))
            rare = order[np.arange(len(codes)) - np.repeat(bounds[:-1], counts) < np.repeat(keep, counts)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "n_shingles": pa.array(counts.astype(np.int64)),
                "set_id": pa.array(set_ids(codes, bounds), mask=counts == 0),
                "rare": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(keep)]).astype(np.int32),
                                                 pa.array(codes[rare].view(np.int64))),
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", _text_key(), "text").mapInArrow(
        run, f"doc_id {kind}, text_key long, n_shingles long, set_id long, rare array<long>")


def _chosen_sets(documents: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """Whole sets of the chosen classes: set id and shingle hashes, packed into one row per group."""
    if chosen.count() <= BROADCAST_KEYS:
        chosen = F.broadcast(chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textarrays.pieces(batches, "text"):
            codes, bounds = document_sets(batch, size)
            same = set_ids(codes, bounds) == batch.column("set_id").to_numpy()
            sets = [codes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            batch = batch.set_column(0, "shingles", pa.array(sets, pa.binary()))
            yield batch.filter(pa.array(same))

    nameless = documents.where("doc_id is null").select("text").distinct()
    texts = documents.where("doc_id is not null").select("text", "doc_id", _text_key()).join(
        chosen.where("doc_id is not null"), ["doc_id", "text_key"]).unionByName(
            nameless.select("text", F.lit(None).alias("doc_id"), _text_key()).join(chosen.where("doc_id is null").drop("doc_id"), "text_key"))
    texts = texts.select("text", "group", "set_id", "inner", "outer")
    sets = texts.mapInArrow(run, "shingles binary, group long, set_id long, inner boolean, outer boolean")
    return sets.groupBy("group", "inner", "outer").agg(F.collect_list(F.struct("set_id", "shingles")).alias("members"))


def _forest(left: list, right: list | None, percent: int) -> list[tuple[int, int]]:
    """Links that join the similar sets of one group, or of two, without cycles."""
    members = left + (right or [])
    sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
    sizes = np.array([len(s) for s in sets])
    columns, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    split = 0 if right is None else len(left)
    common = np.zeros((len(left), len(members) - split), np.float32)
    if split == 1 and len(members) == 2:
        common[0, 0] = len(column) - len(columns)
    else:
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        for begin in range(0, len(columns), 4096):
            a, b = np.searchsorted(column, [begin, begin + 4096])
            part = np.zeros((len(members), 4096), np.float32)
            part[row[a:b], column[a:b] - begin] = 1
            common += part[:len(left)] @ part[split:].T
    union = sizes[:len(left), None] + sizes[None, split:] - common
    parent = list(range(len(members)))

    def find(at: int) -> int:
        while parent[at] != at:
            parent[at] = parent[parent[at]]
            at = parent[at]
        return at

    links = []
    for a, b in zip(*np.nonzero(100 * common.astype(np.int64) >= percent * union.astype(np.int64))):
        one, other = find(int(a)), find(int(b) + split)
        if one != other:
            parent[other] = one
            links.append((members[a]["set_id"], members[b + split]["set_id"]))
    return links


def similar_sets(spark: SparkSession, documents: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between set ids that connect all similar sets.

    ``classes`` has one row per distinct set: set_id, doc_id and text_key of one
    document that has it, n_shingles and its rarest shingles.
    """
    def store(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    tokens = classes.select("set_id", "n_shingles", F.explode("rare").alias("token"))
    several = store(tokens.groupBy("token").agg(F.min("set_id").alias("leader"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "shared-shingles")
    shared = store(tokens.join(several, "token"), "shared-postings")
    grouped = shared.groupBy("set_id").agg(
        F.min("leader").alias("leader"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("held"))
    grouped = grouped.where(F.col("held") >= F.least(F.lit(OVERLAP), F.ceil(F.col("n_shingles") * percent / 100)))
    parts = grouped.groupBy("leader").agg(F.ceil(F.greatest(
        F.count("*") / GROUP_MEMBERS, F.sum("n_shingles") / GROUP_SHINGLES)).alias("parts"))
    members = store(grouped.join(parts, "leader").select(
        "set_id", "n_shingles", F.xxhash64("leader", F.pmod("set_id", "parts")).alias("group")), "shingle-groups")
    matrix = shared.join(members.drop("n_shingles"), "set_id").groupBy("token", "group").agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"), F.count("*").alias("holders"))
    matrix = store(matrix, "token-groups")
    one, other = matrix.alias("one"), matrix.alias("other")
    meeting = one.join(other, F.col("one.token") == F.col("other.token")).where(
        "(one.group < other.group or (one.group = other.group and one.holders > 1))"
        f" and 100 * one.most >= {percent} * other.least and 100 * other.most >= {percent} * one.least")
    opened = meeting.groupBy(F.col("one.group").alias("a"), F.col("other.group").alias("b")).agg(
        F.count("*").alias("common"), F.min(F.least("one.least", "other.least")).alias("least"))
    opened = opened.where(F.col("common") >= F.least(F.lit(OVERLAP), F.ceil(F.col("least") * percent / 100)))
    # The sets of the lighter group travel to the heavier one.
    weight = members.groupBy("group").agg(F.sum("n_shingles").alias("weight"))
    opened = opened.join(weight.toDF("a", "weight_a"), "a").join(weight.toDF("b", "weight_b"), "b")
    lighter = F.col("weight_a") <= F.col("weight_b")
    opened = store(opened.select(F.when(lighter, F.col("a")).otherwise(F.col("b")).alias("a"),
                                 F.when(lighter, F.col("b")).otherwise(F.col("a")).alias("b")), "open-groups")
    inner = F.col("a") == F.col("b")
    needed = opened.select(F.explode(F.array("a", "b")).alias("group"), inner.alias("inner"), (~inner).alias("outer"))
    needed = needed.groupBy("group").agg(F.max("inner").alias("inner"), F.max("outer").alias("outer"))
    chosen = classes.select("set_id", "doc_id", "text_key").join(members.drop("n_shingles").join(needed, "group"), "set_id")
    packed = store(_chosen_sets(documents, chosen, size), "shingle-sets")
    within = packed.where("inner").select(F.col("members").alias("left"), F.lit(None).cast(packed.schema["members"].dataType).alias("right"))
    others = packed.where("outer")
    between = opened.where("a != b").join(others.select(F.col("group").alias("a"), F.col("members").alias("left")), "a").join(
        others.select(F.col("group").alias("b"), F.col("members").alias("right")), "b").select("left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                links = _forest(row["left"], row["right"], percent)
                yield pa.record_batch({"a": pa.array([x for x, _ in links], pa.int64()),
                                       "b": pa.array([y for _, y in links], pa.int64())})

    return within.unionByName(between).mapInArrow(compare, "a long, b long")


def _components(spark: SparkSession, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles and component_id."""
    path = scratch_path(spark, "shingle-profile")
    represent(documents, size, percent).write.parquet(path)
    profile = spark.read.parquet(path)
    # Rows without a doc_id stand for a set only where no other row has it.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("first")
    classes = profile.where("set_id is not null").groupBy("set_id").agg(
        first, F.first("n_shingles").alias("n_shingles"), F.first("rare").alias("rare"))
    classes = classes.select("set_id", "first.doc_id", "first.text_key", "n_shingles", "rare")
    roots = connected_components(spark, similar_sets(spark, documents, classes, size, percent))
    named = profile.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    rooted = named.join(roots, named["set_id"] == roots["node"], "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    component = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    lookup = rooted.join(component, "root").select("set_id", "component_id")
    rows = profile.select("doc_id", "text_key", "n_shingles", "set_id")
    return rows.where("set_id is not null").join(lookup, "set_id").drop("set_id").unionByName(
        rows.where("set_id is null").drop("set_id").withColumn("component_id", F.col("doc_id")))


def near_duplicate_components(spark: SparkSession, documents: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Words are split at ASCII white space after lower-casing A to Z. A document with
    fewer than ``size`` words has them all as its one shingle; without words, or with
    a null text, it has none and links with nothing. ``component_id`` is the smallest
    doc_id that links lead to, the document's own included. Repeated rows are each
    returned. A row with a null doc_id can link others, and names no component.
    """
    return _components(spark, documents, size, percent).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, that with the smallest doc_id, with all its columns.

    Rows that repeat a doc_id and its text count once, and each text of a doc_id that has
    several is judged by itself. Documents without words, or without a doc_id, stay.
    """
    path = scratch_path(spark, "duplicate-components")
    _components(spark, documents, size, percent).write.parquet(path)
    found = spark.read.parquet(path)
    copies = found.where("component_id != doc_id").select(F.struct("doc_id", "text_key").alias("copy")).distinct()
    here = F.struct("doc_id", _text_key())
    copies = F.broadcast(copies) if copies.count() <= BROADCAST_KEYS else copies
    kept = documents.join(copies, here == F.col("copy"), "left_anti")
    repeated = found.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return kept.select(documents.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(documents.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose four-word shingles are at least 85% alike."""
    return near_duplicate_components(spark, spark.read.parquet(table_path(folder, "documents")))
