"""Approximate nearest neighbours by cosine: probed lists, scanned a few dimensions at a time.

An index is fitted on a sample of bounded size: centres that divide the vectors into lists, a
random rotation, and the number of lists to probe, which is the smallest that finds the wanted
share of the true neighbours within the sample. Every vector is then put into a list.

Vectors have length 1 here, so the largest cosine is the smallest distance. Within a list the
rotated vectors are read in blocks of columns. After a rotation any d of the D columns hold
about d / D of a squared distance, so once a partial distance is too large for the reach of the
query by a margin that shrinks with d, the vector is given up (Gao and Long, 2023). The reach
is the distance of the k-th best vector of a part of the sample. What is left gets its exact
cosine.

Large lists are cut into blocks, and each block meets the queries that probe its list in groups
of bounded size. Copies of one vector beyond the first k + 1 ids can't be among the best of any
query, so a block drops them before it is scanned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.vectors import finite_vectors, matrix
from hourcast.session import scratch_path
from hourcast.sources.tables import table_path

SAMPLE = 65_536  # vectors that the index is fitted on
SEEDS = 4096  # vectors of the sample that give a query its first reach
LIST_ROWS = 512  # rows for each list, up to MOST_LISTS lists
MOST_LISTS = 1024
TARGET = 0.97  # share of true neighbours within the sample that the probed lists must hold
MARGIN = 2.1
COLUMNS = 8
BLOCK = 16_384
QUERY_BLOCK = 16_384


@dataclass
class Index:
    """What is learnt from the sample; ``probes`` is the least number of lists a query reads."""

    centres: np.ndarray
    rotation: np.ndarray
    probes: int
    seeds: np.ndarray
    seed_ids: np.ndarray

    def nearness(self, unit: np.ndarray) -> np.ndarray:
        """The higher, the nearer, for every vector and centre."""
        return unit @ self.centres.T - (self.centres ** 2).sum(1) / 2


def to_unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; scaling by the largest component first keeps squares finite."""
    vectors = vectors / np.abs(vectors).max(1, initial=1e-300)[:, None]
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, the same for equal rows wherever they are."""
    scale_left, scale_right = (np.abs(side).max(1, initial=1e-300)[:, None] for side in (left, right))
    left, right = left / scale_left, right / scale_right
    return (left * right).sum(1) / np.sqrt((left * left).sum(1) * (right * right).sum(1))


def fit(vectors: np.ndarray, ids: np.ndarray, n_lists: int, k: int, seed: int = 7) -> Index:
    """Fit centres by a few rounds of k-means, and the number of probes by search within the sample."""
    draw = np.random.default_rng(seed)
    unit = to_unit(vectors)
    centres = unit[draw.choice(len(unit), min(n_lists, len(unit)), replace=False)]
    rotation = np.linalg.qr(draw.normal(size=(unit.shape[1], unit.shape[1])))[0]
    index = Index(centres, rotation, len(centres), vectors[:SEEDS], ids[:SEEDS])

    def nearest_lists() -> np.ndarray:
        return np.concatenate([index.nearness(chunk).argmax(1) for chunk in np.array_split(unit, len(unit) // 4096 + 1)])

    for _ in range(8 if len(centres) > 1 else 0):
        owner = nearest_lists()
        order = np.argsort(owner, kind="stable")
        used, first, count = np.unique(owner[order], return_index=True, return_counts=True)
        centres[used] = np.add.reduceat(unit[order], first) / count[:, None]
    owner = nearest_lists()
    ranks = []
    for query in draw.choice(len(unit), min(1024, len(unit)), replace=False):
        scores = np.where(ids == ids[query], -np.inf, unit @ unit[query])
        best = np.argpartition(-scores, min(k, len(scores) - 1))[:k]
        order = np.empty(len(centres), np.int64)
        order[np.argsort(-index.nearness(unit[query:query + 1])[0])] = np.arange(len(centres))
        ranks.append(order[owner[best[scores[best] > -np.inf]]])
    ranks = np.sort(np.concatenate(ranks))
    if len(ranks):
        index.probes = int(ranks[min(len(ranks) - 1, int(np.ceil(TARGET * len(ranks))))]) + 1
    return index


def scan(index: Index, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, reach: np.ndarray,
         k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the places of queries, the ids of their best vectors in a block and the cosines.

    ``reach`` is a squared distance that a query's k-th best vector doesn't exceed.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    _, copy_of = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(copy_of.ravel(), kind="stable")
    groups = copy_of.ravel()[order]
    number = np.arange(len(order)) - np.searchsorted(groups, groups)
    wanted = np.sort(order[number <= k])
    vectors, ids = vectors[wanted], ids[wanted]
    turned, asked = to_unit(vectors) @ index.rotation, to_unit(queries) @ index.rotation
    width = turned.shape[1]
    head = min(2 * COLUMNS, width)
    for lo in range(0, len(queries), max(1, 4_000_000 // len(vectors))):
        part = slice(lo, lo + max(1, 4_000_000 // len(vectors)))
        near = reach[part]
        partial = ((asked[part, :head] ** 2).sum(1)[:, None] + (turned[:, :head] ** 2).sum(1)
                   - 2 * asked[part, :head] @ turned[:, :head].T)
        done = head
        query, row = np.nonzero(partial <= _limit(near, done, width)[:, None])
        partial = partial[query, row]
        while done < width:
            block = slice(done, min(done + COLUMNS, width))
            partial = partial + ((asked[part][query, block] - turned[row, block]) ** 2).sum(1)
            done = block.stop
            kept = partial <= _limit(near, done, width)[query]
            query, row, partial = query[kept], row[kept], partial[kept]
        other = query_ids[part][query] != ids[row]
        query, row = query[other], row[other]
        score = cosines(queries[part][query], vectors[row])
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        yield query[first] + lo, ids[row[first]], score[first]


def _limit(reach: np.ndarray, done: int, width: int) -> np.ndarray:
    """The largest partial squared distance over ``done`` of ``width`` columns that may still lead within reach."""
    margin = 1 + MARGIN / np.sqrt(done) if done < width else 1.0
    return reach * margin ** 2 * done / width + 1e-9


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For every row of ``queries`` the k nearest vectors found: query_id, rank, vec_id and score.

    Both tables have the columns vec_id, an integer, and values, an array of doubles of one length
    without nulls, and not all zero. The score is the exact cosine. Equal scores go to the smaller
    vec_id, and a query never finds its own vec_id. If there are fewer than k others, all are
    returned. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    count = vectors.count()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / max(count, 1)) * (1 << 30)) + 1
    sample = vectors.where(share).select("vec_id", "values").limit(2 * SAMPLE).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ids = sample["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")[np.random.default_rng(7).permutation(len(ids))]  # the same however the sample was read
    index = fit(matrix(sample["values"])[order], ids[order], max(1, min(MOST_LISTS, count // LIST_ROWS)), k)
    return search(vectors, queries, index, k)


def search(vectors: DataFrame, queries: DataFrame, index: Index, k: int) -> DataFrame:
    """Search all vectors with a fitted index; see ``nearest``."""
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home = shared.value.nearness(to_unit(matrix(batch.column("values")))).argmax(1)
                yield batch.append_column("list", pa.array(home.astype(np.int32)))

    placed = vectors.select("vec_id", "values").mapInArrow(place, "vec_id long, values array<double>, list int")
    sizes = np.zeros(len(index.centres), np.int64)
    for row in placed.groupBy("list").count().collect():  # one row for each list
        sizes[row["list"]] = row["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK))

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        seeds = to_unit(index.seeds)
        for batch in batches:
            for part in (batch.slice(at, 1024) for at in range(0, batch.num_rows, 1024)):
                values, ids = matrix(part.column("values")), part.column("vec_id").to_numpy()
                unit = to_unit(values)
                order = np.argsort(-index.nearness(unit), axis=1, kind="stable")
                enough = (np.cumsum(sizes[order], axis=1) <= k).sum(1) + 1  # lists that hold k others at least
                near = np.where(ids[:, None] == index.seed_ids, -np.inf, unit @ seeds.T)
                best = np.argsort(-near, axis=1, kind="stable")[:, :k]
                there = np.take_along_axis(near, best, 1) > -np.inf
                reach = np.where(there.sum(1) == k, 2 - 2 * np.take_along_axis(near, best[:, -1:], 1)[:, 0], np.inf)
                score = cosines(np.repeat(values, best.shape[1], axis=0), index.seeds[best.ravel()]).reshape(best.shape)
                yield pa.record_batch({
                    "vec_id": part.column("vec_id"), "values": part.column("values"), "reach": pa.array(reach),
                    "lists": pa.array([row[:max(index.probes, size)] for row, size in zip(order.astype(np.int32), enough)], pa.list_(pa.int32())),
                    "seed_ids": pa.array([index.seed_ids[row[some]] for row, some in zip(best, there)], pa.list_(pa.int64())),
                    "seed_scores": pa.array([row[some] for row, some in zip(score, there)], pa.list_(pa.float64()))})

    path = scratch_path(spark, "vector-queries")
    queries.select("vec_id", "values").mapInArrow(
        aim, "vec_id long, values array<double>, reach double, lists array<int>, seed_ids array<long>, seed_scores array<double>").write.parquet(path)
    aimed = spark.read.parquet(path)
    parts = max(1, -(-aimed.count() // QUERY_BLOCK))
    salt = F.xxhash64("vec_id", F.lit(1))
    per_list = F.array(*[F.lit(int(number)) for number in blocks])
    stored = placed.withColumn("block", F.pmod(salt, F.get(per_list, "list"))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(int(parts) - 1))))
    asked = aimed.select("vec_id", "values", "reach", F.pmod(salt, F.lit(int(parts))).cast("int").alias("part"), F.explode("lists").alias("list"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.get(per_list, "list").cast("long") - 1)))

    def look(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            query_ids = right["vec_id"].to_numpy()
            found += [(query_ids[query], ids, score) for query, ids, score in scan(
                shared.value, matrix(left["values"]), left["vec_id"].to_numpy(), matrix(right["values"]), query_ids,
                right["reach"].to_numpy(), k)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    group = ["list", "block", "part"]
    found = stored.groupBy(*group).cogroup(asked.groupBy(*group)).applyInArrow(look, "query_id long, vec_id long, score double")
    seeds = aimed.select(F.col("vec_id").alias("query_id"), F.explode(F.arrays_zip("seed_ids", "seed_scores")).alias("seed")).select(
        "query_id", F.col("seed.seed_ids").alias("vec_id"), F.col("seed.seed_scores").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.unionByName(seeds).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth, by cosine.

    Embeddings that are null or zero, or hold a null or non-finite component, take no part.
    """
    rows = finite_vectors(spark.read.parquet(table_path(folder, "embeddings")), "vec_id", "embedding")
    vectors = rows.where(F.exists("embedding", lambda x: x != 0)).select("vec_id", F.col("embedding").alias("values"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
