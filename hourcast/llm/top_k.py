"""Exact top-k search by inner product, reading sorted lists without random access.

Vectors are cut into blocks. Within a block every dimension is a list of its values in
order, and a query reads all lists from their best end in step. What has been read of a
vector, with the worst and the best values that the rest of its lists can still hold,
bounds its score from below and above. Reading stops when no vector outside the current
best can reach them; then the remaining candidates' scores are resolved. A group of
queries reads together, so each step is a few matrix products.

How soon reading stops depends on the vectors: early where a few dimensions carry most of a
score, and only near the end of the lists where all dimensions weigh alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.sources.tables import table_path

BLOCK = 8192
QUERY_BLOCK = 16_384  # queries that meet a block of vectors in one task; vectors are copied for each such group
READ_TOGETHER = 1024


def _block_best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                k: int, depths: dict[int, float] | None = None) -> Iterator[tuple[int, int, int]]:
    """Yield (query id, vector id, score) of each query's best k vectors of one block, itself left out.

    ``depths`` takes the share of the lists that each query has read.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order].astype(float), ids[order]
    count, size = vectors.shape
    lists = np.sort(vectors, axis=0)
    place = np.empty((count, size), np.int64)
    np.put_along_axis(place, np.argsort(vectors, axis=0, kind="stable"), np.arange(count)[:, None], axis=0)
    up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    for begin in range(0, len(queries), READ_TOGETHER):
        waiting = np.arange(begin, min(begin + READ_TOGETHER, len(queries)))
        depth = max(k + 1, count // 4)
        while len(waiting):
            depth = min(depth, count)
            high, low = place >= count - depth, place < depth
            a, b = up[waiting].T, down[waiting].T
            read = (vectors * high) @ a + (vectors * low) @ b
            if depth == count:
                least = most = read
            else:
                least = read + ~high @ (lists[0][:, None] * a) + ~low @ (lists[-1][:, None] * b)
                most = read + ~high @ (lists[count - depth][:, None] * a) + ~low @ (lists[depth - 1][:, None] * b)
            still = []
            for column, query in enumerate(waiting):
                others = ids != query_ids[query]
                floor = np.sort(least[others, column])[-k:]
                rivals = np.flatnonzero(others & (most[:, column] >= (floor[0] if len(floor) == k else -np.inf)))
                if len(rivals) > 8 * k and depth < count:
                    still.append(query)
                    continue
                if depths is not None:
                    depths[int(query_ids[query])] = depth / count
                scores = (vectors[rivals] @ queries[query]).astype(np.int64)
                for best in np.lexsort((ids[rivals], -scores))[:k]:
                    yield int(query_ids[query]), int(ids[rivals[best]]), int(scores[best])
            waiting = np.array(still, int)
            depth *= 2


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For every row of ``queries`` its k highest inner products: query_id, rank, vec_id and score.

    Both tables have the columns vec_id and values, an array of longs of one length.
    Equal scores go to the smaller vec_id, and a query never finds its own vec_id.
    Rows with a null are left out; a vector stored twice counts as often.
    """
    vectors, queries = (rows.select("vec_id", "values").dropna() for rows in (vectors, queries))
    blocks = max(1, math.ceil(vectors.count() / BLOCK))
    parts = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    salt = F.xxhash64("vec_id", "values")
    stored = vectors.withColumn("block", F.pmod(salt, F.lit(blocks))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = queries.withColumn("part", F.pmod(salt, F.lit(parts)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            found = _block_best(np.stack(right["values"]), right["vec_id"].to_numpy(),
                                np.stack(left["values"]), left["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    best = stored.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth, on components scaled to whole numbers.

    Embeddings that are null or hold a null or non-finite component take no part.
    """
    rows = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", F.col("embedding").cast("array<double>"))
    whole = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    vectors = rows.where(whole).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * 256)).alias("values"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
