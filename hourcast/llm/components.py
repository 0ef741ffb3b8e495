"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import scratch_path


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """One row (node, root) per node that has an edge; root is the smallest node of its component.

    ``edges`` has the long columns a and b. Alternates two steps that hang every
    node's neighbours onto their smallest member, until each component is a star.
    Every step is a written table, so a lost executor costs one step, and nothing
    is gathered per node.
    """
    def store(rows: DataFrame) -> DataFrame:
        path = scratch_path(spark, "components")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = store(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = store(larger.where("a != b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").where("b != root").select(F.greatest("b", "root").alias("a"), F.least("b", "root").alias("b"))
        current = store(smaller.unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
