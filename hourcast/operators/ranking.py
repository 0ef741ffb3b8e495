"""Rank rows within groups without sending a whole group to one task.

A window ``row_number()`` partitioned by a hot group (one model, one key)
runs in a single task. Here the rows are range-sorted across all partitions
and checkpointed once; each row's rank is then its index inside its sorted
partition plus the number of rows of its group in earlier partitions. The
only extra tables hold one row per (partition, group) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.session import ensure_checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order_cols`` order within each group."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*group_cols, *order_cols).withColumn("_id", F.monotonically_increasing_id())
    tagged = ordered.checkpoint(eager=True)
    tagged = tagged.withColumn("_p", F.shiftright("_id", _INDEX_BITS)).withColumn(
        "_i", F.col("_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
    per_part = tagged.groupBy("_p", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_i").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = tagged.join(per_part, ["_p", *group_cols])
    return joined.withColumn(name, (F.col("_before") + F.col("_i") - F.col("_first") + 1).cast("long")).drop(
        "_id", "_p", "_i", "_n", "_first", "_before")
