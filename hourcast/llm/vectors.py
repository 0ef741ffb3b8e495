"""Checked vector columns, and Arrow columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, key: str, column: str) -> DataFrame:
    """The rows with a usable vector, as ``column`` of doubles beside all other columns.

    A vector is left out if it, its ``key`` or one of its components is null, if a component isn't
    finite, if it is empty, or if it is shorter than the longest one of the table.
    """
    rows = table.withColumn(column, F.col(column).cast("array<double>"))
    whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col(key).isNotNull() & F.coalesce(whole, F.lit(False)) & (F.size(column) > 0))
    width = rows.agg(F.max(F.size(column))).first()[0]
    return rows.where(F.size(column) == F.lit(width or 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column without nulls, whose lists have one length, with a row for each list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0), values.dtype)


def lists(values: np.ndarray) -> pa.Array:
    """A matrix as a list column."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values).ravel()))
