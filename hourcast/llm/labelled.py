"""Labelled documents for fitting text classifiers, and simple calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row falls into one of ``folds`` parts, fixed by its key's text; a null key counts as part 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0)) == fold


def sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int, longest: int = 200_000) -> DataFrame:
    """Whole texts of up to ``per_class`` labelled documents of each class, as (text, target).

    The choice follows a hash of the key, so it is the same in every run. The
    sampled keys number at most twice ``per_class`` and are broadcast. Rows with
    a null key, label or text are left out, and so are texts over ``longest`` bytes,
    which bounds the sample's size. A key labelled twice counts once, with its
    smaller label.
    """
    known = labels.select(F.col("doc_id").alias("key"), F.col(label).cast("int").alias("target")).dropna()
    chosen = None
    for target in (0, 1):
        part = known.where(F.col("target") == target).orderBy(F.xxhash64("key"), "key").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    chosen = chosen.groupBy("key").agg(F.min("target").alias("target"))
    texts = documents.select(F.col("doc_id").alias("key"), "text").dropna()
    texts = texts.where(F.octet_length("text") <= longest)
    return texts.join(F.broadcast(chosen), "key").select("text", "target")


def fit_logistic(inputs: np.ndarray, target: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    design = np.column_stack([inputs, np.ones(len(target))])
    weights = np.zeros(design.shape[1])
    if not len(target):
        return weights
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        chance = sigmoid(design @ weights)
        slope = design.T @ (target - chance) - penalty * weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
    return weights


def sigmoid(value: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(value, -60, 60)))
