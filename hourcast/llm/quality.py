"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. The features of a line are shares of byte
classes and of repeated words, taken from the line itself and from the lines
before and after it; the chain adds how likely neighbours share a label. The
quality of a document is the mean marginal of "good" over its lines, weighted by
line length and calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import textarrays
from hourcast.llm.labelled import fit_logistic, in_fold, sample, sigmoid
from hourcast.sources.tables import table_path

# Byte classes whose share of a line is a feature: other, small and capital ASCII
# letters, digits, blanks, sentence marks, exclamation marks, bars, other symbols.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[textarrays.SPACE] = 4
_CLASS[[ord(c) for c in ".,;:?'\"()-"]] = 5
_CLASS[ord("!")] = 6
_CLASS[ord("|")] = 7
_CLASS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{}~"]] = 8
_CLASSES = 9
_LOCAL = _CLASSES + 5
FEATURES = 3 * _LOCAL + 1


@dataclass
class LineField:
    """Weights of the chain: line features, label transitions, and calibration of the mean."""

    weights: np.ndarray
    transitions: np.ndarray
    calibration: np.ndarray


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every non-blank line, line lengths in bytes, and per document the range of its lines."""
    words, ends, _ = textarrays.word_spans(data, offsets)
    newline = data == 10
    cut = textarrays.edges(offsets, len(data))
    cut[1:] |= newline[:-1]
    begins = np.flatnonzero(cut)
    first = np.searchsorted(words, begins)
    filled = np.diff(np.append(first, len(words))) > 0
    length = np.diff(np.append(begins, len(data)))[filled]
    starts, first = begins[filled], first[filled]
    n = len(starts)
    if not n:
        return np.zeros((0, FEATURES), np.float32), length, np.zeros(len(offsets), np.int64)
    line = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(data))))
    shares = np.bincount(line * _CLASSES + _CLASS[data], minlength=len(begins) * _CLASSES)
    shares = shares.reshape(-1, _CLASSES)[filled] / length[:, None]
    codes = textarrays.span_hashes(data, words, ends)
    owner = np.repeat(np.arange(n), np.diff(np.append(first, len(words))))
    repeated = np.zeros(len(words), bool)
    near = np.zeros(len(words), bool)
    repeated[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    for gap in range(2, 5):
        near[gap:] |= (codes[gap:] == codes[:-gap]) & (owner[gap:] == owner[:-gap])
    count = np.bincount(owner, minlength=n)
    own = np.column_stack([
        shares * 4,
        np.bincount(owner, repeated, n) / count * 4,
        np.bincount(owner, near, n) / count,
        np.log1p(count) / 4,
        np.log1p(length) / 6,
        np.minimum(length / count, 30) / 10,
    ]).astype(np.float32)
    bounds = np.searchsorted(starts, offsets)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    edge = bounds[:-1][np.diff(bounds) > 0]
    before[edge] = own[edge]
    edge = bounds[1:][np.diff(bounds) > 0] - 1
    after[edge] = own[edge]
    return np.column_stack([own, before, after, np.ones(n, np.float32)]), length, bounds


def _steps(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """The first line of all documents, then the second of all that have one, and so on."""
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    begins, sizes = bounds[:-1][order], counts[order]
    alive = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, sizes[0] + 1 if len(sizes) else 1))
    for step, many in enumerate(alive):
        yield begins[:many] + step


def messages(emission: np.ndarray, transitions: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of "good" for every line; their sum gives the marginal."""
    forward, backward = emission.copy(), np.zeros_like(emission)
    (bb, bg), (gb, gg) = transitions
    steps = list(_steps(bounds))
    for lines in steps[1:]:
        odds = forward[lines - 1]
        forward[lines] += np.logaddexp(bg, gg + odds) - np.logaddexp(bb, gb + odds)
    for lines in reversed(steps[1:]):
        odds = emission[lines] + backward[lines]
        backward[lines - 1] = np.logaddexp(gb, gg + odds) - np.logaddexp(bb, bg + odds)
    return forward, backward


def _fit_chain(features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, weight: np.ndarray,
               weights: np.ndarray, transitions: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the conditional likelihood of the line labels by Adam steps."""
    theta = np.concatenate([weights, transitions.ravel()])
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    linked = np.ones(len(labels), bool)
    linked[bounds[:-1][np.diff(bounds) > 0]] = False
    right = np.flatnonzero(linked)
    pairs = (labels[right - 1] * 2 + labels[right]).astype(int)
    states = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    for step in range(1, rounds + 1):
        moves = theta[-4:]
        emission = features @ theta[:-4]
        forward, backward = messages(emission, moves.reshape(2, 2), bounds)
        slope = features.T @ (weight * (labels - sigmoid(forward + backward)))
        logit = (states[:, 0] * forward[right - 1][:, None] + moves
                 + states[:, 1] * (emission + backward)[right][:, None])
        chance = np.exp(logit - logit.max(axis=1, keepdims=True))
        chance *= (weight[right] / chance.sum(axis=1))[:, None]
        seen = np.bincount(pairs, weight[right], 4)
        slope = np.concatenate([slope, seen - chance.sum(axis=0)]) / weight.sum() - 1e-4 * theta
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return theta[:-4], theta[-4:].reshape(2, 2)


def document_logit(good: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log-odds of the length-weighted mean marginal; 0 for a document without words."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    total = np.bincount(owner, length, len(bounds) - 1)
    mean = np.bincount(owner, good * length, len(bounds) - 1) / np.maximum(total, 1)
    mean = np.where(total > 0, np.clip(mean, 1e-4, 1 - 1e-4), 0.5)
    return np.log(mean / (1 - mean))


def fit_field(features: np.ndarray, length: np.ndarray, bounds: np.ndarray, target: np.ndarray,
              prior: float, rounds: int = 120) -> LineField:
    """Fit the chain from document labels.

    Lines start with their document's label. Bad documents hold good lines too, so
    after a first fit their lines take the label that the chain finds likelier.
    ``prior`` is the share of good documents that the calibrated score assumes.
    """
    owner = np.repeat(np.arange(len(target)), np.diff(bounds))
    labels = target[owner].astype(float)
    weights, transitions = np.zeros(FEATURES), np.zeros((2, 2))
    if len(labels):
        share = np.bincount(target.astype(int), minlength=2) / max(len(target), 1)
        weight = (0.5 / np.maximum(share, 1e-3))[target.astype(int)][owner]
        for _ in range(3):
            weights, transitions = _fit_chain(features, labels, bounds, weight, weights, transitions, rounds)
            good = sigmoid(sum(messages(features @ weights, transitions, bounds)))
            labels = np.where(target[owner] == 1, 1.0, good > 0.5)
    else:
        good = np.zeros(0)
    calibration = fit_logistic(document_logit(good, length, bounds)[:, None], target)
    if len(target):
        found = np.clip(target.mean(), 1e-3, 1 - 1e-3)
        calibration[-1] += np.log(prior / (1 - prior)) - np.log(found / (1 - found))
    return LineField(weights, transitions, calibration)


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in textarrays.pieces(batches, "text"):
        features, length, bounds = line_features(*textarrays.utf8(batch.column("text")))
        rows = [features[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        sizes = [length[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.record_batch({"features": pa.array(rows, pa.binary()), "length": pa.array(sizes, pa.binary()),
                               "target": batch.column("target")})


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> LineField:
    """Fit on the labels of up to ``per_class`` good and as many bad documents."""
    known = labels.where(F.col("quality").isNotNull()).agg(F.avg("quality")).first()[0]
    rows = sample(documents, labels, "quality", per_class).mapInArrow(
        _line_rows, "features binary, length binary, target int").collect()
    features = [np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows]
    bounds = np.concatenate([[0], np.cumsum([len(f) for f in features])]).astype(np.int64)
    return fit_field(
        np.concatenate([np.zeros((0, FEATURES), np.float32), *features]).astype(float),
        np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r["length"], np.int64) for r in rows)]),
        bounds, np.array([r["target"] for r in rows], float), float(np.clip(known or 0.5, 0.01, 0.99)))


def _judge(batch: pa.RecordBatch, field: LineField) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score, number of lines and number of bad lines of every document in a batch."""
    features, length, bounds = line_features(*textarrays.utf8(batch.column("text")))
    good = sigmoid(sum(messages(features @ field.weights, field.transitions, bounds)))
    logit = document_logit(good, length, bounds)
    bad = np.concatenate([[0], np.cumsum(good < 0.5)])
    return (sigmoid(field.calibration[0] * logit + field.calibration[1]),
            np.diff(bounds), bad[bounds[1:]] - bad[bounds[:-1]])


def score(documents: DataFrame, field: LineField) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher is better), lines and bad_lines.

    A null or blank text has no lines and gets the score of an undecided document.
    Repeated rows are scored each on their own; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textarrays.pieces(batches, "text"):
            value, lines, bad = _judge(batch, field)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(value),
                                   "lines": pa.array(lines), "bad_lines": pa.array(bad)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, score double, lines long, bad_lines long")


def keep_good(documents: DataFrame, field: LineField, threshold: float = 0.3) -> DataFrame:
    """The rows whose text scores at least ``threshold``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textarrays.pieces(batches, "text"):
            yield batch.filter(pa.array(_judge(batch, field)[0] >= threshold))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labelled documents outside the held-out fifth.

    ``predicted`` is 1 from a score of 0.3: only documents that are clearly bad go.
    """
    documents = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    field = fit(documents, labels.where(~in_fold(F.col("doc_id"), 5, 0)))
    return score(documents, field).select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "lines", "bad_lines")
