"""Toxicity by compression distance to two dictionaries.

One zstandard dictionary is trained on ordinary text. Another is trained on the words
that tell toxic documents from ordinary ones, and put in front of the first, so both know
ordinary text equally well. Where most toxic documents hold none of these words, as insults
are many and rare, the dictionary is trained on the whole toxic texts instead. A text is cut into windows of whole words, and each window is
compressed with both. Only toxic wording makes the two lengths differ. The document's
score follows from its most toxic windows, with weights calibrated on labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import textarrays
from hourcast.llm.labelled import fit_logistic, in_fold, sample, sigmoid
from hourcast.sources.tables import table_path

WINDOW_BYTES = 80
ORDINARY_BYTES = 16_384
TOXIC_BYTES = 2_048
ORDINARY_SAMPLES = 20_000  # pieces of labelled text that the ordinary dictionary is trained on, about
LEVEL = 12
_PEAKS = 3


@dataclass
class ToxicityModel:
    """Both dictionaries and the weights of the document score."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and size of windows of whole words, and per text the range of its windows.

    A window takes the words that begin within one stretch of ``WINDOW_BYTES``.
    """
    starts, ends, bounds = textarrays.word_spans(data, offsets)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    cell = (starts - offsets[row]) // WINDOW_BYTES
    new = np.ones(len(starts), bool)
    new[1:] = (cell[1:] != cell[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    return starts[first], (ends[last] - starts[first]), np.searchsorted(first, bounds)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known, level=LEVEL, write_content_size=False, write_checksum=False,
                                    write_dict_id=False)


def compressed_sizes(compressor: zstandard.ZstdCompressor, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compressed length of every window."""
    if not len(starts):
        return np.zeros(0, np.int64)
    segments = np.column_stack([starts, sizes]).astype(np.uint64)
    packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data.tobytes(), segments.tobytes()), threads=1)
    return np.array([len(packed[at]) for at in range(len(packed))])


def peaks(texts: pa.Array, toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text, the bytes that the toxic dictionary saves on its most toxic windows, the largest first."""
    data, offsets = textarrays.utf8(texts)
    data = textarrays.LOWER[data]
    starts, sizes, bounds = windows(data, offsets)
    saved = compressed_sizes(ordinary, data, starts, sizes) - compressed_sizes(toxic, data, starts, sizes)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    saved = saved[np.lexsort((-saved, row))]
    found = np.zeros((len(texts), _PEAKS))
    for place in range(_PEAKS):
        there = np.diff(bounds) > place
        found[there, place] = np.maximum(saved[bounds[:-1][there] + place], 0)
    return np.column_stack([found, np.log1p(np.diff(bounds))])


def telling_words(toxic: list[list[bytes]], ordinary: list[list[bytes]], contexts: int = 8, odds: float = 12.0) -> set[bytes]:
    """Words that are ``odds`` times likelier in toxic texts, seen there after at least ``contexts`` different words.

    Counting contexts and not texts keeps copies of one text from making its words telling.
    """
    def count(texts: list[list[bytes]]) -> Counter:
        return Counter(word for word, _ in {pair for words in texts for pair in zip(words, [b"", *words])})

    bad, good = count(toxic), count(ordinary)
    share = (len(ordinary) + 1) / (len(toxic) + 1)
    return {word for word, seen in bad.items() if seen >= contexts and (seen + 0.5) / (good[word] + 0.5) * share > odds}


def _train(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def _cut(texts: list[list[bytes]]) -> list[bytes]:
    return [line[at:at + 400] for line in map(b" ".join, texts) for at in range(0, len(line), 400)]


def fit_texts(texts: list[str], target: np.ndarray, prior: float) -> ToxicityModel:
    """Train both dictionaries and calibrate the score; ``prior`` is the share of toxic documents to assume."""
    words = [text.lower().encode().split() for text in texts]
    toxic = [w for w, label in zip(words, target) if label]
    ordinary = [w for w, label in zip(words, target) if not label]
    telling = telling_words(toxic, ordinary)
    chosen = [b" ".join(word for word in text if word in telling) for text in toxic]
    if 2 * sum(len(line) >= 8 for line in chosen) < len(toxic):  # too many different words for any to tell
        chosen = _cut(toxic)
    plain = _cut(ordinary)
    common = _train(ORDINARY_BYTES, plain[::max(1, len(plain) // ORDINARY_SAMPLES)]) or b" "
    model = ToxicityModel(_train(TOXIC_BYTES, [line for line in chosen if len(line) >= 8]) + common, common, np.zeros(_PEAKS + 2))
    if len(target):
        model.weights = fit_logistic(peaks(pa.array(texts, pa.string()), _compressor(model.toxic), _compressor(common)), target)
        found = np.clip(target.mean(), 1e-3, 1 - 1e-3)
        model.weights[-1] += np.log(prior / (1 - prior)) - np.log(found / (1 - found))
    return model


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Fit on the labels of up to ``per_class`` toxic and as many ordinary documents."""
    known = labels.agg(F.avg("toxic")).first()[0]
    rows = sorted(sample(documents, labels, "toxic", per_class).collect())
    return fit_texts([row["text"] for row in rows], np.array([row["target"] for row in rows], float),
                     float(np.clip(known or 0.5, 0.01, 0.99)))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher is more toxic) and peak, the most bytes saved on a window.

    Null and blank texts have no windows and score as texts without toxic wording do.
    Repeated rows are scored each on their own; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, ordinary = _compressor(model.toxic), _compressor(model.ordinary)
        for batch in textarrays.pieces(batches, "text"):
            inputs = peaks(batch.column("text"), toxic, ordinary)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "peak": pa.array(inputs[:, 0]),
                                   "score": pa.array(sigmoid(inputs @ model.weights[:-1] + model.weights[-1]))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, peak double, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents outside the held-out fifth."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = fit(documents, labels.where(~in_fold(F.col("doc_id"), 5, 0)))
    return score(documents, model).select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "peak")
