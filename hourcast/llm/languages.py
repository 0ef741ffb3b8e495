"""Languages of mixed documents, by expectation-maximisation.

A document is taken as a mixture of languages. Each word's likelihood under a language
follows from its byte trigrams, counted over all labelled documents. For a given set of
languages, expectation-maximisation finds the proportions that make the words likeliest.
The set grows from the most present language on, as long as the likelihood gained
outweighs a penalty per language; the largest proportion names the document's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import textarrays
from hourcast.llm.labelled import in_fold
from hourcast.sources.tables import table_path

BUCKET_BITS = 16
UNKNOWN = "und"
_LETTERS = r"\p{L}"


@dataclass
class LanguageModel:
    """Log-likelihood of every trigram bucket under every language."""

    languages: list[str]
    likelihood: np.ndarray


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the three bytes that end at each byte of each word, the first byte of every word, and texts' words.

    Letter case of ASCII doesn't count, and the bytes before a word read as blanks.
    """
    low = np.where(textarrays.MARKS[data], 32, textarrays.LOWER[data]).astype(np.uint32)
    starts, ends, bounds = textarrays.word_spans(data, offsets, textarrays.MARKS)
    if not len(starts):
        return np.zeros(0, np.int64), starts, bounds
    code = low.copy()
    code[1:] |= low[:-1] << 8
    code[2:] |= low[:-2] << 16
    code[starts] = low[starts] | 0x202000
    second = starts + 1
    second = second[second < ends]
    code[second] = low[second] | low[second - 1] << 8 | 0x200000
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1]).astype(bool)
    buckets = ((code[inside] * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
    sizes = ends - starts
    return buckets, np.cumsum(sizes) - sizes, bounds


def fit(documents: DataFrame, known: Column) -> LanguageModel:
    """Count the trigrams of all documents for which ``known`` holds and ``lang`` isn't null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in textarrays.pieces(batches, "text"):
            names = batch.column("lang").to_pylist()
            buckets, words, bounds = trigrams(*textarrays.utf8(batch.column("text")))
            cuts = np.append(words, len(buckets))[bounds]
            for name in set(names):
                wanted = np.repeat(np.array([n == name for n in names]), np.diff(cuts))
                totals[name] = totals.get(name, 0) + np.bincount(buckets[wanted], minlength=1 << BUCKET_BITS)
        for name, counts in totals.items():
            there = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.array([name] * len(there), pa.string()), "bucket": pa.array(there),
                                   "n": pa.array(counts[there])})

    rows = documents.where(known & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    table = rows.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = table.toArrow()
    languages, owner = np.unique(np.array(found["lang"].to_pylist(), object).astype(str), return_inverse=True)
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    counts[owner, found["bucket"].to_numpy()] += found["n"].to_numpy()
    return LanguageModel(languages.tolist(), np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32))


def _mixture(chance: np.ndarray, allowed: np.ndarray, owner: np.ndarray, starts: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in every text, and the log-likelihood they reach."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    size = np.diff(np.append(starts, len(chance)))[:, None]
    for _ in range(rounds):
        part = chance * share[owner]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, starts, axis=0) / size
    return share, np.add.reduceat(np.log((chance * share[owner]).sum(axis=1)), starts)


def proportions(model: LanguageModel, texts: pa.Array, penalty: float = 3.0, rounds: int = 8) -> np.ndarray:
    """Share of every language in every text; all 0 for a text without words.

    A further language must raise the log-likelihood by ``penalty`` times the
    logarithm of the number of words.
    """
    buckets, words, bounds = trigrams(*textarrays.utf8(texts))
    found = np.zeros((len(texts), len(model.languages)))
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled) or not model.languages:
        return found
    evidence = np.add.reduceat(model.likelihood[buckets], words, axis=0)
    evidence -= evidence.max(axis=1, keepdims=True)
    chance = np.exp(np.maximum(evidence, -30)).astype(np.float64)
    starts = bounds[:-1][filled]
    size = np.diff(bounds)[filled]
    owner = np.repeat(np.arange(len(filled)), size)
    share, _ = _mixture(chance, np.ones((len(filled), len(model.languages))), owner, starts, rounds)
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best, value = _mixture(chance, (rank == 0).astype(float), owner, starts, 1)
    growing = np.ones(len(filled), bool)
    for many in range(2, len(model.languages) + 1):
        rows = np.flatnonzero(growing)
        if not len(rows):
            break
        part = growing[owner]
        begins = np.cumsum(size[rows]) - size[rows]
        more, reached = _mixture(chance[part], (rank[rows] < many).astype(float), np.repeat(np.arange(len(rows)), size[rows]), begins, rounds)
        better = reached - value[rows] > penalty * np.log(size[rows] + 1)
        best[rows[better]], value[rows[better]] = more[better], reached[better]
        growing[rows[~better]] = False
    found[filled] = best
    return found


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (its share), and shares of all languages found.

    A null text, or one without any letter, is ``und`` with score 0. Equal shares go to
    the language that comes first by name. Repeated rows are each identified.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in textarrays.pieces(batches, "text"):
            share = proportions(model, batch.column("text"))
            share[~batch.column("lettered").to_numpy(zero_copy_only=False)] = 0
            top = share.argmax(axis=1) if model.languages else np.zeros(len(share), int)
            score = share.max(axis=1, initial=0)
            row, column = np.nonzero(share)
            ends = np.searchsorted(row, np.arange(len(share) + 1)).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array(names[np.where(score > 0, top, len(names) - 1)], pa.string()),
                "score": pa.array(np.minimum(score, 1.0)),
                "languages": pa.ListArray.from_arrays(ends, pa.array(names[column], pa.string())),
                "shares": pa.ListArray.from_arrays(ends, pa.array(share[row, column])),
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.regexp_like("text", F.lit(_LETTERS)), F.lit(False)).alias("lettered")
    return documents.select("doc_id", "text", lettered).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, languages array<string>, shares array<double>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the three quarters that aren't held out."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    held_out = in_fold(F.col("doc_id"), 4, 2)
    return identify(documents, fit(documents, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")
