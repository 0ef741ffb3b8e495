"""Encode text into SentencePiece ids by a single-pass Viterbi, and decode them again.

An Aho-Corasick automaton over all pieces reads a word once. At every position its
output links name each piece that ends there, and each relaxes the best score of the
position by the best score where the piece begins. Scores are the log-probabilities of
a unigram model. A BPE model stores merge ranks instead; for it the log-probability of
a piece follows Zipf's law over its rank.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import piece_model, textarrays
from hourcast.llm.piece_model import PieceModel
from hourcast.sources.tables import table_path

_UNKNOWN_PENALTY = 10.0
_REMEMBERED = 300_000
_IMPOSSIBLE = float("-inf")


class Encoder(dict):
    """Maps words to their ids, as int32 bytes. Keeps words it has seen, up to a bound.

    Broadcast it: a Python worker then builds it once and keeps its words from task to task.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        scores = model.scores.astype(float)
        if model.ranked:
            rank = np.empty(len(scores))
            rank[np.argsort(-scores, kind="stable")] = np.arange(len(scores))
            scores = -np.log(rank + 1) - np.log(np.log(len(scores) + 2))
        self.automaton = ahocorasick.Automaton()
        for piece, at, score in zip(model.pieces, model.ids, scores):
            self.automaton.add_word(piece, (len(piece), int(at), float(score)))
        if len(scores):
            self.automaton.make_automaton()
        self.single = {piece for piece in model.pieces if len(piece) == 1}
        self.unknown = float(scores.min(initial=0)) - _UNKNOWN_PENALTY

    def __missing__(self, word: str) -> bytes:
        found = array("i", self.best_ids(word)).tobytes()
        if len(self) < _REMEMBERED:
            self[word] = found
        return found

    def __reduce__(self):
        return Encoder, (self.model,)

    def best_ids(self, word: str) -> list[int]:
        # best[end] is the best score of the word up to and with that character, and
        # the last entry, which index -1 reaches, that of the empty start.
        best = [_IMPOSSIBLE] * len(word) + [0.0]
        back: list = [None] * len(word)
        if self.single.issuperset(word):
            for end, piece in self.automaton.iter(word):
                score = best[end - piece[0]] + piece[2]
                if score > best[end]:
                    best[end], back[end] = score, piece
        else:
            self._relax_with_unknowns(word, best, back)
        ids, end = [], len(word) - 1
        while end >= 0:
            length, at, _ = back[end]
            if at >= 0:
                ids.append(at)
            elif self.model.byte_ids:
                ids.extend(self.model.byte_ids[value] for value in reversed(word[end].encode()))
            elif not ids or ids[-1] != self.model.unknown_id:
                ids.append(self.model.unknown_id)
            end -= length
        return ids[::-1]

    def _relax_with_unknowns(self, word: str, best: list, back: list) -> None:
        """The same pass for words with characters that are no piece by themselves."""
        unknown = (1, -1, self.unknown)
        links: list[list] = [[] if character in self.single else [unknown] for character in word]
        for end, piece in self.automaton.iter(word) if self.model.pieces else ():
            links[end].append(piece)
        for end, pieces in enumerate(links):
            for piece in pieces:
                score = best[end - piece[0]] + piece[2]
                if score > best[end]:
                    best[end], back[end] = score, piece


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """All columns of ``documents`` with ``pieces``, the ids of the whole text, in place of ``text``.

    Null and empty texts have no pieces. A character that no piece covers becomes its
    bytes, or the unknown piece where the model has none for bytes. A column that is
    already named ``pieces`` is replaced.
    """
    documents = documents.drop("pieces")
    shared = documents.sparkSession.sparkContext.broadcast(Encoder(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        words, ids_of = encoder.model.words, encoder.__getitem__
        for batch in textarrays.pieces(batches, "text"):
            found = [b"".join(map(ids_of, words(text))) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0] + [len(ids) // 4 for ids in found])
            ids = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(np.frombuffer(b"".join(found), np.int32)))
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "pieces", ids)

    kinds = [f"`{f.name}` {'array<int>' if f.name == 'text' else f.dataType.simpleString()}" for f in documents.schema]
    return documents.mapInArrow(run, ", ".join(kinds).replace("`text`", "pieces"))


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` stand for, in place of any column of that name.

    Bytes that form no character become U+FFFD.
    """
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = []
                for ids in part.column("pieces"):
                    ids = ids.values.to_numpy().tolist() if ids.is_valid else []
                    text = b"".join([model.surfaces[x] for x in ids]).decode("utf-8", "replace")
                    texts.append(text[1:] if model.blank_first and text[:1] == " " else text)
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{kinds}, decoded string")


def encoded_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document's piece ids, their number, and the text they decode to."""
    model = piece_model.load(model_path)
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return decode(encode(documents, model), model).select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "decoded")
