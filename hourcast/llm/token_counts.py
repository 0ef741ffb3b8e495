"""Count BPE tokens by merging many words at once in ragged numpy arrays.

All new words of a batch lie end to end in one array of symbols. In each round every
word merges its own lowest-ranked pair, all words at the same time; merged symbols are
squeezed out and finished words leave. A word's count is the number of symbols left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import piece_model, textarrays
from hourcast.llm.piece_model import BLANK, PieceModel
from hourcast.sources.tables import table_path

_NEVER = np.int64(1) << 40
_REMEMBERED = 500_000


class Merger:
    """Merge ranks of a BPE model as arrays: pairs of symbols, what they become, and when."""

    def __init__(self, model: PieceModel):
        if not model.ranked:
            raise ValueError("not a BPE model")
        symbol = {piece: at for at, piece in enumerate(model.pieces)}
        ranks = np.unique(-model.scores, return_inverse=True)[1]
        self.cost = [1] * len(symbol)
        for char in sorted(set("".join(model.pieces)) - set(symbol)):
            symbol[char] = len(self.cost)
            self.cost.append(len(char.encode()) if model.byte_ids else 1)
        outside = len(self.cost)
        self.cost = np.array(self.cost + ([1, 2, 3, 4] if model.byte_ids else [1] * 4))
        self.first = np.empty(0x110000, np.int32)
        self.first[:0x80], self.first[0x80:0x800] = outside, outside + 1
        self.first[0x800:0x10000], self.first[0x10000:] = outside + 2, outside + 3
        for char, at in symbol.items():
            if len(char) == 1:
                self.first[ord(char)] = at
        pairs = np.array(sorted(
            (symbol[piece[:cut]] << 24 | symbol[piece[cut:]], at) for at, piece in enumerate(model.pieces)
            for cut in range(1, len(piece)) if piece[:cut] in symbol and piece[cut:] in symbol), np.int64).reshape(-1, 2)
        self.pairs, self.becomes = np.append(pairs[:, 0], np.iinfo(np.int64).max), np.append(pairs[:, 1], 0)
        self.ranks = np.append(ranks[pairs[:, 1]], _NEVER)
        # A merge may open a pair that ranks no later than itself. Such merges go one at a time.
        next_rank = np.full(len(self.cost), _NEVER)
        for part in (pairs[:, 0] >> 24, pairs[:, 0] & 0xFFFFFF):
            np.minimum.at(next_rank, part, self.ranks[:-1])
        self.hasty = next_rank[:len(ranks)] <= ranks
        # In a long run of blanks every further ``run`` of them adds one token, so counting can cut runs short.
        self.run = 0
        longest = max((len(piece) for piece in model.pieces if not piece.strip(BLANK)), default=0)
        if longest > 1:
            counts = self.count([BLANK * n for n in range(2 * longest, 5 * longest)])
            self.run = longest if (counts[longest:] == counts[:-longest] + 1).all() else 0

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 24 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.ranks[at], _NEVER), self.becomes[at]

    def count(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word."""
        extra = np.zeros(len(words), np.int64)
        if self.run:
            for at, word in enumerate(words):
                if BLANK * 4 * self.run in word:
                    short = re.sub(f"{BLANK}{{{4 * self.run},}}", lambda m: BLANK * (2 * self.run + len(m[0]) % self.run), word)
                    extra[at], word = (len(word) - len(short)) // self.run, short
                    words[at] = word
        sizes = np.array([len(word) for word in words], np.int64)
        total = np.zeros(len(words), np.int64)
        symbols = self.first[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), sizes)
        ranks, becomes = np.full(len(symbols), _NEVER), np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner], becomes[inner] = self._look_up(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(starts, len(symbols)))
            least = np.minimum.reduceat(ranks, starts)
            going = np.repeat(least < _NEVER, sizes)
            if not going.all():
                ended = ~going
                total += np.bincount(owner[ended], self.cost[symbols[ended]], len(words)).astype(np.int64)
                symbols, owner, ranks, becomes = symbols[going], owner[going], ranks[going], becomes[going]
                sizes, least = sizes[least < _NEVER], least[least < _NEVER]
                if not len(symbols):
                    break
            merged = np.flatnonzero(ranks == np.repeat(least, sizes))
            first = np.concatenate([[True], owner[merged[1:]] != owner[merged[:-1]]])
            merged = merged[first | ~self.hasty[becomes[merged]]]
            begins = np.concatenate([[True], np.diff(merged) > 1])
            run = np.arange(len(merged)) - np.maximum.accumulate(np.where(begins, np.arange(len(merged)), 0))
            merged = merged[run % 2 == 0]
            symbols[merged] = becomes[merged]
            keep = np.ones(len(symbols), bool)
            keep[merged + 1] = False
            place = np.cumsum(keep)[merged] - 1
            symbols, owner, ranks, becomes = symbols[keep], owner[keep], ranks[keep], becomes[keep]
            touched = np.zeros(len(symbols) + 1, bool)
            touched[place] = touched[place - 1] = True
            changed = np.flatnonzero(touched[:-1])
            ranks[changed] = _NEVER
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed], becomes[changed] = self._look_up(symbols[changed], symbols[changed + 1])
        return total + extra


def count_tokens(documents: DataFrame, model: PieceModel) -> DataFrame:
    """One row per document: doc_id, n_bytes and n_tokens of the whole text; both are 0 for null and empty texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, known = Merger(model), {}
        for batch in textarrays.pieces(batches, "text"):
            words = [model.words(text) for text in batch.column("text").to_pylist()]
            new = list(set().union(*words) - known.keys())
            if len(known) + len(new) > _REMEMBERED:
                known, new = {}, list(set().union(*words))
            known.update(zip(new, merger.count(list(new)).tolist()))
            _, offsets = textarrays.utf8(batch.column("text"))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)),
                "n_tokens": pa.array([sum(map(known.__getitem__, text)) for text in words], pa.int64())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return count_tokens(documents, piece_model.load(model_path)).withColumn("over_limit", F.col("n_tokens") > 4096)
