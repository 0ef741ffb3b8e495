"""Find benchmark passages in documents, edited copies included.

A document holds an item when some stretch of its words is within a share of word
edits of the item. Item-sized windows of the documents are embedded by a random walk
that turns edit distance into Hamming distance: at each step the walk emits the
current word and, by a coin that depends on the step and the word, stays or moves on.
Sampled steps of the walk form a bucket key; as many independent walks are drawn as
the target recall needs. Windows that share a bucket with an item are then verified
by their exact edit distance.

Only windows that can match are embedded. An edit destroys at most three of an item's
word trigrams, so a window must hold a known number of benchmark trigrams; this drops
no match. Items too short for that are found by the hash of all their words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import textarrays
from hourcast.sources.tables import table_path

MIN_WORDS = 6
BLOCK_ITEMS = 20_000
_SAMPLED = 3
_SAME_STEP = 0.55
_SLOT_BITS = 22


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start byte and end byte of all words, in small letters and without marks, and each text's range."""
    data, offsets = textarrays.utf8(texts)
    starts, ends, bounds = textarrays.word_spans(data, offsets, textarrays.MARKS)
    return textarrays.span_hashes(textarrays.LOWER[data], starts, ends), starts, ends, bounds


def _trigrams(words: np.ndarray) -> np.ndarray:
    if len(words) < 3:
        return np.zeros(0, np.uint64)
    return textarrays.mix(words[:-2] + words[1:-1] * np.uint64(3) + words[2:] * np.uint64(0x9E3779B97F4A7C15))


def _sequences(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on."""
    code = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for step in range(size):
        code = textarrays.mix(code * np.uint64(0xD6E8FEB86659FD93) + words[step:len(code) + step])
    return code


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


@dataclass
class SizeClass:
    """Items whose number of words lies between a power of two and the next."""

    items: list[int]
    reach: int = 0
    least_trigrams: int = 1
    steps: np.ndarray = field(default_factory=lambda: np.zeros(0, int))
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    owners: np.ndarray = field(default_factory=lambda: np.zeros(0, int))


class PassageIndex:
    """Bucket keys of a block of benchmark items."""

    def __init__(self, ids: list, texts: list, edits: float, recall: float, seed: int = 7):
        codes, _, _, bounds = word_codes(pa.array(texts, pa.string()))
        self.ids, self.edits = ids, edits
        self.words = [codes[a:b] for a, b in zip(bounds, bounds[1:])]
        self.walks = math.ceil(math.log(1 - recall) / math.log(1 - _SAME_STEP**_SAMPLED))
        self.known = np.zeros(1 << _SLOT_BITS, bool)
        self.classes: dict[int, SizeClass] = {}
        self.short: dict[int, dict[int, list[int]]] = {}  # items by their number of words and hash
        for at, words in enumerate(self.words):
            if 0 < len(words) < MIN_WORDS:
                self.short.setdefault(len(words), {}).setdefault(int(_sequences(words, len(words))[0]), []).append(at)
            elif len(words):
                self.known[_slot(_trigrams(words))] = True
                self.classes.setdefault(len(words).bit_length(), SizeClass([])).items.append(at)
        draw = np.random.default_rng(seed)
        longest = max((len(w) for w in self.words), default=1)
        self.coins = draw.integers(1, 1 << 63, (self.walks, 2 * longest + 2), dtype=np.uint64) | np.uint64(1)
        for group in self.classes.values():
            sizes = [len(self.words[at]) for at in group.items]
            group.reach = max(n + int(edits * n) for n in sizes)
            group.least_trigrams = max(1, min(n - 2 - 3 * int(edits * n) for n in sizes))
            last = max(_SAMPLED, int(1.5 * min(sizes)))
            group.steps = np.sort([draw.choice(last, _SAMPLED, replace=False) for _ in range(self.walks)], axis=1)
            flat = np.concatenate([self.words[at] for at in group.items])
            ends = np.cumsum(sizes)
            keys = self.embed(group, flat, ends - sizes, ends)
            order = np.argsort(keys.ravel(), kind="stable")
            group.keys = keys.ravel()[order]
            group.owners = np.repeat(group.items, self.walks)[order]

    def embed(self, group: SizeClass, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bucket keys, one per walk, of the windows that begin at ``starts``; past ``ends`` the walk emits nothing."""
        words = np.append(words, np.uint64(0))
        keys = np.zeros((len(starts), self.walks), np.uint64)
        for walk in range(self.walks):
            at, key = starts.copy(), np.full(len(starts), walk + 1, np.uint64)
            for step in range(group.steps[walk, -1] + 1):
                inside = at < ends
                symbol = np.where(inside, words[at], np.uint64(0))
                if step in group.steps[walk]:
                    key = textarrays.mix(key * np.uint64(0xD6E8FEB86659FD93) + symbol)
                at += inside & ((symbol * self.coins[walk, step]) >> np.uint64(63)).astype(bool)
            keys[:, walk] = key
        return keys

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (document, item, first word, end word, edits) for every passage found."""
        for size, items in self.short.items():
            codes = _sequences(words, size)
            for at in np.flatnonzero(np.isin(codes, np.array(list(items), np.uint64))):
                document = int(np.searchsorted(bounds, at, side="right")) - 1
                if at + size <= bounds[document + 1]:
                    yield from ((document, item, int(at), int(at) + size, 0) for item in items[int(codes[at])])
        if len(words) < 3 or not self.classes:
            return
        hit = np.zeros(len(words) + 1, np.int64)
        hit[1:-2] = self.known[_slot(_trigrams(words))]
        if not hit.any():
            return
        seen = np.cumsum(hit)
        stops = np.repeat(bounds[1:], np.diff(bounds))
        place = np.arange(len(words))
        for group in self.classes.values():
            window = np.minimum(place + group.reach, stops)
            starts = np.flatnonzero(seen[window] - seen[place] >= group.least_trigrams)
            for begin in range(0, len(starts), 100_000):
                part = starts[begin:begin + 100_000]
                yield from self._verify(group, words, bounds, stops, part)

    def _verify(self, group: SizeClass, words: np.ndarray, bounds: np.ndarray, stops: np.ndarray,
                starts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        keys = self.embed(group, words, starts, stops[starts]).ravel()
        low, high = np.searchsorted(group.keys, keys), np.searchsorted(group.keys, keys, side="right")
        found = np.flatnonzero(high > low)
        many = (high - low)[found]
        inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        items = group.owners[np.repeat(low[found], many) + inner]
        places = np.repeat(starts[found // self.walks], many)
        pairs = np.unique(np.column_stack([items, places]), axis=0)
        if not len(pairs):
            return
        gap = (np.diff(pairs[:, 0]) != 0) | (np.diff(pairs[:, 1]) > group.reach)
        gap |= stops[pairs[1:, 1]] != stops[pairs[:-1, 1]]
        firsts = np.concatenate([[0], np.flatnonzero(gap) + 1])
        lasts = np.concatenate([firsts[1:], [len(pairs)]]) - 1
        for first, last in zip(firsts, lasts):
            item = int(pairs[first, 0])
            document = int(np.searchsorted(bounds, pairs[first, 1], side="right")) - 1
            slack = int(self.edits * len(self.words[item]))
            begin = max(bounds[document], pairs[first, 1] - slack)
            end = min(bounds[document + 1], pairs[last, 1] + len(self.words[item]) + slack)
            for edits, left, right in stretches(self.words[item], words[begin:end], slack):
                yield document, item, int(begin + left), int(begin + right), edits


def stretches(item: np.ndarray, words: np.ndarray, slack: int) -> Iterator[tuple[int, int, int]]:
    """Edits, start and end of stretches of ``words`` within ``slack`` edits of ``item`` that don't overlap, the closest first."""
    left = [(0, len(words))]
    while left:
        begin, end = left.pop()
        if end - begin < len(item) - slack:
            continue
        edits, start, stop = closest_stretch(item, words[begin:end])
        if edits <= slack:
            yield edits, begin + start, begin + stop
            left += [(begin, begin + start), (begin + stop, end)]


def closest_stretch(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn a stretch of ``words`` into ``item``, and that stretch."""
    place = np.arange(len(words) + 1)
    cost, origin = np.zeros(len(words) + 1, np.int64), place
    scale = len(words) + 2
    for word in item:
        score = (cost + 1) * scale + (scale - 1 - origin)
        score[1:] = np.minimum(score[1:], (cost[:-1] + (words != word)) * scale + (scale - 1 - origin[:-1]))
        score = np.minimum.accumulate(score - place * scale) + place * scale
        cost, origin = score // scale, scale - 1 - score % scale
    best = int(np.argmin(cost))
    return int(cost[best]), int(origin[best]), best


def _indexes(benchmark: DataFrame, edits: float, recall: float) -> Iterator[PassageIndex]:
    """The benchmark in blocks of about ``BLOCK_ITEMS`` items, so that what is broadcast stays bounded."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield PassageIndex([r["item_id"] for r in rows], [r["text"] for r in rows], edits, recall)


def find_passages(documents: DataFrame, benchmark: DataFrame, edits: float = 0.2, recall: float = 0.99) -> DataFrame:
    """One row per passage: doc_id, item_id, start and end byte in the text's UTF-8, and word edits.

    ``edits`` is the share of an item's words that may be inserted, dropped or changed.
    Letter case and punctuation don't count. Items with fewer than ``MIN_WORDS`` words
    have to occur unedited. An item that comes several times in a document is reported
    each time. Items without words, and null and empty texts, match nothing. An item
    listed twice with the same text counts once; repeated documents are each reported.
    """
    kinds = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType
    found = None
    for index in _indexes(benchmark, edits, recall):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in textarrays.pieces(batches, "text"):
                words, starts, ends, bounds = word_codes(batch.column("text"))
                _, offsets = textarrays.utf8(batch.column("text"))
                rows = sorted(set(shared.value.search(words, bounds)))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())),
                    "item": pa.array([r[1] for r in rows], pa.int64()),
                    "start": pa.array([int(starts[r[2]] - offsets[r[0]]) for r in rows], pa.int64()),
                    "end": pa.array([int(ends[r[3] - 1] - offsets[r[0]]) for r in rows], pa.int64()),
                    "edits": pa.array([r[4] for r in rows], pa.int64()),
                })

        rows = documents.select("doc_id", "text").mapInArrow(
            run, f"doc_id {kinds[0]}, item long, start long, end long, edits long")
        names = documents.sparkSession.createDataFrame(
            list(enumerate(index.ids)), f"item long, item_id {kinds[1].simpleString()}")
        part = rows.join(F.broadcast(names), "item").select("doc_id", "item_id", "start", "end", "edits")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, edits: float = 0.2, recall: float = 0.99) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in _indexes(benchmark, edits, recall):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in textarrays.pieces(batches, "text"):
                words, _, _, bounds = word_codes(batch.column("text"))
                clean = np.ones(batch.num_rows, bool)
                clean[[row[0] for row in shared.value.search(words, bounds)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with up to a fifth of its words edited."""
    return find_passages(spark.read.parquet(table_path(folder, "documents")),
                         spark.read.parquet(table_path(folder, "benchmark")))
