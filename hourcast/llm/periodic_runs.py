"""Find stretches of text that repeat with a fixed period, and collapse them.

The dictionary of basic factors names, for every power of two L, the L words from each
place on, so that equal names mean equal words. A stretch of period p repeats such a
factor p words later, for the L with L <= p < 2L. Occurrences of a factor that follow each
other within 2L words therefore propose the periods. Where they lie closer than L / 2 they
form arithmetic progressions, of which only the ends, and the distances from one to the
next, need a look. Each proposal is extended both ways with the same dictionary, longest
factors first, and equal stretches are kept once, with their smallest period.

Texts are worked on in batches, and the work grows with n log n for n words. A task holds
8 bytes for each word and level of the dictionary, which has as many levels as the longest
repeat in the batch needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourcast.llm import textarrays

LEAST_LENGTH = 12
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _proposals(at: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods from ``size`` up to twice that, proposed by the places ``at`` of equal factors.

    ``group`` numbers the factors; both are sorted by group, then place.
    """
    same = group[1:] == group[:-1]
    gap = np.where(same, at[1:] - at[:-1], 0)
    before, after = np.concatenate([[0], gap]), np.concatenate([gap, [0]])
    inner = (before == after) & (before > 0) & (2 * before <= size)
    ends = np.flatnonzero(~inner)
    places, periods = [], []

    def propose(start, period):
        fits = (period >= size) & (period < 2 * size)
        places.append(start[fits])
        periods.append(period[fits])

    step, left = 1, np.arange(len(ends) - 1)
    while len(left):
        first, second = ends[left], ends[left + step]
        distance = at[second] - at[first]
        near = (group[first] == group[second]) & (distance < 2 * size)
        propose(at[first[near]], distance[near])
        step += 1
        left = left[near]
        left = left[left + step < len(ends)]

    # Between progressions of one difference that follow each other: every distance from a member to a member.
    turn = ends[:-1][(ends[1:] == ends[:-1] + 1)]
    turn = turn[(turn > 0) & (turn + 2 < len(at))]
    difference = before[turn]
    turn = turn[(difference > 0) & (2 * difference <= size) & (after[turn] > 0) & (after[turn] < 2 * size)
                & (after[turn + 1] == difference)]
    difference = before[turn]
    place_in_ends = np.searchsorted(ends, turn)
    back = turn - ends[np.maximum(place_in_ends - 1, 0)]
    ahead = ends[np.minimum(place_in_ends + 2, len(ends) - 1)] - turn - 1
    count = np.minimum(back + ahead + 1, 2 * size // np.maximum(difference, 1) + 1)
    owner = np.repeat(np.arange(len(turn)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = at[turn][owner] - np.minimum(number, back[owner]) * difference[owner]
    propose(start, after[turn][owner] + number * difference[owner])
    return np.concatenate(places), np.concatenate(periods)


def find(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a sequence of word codes, by start and period."""
    names, size = [words], 1
    active = np.arange(len(words))
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while True:
        active = active[active <= len(words) - size]
        codes = names[-1][active]
        order = np.argsort(codes, kind="stable")
        codes, at = codes[order], active[order]
        equal = codes[1:] == codes[:-1]
        again = np.zeros(len(at), bool)
        again[1:] |= equal
        again[:-1] |= equal
        if not again.any():
            break
        at, group = at[again], np.cumsum(np.concatenate([[True], ~equal]))[again]
        start, period = _proposals(at, group, size)
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        fresh = np.ones(len(start), bool)  # a proposal within the factor of the one before leads to the same run
        fresh[1:] = (period[1:] != period[:-1]) | (start[1:] - start[:-1] > size)
        places.append(start[fresh])
        periods.append(period[fresh])
        active = np.sort(at)
        longer = names[-1].copy()
        longer[:-size] = textarrays.mix(names[-1][:-size] * _STEP + names[-1][size:])
        names.append(longer)
        size *= 2
    place, period = np.concatenate(places), np.concatenate(periods)
    start, end = place.copy(), place.copy()
    for level in range(len(names) - 1, -1, -1):
        size = 1 << level
        fits = np.flatnonzero(end + period + size <= len(words))
        fits = fits[names[level][end[fits]] == names[level][end[fits] + period[fits]]]
        end[fits] += size
        fits = np.flatnonzero(start >= size)
        fits = fits[names[level][start[fits] - size] == names[level][start[fits] - size + period[fits]]]
        start[fits] -= size
    length = end - start + period
    whole = (end - start >= period) & (length >= LEAST_LENGTH)
    start, length, period = start[whole], length[whole], period[whole]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Texts of the given numbers of words, joined by one space."""
    sizes = ends - starts + 1
    filled = np.cumsum(sizes)
    source = np.arange(sizes.sum()) + np.repeat(starts - (filled - sizes), sizes)
    line = np.full(len(source), 32, np.uint8)
    inside = np.ones(len(source), bool)
    inside[filled - 1] = False
    line[inside] = data[source[inside]]
    bounds = np.concatenate([[0], filled])[np.concatenate([[0], np.cumsum(counts)])]
    last = bounds[1:][counts > 0] - 1  # no space after a text's last word
    kept = np.ones(len(line), bool)
    kept[last] = False
    offsets = bounds - np.concatenate([[0], np.cumsum(counts > 0)])
    return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(line[kept]))


def find_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of every text: doc_id, n_words, runs and collapsed.

    A run (start, length, period, counted in words from 0) is a stretch of at least
    ``LEAST_LENGTH`` words, and two periods, that no neighbouring word extends. Runs are
    sorted by start, then period. ``collapsed`` is the text without the words that a run
    repeats: of each run the first period stays. Its words are joined by one space.

    Null and empty texts have no words and no runs, and an empty ``collapsed``. Every row
    gives one row, repeated ones too. Columns other than doc_id and text aren't read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textarrays.pieces(batches, "text", 4_000_000):
            data, offsets = textarrays.utf8(batch.column("text"))
            starts, ends, bounds = textarrays.word_spans(data, offsets)
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            # Words of different rows never match, so no run passes from one text to the next.
            codes = textarrays.mix(textarrays.span_hashes(data, starts, ends) + row.astype(np.uint64) * _STEP)
            start, length, period = find(codes)
            edge = np.zeros(len(codes) + 1, np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, start + length, -1)
            kept = np.cumsum(edge[:-1]) == 0
            owner = row[start]
            fields = [pa.array(values) for values in (start - bounds[:-1][owner], length, period)]
            places = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(np.diff(bounds)),
                "runs": pa.ListArray.from_arrays(pa.array(places), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                "collapsed": _join_words(data, starts[kept], ends[kept], np.bincount(row[kept], minlength=batch.num_rows)).cast(pa.string()),
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
