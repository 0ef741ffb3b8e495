"""Score texts with probabilistic suffix trees over words and their spelling.

A context is kept when it is frequent enough and what follows it diverges from what its
longest kept suffix predicts. Its distribution is smoothed towards that suffix, and each
symbol is scored by the longest kept context before it. There are two trees:

* Over words, with contexts of up to ``WORD_DEPTH`` words. Without a kept context the word's
  own frequency counts, smoothed towards its spelling, so that new words have a chance too.
* Over the bytes of a word, with contexts of up to ``DEPTH`` bytes. A blank ends a word.

With an end token after every text, the score is a proper probability of its tokens.

Both are learnt from all training texts, and no bound on a context depends on how many
there are. The tree over words is a written table, dealt into buckets by the hashes of runs
of words. Each batch of texts asks every bucket once for the distinct runs that it holds.
Broadcast are the tree of spellings, the most frequent words and runs, and a table of bits of
fixed size that spares asking for most runs that the tree doesn't hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import packets, textarrays
from hourcast.llm.labelled import in_fold
from hourcast.session import remove_scratch, scratch_path, settings
from hourcast.sources.tables import table_path

DEPTH = 5
LEAST_COUNT = 20
LEAST_DIVERGENCE = 10.0
SMOOTHING = 4.0
WORD_DEPTH = 3
FREQUENT_SHARE = 2.5e-7  # of all words; the counts of those above are broadcast, those of others joined
HOT_SHARE = 1e-5  # of all words; runs that begin or end with a part above that are spread by their own code
BUCKET_TOKENS = 2_000_000  # training tokens for each bucket of runs
MODEL = {"n": np.int64, "gain": np.float32, "leave": np.float32}
# Shuffle files go as soon as their query has ended; joins skip sorting where every part was measured to be small.
SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
RUN = {"n": np.int64, "chance": np.float32, "gain": np.float32}
_HASHED_WORDS = 10_000
_SPELLED_WORDS = 100_000
_BLANK = 32
_LEVEL = 56


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Small-letter bytes, then start, end and hash of every word, and each text's range."""
    data, offsets = textarrays.utf8(batch.column("text"))
    data = textarrays.LOWER[data]
    starts, ends, bounds = textarrays.word_spans(data, offsets)
    hashes = np.zeros(len(starts), np.uint64)
    for at in range(0, len(starts), _HASHED_WORDS):  # hashing takes 32 bytes a byte of text
        block = slice(at, at + _HASHED_WORDS)
        begin, end = starts[at], ends[block][-1]
        hashes[block] = textarrays.span_hashes(data[begin:end], starts[block] - begin, ends[block] - begin)
    return data, starts, ends, hashes.view(np.int64), bounds


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all bytes of the given spans, one span after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def count_words(documents: DataFrame) -> DataFrame:
    """Every distinct word of the texts with its hash and count; the empty word stands for the ends of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textarrays.pieces(batches, "text", 6_000_000):
            data, starts, ends, codes, _ = _words(batch)
            order, first = packets.groups(codes)
            counts, first = np.diff(first, append=len(order)), order[first]
            codes = codes[first]
            sizes = (ends - starts)[first]
            words = pa.StringArray.from_buffers(
                len(codes), pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                pa.py_buffer(np.ascontiguousarray(data[_spread(starts[first], sizes)])))
            yield pa.record_batch({"code": pa.array(codes), "word": words, "n": pa.array(counts)})
            yield pa.record_batch({"code": pa.array([0]), "word": pa.array([""]), "n": pa.array([batch.num_rows])})

    counted = documents.select("text").mapInArrow(run, "code long, word string, n long")
    return counted.groupBy("code", "word").agg(F.sum("n").alias("n"))


def _grams(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For every symbol of every word, and its closing blank, the symbol and the ``DEPTH`` before it in eight bits each."""
    room = sizes + DEPTH + 1
    begins = np.cumsum(room) - room + DEPTH
    line = np.full(room.sum(), _BLANK, np.int64)
    line[_spread(begins, sizes)] = data[_spread(starts, sizes)]
    codes = line.copy()
    for back in range(1, DEPTH + 1):
        codes[back:] |= line[:-back] << (8 * back)
    return codes[_spread(begins, sizes + 1)]


@dataclass
class SuffixTree:
    """Log10 probabilities of (context, symbol) and of leaving a context, by sorted keys."""

    symbols: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray

    def score(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log10 probability of every word, its closing blank included."""
        if not len(starts):
            return np.zeros(0)
        grams = _grams(data, starts, sizes)
        order, first = packets.groups(textarrays.mix(grams.view(np.uint64)))  # words share most of their spelling
        codes = grams[order[first]]
        total = np.zeros(len(codes))
        left = np.arange(len(codes))
        for depth in range(DEPTH, -1, -1):
            gram = codes[left] & ((1 << 8 * (depth + 1)) - 1)
            at, found = packets.look_up(self.symbols, gram | depth << _LEVEL)
            total[left[found]] += self.chance[at[found]]
            left, gram = left[~found], gram[~found]
            at, found = packets.look_up(self.contexts, gram >> 8 | depth << _LEVEL)
            total[left[found]] += self.escape[at[found]]
        total[left] -= np.log10(256)
        scores = np.empty(len(grams))
        scores[order] = np.repeat(total, np.diff(first, append=len(order)))
        return np.add.reduceat(scores, np.cumsum(sizes + 1) - sizes - 1)


def grow_tree(levels: list[tuple[np.ndarray, np.ndarray]]) -> SuffixTree:
    """Build the tree from the counts of (context, symbol) at every depth, the shortest contexts first."""
    symbols, chances, contexts, escapes = [], [], [], []
    below, expected = np.zeros(0, np.int64), np.zeros(0)
    for depth, (grams, counts) in enumerate(levels):
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order].astype(float)
        if not len(grams):
            break
        if depth:
            prior = expected[packets.look_up(below, grams & ((1 << 8 * depth) - 1))[0]]
        else:
            prior = np.full(len(grams), 1 / 256)
        context, owner = np.unique(grams >> 8, return_inverse=True)
        total = np.bincount(owner, counts)
        divergence = np.bincount(owner, counts * np.log(counts / total[owner] / prior))
        kept = (divergence >= LEAST_DIVERGENCE) | (depth == 0)
        chance = np.where(kept[owner], (counts + SMOOTHING * prior) / (total[owner] + SMOOTHING), prior)
        symbols.append(grams[kept[owner]] | depth << _LEVEL)
        chances.append(np.log10(chance[kept[owner]]))
        contexts.append(context[kept] | depth << _LEVEL)
        escapes.append(np.log10(SMOOTHING / (total[kept] + SMOOTHING)))
        below, expected = grams, chance
    empty = [np.zeros(0, np.int64)]
    return SuffixTree(*(np.concatenate(part or empty) for part in (symbols, chances, contexts, escapes)))


def fit_tree(spark: SparkSession, words: DataFrame) -> SuffixTree:
    """Learn the tree from a table of words. Each counts once, as the tree is there to expect new ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packets.gather(batches, _SPELLED_WORDS):
            data, offsets = textarrays.utf8(batch.column("word"))
            sizes = np.diff(offsets)
            grams, counts = np.unique(_grams(data, offsets[:-1], sizes), return_counts=True)
            yield pa.record_batch({"gram": pa.array(grams), "n": pa.array(counts)})

    path = scratch_path(spark, "spelling-counts")
    words.where("word != ''").select("word").mapInArrow(run, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n")).write.parquet(path)
    grams = spark.read.parquet(path)
    levels = []
    for depth in range(DEPTH + 1):
        level = grams.groupBy(F.col("gram").bitwiseAND((1 << 8 * (depth + 1)) - 1).alias("gram")).agg(F.sum("n").alias("n"))
        level = level.withColumn("context", F.shiftright("gram", 8))
        frequent = level.groupBy("context").agg(F.sum("n").alias("total")).where(F.col("total") >= LEAST_COUNT)
        found = level.join(frequent, "context").select("gram", "n").toArrow()
        levels.append((found["gram"].to_numpy(), found["n"].to_numpy()))
    return grow_tree(levels)


def _grams_of_words(words: np.ndarray, bounds: np.ndarray, least: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of ``least`` to ``most`` words: the place of each run's last word, and hashes of the run, its context and its suffix.

    The context is the run without its last word, the suffix that without its first.
    """
    inside = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    codes = words.view(np.uint64)
    for size in range(2, most + 1):
        shorter = codes
        codes = np.zeros(len(words), np.uint64)
        codes[1:] = _join(shorter[:-1], shorter[1:])  # those across two texts are left out below
        if size >= least:
            last = np.flatnonzero(inside >= size - 1)
            yield last, codes[last].view(np.int64), shorter[last - 1].view(np.int64), shorter[last].view(np.int64)


def _join(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    return textarrays.mix(context * np.uint64(0xD6E8FEB86659FD93) + suffix)


def deal_rows(table: DataFrame, buckets: int, kinds: dict[str, type]) -> DataFrame:
    """Packets of the column ``code`` and of the named ones; those that the table lacks are 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in packets.gather(batches):
            values = (found[name].to_numpy() if name in found.column_names else np.zeros(len(found)) for name in kinds)
            yield from packets.table(packets.deal(found["code"].to_numpy().view(np.uint64), buckets, *(
                part.astype(kind) for part, kind in zip(values, kinds.values())))).to_batches()

    return table.mapInArrow(run, "bucket long, data binary")


@dataclass
class FrequentRuns:
    """The most frequent runs of one length by sorted code."""

    codes: np.ndarray
    n: np.ndarray
    chance: np.ndarray
    gain: np.ndarray


def frequent_runs(dealt: DataFrame, least: float) -> FrequentRuns:
    """The runs that occur ``least`` times or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, *values = packets.join(batch["data"], *RUN.values())
            there = values[0] >= least
            yield pa.record_batch([codes[there].view(np.int64), *(part[there] for part in values)], ["code", *RUN])

    found = dealt.select("data").mapInArrow(run, "code long, n long, chance float, gain float").toArrow()
    codes = found["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return FrequentRuns(codes[order], *(found[part].to_numpy()[order] for part in RUN))


def count_runs(documents: DataFrame, size: int, shorter: DataFrame, frequent: FrequentRuns, buckets: int) -> DataFrame:
    """Packets of the runs of ``size`` words that occur more than once: code, shortened context, n and the chance of the suffix.

    ``shorter`` holds packets of such runs of one word less, and ``frequent`` the most
    frequent of them. A run goes to the bucket of its suffix, where the chance of that lies.
    So that no bucket gets all runs with a frequent suffix, these are dealt by their own code,
    and its chance is broadcast.
    """
    shared = documents.sparkSession.sparkContext.broadcast((packets.mark_codes(shorter, *RUN.values()), frequent))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, often = shared.value[0], shared.value[1].codes
        for batch in textarrays.pieces(batches, "text", 6_000_000):
            *_, hashes, bounds = _words(batch)
            (_, codes, context, suffix), = _grams_of_words(hashes, bounds, size, size)
            wanted = np.flatnonzero(packets.marked(marks, suffix))
            wanted = wanted[packets.marked(marks, context[wanted])]
            codes, context, suffix = (part[wanted].view(np.uint64) for part in (codes, context, suffix))
            order, first = packets.groups(codes)
            counts, first = np.diff(first, append=len(order)), order[first]
            codes, context, suffix = codes[first], context[first], suffix[first]
            context, suffix = packets.shorten(context, often), packets.shorten(suffix, often)
            keys = np.where(suffix < len(often), codes, suffix)
            order = packets.sorting_order(keys)
            sent = []
            for bucket, where in packets.by_bucket(keys[order], buckets):
                here = order[where]
                here = here[np.argsort(suffix[here])]
                sent.append((bucket, packets.pack(packets.steps(suffix[here]), context[here], counts[here])))
            yield from packets.table(sent).to_batches()

    def merge(found: pa.Table, known: pa.Table) -> pa.Table:
        often = shared.value[1]
        suffix, context, counts = packets.join(found["data"], np.uint64, np.int64)
        codes = _join(packets.restore(context, often.codes), packets.restore(suffix, often.codes))
        order, first = packets.groups(codes)
        if not len(first):
            return pa.table({"data": pa.array([], pa.binary())})
        counts = np.add.reduceat(counts[order], first)
        first, counts = order[first[counts > 1]], counts[counts > 1]
        known, _, chances, _ = packets.join(known["data"], *RUN.values())
        order, suffix = packets.sorting_order(known), suffix[first]
        prior = packets.fetch(chances[order], *packets.look_up(known[order], suffix))
        spread = suffix < len(often.codes)
        prior[spread] = often.chance[suffix[spread]]
        return pa.table({"data": pa.array([packets.pack(packets.steps(codes[first]), context[first], counts, prior)], pa.binary())})

    return documents.select("text").mapInArrow(deal, "bucket long, data binary").groupBy("bucket").cogroup(
        shorter.groupBy("bucket")).applyInArrow(merge, "data binary")


def _followers(owner: np.ndarray, contexts: int, counts: np.ndarray, prior: np.ndarray) -> list[np.ndarray]:
    """Per context, of the runs that begin with it: their count, kinds and expected share, and the sum behind their divergence."""
    return [np.bincount(owner, part, contexts) for part in (counts, np.ones(len(counts)), prior, counts * np.log(counts / prior))]


def _escapes(seen: np.ndarray, held: np.ndarray, kinds: np.ndarray, expected: np.ndarray, gained: np.ndarray) -> np.ndarray:
    """The share that each context leaves to shorter ones, or NaN where what follows it doesn't diverge enough."""
    rest = seen - held
    gained = gained - held * np.log(seen) + rest * np.log(np.maximum(rest, 1) / seen / np.maximum(1 - expected, 1e-12))
    return np.where(gained >= LEAST_DIVERGENCE, (rest + kinds) / seen, np.nan)


def frequent_escapes(runs: DataFrame, frequent: FrequentRuns) -> np.ndarray:
    """The escapes of the most frequent contexts, from sums over each packet of runs."""
    often = len(frequent.codes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, context, counts, prior = packets.join(batch["data"], np.uint64, np.int64, np.float32)
            found = context < often
            there, owner = np.unique(context[found], return_inverse=True)
            yield pa.record_batch([there.astype(np.int64), *_followers(owner, len(there), counts[found], prior[found].astype(float))],
                                  ["at", "held", "kinds", "expected", "gained"])

    sums = runs.mapInArrow(run, "at long, held double, kinds double, expected double, gained double").groupBy("at").agg(
        *(F.sum(part).alias(part) for part in ("held", "kinds", "expected", "gained"))).toArrow()
    escapes = np.full(often, np.nan)
    at, *parts = (column.to_numpy() for column in sums.columns)
    escapes[at] = _escapes(frequent.n[at], *parts)
    return escapes


def weigh_runs(runs: DataFrame, shorter: DataFrame, frequent: FrequentRuns, escapes: np.ndarray, buckets: int) -> DataFrame:
    """Packets of two kinds: ``runs`` with their n, chance and gain, and the ``model`` of gains and leaves.

    Runs meet in the bucket of their context, which holds its count. Those of the most
    frequent contexts are dealt by their own code, as ``escapes`` are known for these.
    """
    shared = runs.sparkSession.sparkContext.broadcast((frequent.n, escapes))
    often = len(frequent.codes)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, context, counts, prior = packets.join(batch["data"], np.uint64, np.int64, np.float32)
            spread = context < often
            yield from packets.table(packets.deal(
                np.where(spread, codes, context), buckets, np.where(spread, context, codes), counts, prior)).to_batches()

    def weigh(found: pa.Table, known: pa.Table) -> pa.Table:
        keys, others, counts, prior = packets.join(found["data"], np.uint64, np.int64, np.float32)
        known, known_counts, *_ = packets.join(known["data"], *RUN.values())
        spread = others < often
        codes = np.where(spread, keys, others)
        seen, escape = (packets.fetch(part, np.where(spread, others, 0).astype(np.int64), spread) for part in shared.value)
        here = np.flatnonzero(~spread)
        contexts, owner = np.unique(keys[here], return_inverse=True)
        order = packets.sorting_order(known)
        in_all = packets.fetch(known_counts[order], *packets.look_up(known[order], contexts))
        left = _escapes(in_all, *_followers(owner, len(contexts), counts[here], prior[here].astype(float)))
        seen[here], escape[here] = in_all[owner], left[owner]
        kept = ~np.isnan(escape)
        lower = np.where(kept, escape, 1.0) * prior
        chance = lower + np.where(kept, (counts - 1) / seen, 0.0)
        gain = np.log10(chance / lower)
        sent = {"runs": packets.deal(codes, buckets, counts, chance.astype(np.float32), gain.astype(np.float32)),
                "model": deal_model(codes[kept], buckets, gain=gain[kept])
                + deal_model(contexts[~np.isnan(left)], buckets, leave=np.log10(left[~np.isnan(left)]))}
        return pa.concat_tables(packets.table(part).append_column("kind", pa.array([kind] * len(part), pa.string())) for kind, part in sent.items())

    return runs.mapInArrow(deal, "bucket long, data binary").groupBy("bucket").cogroup(shorter.groupBy("bucket")).applyInArrow(
        weigh, "bucket long, data binary, kind string")


def deal_model(codes: np.ndarray, buckets: int, **parts: np.ndarray) -> list[tuple[int, bytes]]:
    """Packets of codes with their n, gain and leave; those not given are 0."""
    return packets.deal(codes, buckets, *(parts.get(name, np.zeros(len(codes))).astype(kind) for name, kind in MODEL.items()))


def grow_contexts(spark: SparkSession, documents: DataFrame, words: DataFrame, total: int, buckets: int) -> tuple[DataFrame, list[np.ndarray]]:
    """The tree over words: packets of runs with their gain and of kept contexts with their leave; and both of the most frequent runs.

    ``words`` has the code, n and chance of every word, and ``total`` is the count of all.
    ``leave`` is the log10 share that a kept context leaves to shorter ones, and ``gain`` the
    log10 factor by which a run's last word is likelier than that. A word's chance after the
    longest kept context is its own times the factors of all runs that end in it and of all
    contexts before it. A run that occurs once gains nothing, as its whole count is taken off.
    """
    model, often = [], []
    least = max(2, HOT_SHARE * total)
    path = scratch_path(spark, "runs-of-1")
    deal_rows(words.where("n > 1").select("code", "n", "chance"), buckets, RUN).write.parquet(path)
    shorter = spark.read.parquet(path)
    frequent = frequent_runs(shorter, least)
    for size in range(2, WORD_DEPTH + 2):
        counted, weighed = scratch_path(spark, f"counts-of-{size}"), scratch_path(spark, f"runs-of-{size}")
        count_runs(documents, size, shorter, frequent, buckets).write.parquet(counted)
        runs = spark.read.parquet(counted)
        escapes = frequent_escapes(runs, frequent)
        weigh_runs(runs, shorter, frequent, escapes, buckets).write.partitionBy("kind").parquet(weighed)
        remove_scratch(spark, counted)
        remove_scratch(spark, path)
        found = spark.read.schema("bucket long, data binary, kind string").parquet(weighed)
        shorter, path = found.where("kind = 'runs'").drop("kind"), f"{weighed}/kind=runs"
        kept = ~np.isnan(escapes)
        if size > 2:
            often.append((frequent.codes, frequent.gain, np.where(kept, np.log10(escapes), 0)))
        model += [found.where("kind = 'model'").drop("kind"), spark.createDataFrame(
            packets.table(deal_model(frequent.codes[kept], buckets, leave=np.log10(escapes[kept]))), "bucket long, data binary")]
        frequent = frequent_runs(shorter, least)
    remove_scratch(spark, path)
    often.append((frequent.codes, frequent.gain, np.zeros(len(frequent.codes))))
    codes, gains, leaves = (np.concatenate(parts) for parts in zip(*often))
    order = np.argsort(codes)
    return reduce(DataFrame.union, model), [codes[order], gains[order], leaves[order]]


def context_leaves(model: DataFrame) -> DataFrame:
    """Code and leave of every kept context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, _, _, leaves = packets.join(batch["data"], *MODEL.values())
            kept = leaves < 0
            yield pa.record_batch([codes[kept].view(np.int64), leaves[kept].astype(float)], ["code", "leave"])

    return model.select("data").mapInArrow(run, "code long, leave double")


def word_chances(words: DataFrame, tree: SuffixTree, spelt: float, all_counts: float) -> DataFrame:
    """Code, n and chance without context of every word: its count, and its share of ``spelt`` further counts by spelling."""
    shared = words.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in packets.gather(batches, _SPELLED_WORDS):
            data, offsets = textarrays.utf8(found["word"])
            spelled = shared.value.score(data, offsets[:-1], np.diff(offsets))
            chance = (found["n"].to_numpy() + spelt * 10.0 ** spelled) / all_counts
            yield from found.select(["code", "n"]).append_column("chance", pa.array(chance)).to_batches()

    return words.where("word != ''").select("code", "word", "n").mapInArrow(run, "code long, n long, chance double")


def score_texts(spark: SparkSession, documents: DataFrame, known: Column) -> DataFrame:
    """One row per document, after learning from those for which ``known`` holds.

    Columns: doc_id, n_tokens (words and one end), n_known (tokens that the training
    texts hold), train_tokens, base_score (log10 probability under add-one word
    frequencies) and score (log10 probability under the trees). A null text counts as
    empty, which is its end token alone. Repeated rows are each scored.
    """
    with settings(spark, SETTINGS):
        return _score_texts(spark, documents, documents.where(known))


def _score_texts(spark: SparkSession, documents: DataFrame, training: DataFrame) -> DataFrame:
    path = scratch_path(spark, "word-counts")
    count_words(training).write.parquet(path)
    words = spark.read.parquet(path)
    total, distinct, ends = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == "", F.col("n"))), F.lit(0))).first()
    least = max(2, FREQUENT_SHARE * total)
    buckets = 1 + total // BUCKET_TOKENS
    # A word's own chance: its count, and as many further counts as there are distinct words, dealt by spelling.
    spelt = float(max(distinct, 1))
    all_counts = total - ends + spelt
    ending, going = np.log10((ends + 0.5) / (total + 1)), np.log10((total - ends + 0.5) / (total + 1))
    tree = fit_tree(spark, words)
    chances_path = scratch_path(spark, "word-chances")
    word_chances(words, tree, spelt, all_counts).write.parquet(chances_path)
    remove_scratch(spark, path)
    words = spark.read.parquet(chances_path)
    contexts, often = grow_contexts(spark, training, words, total, buckets)
    marks = packets.mark_codes(contexts, *MODEL.values())
    frequent = words.where(F.col("n") >= least).join(context_leaves(contexts), "code", "left").select(
        "code", "n", F.log10("chance").alias("alone"), F.coalesce("leave", F.lit(0.0)).alias("leave")).toArrow()
    order = np.argsort(frequent["code"].to_numpy())
    shared = spark.sparkContext.broadcast((tree, marks, often, *(frequent[part].to_numpy()[order] for part in ("code", "n", "alone", "leave"))))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, marks, (often, often_gains, often_leaves), codes, counts, chances, leaves = shared.value
        key = TaskContext.get().partitionId() << 33
        spelt_before, scores_before = np.zeros(0, np.uint64), np.zeros(0)  # the words of the last batch, many of which come again
        for batch in textarrays.pieces(batches, "text", 6_000_000):
            data, starts, stops, hashes, bounds = _words(batch)
            order, first = packets.groups(hashes)
            word = np.zeros(len(order), np.int64)
            word[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(order)))
            first = order[first]
            at, common = packets.look_up(codes, hashes[first])
            seen, alone, leave = (packets.fetch(part, at, common) for part in (counts, chances, leaves))
            rare_words = hashes[first[~common]].view(np.uint64)
            at, again = packets.look_up(spelt_before, rare_words)
            scores = packets.fetch(scores_before, at, again)
            fresh = first[~common][~again]
            scores[~again] = tree.score(data, starts[fresh], (stops - starts)[fresh])
            spelt_before, scores_before = rare_words, scores
            spelled = np.zeros(len(first))
            spelled[~common] = scores
            last = np.zeros(len(word), bool)  # words with no other one after them
            last[bounds[1:][np.diff(bounds) > 0] - 1] = True
            rows = batch.num_rows
            row = np.repeat(np.arange(rows, dtype=np.uint32), np.diff(bounds))
            score = np.bincount(row, alone[word] + leave[word] * ~last + going, rows) + ending
            rare = np.flatnonzero(~common[word])
            places, asked, spellings = [rare.astype(np.uint32)], [hashes[rare]], spelled[word[rare]].astype(np.float32)
            for place, run_codes, _, _ in _grams_of_words(hashes, bounds, 2, WORD_DEPTH + 1):
                there = packets.marked(marks, run_codes)
                place, run_codes = place[there], run_codes[there]
                at, here = packets.look_up(often, run_codes.view(np.uint64))
                at, found = at[here], place[here]
                score += np.bincount(row[found], often_gains[at] + often_leaves[at] * ~last[found], rows)
                places.append(place[~here].astype(np.uint32))
                asked.append(run_codes[~here])
            sent = [(key % buckets, packets.pack(
                np.arange(rows, dtype=np.uint32), np.diff(bounds) + 1,
                np.bincount(row, common[word], rows).astype(np.int64) + int(ends > 0),
                np.bincount(row, np.log10(seen + 1.0)[word], rows) + np.log10(ends + 1.0), score))]
            del data, starts, stops, hashes, order, word, place, run_codes, at, here, found  # what follows takes the most memory
            places, asked = np.concatenate(places), np.concatenate(asked).view(np.uint64)
            sent += _requests(asked, places, row, last, spellings, buckets)
            yield pa.record_batch({
                "bucket": pa.array([bucket for bucket, _ in sent]), "batch": pa.array(np.full(len(sent), key)),
                # The ids of the texts go with the first row alone.
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, *[rows] * len(sent)], pa.int32()), batch.column("doc_id")),
                "data": pa.array([data for _, data in sent], pa.binary())})
            key += 1

    def answer(requests: pa.Table, model: pa.Table) -> pa.Table:
        codes, counts, gains, leaves = _merge_model(model)
        answers = []
        for doc_ids, data in zip(requests["doc_ids"], requests["data"]):  # a batch's own sums pass through
            if len(doc_ids):
                answers.append(data.as_py())
                continue
            asked, many, row, times, lasts, spelled = packets.unpack(data.as_py(), np.uint64, np.uint32, np.uint32, np.uint32, np.uint32, np.float32)
            at, found = packets.look_up(codes, np.cumsum(asked))
            n, gain, leave = (packets.fetch(part, at, found) for part in (counts, gains, leaves))
            # The chance of a rare word without context; in logarithms where only its spelling counts, as that can be tiny.
            word = np.flatnonzero(~np.isnan(spelled))
            seen, spelled = n[word], spelled[word].astype(float)
            gain[word] += np.where(seen > 0, np.log10(np.maximum(seen, 1) + spelt * 10.0 ** spelled), spelled + np.log10(spelt)) - np.log10(all_counts)
            there = np.flatnonzero(np.bincount(row))
            score = np.bincount(row, times * np.repeat(gain, many) + (times - lasts) * np.repeat(leave, many))[there]
            known = np.flatnonzero(np.repeat(n > 0, many))
            n, row, times = np.repeat(n, many)[known], row[known], times[known]
            sums = [np.bincount(row, part, there[-1] + 1)[there] for part in (times, times * np.log10(n + 1.0))] + [score]
            answers.append(packets.pack(there.astype(np.uint32), np.zeros(len(there), np.int64), sums[0].astype(np.int64), *sums[1:]))
        return requests.select(["batch", "doc_ids"]).append_column("data", pa.array(answers, pa.binary()))

    def add_up(answers: pa.Table) -> pa.Table:
        doc_ids = answers["doc_ids"].combine_chunks().flatten()
        sums = [np.zeros(len(doc_ids), kind) for kind in (np.int64, np.int64, float, float)]
        for data in answers["data"]:
            row, *parts = packets.unpack(data.as_py(), np.uint32, np.int64, np.int64, float, float)
            for whole, part in zip(sums, parts):
                whole[row] += part
        return pa.table([doc_ids, *sums], ["doc_id", "n_tokens", "n_known", "base", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    model = deal_rows(words.where(F.col("n") < least).select("code", "n"), buckets, MODEL).union(contexts)
    requests = documents.select("doc_id", "text").mapInArrow(ask, f"bucket long, batch long, doc_ids array<{kind}>, data binary")
    scored = requests.groupBy("bucket").cogroup(model.groupBy("bucket")).applyInArrow(
        answer, f"batch long, doc_ids array<{kind}>, data binary").groupBy("batch").applyInArrow(
        add_up, f"doc_id {kind}, n_tokens long, n_known long, base double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), (
        F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), "score")


def _requests(codes: np.ndarray, places: np.ndarray, row: np.ndarray, last: np.ndarray, spelled: np.ndarray,
              buckets: int) -> Iterator[tuple[int, bytes]]:
    """What a batch asks of each bucket: its distinct codes, and how often each of its texts holds them, in all and as its last words.

    The first codes are those of words, with their scores by spelling in ``spelled``; runs get NaN.
    """
    order = packets.sorting_order(codes)
    codes, places = codes[order], places[order]
    rows = row[places]
    new_code = np.diff(codes, prepend=~codes[:1]) != 0
    entry = np.flatnonzero(new_code | (np.diff(rows, prepend=rows[:1]) != 0))
    if not len(entry):
        return
    times = np.diff(entry, append=len(codes)).astype(np.uint32)
    lasts = np.add.reduceat(last[places], entry, dtype=np.uint32)
    first = np.flatnonzero(new_code[entry])
    ends = np.append(first, len(entry))
    codes, rows = codes[entry[first]], rows[entry]
    spelled = np.append(spelled, np.float32(np.nan))[np.minimum(order[entry[first]], len(spelled))]
    for bucket, where in packets.by_bucket(codes, buckets):
        inside = slice(ends[where.start], ends[where.stop])
        yield bucket, packets.pack(
            packets.steps(codes[where]), np.diff(ends[where.start:where.stop + 1]).astype(np.uint32),
            rows[inside], times[inside], lasts[inside], spelled[where])


def _merge_model(model: pa.Table) -> list[np.ndarray]:
    """Sorted codes of a bucket with their n, gain and leave; a run can be a context as well."""
    codes, *parts = packets.join(model["data"], *MODEL.values())
    order, first = packets.groups(codes)
    if not len(first):
        return [codes, np.zeros(0, np.int64), np.zeros(0), np.zeros(0)]
    return [codes[order[first]], *(np.add.reduceat(part[order], first, dtype=kind) for part, kind in zip(parts, (np.int64, float, float)))]


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learnt from the six sevenths that aren't held out."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    held_out = in_fold(F.col("doc_id"), 7, 2)
    return score_texts(spark, documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
