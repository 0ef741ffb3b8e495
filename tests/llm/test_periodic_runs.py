"""Periodic runs against every period tried one by one, on sequences made up here."""

import random
import re

import numpy as np
import pytest

from hourcast.llm import periodic_runs

LEAST = periodic_runs.LEAST_LENGTH


def all_runs(words):
    """(start, length, period) of every run, by trying each period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(LEAST, 2 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(words, runs):
    dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in dropped)


def found(words):
    codes = np.array(words, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    return sorted(zip(*(part.tolist() for part in periodic_runs.find(codes))))


@pytest.mark.parametrize("seed", range(8))
def test_runs_of_nested_repeats(seed):
    draw = random.Random(seed)
    for _ in range(150):
        letters = draw.choice([1, 2, 2, 3])
        words = [draw.randrange(letters) for _ in range(draw.randint(0, 8))]
        for _ in range(draw.randint(1, 4)):
            words = (words * draw.randint(1, 4) + words[:draw.randint(0, len(words))])[:200] + [draw.randrange(letters)]
        assert found(words) == all_runs(words)


@pytest.mark.parametrize("words", [
    ([0, 1] * 20 + [0]) * 2 + [1, 0] * 9,  # stretches of period 2 that meet out of step give a run for every odd length
    ([0, 1, 2] * 12 + [0]) * 3,
    [0] * 40 + [1] + [0] * 40,
    list(range(9)) * 2 + [5] + list(range(9)) * 2,
])
def test_progressions_that_meet(words):
    assert found(words) == all_runs(words)


def test_one_word_over_and_over_is_one_run():
    assert found([7] * 300_000) == [(0, 300_000, 1)]


def test_runs_of_documents(spark):
    refrain = "la la lo "
    texts = [None, "", " \n", "one", "no\tno \n" * 8, "x  y z " * 5 + "and ñ 日本 end", "Start " + refrain * 6 + "then " + refrain * 4 + "end",
             refrain * 6, refrain * 6, "plain words that never come twice", "w " * 5000]
    rows = spark.createDataFrame([(at, text, "clash", 1) for at, text in enumerate(texts)], "doc_id long, text string, runs string, start int")
    result = {row.doc_id: row for row in periodic_runs.find_runs(rows).collect()}
    assert len(result) == len(texts)
    for at, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        assert [tuple(run) for run in result[at].runs] == runs
        assert (result[at].n_words, result[at].collapsed) == (len(words), collapse(words, runs))
    assert periodic_runs.find_runs(rows.limit(0)).count() == 0
