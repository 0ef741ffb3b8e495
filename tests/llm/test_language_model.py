import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hourcast.llm import language_model
from hourcast.session import settings


def test_scores_equal_a_tree_kept_in_dictionaries(spark):
    draw = random.Random(11)
    phrases = ["the old red fox runs home", "the old grey fox sleeps", "one wet red fox runs off", "red then comes snow", "blue then comes rain"]
    texts = [" ".join(draw.choice([*phrases, "stone", "the", "fox"]) for _ in range(6)) for _ in range(90)] + ["", "the old unseen fox runs", "rain"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    training = documents.where("doc_id < 80")
    found = {row["doc_id"]: row["score"] for row in language_model.score_texts(spark, documents, documents["doc_id"] < 80).collect()}

    learnt = [text.split() for text in texts[:80]]
    counts = Counter(tuple(words[at:at + size]) for words in learnt for size in range(1, 5) for at in range(len(words) - size + 1))
    kinds = sum(len(run) == 1 for run in counts) + 1
    in_all = sum(map(len, learnt))
    spelling = language_model.fit_tree(spark, language_model.count_words(training))

    def alone(word):
        letters = np.frombuffer(word.encode(), np.uint8)
        spelled = spelling.score(letters, np.array([0]), np.array([len(letters)]))[0]
        return (counts[word,] + kinds * 10.0 ** spelled) / (in_all + kinds)

    chance = {run: alone(run[0]) for run in counts if len(run) == 1}
    escape = {}
    for size in (2, 3, 4):
        followers = defaultdict(list)
        for run, n in counts.items():
            if len(run) == size and n > 1:
                followers[run[:-1]].append(run)
        for context, runs in followers.items():
            seen, held = counts[context], sum(counts[run] for run in runs)
            divergence = sum(counts[run] * math.log(counts[run] / seen / chance[run[1:]]) for run in runs)
            if seen > held:
                expected = sum(chance[run[1:]] for run in runs)
                divergence += (seen - held) * math.log((seen - held) / seen / max(1 - expected, 1e-12))
            if divergence >= language_model.LEAST_DIVERGENCE:
                escape[context] = (seen - held + len(runs)) / seen
            for run in runs:
                chance[run] = escape.get(context, 1) * chance[run[1:]] + (context in escape) * (counts[run] - 1) / seen

    def after(context, word):
        if not context:
            return alone(word)
        return chance[(*context, word)] if counts[(*context, word)] > 1 else escape.get(context, 1) * after(context[1:], word)

    assert {len(context) for context in escape} == {1, 2, 3}
    tokens = in_all + 80
    for at, text in enumerate(texts):
        words = text.split()
        score = math.log10(80.5 / (tokens + 1)) + sum(
            math.log10(after(tuple(words[max(0, place - 3):place]), word) * (in_all + 0.5) / (tokens + 1)) for place, word in enumerate(words))
        assert found[at] == pytest.approx(score, rel=1e-5)


def test_scores_do_not_depend_on_how_texts_are_batched(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["the", "red", "fox", "snow", f"stone{draw.randrange(30)}"]) for _ in range(9)) for _ in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = []
    for rows in ("10000", "4"):
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows}):
            scored = language_model.score_texts(spark, documents, documents["doc_id"] % 3 > 0)
            found.append({row["doc_id"]: row["score"] for row in scored.collect()})
    assert found[0] == pytest.approx(found[1], rel=1e-6)
