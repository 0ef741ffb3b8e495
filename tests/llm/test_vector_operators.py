"""Vector compression and approximate search against brute force, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm import vector_codes, vector_search
from hourcast.llm.vectors import finite_vectors


def table(spark, ids, values, kind):
    return spark.createDataFrame([(int(key), row.tolist(), "clash") for key, row in zip(ids, values)], f"vec_id long, values array<{kind}>, note string")


def lloyd(values, cuts, entries, rounds):
    book = values[:entries].copy()
    for number in range(rounds + 1):
        squares = [((values[:, None, cut] - book[None, :, cut]) ** 2).sum(2) for cut in cuts]
        codes = np.stack([part.argmin(1) for part in squares], 1)
        if number == rounds:
            return codes, sum(part.min(1) for part in squares), book
        moved = book.copy()
        for place, cut in enumerate(cuts):
            for entry in set(codes[:, place].tolist()):
                members = values[codes[:, place] == entry, cut]
                moved[entry, cut] = members.sum(0) // len(members)
        book = moved


@pytest.mark.parametrize("count, width, spread", [(700, 8, 40), (300, 10, 3), (5, 8, 100), (64, 3, 1 << 24)])
def test_codes_equal_plain_rounds(spark, count, width, spread):
    values = np.random.default_rng(count).integers(-spread, spread, (count, width))
    values[count // 2:] += spread  # two groups, and repeated rows
    values[-3:] = values[0]
    coded, book, cuts = vector_codes.compress(table(spark, range(count), values, "long"), parts=3, entries=16, rounds=3)
    codes, error, expected = lloyd(values, cuts, 16, 3)
    rows = coded.orderBy("vec_id").collect()
    assert np.array_equal(book, expected)
    assert [row.code for row in rows] == codes.tolist()
    assert [row.error for row in rows] == error.tolist()
    assert rows[0].note == "clash"


def test_bounds_spare_scans():
    draw = np.random.default_rng(1)
    centres = draw.integers(-1000, 1000, (16, 4))
    parts = centres[draw.integers(0, 16, 4000)] + draw.integers(-20, 20, (4000, 4))
    history = [centres.copy()]
    state = [np.zeros(4000, np.int64), np.zeros(4000), np.full(4000, -1), np.zeros(4000), np.full(4000, -1)]
    assert vector_codes.assign(parts, history, *state) == 4000
    for _ in range(3):
        history.append(history[-1] + draw.integers(-3, 4, (16, 4)))
        assert vector_codes.assign(parts, history, *state) < 40
        assert np.array_equal(state[0], ((parts[:, None] - history[-1]) ** 2).sum(2).argmin(1))


def test_codes_of_an_empty_table(spark):
    coded, book, _ = vector_codes.compress(table(spark, [], [], "long"))
    assert coded.count() == 0 and len(book) == 0


def test_only_whole_vectors_of_full_length_stay(spark):
    rows = spark.createDataFrame(
        [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []), (7, [1.0]), (None, [1.0, 2.0]), (8, [0.0, 0.0])],
        "vec_id long, embedding array<double>")
    assert {row.vec_id for row in finite_vectors(rows, "vec_id", "embedding").collect()} == {1, 8}
    assert finite_vectors(rows.limit(0), "vec_id", "embedding").count() == 0


def best_by_cosine(ids, values, query, k):
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    scores = np.round(unit @ unit[query], 12)
    others = np.flatnonzero(ids != ids[query])
    return ids[others[np.lexsort((ids[others], -scores[others]))[:k]]].tolist()


def search(spark, ids, values, queries, k=5):
    stored = table(spark, ids, values, "double")
    found = vector_search.nearest(stored, stored.where(F.col("vec_id").isin([int(ids[query]) for query in queries])), k)
    result = {int(ids[query]): [] for query in queries}
    for row in found.orderBy("query_id", "rank").collect():
        result[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(result[row.query_id])
    return result


def test_search_finds_nine_in_ten_with_many_lists(spark):
    draw = np.random.default_rng(3)
    values = draw.normal(size=(6000, 24)) + 2 * draw.normal(size=(30, 24))[draw.integers(0, 30, 6000)]
    ids = draw.permutation(6000) + 10
    queries = list(range(0, 6000, 60))
    found = search(spark, ids, values, queries)
    hits = sum(len({key for key, _ in found[int(ids[query])]} & set(best_by_cosine(ids, values, query, 5))) for query in queries)
    assert hits >= 0.9 * 5 * len(queries)
    for query in queries:
        for key, score in found[int(ids[query])]:
            other = values[np.flatnonzero(ids == key)[0]]
            assert score == pytest.approx(other @ values[query] / np.linalg.norm(other) / np.linalg.norm(values[query]), abs=1e-12)


def test_copies_go_by_id_and_small_tables_are_whole(spark):
    draw = np.random.default_rng(4)
    values = np.concatenate([np.tile(draw.normal(size=8), (900, 1)), draw.normal(size=(300, 8))])
    ids = draw.permutation(1200)
    found = search(spark, ids, values, [0, 1000])
    assert [key for key, _ in found[int(ids[0])]] == sorted(set(ids[:900].tolist()) - {int(ids[0])})[:5]
    assert [key for key, _ in found[int(ids[1000])]] == best_by_cosine(ids, values, 1000, 5)
    few = search(spark, np.arange(3), np.eye(3) + 0.5, [0])
    assert [key for key, _ in few[0]] == [1, 2]
    assert vector_search.nearest(table(spark, [], [], "double"), table(spark, [], [], "double")).count() == 0


def test_hopeless_vectors_are_given_up_early():
    """With a reach that few vectors come near, most fail the test on their first columns."""
    draw = np.random.default_rng(5)
    values = draw.normal(size=(4000, 64))
    index = vector_search.fit(values, np.arange(4000), 4, 5)
    unit = vector_search.to_unit(values)
    turned = unit @ index.rotation
    partial = ((turned[1:, :16] - turned[0, :16]) ** 2).sum(1)
    near = values[:1] + 0.2 * draw.normal(size=(50, 64))
    reach = np.sort(((vector_search.to_unit(near) - unit[0]) ** 2).sum(1))[4:5]
    assert (partial <= vector_search._limit(reach, 16, 64)).mean() < 0.01
    ids = np.arange(4050)
    (query, found, _), = vector_search.scan(index, np.concatenate([values, near]), ids, values[:1], ids[:1], reach, 5)
    assert found.tolist() == best_by_cosine(ids, np.concatenate([values, near]), 0, 5)
