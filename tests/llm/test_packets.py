import numpy as np

from hourcast.llm import language_model, packets


def test_packing_gives_back_every_array():
    arrays = [np.array([3, 1 << 63, 2**64 - 1], np.uint64), np.zeros(0, np.uint32), np.array([-1.5, np.nan]), np.array([-7], np.int64)]
    found = packets.unpack(packets.pack(*arrays), np.uint64, np.uint32, float, np.int64)
    for before, after in zip(arrays, found):
        np.testing.assert_array_equal(before, after)
    np.testing.assert_array_equal(np.cumsum(packets.steps(arrays[0])), arrays[0])


def test_buckets_split_sorted_codes_without_gaps():
    codes = np.sort(np.random.default_rng(5).integers(0, 2**64, 500, dtype=np.uint64))
    for buckets in (1, 7, 1000):
        found = list(packets.by_bucket(codes, buckets))
        assert np.concatenate([codes[where] for _, where in found]).tolist() == codes.tolist()
        assert [bucket for bucket, _ in found] == sorted({int(code >> np.uint64(32)) * buckets >> 32 for code in codes})
    assert list(packets.by_bucket(codes[:0], 3)) == []


def test_marks_miss_no_code(spark):
    codes = np.array([0, 1, -1, 1 << 62, -(1 << 63), 12345678901234], np.int64)
    marks = packets.mark_codes(spark.createDataFrame([(int(code),) for code in codes], "code long"))
    assert packets.marked(marks, codes).all()
    assert not packets.marked(marks, np.array([1 << 50, 1 << 61], np.int64)).any()


def test_runs_are_counted_alike_in_any_number_of_buckets(spark):
    documents = spark.createDataFrame([("a b c a b",), ("b c",), (None,), ("",), ("x",), ("a b",)], "text string").repartition(3)
    words = language_model.count_words(documents).where("word != ''")
    code = {row["word"]: row["code"] for row in words.collect()}
    expected = {(code["a"], code["b"]): (3, 0.25), (code["b"], code["c"]): (2, 0.25)}
    for buckets in (1, 5):
        dealt = language_model.deal_rows(words.where("n > 1").selectExpr("code", "n", "0.25D chance"), buckets, language_model.RUN)
        for least in (2, 4, 100):
            frequent = language_model.frequent_runs(dealt, least)
            found = {}
            for row in language_model.count_runs(documents, 2, dealt, frequent, buckets).collect():
                codes, context, counts, prior = packets.unpack(row["data"], np.uint64, np.uint64, np.int64, np.float32)
                context = packets.restore(context, frequent.codes)
                found |= dict(zip(zip(np.cumsum(codes).tolist(), context.view(np.int64).tolist()), zip(counts.tolist(), prior.tolist())))
            joined = {(int(language_model._join(*np.array(pair)[:, None].view(np.uint64))[0]), pair[0]): value for pair, value in expected.items()}
            assert found == joined


def test_hashes_sort_by_value_and_then_by_place():
    draw = np.random.default_rng(3)
    near = (np.uint64(1) << np.uint64(63)) + draw.integers(0, 40, 300, dtype=np.uint64)  # they differ in their lowest bits alone
    for codes in (draw.integers(0, 2**64, 500, dtype=np.uint64), np.concatenate([near, near[::-1]]), near[:1], near[:0]):
        np.testing.assert_array_equal(packets.sorting_order(codes), np.argsort(codes, kind="stable"))


def test_packets_are_marked_like_their_codes(spark):
    codes = np.random.default_rng(8).integers(0, 2**64, 400, dtype=np.uint64)
    rows = spark.createDataFrame([(code,) for code in codes.view(np.int64).tolist()], "code long").repartition(3)
    dealt = language_model.deal_rows(rows, 5, language_model.MODEL)
    np.testing.assert_array_equal(packets.mark_codes(dealt, *language_model.MODEL.values()), packets.mark_codes(rows))
