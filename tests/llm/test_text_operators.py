"""Text operators against brute force, round trips and held-out accuracy, on rows made up here."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from hourcast.llm import (
    decontamination,
    language_model,
    languages,
    near_duplicates,
    piece_encoding,
    piece_model,
    quality,
    secrets,
    textarrays,
    token_counts,
    top_k,
    toxicity,
)
from hourcast.llm.components import connected_components

ODD_TEXTS = [None, "", " ", "\n\n", "a", "A  b\tc\n", "é ñ 日本 🎉", "x" * 5000, "word " * 3000, "same text here again now", "same text here again now"]
SCHEMA = "doc_id long, text string, score double, held_out string, `key` int"


def rows_of(spark, texts, start=1):
    """Documents with further columns whose names clash with those that operators add."""
    return spark.createDataFrame([(start + at, text, None, None, None) for at, text in enumerate(texts)], SCHEMA)


def prose(seed, words, vocabulary):
    draw = random.Random(seed)
    return " ".join(draw.choice(vocabulary) for _ in range(words))


ENGLISH = "the river ran past old stone houses where people kept small gardens and watched boats move slowly".split()
SPANISH = "el río pasaba junto a las casas donde la gente cuidaba jardines pequeños y miraba los barcos".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_and_hashes_do_not_depend_on_the_batch():
    texts = pa.array(ODD_TEXTS + ["Hello  big world"])
    data, offsets = textarrays.utf8(texts)
    starts, ends, bounds = textarrays.word_spans(data, offsets)
    found = [bytes(data[a:b]).decode() for a, b in zip(starts, ends)]
    assert found == [word for text in texts.to_pylist() for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    assert bounds[-1] == len(found)
    codes = textarrays.span_hashes(data, starts, ends)
    assert len(set(codes.tolist())) == len(set(found))
    part, cut = textarrays.utf8(texts.slice(5, 3))
    begins, stops, _ = textarrays.word_spans(part, cut)
    assert textarrays.span_hashes(part, begins, stops).tolist() == codes[bounds[5]:bounds[8]].tolist()


def test_quality_separates_held_out_documents(spark):
    good = ["\n".join(prose(seed * 9 + line, 12, ENGLISH) + "." for line in range(4)) for seed in range(60)]
    bad = ["\n".join(" ".join(f"{word}###" for word in prose(seed * 7 + line, 9, ENGLISH).split()) for line in range(4))
           + "\n" + prose(seed, 10, ENGLISH) for seed in range(60)]
    documents = rows_of(spark, good + bad)
    labels = spark.createDataFrame([(at + 1, int(at < 60)) for at in range(120)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    field = quality.fit(documents, labels.where("doc_id % 3 != 0 or doc_id is null"))
    scores = {row["doc_id"]: row["score"] for row in quality.score(documents, field).collect()}
    held = [at for at in scores if at % 3 == 0]
    assert all((scores[at] >= 0.3) == (at <= 60) for at in held)
    odd = quality.score(rows_of(spark, ODD_TEXTS), field).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= row["score"] <= 1 for row in odd)
    kept = quality.keep_good(documents, field)
    assert kept.columns == documents.columns and 55 <= kept.count() <= 62


def test_line_marginals_equal_those_of_all_labellings():
    draw = np.random.default_rng(3)
    emission, moves = draw.normal(size=6), draw.normal(size=(2, 2))
    bounds = np.array([0, 4, 4, 6])
    odds = sum(quality.messages(emission, moves, bounds))
    for begin, end in ((0, 4), (4, 6)):
        weight = np.zeros((end - begin, 2))
        for code in range(1 << (end - begin)):
            labels = [code >> place & 1 for place in range(end - begin)]
            value = math.exp(sum(emission[begin + place] * label for place, label in enumerate(labels))
                             + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
            for place, label in enumerate(labels):
                weight[place, label] += value
        assert np.allclose(odds[begin:end], np.log(weight[:, 1] / weight[:, 0]))


def test_toxicity_separates_held_out_documents(spark):
    # Insults made up for the test.
    insults = ["blockhead", "nitwitted", "wretchling"]
    draw = random.Random(4)
    texts = []
    for seed in range(300):
        words = prose(seed, 60, ENGLISH).split()
        if seed % 2:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(insults))
        texts.append(" ".join(words))
    documents = rows_of(spark, texts, 0)
    labels = spark.createDataFrame([(at, at % 2) for at in range(300)], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels.where("doc_id % 5 != 0"))
    scores = {row["doc_id"]: row["score"] for row in toxicity.score(documents, model).collect()}
    assert np.mean([(scores[at] >= 0.5) == (at % 2 == 1) for at in range(0, 300, 5)]) > 0.95
    odd = toxicity.score(rows_of(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(row["score"] < 0.5 for row in odd)


def test_languages_of_plain_and_mixed_documents(spark):
    texts = [prose(seed, 40, ENGLISH if seed % 2 else SPANISH) for seed in range(60)]
    texts += [prose(1, 60, ENGLISH) + " " + prose(2, 40, SPANISH), None, "", "123 456"]
    names = [("en" if seed % 2 else "es") for seed in range(60)] + [None] * 4
    documents = spark.createDataFrame(list(zip(range(64), texts, names)), "doc_id long, text string, lang string")
    model = languages.fit(documents, documents["doc_id"] % 4 != 2)
    found = {row["doc_id"]: row for row in languages.identify(documents, model).collect()}
    assert all(found[at]["lang_pred"] == names[at] for at in range(60))
    shares = dict(zip(found[60]["languages"], found[60]["shares"]))
    assert 0.5 < shares["en"] < 0.7 and abs(sum(shares.values()) - 1) < 1e-6
    assert [(found[at]["lang_pred"], found[at]["score"]) for at in (61, 62, 63)] == [("und", 0.0)] * 3


def test_contamination_finds_edited_items_and_leaves_clean_documents(spark):
    vocabulary = [f"w{at}" for at in range(400)]
    items = [prose(100 + at, 15 + at, vocabulary) for at in range(20)]
    draw = random.Random(8)
    texts = []
    for at, item in enumerate(items):
        words = item.split()
        for _ in range(at % 3):
            words[draw.randrange(len(words))] = "changed"
        texts.append(prose(at, 50, vocabulary) + ", " + " ".join(words).upper() + "! " + prose(at + 50, 50, vocabulary))
    documents = rows_of(spark, texts + [prose(at + 900, 200, vocabulary) for at in range(20)] + ODD_TEXTS)
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(99, None), (98, ""), (97, "w1 w2")], "item_id long, text string")
    found = decontamination.find_passages(documents, benchmark).collect()
    assert {(row["doc_id"], row["item_id"]) for row in found} == {(at + 1, at) for at in range(20)}
    row = next(row for row in found if row["item_id"] == 3)
    assert texts[3].encode()[row["start"]:row["end"]].decode().lower() == items[3]
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == list(range(21, 41 + len(ODD_TEXTS)))


def test_closest_stretch_equals_the_plain_recurrence():
    draw = random.Random(5)
    for _ in range(60):
        item = [draw.randrange(4) for _ in range(draw.randrange(1, 8))]
        words = [draw.randrange(4) for _ in range(draw.randrange(1, 14))]
        row = [0] * (len(words) + 1)
        for word in item:
            new = [row[0] + 1]
            for at, other in enumerate(words):
                new.append(min(row[at] + (word != other), row[at + 1] + 1, new[at] + 1))
            row = new
        assert decontamination.closest_stretch(np.array(item), np.array(words))[0] == min(row)


@pytest.fixture(scope="module")
def unigram():
    """A small model made up for the test, as the library reads it and as this package does."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, True
    proto.normalizer_spec.name, proto.normalizer_spec.add_dummy_prefix = "identity", True
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.pieces.add(piece="<unk>", type=2)
    for value in range(256):
        proto.pieces.add(piece=f"<0x{value:02X}>", type=6)
    draw = random.Random(2)
    pieces = {"▁", *"abcdefgh", *("".join(draw.choices("▁abcdefgh", k=1) + draw.choices("abcdefgh", k=draw.randrange(1, 4))) for _ in range(150))}
    for piece in sorted(pieces):
        proto.pieces.add(piece=piece, score=-draw.uniform(1, 9) - (4 if len(piece) == 1 else 0), type=1)
    content = proto.SerializeToString()
    return sentencepiece.SentencePieceProcessor(model_proto=content), piece_model.parse(content)


def test_pieces_equal_those_of_the_library(spark, unigram):
    library, model = unigram
    draw = random.Random(6)
    texts = ["".join(draw.choice("abcdefgh  ") for _ in range(draw.randrange(60))) for _ in range(300)] + ["abz é", "x", "ab  cd "]
    documents = rows_of(spark, texts)
    found = {row["doc_id"]: row for row in piece_encoding.decode(piece_encoding.encode(documents, model), model).collect()}
    for at, text in enumerate(texts):
        ids, expected = found[at + 1]["pieces"], library.encode(text)
        # Pieces of equal total score may come in another order.
        assert sum(map(library.get_score, ids)) == pytest.approx(sum(map(library.get_score, expected)))
        assert sorted(ids) == sorted(expected) and found[at + 1]["decoded"] == text


def test_stored_model_decodes_and_counts_like_the_library(spark):
    model = piece_model.load()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(7)
    texts = [text for text in ODD_TEXTS if text] + [" " * 700, " " * 701 + "the", "a" * 3000, "<s> </s> <0x0A>", "\u0000 ="]
    texts += ["".join(draw.choice("  etaoinshrdlu.,=-\né1") for _ in range(80)) for _ in range(300)]
    documents = rows_of(spark, [None, "", *texts])
    counts = {row["doc_id"]: (row["n_bytes"], row["n_tokens"]) for row in token_counts.count_tokens(documents, model).collect()}
    decoded = {row["doc_id"]: row["decoded"] for row in piece_encoding.decode(piece_encoding.encode(documents, model), model).collect()}
    assert counts[1] == counts[2] == (0, 0)
    for at, text in enumerate(texts):
        assert counts[at + 3] == (len(text.encode()), len(library.encode(text)))
        assert decoded[at + 3] == text


def test_top_k_equals_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", 64)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 4)
    draw = np.random.default_rng(1)
    vectors = draw.integers(-6, 7, (400, 8))
    vectors[100:160] = vectors[50]
    rows = spark.createDataFrame([(at, [int(x) for x in row]) for at, row in enumerate(vectors)] + [(900, None)], "vec_id long, values array<long>")
    found = top_k.nearest(rows, rows.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    expected = []
    for query in range(0, 400, 50):
        score = vectors @ vectors[query]
        best = [at for at in np.lexsort((np.arange(400), -score)) if at != query][:5]
        expected += [(query, rank + 1, int(at), int(score[at])) for rank, at in enumerate(best)]
    assert [tuple(row) for row in found] == expected
    assert top_k.nearest(rows.limit(0), rows, 5).count() == 0


def base_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN[4:], text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_reading_stops_early_where_few_dimensions_weigh():
    draw = np.random.default_rng(8)
    vectors = draw.integers(-3, 4, (2000, 8))
    vectors[:, 0] = np.sort(draw.exponential(400, 2000)).astype(int)
    queries, ids, depths = vectors[::40], np.arange(2000), {}
    found = collections.defaultdict(list)
    for query, vector, score in top_k._block_best(queries, ids[::40], vectors, ids, 5, depths):
        found[query].append((-score, vector))
    for at, query in enumerate(queries):
        scores = vectors @ query
        assert sorted(found[40 * at]) == sorted((-int(score), key) for key, score in enumerate(scores) if key != 40 * at)[:5]
    assert sum(depth < 1 for depth in depths.values()) > 0.9 * len(queries)


def test_secret_spans_and_masks(spark):
    # All credentials here are made up for the test.
    texts = [None, "", "é password = 'hunter22' and token:abc", "secret=token:abcdef12 API_KEY: zzzzzz", "AKIA" + "Q7" * 9 + " AKIAQQ",
             "ab12" * 9 + " x " + "0" * 24, "key Zx81mQp0Lr5Tn2Vb7Ys4 end", "example-Zx81mQp0Lr5Tn2Vb7Ys4 end", "🎉 passwd:abcdefg" * 3]
    rows = {row["doc_id"]: row for row in secrets.find_secrets(rows_of(spark, texts)).collect()}
    for at, text in enumerate(texts):
        assert [tuple(span) for span in rows[at + 1]["base"]] == base_spans(text or "")
    assert [tuple(span) for span in rows[7]["found"]] == [(4, 3, 24)] and not rows[8]["found"]
    documents = rows_of(spark, texts)
    masked = secrets.mask_secrets(documents)
    assert masked.columns == documents.columns
    found = {row["doc_id"]: row["text"] for row in masked.collect()}
    assert found[1] is None and found[3] == "é [SECRET]' and token:abc" and found[7] == "key [SECRET] end"


def test_secrets_joined_to_a_pattern_or_an_allowed_name(spark):
    # All credentials here are made up for the test.
    key, access = "Zx81mQp0Lr5Tn2Vb7Ys4Kd93", "AKIA" + "Q7" * 8
    texts = [f"é {access}/{key} end", f"{key}/{access}/{key}", f"SAMPLE_DB_PASS={key}", f"SAMPLE_DB_PASS={key}==", f"DB_PASS_2=example-{key}",
             f"{access}/Zx81mQp0", f"{key}/password={key}"]
    found = [row["text"] for row in secrets.mask_secrets(rows_of(spark, texts)).orderBy("doc_id").collect()]
    assert found == ["é [SECRET][SECRET] end", "[SECRET]" * 3, "[SECRET]", "[SECRET]", texts[4], "[SECRET]/Zx81mQp0", "[SECRET]" * 2]


def test_window_entropy_equals_direct_counts(spark):
    draw = random.Random(9)
    values = ["".join(draw.choice("abcd01") for _ in range(draw.randrange(20, 60))) for _ in range(30)]
    frame = spark.createDataFrame([(value,) for value in values], "value string")
    found = dict(frame.select("value", secrets.peak_entropy(frame["value"], "abcd01xyz")).collect())

    def entropy(text):
        return -sum(n / len(text) * math.log2(n / len(text)) for n in collections.Counter(text).values())

    for value in values:
        assert found[value] == pytest.approx(max(entropy(value[at:at + secrets.WINDOW]) for at in range(len(value) - secrets.WINDOW + 1)))


def shingles(text, size):
    words = split_words(text)
    return {tuple(words[at:at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    draw = random.Random(size)
    texts = list(ODD_TEXTS)
    for family in range(12):
        words = prose(family, 30 + 5 * family, ENGLISH + SPANISH).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(ENGLISH)
            texts.append(" ".join(copy))
    texts += [prose(1, 40, SPANISH) + " " + prose(at, 20, ENGLISH) for at in range(30)]
    documents = rows_of(spark, texts)
    found = {row["doc_id"]: row for row in near_duplicates.near_duplicate_components(spark, documents, size, percent).collect()}
    sets = [shingles(text, size) for text in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b in range(a):
                if one and sets[b] and 100 * len(one & sets[b]) >= percent * len(one | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert [found[at + 1]["component_id"] for at in range(len(texts))] == [at + 1 for at in root]
    assert [found[at + 1]["n_shingles"] for at in range(len(texts))] == [len(one) for one in sets]
    kept = near_duplicates.drop_near_duplicates(spark, documents.unionByName(documents.limit(3)), size, percent)
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted({at + 1 for at in root})


def test_components_of_a_long_chain(spark):
    edges = [(at, at + 1) for at in range(1, 60)] + [(100, 101), (7, 7)]
    found = dict(connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}


def test_language_model_scores(spark):
    texts = [prose(seed, 50, ENGLISH) for seed in range(70)] + ODD_TEXTS
    documents = rows_of(spark, texts, 0)
    found = {row["doc_id"]: row for row in language_model.score_texts(spark, documents, documents["doc_id"] % 7 != 2).collect()}
    tokens = [[*split_words(text), None] for text in texts]
    counts = collections.Counter(token for at, text in enumerate(tokens) if at % 7 != 2 for token in text)
    total = sum(counts.values())
    for at, text in enumerate(tokens):
        row = found[at]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(text), sum(counts[token] > 0 for token in text), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in text))
        assert row["score"] < 0
    odd_words = rows_of(spark, [" ".join(word[::-1] for word in texts[2].split())], 2)
    mixed = documents.where("doc_id != 2").unionByName(odd_words)
    strange = language_model.score_texts(spark, mixed, mixed["doc_id"] % 7 != 2).where("doc_id = 2").first()
    assert strange["score"] < found[2]["score"]


def test_language_model_uses_phrases_however_words_are_shared_out(spark, monkeypatch):
    phrases = ["old red fox runs", "old grey fox sleeps", "one wet red fox runs", "one wet grey fox sleeps"]
    texts = [prose(seed, 20, ENGLISH) + " " + phrases[seed % 4] for seed in range(80)] + ["old red fox runs", "old red fox sleeps"]
    documents = rows_of(spark, texts, 0)

    def scores():
        rows = language_model.score_texts(spark, documents, documents["doc_id"] < 80).collect()
        return {row["doc_id"]: row["score"] for row in rows}

    found = scores()
    assert found[80] > found[81] + 1
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", 0.02)
    assert scores() == pytest.approx(found)


def test_empty_tables(spark):
    none = rows_of(spark, ODD_TEXTS).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    named = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = piece_model.load()
    assert quality.score(none, quality.fit(none, labels)).count() == 0
    assert toxicity.score(none, toxicity.fit(none, labels)).count() == 0
    assert languages.identify(none, languages.fit(named, named["doc_id"] > 0)).count() == 0
    assert decontamination.find_passages(none, none.select(none["doc_id"].alias("item_id"), "text")).count() == 0
    assert piece_encoding.encode(none, model).count() == token_counts.count_tokens(none, model).count() == 0
    assert secrets.find_secrets(none).count() == near_duplicates.near_duplicate_components(spark, none).count() == 0
    assert language_model.score_texts(spark, none, none["doc_id"] > 0).count() == 0


def test_folds_follow_the_checksum_of_the_key(spark):
    from hourcast.llm.labelled import in_fold

    frame = spark.range(200)
    found = dict(frame.select("id", in_fold(frame["id"], 5, 0)).collect())
    assert found == {at: zlib.crc32(str(at).encode()) % 5 == 0 for at in range(200)}


def test_digest_lists_spans_by_start_and_kind(spark, tmp_path):
    # The password is made up for the test.
    rows_of(spark, ["password=abcdef1234567890abcdef1234567890"]).write.parquet(f"{tmp_path}/documents.parquet")
    row = secrets.document_secrets(spark, str(tmp_path)).first()
    listed = "assign:0:41,hex:9:41"
    assert row["spans"] == listed and row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
