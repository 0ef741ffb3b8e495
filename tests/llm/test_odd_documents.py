"""Text operators on rows that plain corpora seldom hold, all made up here."""

import random
import string
import time

from pyspark.sql import functions as F

from hourcast.llm import decontamination, near_duplicates, piece_encoding, piece_model, secrets, toxicity

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]


def prose(seed, size):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(size))


def test_long_random_strings_are_found_in_seconds(spark):
    draw = random.Random(1)  # stands for an image stored in a text; made up for the test
    image = "".join(draw.choice(string.ascii_letters + string.digits + "+/") for _ in range(200_000))
    rows = spark.createDataFrame([(1, f"see {image} here"), (2, "xy12" * 50_000)], "doc_id long, text string")
    begun = time.time()
    found = {row.doc_id: row.found for row in secrets.find_secrets(rows).collect()}
    assert time.time() - begun < 60
    assert [(span.start, span.end) for span in found[1]] == [(4, 200_004)] and found[2] == []
    plan = secrets.find_secrets(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_every_repeat_of_an_item_and_short_items_are_reported(spark):
    item, short = prose(2, 30), "Capital of Freedonia?"
    words = item.split()
    edited = " ".join([*words[:10], "changed", *words[11:]])
    documents = spark.createDataFrame(
        [(1, f"{item} {item} {edited}"), (2, f"{prose(3, 40)} the capital, of freedonia is {prose(4, 20)}"),
         (3, f"capital of {prose(5, 30)} freedonia"), (4, "capital"), (5, "of freedonia"), (6, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, short), (9, "..."), (10, "")], "item_id long, text string")
    found = sorted((row.doc_id, row.item_id, row.edits) for row in decontamination.find_passages(documents, benchmark).collect())
    assert found == [(1, 7, 0), (1, 7, 0), (1, 7, 1), (2, 8, 0)]
    assert {row.doc_id for row in decontamination.drop_contaminated(documents, benchmark).collect()} == {3, 4, 5, 6}


def test_columns_named_like_results_are_replaced(spark):
    model = piece_model.load()
    rows = spark.createDataFrame([(1, "some text", [1], "old")], "doc_id long, text string, pieces array<int>, decoded string")
    encoded = piece_encoding.encode(rows, model)
    assert encoded.columns == ["doc_id", "pieces", "decoded"]
    row = piece_encoding.decode(encoded, model).first()
    assert row.decoded == "some text" and len(row.pieces) > 1


def chain():
    """Three texts of which only the neighbours are alike."""
    words = prose(6, 400).split()
    return [" ".join(words[at:at + 300]) for at in (0, 20, 40)]


def test_links_lead_through_rows_without_an_id(spark):
    one, two, three = chain()
    rows = spark.createDataFrame([(1, one), (None, two), (None, two), (3, three), (4, prose(7, 300))], "doc_id long, text string")
    found = near_duplicates.near_duplicate_components(spark, rows).collect()
    assert {(row.doc_id, row.component_id) for row in found if row.doc_id} == {(1, 1), (3, 1), (4, 4)}
    assert len(found) == 5
    apart = near_duplicates.near_duplicate_components(spark, rows.where("doc_id is not null")).collect()
    assert {(row.doc_id, row.component_id) for row in apart} == {(1, 1), (3, 3), (4, 4)}


def test_texts_of_one_id_are_judged_apart(spark):
    copied, other = prose(8, 200), prose(9, 200)
    rows = spark.createDataFrame([(1, copied), (2, copied + " more"), (2, other), (3, other), (None, "kept")], "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(spark, rows)
    assert {tuple(row) for row in kept.collect()} == {(1, copied), (2, other), (None, "kept")}


def test_many_rare_insults_are_told_from_ordinary_text(spark):
    """Every insult is a new word, alike only in its parts; all are nonsense made up for the test."""
    draw = random.Random(10)

    def insult():
        return "zgrumph" + "".join(draw.choice("aeioukx") for _ in range(5)) + "wort"

    texts = [(at, " ".join([prose(at, 30), *([insult() for _ in range(4)] if at % 2 else []), prose(at + 900, 30)])) for at in range(400)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = toxicity.fit(documents.where("doc_id < 300"), labels)
    found = {row.doc_id: row.score for row in toxicity.score(documents.where("doc_id >= 300"), model).collect()}
    assert sum((score >= 0.5) == key % 2 for key, score in found.items()) >= 0.9 * len(found)
