"""Benchmark items found in documents, with the same or other values; clean documents left alone."""

from __future__ import annotations

from streakscore.llm.template_leaks import find_leaks

QUESTION = "A train leaves for Lyon with 48 boxes of 12 apples, and then Lyon sends 48 boxes back by road. How many apples are left?"
OTHER = "A train leaves for Turin with 31 boxes of 17 apples, and then Turin sends 31 boxes back by road. How many apples are left?"
UNSTEADY = "A train leaves for Turin with 31 boxes of 17 apples, and then Paris sends 99 boxes back by road. How many apples are left?"
REST = "The weather was mild and people walked along the river until late. "


def test_leaks(spark):
    benchmark = spark.createDataFrame(
        [(1, QUESTION, "x"), (2, "Too short", "x"), (3, None, "x"), (None, QUESTION, "x"), (5, "", "x"), (5, QUESTION + " " + REST * 9, "x")],
        "item_id long, text string, doc_id string",
    )
    texts = [REST * 5 + QUESTION + REST, REST + OTHER, UNSTEADY, REST, None, "", "NAMES!! IN!! CAPITALS!! " * 40, REST * 3000 + QUESTION]
    docs = spark.createDataFrame([(i, t, "y") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    rows = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect() if r.item_id != 5}
    assert set(rows) == {(0, 1), (1, 1), (7, 1)}
    assert rows[0, 1].exact and not rows[1, 1].exact
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_at_any_place(spark):
    items = ["What is the capital of France?", "Name three noble gases.", "Who was the second person on the moon?"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{'so ' * before}{item} {REST}" for item in items for before in range(4)]
    others = ["Paris is the capital of France. " + REST, "so Paris is the capital of France. " + REST]
    docs = spark.createDataFrame(list(enumerate(texts + others)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.covered, r.exact) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(i, i // 4, 1.0, True) for i in range(len(texts))}


def test_items_of_numbers(spark):
    benchmark = spark.createDataFrame([(1, "What is 48 + 27 - 13 + 5?")], "item_id long, text string")
    texts = ["What is 48 + 27 - 13 + 5? " + REST, "so What is 48 + 27 - 13 + 5? " + REST, "What is 48 + 27 - 13 + 6? " + REST]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.exact) for r in find_leaks(docs, benchmark).collect()} == {(0, True), (1, True)}


def test_phrases_count_only_on_their_own(spark):
    benchmark = spark.createDataFrame([(1, "Why?"), (2, "12"), (3, "Who won it?")], "item_id long, text string")
    texts = ["That is why it rained for 12 days. Who won it all?", "It rained. Why? Nobody knows.", "Page\n12\nwent on", "I asked: who\nWho won it?", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in find_leaks(docs, benchmark).collect()} == {(1, 1, 1.0, True), (2, 2, 1.0, True), (3, 3, 1.0, True)}


def test_repeated_item_ids(spark):
    benchmark = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (1, "What is the capital of France?"), (1, REST * 9)], "item_id long, text string")
    texts = ["so " + QUESTION, "What is the capital of France? It is Paris.", OTHER, "Nothing of this kind is in here at all."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in find_leaks(docs, benchmark).collect()} == {(0, 1, 1.0, True), (1, 1, 1.0, True), (2, 1, 1.0, False)}
