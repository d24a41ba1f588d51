"""Null and repeated ids keep no copy and no benchmark passage in; the documents are made up."""

from __future__ import annotations

from labelspark.llm import contamination, similarity

SCHEMA = "doc_id long, text string, source string"


def text(name):
    return " ".join(f"{name}{i}" for i in range(40))


def test_one_of_each_group_stays(spark):
    rows = [(None, text("a"), "x"), (None, text("a"), "y"), (5, text("a"), "z"), (7, text("b"), "x"), (7, text("b"), "y"), (7, text("c"), "x"), (None, text("d"), "x"), (None, text("d"), "x"), (None, None, "x"), (None, None, "x")]
    kept = similarity.drop_similar(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "source"]
    found = sorted((row.text or "", row.doc_id) for row in kept.collect() if row.text)
    assert found == [(text("a"), 5), (text("b"), 7), (text("c"), 7), (text("d"), None)]
    assert kept.where("text is null").count() == 2


def test_passages_go_from_rows_without_an_id(spark):
    rows = [(None, f"{text('a')} {text('q')}", "x"), (None, text("a"), "x"), (3, text("q"), "x"), (3, text("b"), "x")]
    benchmark = spark.createDataFrame([("i", text("q"))], "item_id string, text string")
    kept = contamination.drop_contaminated(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert sorted((row.text, row.doc_id) for row in kept) == [(text("a"), None), (text("b"), 3)]
