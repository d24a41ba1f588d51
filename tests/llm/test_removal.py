"""Removal of recurring lines and repeated passages; the documents are made up."""

from __future__ import annotations

import random

from labelspark.llm import lines, passages

SCHEMA = "doc_id long, text string, removed_chars string"


def sentence(rng, n=12):
    return " ".join(f"w{rng.choice('abcdefghijklmnop')}{rng.choice('abcdefghijklmnop')}{rng.choice('abcdefgh')}" for _ in range(n)) + "."


def test_recurring_lines_go_whatever_their_fields(spark):
    rng = random.Random(3)
    own = [sentence(rng) for _ in range(12)]
    texts = [f"{own[i]}\nPage {i} of 90 printed on 2020-01-{i + 10}\n\n{own[i][:40]}" for i in range(12)]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(50, None, ""), (51, "", ""), (52, " \n", ""), (None, texts[0], "")]
    found = {r.doc_id: r for r in lines.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i in range(12):
        assert found[i].text == f"{own[i]}\n\n{own[i][:40]}"
        assert found[i].removed_chars == len(texts[i]) - len(found[i].text)
    assert (found[50].text, found[51].text, found[52].text, found[None].text) == (None, "", " \n", texts[0])


def test_rare_lines_stay(spark):
    docs = spark.createDataFrame([(i, "the same line here\n", "") for i in range(9)], SCHEMA)
    assert {r.removed_chars for r in lines.drop_recurring_lines(docs).collect()} == {0}
    assert {r.text for r in lines.drop_recurring_lines(docs, least_documents=9).collect()} == {""}
    assert lines.drop_recurring_lines(docs.limit(0)).count() == 0


def test_repeated_passages_stay_once(spark):
    rng = random.Random(4)
    shared = " ".join(sentence(rng) for _ in range(5))
    own = [sentence(rng) for _ in range(8)]
    texts = [f"{own[2 * i]} {shared} {own[2 * i + 1]}" for i in range(4)]
    rows = [(i + 1, text, "clash") for i, text in enumerate(texts)]
    rows += [(0, own[0], ""), (50, None, ""), (51, "", ""), (52, f"{shared}\n{shared}", ""), (None, shared, ""), rows[0]]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    texts_of = {r.doc_id: r.text for r in found}
    assert texts_of[1] == texts[0] and texts_of[0] == own[0] and texts_of[None] == shared
    for i in (1, 2, 3):
        assert texts_of[i + 1] == f"{own[2 * i]} {own[2 * i + 1]}"
    assert (texts_of[50], texts_of[51], texts_of[52].strip()) == (None, "", "")
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_passage_goes_whatever_its_sentences(spark):
    rng = random.Random(5)
    rows, own = [], []
    for k, sizes in enumerate([(35, 5, 12), (45, 4), (4, 45), (3, 3, 30, 3), (8, 8, 8), (12, 8)]):
        shared = " ".join(sentence(rng, n) for n in sizes)
        for copy in range(2):
            own.append((sentence(rng), sentence(rng)))
            rows.append((2 * k + copy, f"{own[-1][0]} {shared} {own[-1][1]}", ""))
    found = {r.doc_id: r.text for r in passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc, text, _ in rows:
        assert found[doc] == (" ".join(own[doc]) if doc % 2 else text)
