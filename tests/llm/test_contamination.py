"""Benchmark passages against a search for every window; the texts are made up."""

from __future__ import annotations

import random
import re

from labelspark.llm import contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def search(text, items, width=10):
    words, hit, names = tokens(text), set(), set()
    for name, item in items:
        item = tokens(item)
        for i in range(max(len(item) - width + 1, 1) if item else 0):
            window = item[i : i + width]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    names.add(name)
    return len(words), len(hit), sorted(n for n in names if n is not None)


def test_hits_equal_those_of_a_full_search(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(8)]
    items = [(f"i{k}", " ".join(rng.choices(words, k=rng.randint(9, 25)))) for k in range(12)]
    items += [("short", "Tiny, item"), ("one", "unique"), ("none", "..."), ("null", None), (None, "no name here"), items[0]]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(10)]
    texts += [f"x {items[k][1].upper()}! {items[k + 1][1]} end" for k in range(10)]
    texts += ["a tiny-item; unique", "no name here", "", None, "été " * 5000 + items[3][1]]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[12], (None, texts[11], "")], "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    found = contamination.find_contamination(docs, benchmark).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        assert (row.n_words, row.n_hit, row.items) == search(texts[11 if row.doc_id is None else row.doc_id], items)

    clean = contamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, text in enumerate(texts) if not search(text, items)[1]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert contamination.find_contamination(docs, benchmark).first().n_hit == 0
    assert contamination.find_contamination(docs.limit(0), benchmark).count() == 0
