"""The similarity join against a comparison of all pairs; the documents are made up."""

from __future__ import annotations

import random
from itertools import combinations

from labelspark.llm import similarity

SCHEMA = "doc_id long, text string, n_shingles string"


def shingles(text, width):
    words = (text or "").lower().split()
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}


def groups(rows, width, percent):
    """Smallest id that links lead to, by comparing every pair."""
    sets = [(doc, shingles(text, width)) for doc, text, _ in rows if doc is not None]
    smallest = {doc: doc for doc, _ in sets}
    for _ in sets:
        for (a, x), (b, y) in combinations(sets, 2):
            if x and 100 * len(x & y) >= percent * len(x | y):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def corpus():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(10):
        base = rng.choices(words, k=rng.randint(30, 90))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += ["", None, " \n ", "short one", "Short  ONE", "long " * 3000, "é ß 漢字 x y z"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    return rows + [rows[3], (None, "short one", "clash")]


def test_groups_equal_those_of_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    for width, percent in ((4, 85), (5, 80)):
        found = similarity.similar_documents(docs, width, percent).collect()
        expected = groups(rows, width, percent)
        assert len(found) == len(rows)
        for row in found:
            assert row.component_id == expected.get(row.doc_id)
            if row.doc_id is not None:
                assert row.n_shingles == len(shingles(rows[row.doc_id][1], width))


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (3, "other words", None), (None, "a b c d e f", "z")]
    kept = similarity.drop_similar(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "n_shingles"]
    assert {row.doc_id for row in kept.collect()} == {1, 3}


def test_empty_table(spark):
    assert similarity.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
