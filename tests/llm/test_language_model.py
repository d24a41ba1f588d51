"""The language model: base scores against plain counts, and held-out accuracy on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from labelspark.llm import language_model


def tokens(text):
    return (text or "").lower().split() + [None]


def test_scores(spark):
    rng = random.Random(6)
    following = {w: rng.sample(range(40), 3) for w in range(40)}

    def text(n):
        out = [rng.randrange(40)]
        while len(out) < n:
            out.append(rng.choice(following[out[-1]]))
        return " ".join(f"W{w}" for w in out)

    texts = [text(rng.randint(20, 80)) for _ in range(400)]
    held = [text(60) for _ in range(20)] + ["", None, "never seen words", "w1 " * 5000]
    schema = "doc_id long, text string, score string"
    training = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], schema)
    rows = [(1000 + i, t, "") for i, t in enumerate(held)] + [(1000, held[0], ""), (None, held[1], "")]
    found = language_model.score_documents(spark.createDataFrame(rows, schema), training).collect()
    assert len(found) == len(rows)

    counts = Counter(t for text in texts for t in tokens(text))
    total = sum(counts.values())
    for row in found:
        words = tokens(held[1 if row.doc_id is None else row.doc_id - 1000])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert row.score < 0
    ordinary = [r for r in found if r.doc_id is not None and r.doc_id < 1020]
    assert sum(r.score for r in ordinary) > 0.9 * sum(r.base_score for r in ordinary)


def test_every_word_depends_on_the_one_before(spark):
    """Made-up chains of 3,000 equally frequent words, far more than the softmax has places for."""
    rng = random.Random(8)
    following = rng.sample(range(3000), 3000)

    def text(n):
        out = [rng.randrange(3000)]
        while len(out) < n:
            out.append(following[out[-1]])
        return out

    training = [(i, " ".join(f"w{w}" for w in text(100))) for i in range(300)]
    held = [text(100) for _ in range(10)]
    shuffled = [rng.sample(t, len(t)) for t in held]
    docs = [(i, " ".join(f"w{w}" for w in t)) for i, t in enumerate(held + shuffled)]
    tables = [spark.createDataFrame(rows, "doc_id long, text string") for rows in (docs, training)]
    scores = {r.doc_id: r.score for r in language_model.score_documents(*tables).collect()}
    for i in range(10):
        assert scores[i] > scores[i + 10] + 100


def test_training_by_condition(spark):
    docs = spark.createDataFrame([(i, f"some words {i % 7} and {i % 3}") for i in range(60)] + [(None, None)], "doc_id long, text string")
    columns = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    condition = docs.doc_id % 5 != 0
    found, expected = (language_model.score_documents(docs, t).select(*columns).collect() for t in (condition, docs.where(condition)))
    assert len(found) == 61
    for row, other in zip(*(sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id)) for rows in (found, expected)), strict=True):
        assert row == pytest.approx(other)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert language_model.score_documents(docs.limit(0), docs).count() == 0
    assert language_model.score_documents(docs, docs.limit(0)).first().n_known == 0
