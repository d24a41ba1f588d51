"""Scores for unlabeled items, on made-up texts in which a few words tell the label."""

from __future__ import annotations

import random

from labelspark.operators.prediction import score_unlabeled


def test_scores_rank_true_items_first_and_ignore_other_labels(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        true = rng.random() < 0.2
        words = [rng.choice("abcdefghijklmnop") * 3 for _ in range(30)] + [rng.choice(["smoke", "flame"]) for _ in range(2 * true)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), true))
    schema = "original_index long, text string, fire boolean"
    labeled = spark.createDataFrame([(i,) for i in range(800)] + [(5,), (1500,)], "original_index long")
    rows += [(1500, None, None), (1501, None, True), (1502, "", None)]
    scores, report = score_unlabeled(spark.createDataFrame(rows, schema), labeled, "fire")
    scores = {r.original_index: r.score for r in scores.collect()}
    assert scores.keys() == {*range(800, 1503)}
    true, false = ([scores[i] for i in range(800, 1500) if rows[i][2] == value] for value in (True, False))
    assert sum(a > b for a in true for b in false) > 0.95 * len(true) * len(false)
    assert abs((sum(true) + sum(false)) / 700 - len(true) / 700) < 0.03
    quality = report.first()
    assert quality.auc > 0.95 and 100 < quality.n < 220
    flipped = [(i, text, fire if i < 800 else None) for i, text, fire in rows]
    again = {r.original_index: r.score for r in score_unlabeled(spark.createDataFrame(flipped, schema), labeled, "fire")[0].collect()}
    assert all(abs(again[i] - s) < 1e-9 for i, s in scores.items())


def test_labels_of_one_kind_give_no_scores(spark):
    items = spark.createDataFrame([(i, "smoke", True) for i in range(20)], "original_index long, text string, fire boolean")
    for labeled in (items.where("original_index < 10"), items.limit(0)):
        scores, report = score_unlabeled(items, labeled, "fire")
        assert {r.score for r in scores.collect()} == {None} and report.count() == 0
