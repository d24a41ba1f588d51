"""Final labels, agreement and keywords against plain counts on made-up votes."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

from labelspark.operators import votes as V
from labelspark.operators.carrying import match_labels
from labelspark.project import Task

TASKS = [Task("A", "classification", ("True", "False")), Task("B", "classification", ("x", "y", "z")), Task("C", "classification", ())]


def made_up_labels(rng, people, items):
    rows = []
    for item in range(items):
        # Some items were labeled by everybody.
        voters = people if item % 10 == 0 else rng.sample(people, rng.randint(0, 3))
        rows += [(p, item, rng.choice(["True", "True", "False", "", None, "true"]), rng.choice(["x", "y", "z", "nan"])) for p in voters]
    return rows


def test_final_labels_and_agreement_match_plain_counts(spark, monkeypatch):
    rng = random.Random(9)
    rows = made_up_labels(rng, [f"user_{i}" for i in range(12)] + ["User_1"], 80) + [("only_a", 500, "True", None), ("only_b", 500, "True", None)]
    labels = spark.createDataFrame(rows, "annotator_id string, original_index long, a_label string, b_label string")
    votes: dict[tuple, dict] = {}
    for person, item, a, b in rows:
        for task, value, known in (("a_label", a, TASKS[0].labels), ("b_label", b, TASKS[1].labels)):
            if value in known:
                votes.setdefault((item, task), {})[person] = value
    want = set()
    for (item, task), given in votes.items():
        (label, top), *rest = Counter(given.values()).most_common()
        tied = bool(rest) and rest[0][1] == top
        want.add((item, task, None if tied else label, len(given), top, tied))
    assert {tuple(r) for r in V.combine_votes(labels, TASKS).collect()} == want
    assert any(w[5] for w in want)

    pairs: dict[tuple, list] = {}
    for (_, task), given in votes.items():
        for a, b in combinations(sorted(given), 2):
            pairs.setdefault((a, b, task), []).append((given[a], given[b]))
    for group, held in ((500_000, 4_000_000), (40, 10)):
        monkeypatch.setattr(V, "GROUP_VOTES", group)
        monkeypatch.setattr(V, "HELD_PAIRS", held)
        got = {tuple(r)[:3]: tuple(r)[3:] for r in V.annotator_agreement(labels, TASKS).collect()}
        assert got.keys() == pairs.keys()
        for key, both in pairs.items():
            n, agreed = len(both), sum(x == y for x, y in both)
            left, right = Counter(x for x, _ in both), Counter(y for _, y in both)
            chance = sum(left[x] * right[x] for x in left)
            assert got[key][:2] == (n, agreed) and math.isclose(got[key][2], 100 * agreed / n)
            assert got[key][3] is None if chance == n * n else math.isclose(got[key][3], (n * agreed - chance) / (n * n - chance), abs_tol=1e-12)
    assert got["only_a", "only_b", "a_label"][3] is None


def test_nobody_voted(spark):
    none = spark.createDataFrame([("u", 1, "", None)], "annotator_id string, original_index long, a_label string, b_label string")
    assert V.combine_votes(none, TASKS).count() == V.annotator_agreement(none, TASKS).count() == V.combine_votes(none, []).count() == 0


def test_keywords_overlap_and_ignore_case(spark):
    items = spark.createDataFrame([(0, "WASHED ashore, ÉVACUÉ"), (1, None), (2, ""), (3, "ash ash Ash"), (4, "red  flag")], "original_index long, text string")
    words = ["ash", "washed", "Évac", "Red Flag", "sh", "nowhere", "ASH"]
    got = sorted((r.original_index, r.keyword) for r in V.keyword_matches(items, words).collect())
    assert got == sorted([(0, w) for w in ("ash", "washed", "Évac", "sh", "ASH")] + [(3, w) for w in ("ash", "sh", "ASH")])
    final = spark.createDataFrame([(0, "t", "True"), (3, "t", "False"), (0, "other", "False"), (2, "t", None)], "original_index long, task string, label string")
    got = {r.keyword: tuple(r)[1:] for r in V.keyword_yield(items, words[:6], final, "t").collect()}
    assert got == {"ash": (2, 1, 1), "washed": (1, 1, 0), "Évac": (1, 1, 0), "Red Flag": (0, 0, 0), "sh": (2, 1, 1), "nowhere": (0, 0, 0)}
    assert V.keyword_matches(items, []).count() == 0


def test_labels_go_only_to_a_single_equal_row(spark):
    labels = spark.createDataFrame([("u", 0, "a", 1), ("u", 1, "twice", 1), ("u", 2, None, None), ("u", 3, "gone", 1), ("v", 0, "a", 2), ("v", 4, "-", None)], "annotator_id string, original_index long, text string, at int")
    corpus = spark.createDataFrame([(10, "a", 1), (11, "twice", 1), (12, "twice", 1), (13, None, None), (14, "A", 2), (15, None, 2)], "position long, text string, at int")
    got = {(r.annotator_id, r.original_index): (r.new_index, r.matches) for r in match_labels(labels, corpus, content=["text", "at"]).collect()}
    assert got == {("u", 0): (10, 1), ("u", 1): (None, 2), ("u", 2): (13, 1), ("u", 3): (None, 0), ("v", 0): (None, 0), ("v", 4): (None, 0)}
