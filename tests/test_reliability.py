"""Annotators' error rates against a plain computation over made-up votes."""

from __future__ import annotations

import math
import random

from labelspark.operators.reliability import annotator_reliability
from labelspark.project import Task

TASKS = [Task("A", "classification", ("True", "False")), Task("B", "classification", ("x", "y", "z")), Task("C", "classification", ())]


def plain_rates(votes, labels, rounds):
    """``votes`` maps each item to its annotators' labels."""
    chances = {i: {t: sum(g == t for g in v.values()) / len(v) for t in labels} for i, v in votes.items()}
    people = {a for v in votes.values() for a in v}
    for _ in range(rounds):
        prior = {t: sum(c[t] for c in chances.values()) / len(chances) for t in labels}
        sums = {(a, t, g): 0.0 for a in people for t in labels for g in labels}
        for i, v in votes.items():
            for a, g in v.items():
                for t in labels:
                    sums[a, t, g] += chances[i][t]
        rate = {(a, t, g): (1 + s) / (len(labels) + sum(sums[a, t, x] for x in labels)) for (a, t, g), s in sums.items()}
        for i, v in votes.items():
            weight = {t: prior[t] * math.prod(rate[a, t, g] for a, g in v.items()) for t in labels}
            chances[i] = {t: w / sum(weight.values()) for t, w in weight.items()}
    return rate, chances


def test_rates_match_a_plain_computation(spark):
    rng = random.Random(4)
    people = [f"user_{i}" for i in range(7)]
    rows = []
    for item in range(120):
        a, b = rng.choice(["True", "False"]), rng.choice("xyy")
        for place, person in enumerate(people):
            if rng.random() < 0.5:
                right = rng.random() > 0.1 * place
                rows.append((person, item, a if right else rng.choice(["True", "False", "", None]), b if right else rng.choice(["x", "y", "z", "nan"])))
    rows += [("silent", 3, "", None), (None, 4, "True", "x")]
    labels = spark.createDataFrame(rows, "annotator_id string, original_index long, a_label string, b_label string").repartition(3)
    rates, chances = annotator_reliability(labels, TASKS)
    rates, chances = rates.collect(), chances.collect()
    for place, task in ((2, TASKS[0]), (3, TASKS[1])):
        votes: dict[int, dict] = {}
        for row in rows:
            if row[0] and row[place] in task.labels:
                votes.setdefault(row[1], {})[row[0]] = row[place]
        rate, chance = plain_rates(votes, task.labels, 20)
        got = {(r.annotator_id, r.true_label, r.given_label): r for r in rates if r.task == task.column}
        assert got.keys() == rate.keys()
        for key, value in rate.items():
            assert math.isclose(got[key].rate, value, rel_tol=1e-9)
            assert got[key].votes == sum(key[0] in v for v in votes.values())
        found = {(r.original_index, r.label): r.probability for r in chances if r.task == task.column}
        assert found.keys() == {(i, t) for i in votes for t in task.labels}
        assert all(math.isclose(p, chance[i][t], rel_tol=1e-8, abs_tol=1e-12) for (i, t), p in found.items())


def test_no_votes(spark):
    none = spark.createDataFrame([], "annotator_id string, original_index long, a_label string, b_label string")
    assert [t.count() for t in annotator_reliability(none, TASKS)] == [0, 0]
    blank = spark.createDataFrame([("u", 1, "", None)], none.schema)
    assert [t.count() for t in annotator_reliability(blank, TASKS)] == [0, 0]
