"""Shared-out items: the right number of permitted people for each, and even loads."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from labelspark.operators.assignment import assign_items


def check(items, workers, done, got):
    completed: dict[int, set] = {}
    for person, item in done:
        completed.setdefault(item, set()).add(person)
    given: dict[int, set] = {i: set() for i in items}
    for item, person in got:
        assert person not in given[item]
        given[item].add(person)
    for item, people in given.items():
        before = completed.get(item, set())
        assert people <= workers - before
        assert len(people) == min(max(2 - len(before), 0), len(workers - before))
    loads = Counter({w: 0 for w in workers})
    loads.update(person for _, person in got)
    margin = 1 + 0.05 * len(got) / max(len(workers), 1)
    for item, person in got:
        for other in workers - completed.get(item, set()) - given[item]:
            assert loads[person] - loads[other] <= margin


@pytest.mark.parametrize("people, items, busy", [(7, 900, 0.1), (7, 900, 0.9), (5, 800, 0.5), (2, 60, 0.5), (1, 30, 0.3), (0, 10, 0.5), (6, 0, 0.5)])
def test_everybody_gets_an_even_share(spark, people, items, busy):
    rng = random.Random(people * 100 + items)
    workers = [f"user_{i}" for i in range(people)]
    done = set()
    for item in range(items):
        if rng.random() < busy:
            # The first person completed most of what is done; one has left since.
            done.add((rng.choice(["user_0"] * 4 + ["user_1", "user_2", "gone"]), item))
            if rng.random() < 0.2:
                done.add(("user_3", item))
    table = spark.createDataFrame([(i,) for i in range(items)], "original_index long")
    team = spark.createDataFrame([(w,) for w in workers + workers[:1]], "annotator_id string")
    finished = spark.createDataFrame(sorted(done) + [("user_0", 10**6)], "annotator_id string, original_index long")
    got = [tuple(r) for r in assign_items(table, team, finished).collect()]
    check(range(items), set(workers), done, got)
