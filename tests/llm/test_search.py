"""Ranked search against scores worked out for every pair of item and document."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from labelspark.llm import jobs, search
from labelspark.llm.ball_tree import BallTree, Best, Vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in TERM.findall(text or "")]


def plain_ranking(docs, items, top):
    bags = [(doc, Counter(terms_of(text))) for doc, text in docs]
    holders, total = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    frequency = Counter(term for _, bag in bags for term in bag)
    out = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            spread = 25 + 75 * bag.total() * holders // total if total else 0
            score = 0
            for term in terms_of(text):
                if bag[term]:
                    weight = math.floor(1000 * math.log((2 * holders + 2) / (2 * frequency[term] + 1)))
                    score += weight * (10**9 * bag[term] // (1000 * bag[term] + 8 * spread))
            if score:
                scores.append((-score, doc is None, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


def made_up_text(rng, words, size):
    return " ".join(rng.choice(words) for _ in range(size))


def rows(found):
    return sorted(((r.item_id, r.rank, r.doc_id, r.score) for r in found.collect()), key=str)


def test_ranks_like_a_plain_search(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["É", "é", "x-Y", "a_b"]
    docs = [(i, made_up_text(rng, words, rng.choice([1, 5, 30, 200]))) for i in range(1500)]
    docs += [(1500 + i, docs[3][1]) for i in range(30)]
    items = [(i, made_up_text(rng, words, rng.randint(1, 40))) for i in range(40)]
    made = [spark.createDataFrame(x, f"{key} long, text string") for x, key in ((docs, "doc_id"), (items, "item_id"))]
    wanted = plain_ranking(docs, items, 10)
    assert rows(search.rank_documents(made[0].repartition(3), made[1])) == wanted
    monkeypatch.setattr(search, "BLOCK_TERMS", 200)
    assert rows(search.rank_documents(made[0].repartition(3), made[1])) == wanted


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "same text"), (3, "same text"), (None, "same text"), (4, "other " * 50_000), (5, "--- !!")]
    items = [(1, "same"), (1, "SAME other"), (None, "text text"), (2, None), (3, "absent")]
    made = [spark.createDataFrame([(*row, 0) for row in x], f"{key} long, text string, score int") for x, key in ((docs, "doc_id"), (items, "item_id"))]
    assert rows(search.rank_documents(*made)) == plain_ranking(docs, items, 10)
    assert rows(search.rank_documents(made[0].limit(0), made[1])) == []
    assert rows(search.rank_documents(made[0], made[1].limit(0))) == []


def test_a_tree_opens_only_the_balls_it_needs():
    rng = np.random.default_rng(1)
    groups = rng.integers(0, 32, 4096)
    terms = np.stack((3 * groups, 3 * groups + 1, 3 * groups + 2), axis=1).ravel()
    values = rng.integers(10**9, 10**9 + 1000, len(terms))
    tree = BallTree(Vectors(np.arange(0, len(terms) + 1, 3), terms, values, np.arange(4096)), 96, leaf=64)
    for group in range(32):
        query = np.zeros(96, np.int64)
        query[3 * group : 3 * group + 3] = 1
        best = Best(10)
        opened = tree.search(query, tree.upper_bounds(query[None].astype(float))[0], best)
        scores = (query[terms] * values).reshape(-1, 3).sum(axis=1)
        assert best.found == sorted(zip((-scores).tolist(), range(4096)))[:10]
        assert opened < 16


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_the_sql_on_whole_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    with open(os.path.join(os.path.dirname(search.__file__), "ranked_documents.sql"), encoding="utf-8") as file:
        sql = file.read()
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT DISTINCT * FROM read_parquet('{tables}/{name}.parquet')")
    wanted = con.sql(sql).fetchall()
    assert len(wanted) >= 300
    assert sorted(map(tuple, jobs.ranked_documents(spark, tables).collect())) == sorted(wanted)
