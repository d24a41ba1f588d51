"""Recurring lines against a plain version of the template tree; all lines are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from labelspark.llm import lines

SCHEMA = "doc_id long, text string, mark string"


def plain_recurring(rows, least):
    """Lines to drop: those that recur, and those whose constant words do."""
    parse = lambda line: tuple("#" if any(c.isdigit() for c in word) else word for word in line.split())
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if line.split():
                holders[tuple(line.split())].add(doc)
    leaves = defaultdict(list)
    leaf_docs = defaultdict(set)
    for line, docs in holders.items():
        words = parse(" ".join(line))
        leaf_docs[len(words), words[:2]] |= docs
        leaves[len(words), words[:2]].append((line, words))
    dropped = set()
    for leaf, members in leaves.items():
        if len(leaf_docs[leaf]) < least:
            continue
        dropped |= {line for line, _ in members if len(holders[line]) >= least}
        rest = [(line, words) for line, words in members if len(holders[line]) < least]
        uses, total = Counter(), sum(len(holders[line]) for line, _ in rest)
        for line, words in rest:
            uses.update({(i, word): len(holders[line]) for i, word in enumerate(words)})
        for constant in (lambda n: n >= least, lambda n, total=total: 2 * n >= total):
            templates = defaultdict(set)
            for line, words in rest:
                kept = tuple((i, w) for i, w in enumerate(words) if w != "#" and constant(uses[i, w]))
                plain = sum(w != "#" for w in words)
                if 5 * len(kept) >= 3 * plain and len(kept) >= (3 if len(kept) < plain else 2):
                    templates[kept].add(line)
            for found in templates.values():
                if len(set().union(*(holders[line] for line in found))) >= least:
                    dropped |= found
    return dropped


def made_up_documents(rng):
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aeiou") + rng.choice("rstlnm")
    kinds = [
        lambda: f"Posted by {word()} in {rng.choice(['sports', 'news', 'arts', word()])}",
        lambda: f"Page {rng.randint(1, 99)} of {rng.randint(100, 999)}",
        lambda: " ".join(str(rng.randint(0, 999)) for _ in range(3)),
        lambda: str(rng.randint(1900, 2020)),
        lambda: "All rights reserved",
        lambda: f"the {word()} and {word()} {word()} {word()}",
        lambda: " ".join(word() for _ in range(rng.randint(1, 15))),
        lambda: rng.choice(["a b", "a b c d", "12 34", "  "]),
    ]
    return "\n".join(rng.choice(kinds)() for _ in range(rng.randint(0, 9)))


def test_drops_the_lines_of_a_plain_tree(spark):
    rng = random.Random(8)
    rows = [(i, made_up_documents(rng)) for i in range(300)]
    for least in (10, 25):
        goes = plain_recurring(rows, least)
        assert goes
        docs = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(4)
        for row in lines.drop_recurring_lines(docs, least).collect():
            kept = [line for line in rows[row.doc_id][1].split("\n") if tuple(line.split()) not in goes]
            assert [line for line in row.text.split("\n") if line.strip()] == [line for line in kept if line.strip()]


def test_fields_vary_and_numbers_alone_stay(spark):
    names = "ana bo cy dee eli flo gus hal ida jo kit lou".split()
    rows = [(i, f"Posted by {name} in {'sports' if i % 2 else 'arts'}\n{i} {i * 7} {i * 31}\n{1980 + i}\nown words of {name}", "") for i, name in enumerate(names)]
    rows += [(100 + i, "long line " * 5000 + str(i), "") for i in range(3)]
    found = {r.doc_id: r.text for r in lines.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, name in enumerate(names):
        # 'own words of' is constant too.
        assert found[i] == f"{i} {i * 7} {i * 31}\n{1980 + i}\n"
    assert found[100] == rows[12][1]
