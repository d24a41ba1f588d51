"""Runs of repeated words against a plain search of all periods."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from labelspark.llm.repetition import collapse_repetition, find_runs
from labelspark.llm.textarrays import SPACED, find_words, text_bytes, word_hashes


def plain_runs(words, min_length, min_repeats):
    """Every maximal stretch of each period, unless a smaller period explains it."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(min_length, min_repeats * period):
                    part = words[start:i]
                    if not any(all(a == b for a, b in zip(part, part[p:])) for p in range(1, period)):
                        runs.append((start, i - start, period))
                start = i - period + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def plain_text(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def made_up_words(rng):
    """Words of a small alphabet with repeated stretches put in, some inside others."""
    words = [rng.choice("abc") for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 4)):
        part = [rng.choice("abcd") for _ in range(rng.randint(1, 12))] * rng.randint(2, 6)
        if rng.random() < 0.3:
            part = (part + ["e"]) * 3
        at = rng.randint(0, len(words))
        words[at:at] = part[: len(part) - rng.randint(0, 3)]
    return words


@pytest.mark.parametrize("min_length, min_repeats", [(24, 3), (3, 3), (10, 4), (50, 3)])
def test_finds_the_runs_of_a_plain_search(min_length, min_repeats):
    rng = random.Random(min_length)
    texts = [made_up_words(rng) for _ in range(300)]
    data = text_bytes(pa.array([" ".join(words) for words in texts]))
    words = find_words(data, SPACED)
    runs = find_runs(word_hashes(data, words), words, min_length, min_repeats)
    wanted = [(int(at) + start, length, period) for at, text in zip(words.bounds, texts) for start, length, period in plain_runs(text, min_length, min_repeats)]
    assert len(wanted) > 50
    assert [tuple(map(int, run)) for run in runs] == wanted


def test_refuses_runs_of_two_periods():
    words = find_words(text_bytes(pa.array(["a a"])), SPACED)
    with pytest.raises(ValueError):
        find_runs(np.zeros(2, np.uint64), words, 4, 2)


def test_collapses_runs_in_odd_rows(spark):
    long = "x y z " * 50_000
    rows = [(1, "so " + "ha " * 40 + "\n end", 1), (2, None, 1), (3, " \t\n", 1), (None, "no  runs\there", 1), (4, long, 1), (4, long, 1), (5, "é ü " * 30, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((row.doc_id or 0, row.text, [tuple(run) for run in row.runs]) for row in collapse_repetition(docs).collect())
    assert got == [
        (0, "no runs here", []),
        (1, "so ha end", [(1, 40, 1)]),
        (2, "", []),
        (3, "", []),
        (4, "x y z", [(0, 150_000, 3)]),
        (4, "x y z", [(0, 150_000, 3)]),
        (5, "é ü", [(0, 30, 1)]),
    ]
    assert collapse_repetition(docs.limit(0)).count() == 0


def test_text_keeps_the_words_outside_repeats(spark):
    rng = random.Random(5)
    texts = [made_up_words(rng) for _ in range(200)]
    docs = spark.createDataFrame([(i, "\n ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    for row in collapse_repetition(docs).collect():
        words = texts[row.doc_id]
        runs = plain_runs(words, 24, 3)
        assert [tuple(run) for run in row.runs] == runs
        assert row.text == plain_text(words, runs)
