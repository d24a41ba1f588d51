"""Quality counts against plain Python, and the cascade against all rules; the texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from labelspark.llm import quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None,
    "",
    "one two three",
    "a fine day at the sea with many birds and some boats that sail along the coast until late at night",
    "same eight words come here once more now " * 5,
    "x | y # 5% <b> & $1\nx | y # 5% <b> & $1\n\n \nx | y # 5% <b> & $1\n" + "é漢 " * 30,
    "YOU IDIOT " * 3 + "a b c d e f g h i j k l m n o p q r s t",
    "word " * 20000,
]


def measures(text):
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = {w: 0 for w in windows}
    for w in windows:
        counts[w] += 1
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


def test_counts_and_basic_tests(spark):
    rows = [(i, text, True) for i, text in enumerate(TEXTS)] + [(None, TEXTS[3], False)]
    found = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, kept boolean")).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = measures(TEXTS[3 if row.doc_id is None else row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (row.base_failed and row.kept)


def test_cascade_keeps_what_every_rule_keeps():
    texts = pa.array(TEXTS * 3)
    expected = ~np.logical_or.reduce([rule.rejects(texts) for rule in quality.RULES])
    for sample_rows in (1, 5, 100):
        assert (quality.Cascade(quality.RULES, sample_rows).keeps(texts) == expected).all()
        assert (quality.Cascade(quality.RULES[::-1], sample_rows).keeps(texts) == expected).all()
    assert expected[3]


def test_filter_keeps_all_columns(spark):
    docs = spark.createDataFrame([(i, text, "s") for i, text in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    kept = quality.filter_documents(docs)
    assert kept.columns == docs.columns and 3 in {row.doc_id for row in kept.collect()}
    assert quality.filter_documents(docs.limit(0)).count() == 0
    assert quality.quality_report(docs.limit(0)).count() == 0
