"""Text cleaning, escaping and highlighting: hand cases and brute force."""

from __future__ import annotations

import html
import re

from pyspark.sql import functions as F

from compare import highlighted
from labelspark.functions import text as TX
from labelspark.plans import jobs

SPAN = '<span style="color: {c}; font-weight: bold;">{m}</span>'


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr.alias("o")).first()["o"]


def py_clean(t):
    return "" if t is None else re.sub(r"\s+", " ", t).strip()


def test_clean_text_cases(spark):
    c = TX.clean_text("t")
    assert one(spark, c, None) == ""
    assert one(spark, c, " \t\n ") == ""
    assert one(spark, c, "  a\n\nb\t c ") == "a b c"
    assert one(spark, c, "a b\u001fc") == "a b c"
    assert one(spark, c, "a​b") == "a​b"
    assert one(spark, c, "x\\ny\u0085z　") == "x\\ny z"


def test_clean_text_is_idempotent(spark):
    c = TX.clean_text("t")
    for s in ["  a\n\nb\t c ", " x  y\x0b", "plain"]:
        once = one(spark, c, s)
        assert one(spark, c, once) == once


def test_highlight_cases(spark):
    color = "#ffb347"

    def h(t, words):
        return one(spark, TX.highlight_keywords("t", words, color), t)

    def span(m):
        return SPAN.format(c=color, m=m)

    assert h("Shotgun skill", ["shot", "shotgun", "kill"]) == span("Shot") + "gun s" + span("kill")
    assert h("Shotgun skill", ["shotgun", "shot", "kill"]) == span("Shotgun") + " s" + span("kill")
    assert h("a.b axb", ["a.b"]) == span("a.b") + " axb"
    assert h("É é", ["é"]) == span("É") + " " + span("é")
    assert h("anything", []) == "anything"
    assert h("anything", [" ", ""]) == "anything"
    assert h(None, ["x"]) is None


def test_highlight_color_is_literal(spark):
    out = one(spark, TX.highlight_keywords("t", ["a"], "$1\\x"), "a")
    assert out == SPAN.format(c="$1\\x", m="a")


def test_escape_html_cases(spark):
    assert one(spark, TX.escape_html("t"), "<b>\"R&D's\"") == "&lt;b&gt;&quot;R&amp;D&#x27;s&quot;"
    assert one(spark, TX.escape_html("t"), "&amp;") == "&amp;amp;"
    assert one(spark, TX.escape_html("t"), None) is None


def test_render_escapes_before_highlighting(spark):
    out = one(spark, TX.render_review_text("t", ["amp"], "#c"), "R&D camp")
    assert out == "R&" + SPAN.format(c="#c", m="amp") + ";D c" + SPAN.format(c="#c", m="amp")


def test_clean_and_highlight_match_python_on_corpus(spark, sf001):
    p = jobs.project(spark, sf001)
    seg = spark.read.parquet(f"{sf001}/segments.parquet")
    rows = seg.select(
        "original_index",
        "text",
        TX.clean_text("text").alias("clean"),
        TX.highlight_keywords("text", p.highlight_words, p.highlight_color).alias("hl"),
        TX.render_review_text("text", p.highlight_words, p.highlight_color).alias("review"),
    ).collect()
    assert rows
    for r in rows:
        assert r["clean"] == py_clean(r["text"]), r["original_index"]
        assert r["hl"] == highlighted(r["text"], p.highlight_words, p.highlight_color), r["original_index"]
        escaped = html.escape(py_clean(r["text"]), quote=True)
        assert r["review"] == highlighted(escaped, p.highlight_words, p.highlight_color), r["original_index"]


def test_blank_text(spark):
    df = spark.createDataFrame([(None,), ("",), ("  \t",), ("​",), ("a",)], "t string")
    got = [r[0] for r in df.select(TX.is_blank_text("t")).collect()]
    assert got == [True, True, True, False, False]


def test_annotator_id_cases(spark):
    # Made-up emails; the ids are their MD5 prefixes.
    from labelspark.functions.labels import annotator_id

    assert one(spark, annotator_id("t"), "ana@example.com") == "user_cdb9d6a1"
    assert one(spark, annotator_id("t"), "Ana@example.com") == "user_2a1da92a"
