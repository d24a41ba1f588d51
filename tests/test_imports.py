"""Uploaded JSON label dictionaries against a plain-Python merge."""

from __future__ import annotations

import json

from labelspark.operators import imports as IM


def python_merge(rows):
    merged, rejected = {}, set()
    for r in sorted(rows, key=lambda r: (r.uploaded_at, r.import_id)):
        try:
            doc = json.loads(r.payload, object_pairs_hook=dict)
        except ValueError:
            rejected.add(r.import_id)
            continue
        if not isinstance(doc, dict):
            rejected.add(r.import_id)
            continue
        for k, v in doc.items():
            merged[(r.annotator_id, k)] = (v, r.import_id)
    return merged, rejected


def check(spark, folder):
    imports = spark.read.parquet(f"{folder}/label_imports.parquet")
    want, rejected = python_merge(imports.collect())
    got = {(r.annotator_id, r.key): (json.loads(r.value_json), r.import_id) for r in IM.merge_imports(imports).collect()}
    assert got == want
    assert {r.import_id for r in IM.rejected_imports(imports).collect()} == rejected


def test_merge_matches_python_sf001(spark, sf001):
    check(spark, sf001)


def test_merge_matches_python_odd(spark, odd):
    check(spark, odd)


def test_repeated_key_keeps_last(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    # Made-up uploads: a repeated key, a top-level array and a truncated document.
    df = spark.createDataFrame(
        [(1, "u", t, "a.json", '{"k": 1, "k": 2}'), (2, "u", t, "b.json", "[1]"), (3, "u", t, "c.json", '{"j": ')],
        "import_id long, annotator_id string, uploaded_at timestamp_ntz, file_name string, payload string",
    )
    assert [(r.key, r.value_json) for r in IM.merge_imports(df).collect()] == [("k", "2")]
    assert {r.import_id: r.reason for r in IM.rejected_imports(df).collect()} == {2: "not_an_object", 3: "invalid_json"}


def test_text_after_the_object_is_rejected(spark):
    """Payloads made up for the test."""
    payloads = ['{"a":1} junk', '{"b":1}{"c":2}', ' {"d":{"e":[1,2]}} ', "{}"]
    rows = [(i, "u", None, "f", p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "import_id int, annotator_id string, uploaded_at timestamp, file_name string, payload string")
    assert {r.import_id: r.reason for r in IM.rejected_imports(df).collect()} == {0: "invalid_json", 1: "invalid_json"}
    assert [r.key for r in IM.merge_imports(df).collect()] == ["d"]
