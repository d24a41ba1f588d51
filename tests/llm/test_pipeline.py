"""The whole pipeline on a few made-up documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    texts = [" ".join(f"{a}{b}" for b in ("red", "blue", "green", "warm", "cold", "calm") for a in (f"x{i}", f"y{i}", "z", "", "very")) for i in range(8)]
    item = "which river runs through the old town and meets the sea there"
    rows = [(i, text, "a") for i, text in enumerate(texts)]
    rows += [(20, texts[3], "b"), (21, f"{texts[4][:20]} {item} " + " ".join(f"q{i}" for i in range(30)), "b"), (22, "too short", "b"), (23, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {doc for row in packed for doc in row.doc_ids} == set(range(8))
