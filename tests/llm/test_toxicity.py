"""Toxic documents of every language are found on labels that were not learned from."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from labelspark.llm import quality
from labelspark.llm.toxicity import learn_toxic_marks, read_labels


def test_held_out_labels_in_each_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), read_labels(spark, folder)
    rules = quality.learned_rules(docs, labels.where("doc_id % 4 <> 0"))
    toxic = next(rule for rule in rules if rule.name == "toxic")
    held = docs.join(labels.where("doc_id % 4 = 0"), "doc_id").select("text", "lang", "toxic").toPandas()
    found = toxic.rejects(pa.array(held.text, pa.string()))
    for lang in ("de", "en", "es", "fr"):
        of = np.asarray(held.lang == lang)
        assert found[of & (held.toxic == 1)].mean() > 0.75
        assert found[of & (held.toxic == 0)].mean() < 0.02


def test_nothing_to_learn(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(9)], "doc_id long, text string")
    clean = spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, toxic int")
    assert learn_toxic_marks(docs, clean) is None
    assert learn_toxic_marks(docs, clean.limit(0)) is None
    assert read_labels(spark, str(tmp_path)) is None
    assert quality.learned_rules(docs, None) == quality.RULES
