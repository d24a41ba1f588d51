"""Mixing: targets against hand-worked ones, taken words near the targets, equal reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelspark.llm import mixing


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # b stops at 30; the weights 1, 3 and 1 share the other 1570, of which null stops at 270.
    assert found == {"b": 30.0, None: 270.0, "a": pytest.approx(1300 / 4), "c": pytest.approx(1300 * 3 / 4)}


def test_sources_reach_their_targets(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 10 == 1, "small").when(F.col("id") % 10 == 2, None).otherwise("mid")
    text = F.repeat(F.lit("word "), (F.col("id") % 17).cast("int"))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"), source.alias("source"), F.lit("x").alias("size"))
    docs = docs.unionByName(docs.limit(5)).unionByName(spark.createDataFrame([(None, None, None, None)], "doc_id long, text string, source string, size string"))
    rows = mixing.plan_mix(docs).collect()
    assert len(rows) == 3006 and all(len(r["places"]) <= 3 for r in rows)
    taken, target = {}, {}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r["size"] * len(r["places"])
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 17 for s in taken)
    again = mixing.plan_mix(docs.repartition(7)).collect()
    def key(r):
        return r.doc_id is None, r.doc_id, tuple(r["places"])

    assert sorted(map(key, rows), key=str) == sorted(map(key, again), key=str)

    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r["places"]) for r in rows)


def test_quotas_add_up(spark):
    quotas = spark.createDataFrame([("a", 50), ("b", 7), ("c", 0)], "pool string, blocks long")
    split = mixing.shard_quotas(quotas, 5).collect()
    for pool, blocks in (("a", 50), ("b", 7)):
        assert sum(r.blocks for r in split if r.pool == pool) == blocks
    by_shard = [sum(r.blocks for r in split if r.shard == shard) for shard in range(5)]
    assert max(by_shard) - min(by_shard) <= 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.plan_mix(docs).count() == 0 and mixing.mix_documents(docs).count() == 0
