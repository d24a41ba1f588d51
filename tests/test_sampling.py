"""Sampling: hand cases that hold for any seed, and laws on the corpus."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from labelspark.operators import sampling as S
from labelspark.plans import jobs

FLAGS = ["f1", "f2"]


@pytest.fixture(scope="module")
def small(spark):
    rows = [
        (0, True, True),
        (1, True, True),
        (2, False, True),
        (3, False, False),
        (4, False, False),
        (5, False, False),
        (6, None, True),
        (7, True, None),
    ]
    df = spark.createDataFrame(rows, "original_index long, f1 boolean, f2 boolean")
    return S.drop_missing_flags(df, FLAGS)


def keys(df):
    return sorted(r.original_index for r in df.collect())


@pytest.mark.parametrize("seed", [1, 67, 12345])
def test_quota_cases(small, seed):
    assert keys(S.sample_with_quotas(small, FLAGS, [2, 2], 2, seed)) == [0, 1]
    assert keys(S.sample_with_quotas(small, FLAGS, [2, 3], 3, seed)) == [0, 1, 2]
    assert keys(S.sample_with_quotas(small, FLAGS, [5, 0], 2, seed)) == [0, 1]
    four = keys(S.sample_with_quotas(small, FLAGS, [2, 3], 4, seed))
    assert four[:3] == [0, 1, 2] and four[3] in (3, 4, 5)
    assert keys(S.sample_with_quotas(small, FLAGS, [0, 0], 10, seed)) == [0, 1, 2, 3, 4, 5]
    capped = S.sample_with_quotas(small, FLAGS, [2, 3], 2, seed).collect()
    assert sorted(r.original_index for r in capped) == [0, 1]
    assert {r.stage for r in capped} == {1}


def test_quota_length_mismatch(small):
    with pytest.raises(ValueError):
        S.sample_with_quotas(small, FLAGS, [1], 2, 67)


def test_quota_availability_and_distribution(small):
    avail = {r.flag: (r.priority, r.available, r.minimum, r.shortfall) for r in S.quota_availability(small, FLAGS, [5, 1]).collect()}
    assert avail == {"f1": (1, 2, 5, 3), "f2": (2, 3, 1, 0)}
    dist = {r.flag: (r.total, r.true_count, r.false_count, r.true_pct, r.false_pct) for r in S.flag_distribution(small, FLAGS).collect()}
    assert dist == {"f1": (6, 2, 4, 33.3, 66.7), "f2": (6, 3, 3, 50.0, 50.0)}


def test_quota_laws_on_corpus(spark, sf001):
    p = jobs.project(spark, sf001)
    eligible = S.drop_missing_flags(spark.read.parquet(f"{sf001}/segments.parquet"), p.sample_flags)
    n_eligible = eligible.count()
    for minimums, total in [([30, 30, 30], 100), ([70, 70, 30], 150), ([167, 167, 167], 500)]:
        sample = S.sample_with_quotas(eligible, p.sample_flags, minimums, total, 67)
        rows = sample.join(eligible, "original_index").collect()
        assert len(rows) == min(total, n_eligible)
        assert len({r.original_index for r in rows}) == len(rows)
        if sum(minimums) <= total:
            for f, m in zip(p.sample_flags, minimums):
                available = eligible.where(F.col(f)).count()
                assert sum(1 for r in rows if r[f]) >= min(m, available)
        for r in rows:
            if r.stage <= len(p.sample_flags):
                assert r[p.sample_flags[r.stage - 1]]


def test_quota_sample_ignores_partitioning(spark, sf001):
    p = jobs.project(spark, sf001)
    eligible = S.drop_missing_flags(spark.read.parquet(f"{sf001}/segments.parquet"), p.sample_flags)
    a = keys(S.sample_with_quotas(eligible, p.sample_flags, [30, 30, 30], 100, 67))
    b = keys(S.sample_with_quotas(eligible.repartition(7), p.sample_flags, [30, 30, 30], 100, 67))
    assert a == b


def test_sample_exact(spark, sf001):
    seg = spark.read.parquet(f"{sf001}/segments.parquet").select("original_index")
    n = seg.count()
    a = keys(S.sample_exact(seg, 500, 67))
    assert len(a) == 500 == len(set(a))
    assert a == keys(S.sample_exact(seg.repartition(5), 500, 67))
    assert len(keys(S.sample_exact(seg, n + 10, 67))) == n


def test_large_exact_sample_uses_the_row_index(spark, sf001, monkeypatch):
    seg = spark.read.parquet(f"{sf001}/segments.parquet").select("original_index")
    small = keys(S.sample_exact(seg, 300, 67))
    monkeypatch.setattr(S, "MAX_TOP_K", 10)
    assert keys(S.sample_exact(seg, 300, 67)) == small


def test_threshold_draw_bounds(spark, sf001):
    p = jobs.project(spark, sf001)
    eligible = S.drop_missing_flags(spark.read.parquet(f"{sf001}/segments.parquet"), p.sample_flags)
    kept = S.sample_threshold(eligible, 0.1, 67)
    e = eligible.count()
    k = kept.count()
    assert abs(k - 0.1 * e) <= 4 * math.sqrt(0.09 * e) + 1
    for f in p.sample_flags:
        a = eligible.where(F.col(f)).count()
        assert abs(kept.where(F.col(f)).count() - 0.1 * a) <= 4 * math.sqrt(0.09 * a) + 1
    subset = eligible.where(F.col("original_index") % 2 == 0)
    assert keys(S.sample_threshold(subset, 0.1, 67)) == [x for x in keys(kept) if x % 2 == 0]


def test_review_sample_laws(spark, sf001):
    p = jobs.project(spark, sf001)
    rows = jobs.review_sample(spark, sf001).collect()
    eligible = S.drop_missing_flags(spark.read.parquet(f"{sf001}/segments.parquet"), p.sample_flags)
    assert len(rows) == min(p.sample_total, eligible.count())
    assert sorted(r.review_position for r in rows) == list(range(len(rows)))
    by_pos = sorted(rows, key=lambda r: r.review_position)
    assert [r.original_index for r in by_pos] == sorted(r.original_index for r in rows)
    for f, m in zip(p.sample_flags, p.sample_minimums):
        assert sum(1 for r in rows if r[f]) >= min(m, eligible.where(F.col(f)).count())


def test_review_sample_written_as_feather_reads_back_exactly(spark, odd):
    from compare import spark_rows

    written = jobs.draw_review_sample(spark, odd)
    drawn = jobs.review_sample(spark, odd)
    assert written.dtypes == drawn.dtypes
    assert sorted(spark_rows(written)) == sorted(spark_rows(drawn))


def test_quota_draws_are_uniform():
    """Over many seeds, every row a round may take is taken equally often."""
    sizes, times = {"10": 30, "11": 10, "01": 20, "00": 40}, 4000
    taken = {(flags, stage): 0 for flags in sizes for stage in (1, 2, 3)}
    for seed in range(times):
        plan = S.share_quotas(sizes, [20, 15], 50, seed)
        assert sum(end - first for _, first, end, _ in plan) == 50
        for flags, first, end, stage in plan:
            taken[flags, stage] += end - first
    assert taken["01", 1] == taken["00", 1] == taken["10", 2] == taken["00", 2] == 0
    # 20 of the 40 rows with the first flag; the second needs 15 less those of them that have it too.
    assert abs(taken["10", 1] / times - 15) < 0.2 and abs(taken["11", 1] / times - 5) < 0.2
    second = (taken["01", 2] + taken["11", 2]) / times
    assert abs(second - 10) < 0.2 and abs(taken["01", 2] / times - 10 * 20 / 25) < 0.2


def test_quota_sample_reads_the_corpus_once(spark, sf001):
    p = jobs.project(spark, sf001)
    eligible = S.drop_missing_flags(spark.read.parquet(f"{sf001}/segments.parquet"), p.sample_flags)
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    narrow = eligible.select("original_index", *p.sample_flags)
    counted = narrow.mapInArrow(count, narrow.schema)
    assert S.sample_with_quotas(counted, p.sample_flags, [30, 30, 30], 100, 67).count() == 100
    assert reads.value == eligible.count()
