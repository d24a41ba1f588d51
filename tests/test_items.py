"""Row numbering, column choices and lookups on the corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

from labelspark.operators import items as I
from labelspark.plans import jobs
from labelspark.project import Task


def test_row_index_is_gapless_and_ordered(spark, sf001):
    seg = spark.read.parquet(f"{sf001}/segments.parquet").select("original_index", "datetime")
    order = [F.col("datetime").asc_nulls_last(), F.col("original_index").asc()]
    rows = seg.collect()
    expected = sorted(rows, key=lambda r: (r.datetime is None, r.datetime or 0, r.original_index))
    for parts in (1, 3, 8):
        got = {r.original_index: r.position for r in I.with_row_index(seg.repartition(parts), order, num_partitions=parts + 1).collect()}
        assert got == {r.original_index: i for i, r in enumerate(expected)}


def test_row_index_on_filtered_subset(spark, sf001):
    seg = spark.read.parquet(f"{sf001}/segments.parquet").where(F.col("original_index") % 3 == 1)
    got = sorted((r.original_index, r.position) for r in I.with_row_index(seg, ["original_index"]).collect())
    assert [p for _, p in got] == list(range(len(got)))


def test_row_index_of_wide_table(spark):
    """Enough rows that range boundaries are sampled, and columns beyond the order."""
    wide = spark.range(200_000).select(F.xxhash64("id").alias("k"), "id", F.repeat(F.lit("x"), 50).alias("text"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = I.with_row_index(wide, ["k", "id"], num_partitions=7).select("k", "position").toPandas()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    rows = rows.sort_values("k")
    assert list(rows.position) == list(range(200_000))


def test_context_keeps_times_that_a_zone_skips(spark):
    df = spark.sql("select 1L as original_index, timestamp_ntz'2024-03-10 02:30:00' as at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert I.with_context(df, "text", ["at"]).first().context[0].value == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_select_output_columns(spark):
    df = spark.createDataFrame([(0, "a", 1, "s")], "original_index long, text string, n int, other string")
    assert I.select_output_columns(df, "text", ["n", "missing", "text"]).columns == ["original_index", "n", "text"]
    assert I.select_output_columns(df, "text", ["missing"]).columns == ["original_index", "text"]
    assert I.select_output_columns(df, "content", ["n"]).columns == ["original_index", "text"]


def test_init_label_columns_keeps_existing(spark):
    df = spark.createDataFrame([(0, "x")], "original_index long, a_label string")
    out = I.init_label_columns(df, [Task("A", "classification", ("x",)), Task("Topics", "features", ())])
    assert out.columns == ["original_index", "a_label", "topics_features"]
    assert out.first().a_label == "x" and out.first().topics_features == ""


def test_context_pairs(spark, sf001):
    p = jobs.project(spark, sf001)
    row = I.with_context(spark.read.parquet(f"{sf001}/segments.parquet"), p.text_column, p.context_columns + ["text", "nope"]).first()
    assert [c.name for c in row.context] == ["station", "datetime", "program_origin"]


def test_slice_and_fetch(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "original_index")
    assert [r.original_index for r in I.slice_rows(df, 45, 10).orderBy("original_index").collect()] == list(range(45, 50))
    pos = spark.createDataFrame([(3,), (3,), (-1,), (999,)], "original_index long")
    assert [r.original_index for r in I.fetch_items(df, pos).collect()] == [3]


def test_dataset_info(spark, sf001):
    row = jobs.dataset_info(spark, sf001).first()
    assert row.n_columns == 10 and row.n_rows == spark.read.parquet(f"{sf001}/segments.parquet").count()
