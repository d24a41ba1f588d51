"""Label tables by hand: completeness, queues, distributions, decoding, upserts.

Six items (0 to 5) and one annotator; tasks A and B choose True or False and
Topics chooses any of news, sport and weather.  Item 4 has no stored row.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labelspark.functions import labels as L
from labelspark.operators import annotations as A
from labelspark.operators import edits as E
from labelspark.operators import queues as Q
from labelspark.operators import reports as R
from labelspark.project import Project, Task

TASKS = [
    Task("A", "classification", ("True", "False")),
    Task("B", "classification", ("True", "False")),
    Task("Topics", "features", ("news", "sport", "weather")),
]
CLASS = ["a_label", "b_label"]
# A made-up login for the test.
EMAIL = "ana@example.com"
AID = "user_cdb9d6a1"


@pytest.fixture(scope="module")
def tables(spark):
    labels = spark.createDataFrame(
        [
            (AID, 0, "True", "False", "news, sport"),
            (AID, 1, "True", "", ""),
            (AID, 2, "None", "True", "sport"),
            (AID, 3, "nan", "Maybe", " sport ,, sport,other"),
            (AID, 5, "True", "True", None),
        ],
        "annotator_id string, original_index long, a_label string, b_label string, topics_features string",
    )
    items = spark.createDataFrame(
        [(i, f"text {i}", dt.datetime(2024, 1, 1, i)) for i in range(6)],
        "original_index long, text string, datetime timestamp_ntz",
    )
    annotators = spark.createDataFrame([(EMAIL, True)], "email string, active boolean")
    return labels, items, annotators


def test_task_columns():
    assert [t.column for t in TASKS] == ["a_label", "b_label", "topics_features"]
    with pytest.raises(ValueError):
        Project(tasks=[Task("Red Flag", "classification", ()), Task("red flag", "classification", ())])


def test_completeness(tables):
    labels, _, _ = tables
    got = {r.original_index for r in A.with_completeness(labels, CLASS).where("complete").collect()}
    assert got == {0, 3, 5}


def test_untouched_and_incomplete(tables):
    labels, items, annotators = tables
    assert {r.original_index for r in A.untouched_items(annotators, items, labels).collect()} == {4}
    assert {r.original_index for r in A.incomplete_items(annotators, items, labels, CLASS).collect()} == {1, 2, 4}


@pytest.mark.parametrize("bucket", [2, 4, 1 << 16])
def test_next_pending_wraps(tables, bucket):
    labels, items, annotators = tables
    got = {r.original_index: r.next_index for r in Q.next_pending_item(annotators, items, labels, CLASS, bucket).collect()}
    assert got == {0: 1, 1: 2, 2: 4, 3: 4, 4: 1, 5: 1}
    legacy = {r.original_index: r.next_index for r in Q.next_pending_item(annotators, items, labels, None, bucket).collect()}
    assert legacy == {i: 4 for i in range(6)}


def test_work_queue(tables):
    labels, items, annotators = tables
    row = Q.work_queue(annotators, items, labels, CLASS).first()
    assert (row.pending_count, row.complete_count, row.first_pending) == (3, 3, 1)


def test_work_queue_when_everything_is_done(spark, tables):
    _, items, annotators = tables
    done = spark.createDataFrame([(AID, i, "True", "True") for i in range(6)], "annotator_id string, original_index long, a_label string, b_label string")
    row = Q.work_queue(annotators, items, done, CLASS).first()
    assert (row.pending_count, row.complete_count, row.first_pending) == (0, 6, None)


def test_progress(tables):
    labels, items, annotators = tables
    row = R.labeling_progress(annotators, labels, items).first()
    assert (row.touched, row.total_items, row.percent) == (5, 6, 83.3)


def test_class_distribution(tables):
    labels, _, _ = tables
    got = {(r.task, r.label): (r["count"], r["rank"]) for r in R.class_distribution(labels, CLASS).collect()}
    assert got == {
        ("a_label", "True"): (3, 1),
        ("a_label", "None"): (1, 2),
        ("a_label", "nan"): (1, 3),
        ("b_label", "True"): (2, 1),
        ("b_label", "False"): (1, 2),
        ("b_label", "Maybe"): (1, 3),
    }


def test_feature_distribution(tables):
    labels, _, _ = tables
    got = {r.feature: r["count"] for r in R.feature_distribution(labels, "topics_features").collect()}
    assert got == {"news": 1, "other": 1, "sport": 4}


def test_encode_decode(spark):
    df = spark.createDataFrame([("weather, news",), (None,), ("",), (" sport ,, sport,other",), ("None",), ("nan",)], "f string")
    vocab = ["news", "sport", "weather"]
    rows = df.select(
        L.encode_features("f", vocab).alias("enc"),
        L.decode_features("f").alias("dec"),
        L.vocabulary_members("f", vocab).alias("members"),
    ).collect()
    assert [r.enc for r in rows] == ["news, weather", "", "", "sport", "", ""]
    assert [r.dec for r in rows] == [["weather", "news"], [], [], ["sport", "sport", "other"], [], []]
    assert rows[3].members == ["sport"]


def test_decode_label(spark):
    df = spark.createDataFrame([("False",), ("Maybe",), (None,), ("",), ("true",), (" False",)], "v string")
    label, pos = L.decode_label("v", ["True", "False"])
    rows = df.select(label.alias("l"), pos.alias("p")).collect()
    assert [(r.l, r.p) for r in rows] == [("False", 2), (None, 0), (None, 0), (None, 0), (None, 0), (None, 0)]


def _edits(spark, rows):
    return spark.createDataFrame(
        [(i, EMAIL, idx, task, value, dt.datetime(2025, 1, 6, 0, i), dt.datetime(2025, 1, 6, 0, i, 30)) for i, (idx, task, value) in enumerate(rows)],
        "edit_id long, user_email string, original_index long, task string, value string, edited_at timestamp_ntz, received_at timestamp_ntz",
    )


def _fold(spark, tables, rows, apply=None):
    labels, items, _ = tables
    resumed = labels.withColumn("text", F.lit("copy")).withColumn("datetime", F.lit(None).cast("timestamp_ntz"))
    out = E.fold_edits(resumed, _edits(spark, rows), items, TASKS, apply_tasks=apply)
    return {r.original_index: r for r in out.collect()}


def test_first_touch_creates_row(spark, tables):
    got = _fold(spark, tables, [(4, "a_label", "True")])
    assert (got[4].a_label, got[4].b_label, got[4].topics_features, got[4].text) == ("True", "", "", "text 4")
    assert got[0].text == "copy"


def test_clear_keeps_row(spark, tables):
    got = _fold(spark, tables, [(0, "a_label", None)])
    assert (got[0].a_label, got[0].b_label, got[0].topics_features) == ("", "False", "news, sport")


def test_feature_edit_replaces_set(spark, tables):
    got = _fold(spark, tables, [(0, "topics_features", "weather")])
    assert got[0].topics_features == "weather"
    assert got[5].topics_features is None


def test_last_edit_wins_and_invalid_ignored(spark, tables):
    got = _fold(
        spark,
        tables,
        [(1, "b_label", "True"), (1, "b_label", "False"), (1, "b_label", "Maybe"), (9, "a_label", "True"), (2, "nope", "x")],
    )
    assert got[1].b_label == "False"
    assert 9 not in got
    assert got[2].a_label == "None"


def test_texts_are_joined_after_the_rows_have_met(spark, tables):
    """An item's text must not be shuffled with the row of every annotator; a saved row outlives its item."""
    labels, items, _ = tables
    edits = _edits(spark, [(4, "a_label", "True"), (5, "a_label", "False"), (1, "a_label", "False")])
    labels = labels.join(items, "original_index")
    folded = E.fold_edits(labels, edits, items.where("original_index != 5"), TASKS)
    joins = [line for line in folded._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert "LeftOuter" in joins[0] and "FullOuter" in joins[1]
    got = {r.original_index: (r.text, r.a_label) for r in folded.collect()}
    assert (got[4], got[5][1], got[1][1]) == (("text 4", "True"), "True", "False")


def test_apply_only_some_tasks(spark, tables):
    got = _fold(spark, tables, [(4, "topics_features", "news"), (0, "a_label", "False")], apply=[TASKS[0], TASKS[1]])
    assert 4 not in got
    assert got[0].a_label == "False"


def test_quarantine_reasons(spark, tables):
    _, items, _ = tables
    edits = _edits(spark, [(9, "a_label", "True"), (1, "A_label", "True"), (1, "a_label", "true"), (1, "topics_features", "anything"), (1, "a_label", None)])
    got = {r.edit_id: r.reason for r in E.quarantine_edits(edits.unionByName(edits), items, TASKS).collect()}
    assert got == {0: "unknown_item", 1: "unknown_task", 2: "unknown_label"}


def test_delete_by_item_and_by_annotator(spark, tables):
    labels, _, _ = tables
    by_item = A.delete_annotations(labels, spark.createDataFrame([(0,), (3,)], "original_index long"), ["original_index"])
    assert sorted(r.original_index for r in by_item.collect()) == [1, 2, 5]
    by_person = A.delete_annotations(labels, spark.createDataFrame([(AID,)], "annotator_id string"), ["annotator_id"])
    assert by_person.count() == 0


def test_untouched_is_a_subset_of_incomplete(spark, sf001):
    from labelspark.plans import jobs

    untouched = {(r.email, r.original_index) for r in jobs.untouched_items(spark, sf001).collect()}
    incomplete = {(r.email, r.original_index) for r in jobs.incomplete_items(spark, sf001).collect()}
    assert untouched and untouched <= incomplete


def test_features_of_several_tasks_are_counted_together(spark):
    df = spark.createDataFrame([("u", "a, b", "c"), ("u", "a", None)], "annotator_id string, x string, y string")
    counts = {r.feature: r["count"] for r in R.feature_distribution(df, "x", "y").collect()}
    assert counts == {"a": 2, "b": 1, "c": 1}
