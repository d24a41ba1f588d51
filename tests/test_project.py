"""Reading a project's settings table."""

from __future__ import annotations

import pytest

from labelspark.project import Project, project_tasks

SCHEMA = "line_no int, section string, key string, value string"


def settings(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)


def test_tasks_stop_at_first_gap(spark, sf001):
    df = spark.read.parquet(f"{sf001}/project_settings.parquet")
    rows = sorted((r.kind, r.task_no, r.name, r.column, tuple(r.labels)) for r in project_tasks(df).collect())
    assert rows == [
        ("classification", 1, "Mentions Wildfire", "mentions_wildfire_label", ("True", "False")),
        ("classification", 2, "Evacuation Notice", "evacuation_notice_label", ("True", "False")),
        ("classification", 3, "Severity", "severity_label", ("none", "minor", "major", "extreme")),
        ("features", 1, "Topics", "topics_features", ("weather", "traffic", "health", "schools", "crime", "sports")),
    ]
    p = Project.from_settings(df)
    assert p.highlight_words[:3] == ["fire", "smoke", "evacuat"] and "" not in p.highlight_words
    assert p.sample_minimums == [60, 60, 60] and p.sample_total == 200 and p.sample_seed == 67


def test_missing_task1_gives_no_tasks(spark):
    df = settings(spark, [("classification_tasks", "task2_name", "B")])
    assert project_tasks(df).count() == 0


def test_punctuation_survives_and_labels_absent(spark):
    df = settings(spark, [("classification_tasks", "task1_name", " Is it OK? ")])
    row = project_tasks(df).first()
    assert (row.name, row.column, row.labels) == ("Is it OK?", "is_it_ok?_label", [])


def test_two_tasks_one_column_is_an_error(spark):
    df = settings(
        spark,
        [("classification_tasks", "task1_name", "Red Flag"), ("classification_tasks", "task2_name", "red flag")],
    )
    with pytest.raises(ValueError):
        Project.from_settings(df)
