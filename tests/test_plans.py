"""Plan checks: jobs stay inside the JVM and push work to the scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelspark.operators import items as I
from labelspark.plans import jobs

JOBS = [
    "clean_text",
    "highlight_keywords",
    "resume_saved_labels",
    "attach_annotations",
    "incomplete_items",
    "next_pending_item",
    "annotator_work_queue",
    "class_distribution",
    "feature_distribution",
    "quarantine_bad_edits",
    "last_edit_per_cell",
    "superseded_edits",
    "current_labels",
    "label_distribution_current",
    "apply_legacy_submissions",
    "import_json_labels",
    "with_row_index",
    "sample_exact",
    "flag_distribution",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plan(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text and "FlatMapGroupsInPandas" not in text


def test_slice_is_pushed_to_the_scan(spark, sf001):
    text = plan(jobs.slice_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(original_index), GreaterThanOrEqual(original_index,100), LessThan(original_index,1100)]" in text
    assert "ReadSchema: struct<original_index:bigint,text:string,datetime:timestamp_ntz,station:string>" in text


def test_edit_checks_are_pushed_to_the_scan(spark, sf001):
    text = plan(jobs.last_edit_per_cell(spark, sf001))
    assert "PushedFilters: [In(task, [evacuation_notice_label,mentions_wildfire_label,severity_label,topics_features])" in text


def test_fold_does_not_shuffle_the_corpus(spark, sf001):
    text = plan(jobs.current_labels(spark, sf001))
    # The corpus scan meets the edited keys through a broadcast, not an exchange.
    scan_line = next(line for line in text.splitlines() if "segments.parquet" in line)
    assert "text" in scan_line
    assert "BroadcastHashJoin [original_index" in text and "LeftSemi" in text


def test_row_index_is_shared_among_tasks(spark, sf001):
    numbers = jobs.with_row_index(spark, sf001)
    # The only window runs over the one-row-per-partition size table.
    assert plan(numbers).count("Window [") == 1
    sizes = [r["count"] for r in numbers.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(sizes) < 2 * min(sizes)


def test_row_index_stores_keys_only(spark):
    wide = spark.range(1000).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    scans = [line for line in plan(I.with_row_index(wide, ["id"])).splitlines() if "Scan ExistingRDD" in line]
    assert scans and not any("text" in line for line in scans)


@pytest.mark.parametrize(
    "name",
    ["attach_annotations", "untouched_items", "incomplete_items", "next_pending_item", "labeling_progress", "annotator_work_queue"],
)
def test_no_cross_or_nested_loop_joins(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
