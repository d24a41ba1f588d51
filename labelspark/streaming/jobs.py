"""Streaming jobs over a project folder: label edits read as a stream.

All jobs of a project share one
:class:`~labelspark.streaming.edits.LabelStream`: it folds ``label_edits`` into
the saved labels, keeps invalid edits in a quarantine table, and updates the
counts behind the reports in every micro-batch. Each job first takes in the
edits that arrived since any of them ran, then builds its result from what the
stream saved and the current annotators. Edits are append-only: new ones arrive
as new files, and a run stops with an error if a file already read was replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelspark.operators import queues as Q
from labelspark.operators import reports as R
from labelspark.operators.edits import quarantine_edits
from labelspark.plans import jobs
from labelspark.sources.tables import read_table, table_path
from labelspark.streaming.edits import LabelStream, edit_stream


def label_stream(spark: SparkSession, d: str, files_per_batch: int | None = None) -> LabelStream:
    """A project's stream after all edits that have arrived; it resumes where it stopped."""
    p = jobs.project(spark, d)
    stream = LabelStream(
        root=jobs.project_dir(spark, d, "label_stream"),
        initial=jobs.resumed(spark, d, ["datetime", "text", *p.label_columns]),
        items=read_table(spark, d, "segments"),
        tasks=p.tasks,
    )
    stream.check_inputs(spark, {name: table_path(d, name) for name in ("label_edits", "saved_labels")})
    schema = read_table(spark, d, "label_edits").schema
    stream.run(edit_stream(spark, table_path(d, "label_edits"), schema, files_per_batch))
    return stream


def stream_label_edits(spark: SparkSession, d: str) -> DataFrame:
    """The newest label table after every streamed edit is folded in."""
    return label_stream(spark, d).current(spark)


def stream_edit_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """The quarantine table the stream appended invalid edits to."""
    stream = label_stream(spark, d)
    q = stream.quarantined(spark)
    if q is None:
        return quarantine_edits(read_table(spark, d, "label_edits"), stream.items, stream.tasks).limit(0)
    return q


def stream_labeling_progress(spark: SparkSession, d: str) -> DataFrame:
    """Per-annotator labeling progress as of the newest batch."""
    stream = label_stream(spark, d)
    return R.labeling_report(read_table(spark, d, "annotators"), R.tally_counts(stream.tally(spark)), stream.items)


def stream_completion_progress(spark: SparkSession, d: str) -> DataFrame:
    """Per-annotator touched and complete counts as of the newest batch."""
    stream = label_stream(spark, d)
    report = R.completion_report(read_table(spark, d, "annotators"), R.tally_counts(stream.tally(spark)), stream.items)
    return report.drop("percent_complete")


def stream_class_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Per-annotator label counts per task as of the newest batch."""
    tally = label_stream(spark, d).tally(spark)
    return tally.where(F.col("task").isNotNull()).select("annotator_id", "task", "label", F.col("n").alias("count"))


def stream_work_queue(spark: SparkSession, d: str) -> DataFrame:
    """Per-annotator pending and complete counts and first pending item as of the newest batch."""
    stream = label_stream(spark, d)
    return Q.queue_report(read_table(spark, d, "annotators"), stream.items, stream.queues(spark), stream.items.count())
