"""Progress and label distributions over label tables.

All counts are grouped aggregations with map-side partial aggregation; the
rank windows run per (annotator, task) over distinct labels only, which is a
vocabulary-sized group, never a corpus-sized one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelspark.functions.labels import is_complete, split_items
from labelspark.operators.annotations import annotator_ids
from labelspark.operators.sampling import percent


def total_items(items: DataFrame) -> Column:
    """The number of items as a literal ``total_items`` column.

    Counted once on the driver (a Parquet count reads only file metadata), so
    per-annotator rows need no join to carry it.
    """
    return F.lit(items.count()).cast("bigint").alias("total_items")


def row_counts(labels: DataFrame, classification_columns: Sequence[str] = ()) -> DataFrame:
    """Per annotator with label rows: their number (``touched``) and that of complete ones."""
    complete = is_complete(list(classification_columns)) if classification_columns else F.lit(False)
    return labels.groupBy("annotator_id").agg(F.count(F.lit(1)).alias("touched"), F.count_if(complete).alias("complete"))


def labeling_progress(annotators: DataFrame, labels: DataFrame, items: DataFrame) -> DataFrame:
    """Per annotator: rows in the label table, all items and the percentage.

    A row whose cells are all blank still counts as touched; annotators with
    no rows get 0 and 0.0.
    """
    return labeling_report(annotators, row_counts(labels), items)


def completion_progress(
    annotators: DataFrame, labels: DataFrame, items: DataFrame, classification_columns: Sequence[str]
) -> DataFrame:
    """Per annotator: touched rows, complete rows, all items and percent complete."""
    return completion_report(annotators, row_counts(labels, classification_columns), items)


def _everyone(annotators: DataFrame, counts: DataFrame, items: DataFrame) -> DataFrame:
    """Each annotator with ``touched`` and ``complete``, 0 where ``counts`` has no row, and all items."""
    return (
        annotator_ids(annotators)
        .join(counts, "annotator_id", "left")
        .withColumn("total_items", total_items(items))
        .withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("touched", "complete")})
    )


def labeling_report(annotators: DataFrame, counts: DataFrame, items: DataFrame) -> DataFrame:
    """:func:`labeling_progress` from the annotators' :func:`row_counts`."""
    share = percent("touched", "total_items").alias("percent")
    return _everyone(annotators, counts, items).select("email", "annotator_id", "touched", "total_items", share)


def completion_report(annotators: DataFrame, counts: DataFrame, items: DataFrame) -> DataFrame:
    """:func:`completion_progress` from the annotators' :func:`row_counts`."""
    share = percent("complete", "total_items").alias("percent_complete")
    return _everyone(annotators, counts, items).select("email", "annotator_id", "touched", "complete", "total_items", share)


def label_tally(labels: DataFrame, classification_columns: Sequence[str]) -> DataFrame:
    """All counts of the reports in one table that can be added to and subtracted from.

    ``n`` rows of ``annotator_id`` have ``label`` for ``task``. Where ``task`` is
    null, ``label`` is 'touched' or 'complete' and ``n`` the number of such rows.
    """
    entry = lambda task, label: F.struct(F.lit(task).cast("string").alias("task"), label.alias("label"))
    rows = [entry(None, F.lit("touched")), F.when(is_complete(list(classification_columns)), entry(None, F.lit("complete")))]
    cells = [F.when(F.col(f"`{c}`") != "", entry(c, F.col(f"`{c}`"))) for c in classification_columns]
    entries = labels.select("annotator_id", F.explode(F.array_compact(F.array(*rows, *cells))).alias("_e"))
    return entries.groupBy("annotator_id", "_e.task", "_e.label").agg(F.count(F.lit(1)).alias("n"))


def tally_counts(tally: DataFrame) -> DataFrame:
    """The :func:`row_counts` held in a tally."""
    sums = [F.sum(F.when(F.col("label") == c, F.col("n"))).alias(c) for c in ("touched", "complete")]
    return tally.where(F.col("task").isNull()).groupBy("annotator_id").agg(*sums)


def _ranked(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col("count").desc(), F.col("label").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def class_distribution(labels: DataFrame, classification_columns: Sequence[str], with_rank: bool = True) -> DataFrame:
    """Rows per (annotator_id, task, label), most frequent first.

    null and '' are skipped; every other value counts as written, so 'None',
    'nan' and misspellings are labels of their own.  ``rank`` is 1 for the
    largest count in its (annotator_id, task), ties by label.
    """
    cols = list(classification_columns)
    long = labels.select(
        "annotator_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("task"), F.col(f"`{c}`").alias("label")) for c in cols])).alias("_c"),
    ).select("annotator_id", "_c.task", "_c.label")
    counts = (
        long.where(F.col("label").isNotNull() & (F.col("label") != ""))
        .groupBy("annotator_id", "task", "label")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _ranked(counts, ["annotator_id", "task"]) if with_rank else counts


def single_class_distribution(labels: DataFrame, column: str) -> DataFrame:
    """Like class_distribution for one column, without a task column."""
    counts = (
        labels.where(F.col(column).isNotNull() & (F.col(column) != ""))
        .groupBy("annotator_id", F.col(column).alias("label"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _ranked(counts, ["annotator_id"])


def feature_distribution(labels: DataFrame, *columns: str) -> DataFrame:
    """Occurrences per (annotator_id, feature) of comma-split, trimmed items in all ``columns``.

    Repeats within a row count again; values outside any vocabulary count
    too; case matters.
    """
    return (
        labels.select("annotator_id", F.explode(F.concat(*map(split_items, columns))).alias("feature"))
        .groupBy("annotator_id", "feature")
        .agg(F.count(F.lit(1)).alias("count"))
    )
