"""The legacy app's whole-row saves.

The legacy app stores one classification and one feature set per item and
replaces a whole row at a time: on the Save button or when moving to another
item.  Replaying its submissions gives its label table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.functions.labels import encode_features
from labelspark.operators.items import lookup_items

ROW = ["annotator_id", "original_index"]


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def _is_empty():
    return _blank("label_classification") & _blank("label_features")


def _known_class(classes: Sequence[str]):
    return _blank("label_classification") | F.col("label_classification").isin(*classes)


def invalid_submissions(submissions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Submissions with a class label outside the vocabulary, each once, with a reason."""
    return (
        submissions.distinct()
        .where(~_known_class(classes))
        .withColumn("reason", F.lit("unknown_label"))
    )


def apply_submissions(
    submissions: DataFrame,
    items: DataFrame,
    classes: Sequence[str],
    features: Sequence[str],
    copy_columns: Sequence[str] = ("datetime", "text"),
) -> DataFrame:
    """Replay whole-row saves: the last valid submission per row wins.

    Order is submitted_at, then submission_id, so delivered copies change
    nothing.  Empty submissions made on navigation are ignored; an empty save
    as the last word deletes the row.  Unknown class labels are ignored.
    The class '' is stored as null, and the features are re-encoded in
    vocabulary order.
    """
    usable = submissions.where(_known_class(classes) & ~(_is_empty() & (F.col("via") == "navigate")))
    last = usable.groupBy(*ROW).agg(
        F.max_by(
            F.struct("label_classification", "label_features", "submission_id", _is_empty().alias("empty")),
            F.struct("submitted_at", "submission_id"),
        ).alias("_s")
    )
    kept = last.where(~F.col("_s.empty"))
    copies = lookup_items(items, usable, copy_columns)
    return kept.join(copies, "original_index", "left").select(
        *ROW,
        *copy_columns,
        F.when(F.col("_s.label_classification") != "", F.col("_s.label_classification")).alias(
            "label_classification"
        ),
        encode_features(F.col("_s.label_features"), list(features)).alias("label_features"),
        F.col("_s.submission_id").alias("submission_id"),
    )
