"""Stored label tables: resume, completeness, per-annotator views and removals.

A label table holds one row per (annotator_id, original_index) that an
annotator has touched, with copies of some item columns and one string
column per task.  Every function here is a DataFrame transformation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelspark.functions.labels import annotator_id, is_complete
from labelspark.functions.text import is_blank_text
from labelspark.operators.common import replicate_small

KEY = ["annotator_id", "original_index"]


def resume_labels(
    saved: DataFrame, order_col: str = "file_row", columns: Sequence[str] | None = None, key: Sequence[str] = KEY
) -> DataFrame:
    """Keep the first row per ``key``, by default (annotator_id, original_index), in file order.

    Aggregates with ``min_by`` so that the choice is partially computed on the
    map side before the shuffle; a key repeated many times costs no more than
    one row in the shuffle.  Column order is kept.  ``columns`` limits the
    other columns carried: fields inside the aggregated row cannot be pruned
    by the optimizer, so callers name what they need and the scan reads only
    that.
    """
    if columns is not None:
        keep = [c for c in saved.columns if c in key or c in columns or c == order_col]
        saved = saved.select(*keep)
    others = [c for c in saved.columns if c not in key]
    first = saved.groupBy(*key).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return first.select(*[F.col(c) if c in key else F.col(f"_row.`{c}`").alias(c) for c in saved.columns])


def with_completeness(labels: DataFrame, classification_columns: Sequence[str]) -> DataFrame:
    """Add ``complete``: every classification column holds a label.

    null, '' and 'None' are unlabeled; any other text, 'nan' included,
    counts.  Feature columns never matter.
    """
    return labels.withColumn("complete", is_complete(list(classification_columns)))


def annotator_ids(annotators: DataFrame) -> DataFrame:
    """Each login email with the id its label files are named by."""
    return annotators.select("email", annotator_id("email").alias("annotator_id"))


def labels_by_item(labels: DataFrame, value: Column, item: str = "original_index") -> DataFrame:
    """Per item, a map from annotator id to ``value`` of that annotator's row.

    ``labels`` must hold at most one row per (annotator_id, ``item``),
    as resumed labels do, so a map has at most one entry per annotator.
    """
    entries = F.collect_list(F.struct(F.col("annotator_id"), value))
    # A row without an annotator id can match no annotator (and no map key).
    owned = labels.where(F.col("annotator_id").isNotNull())
    return owned.groupBy(item).agg(F.map_from_entries(entries).alias("_by_annotator"))


# Largest annotator list paired with every item; past it the pairs would
# number more than 100,000 per item.
MAX_PAIRED_ANNOTATORS = 100_000


def with_annotators(per_item: DataFrame, annotators: DataFrame) -> DataFrame:
    """Each row of an item table once for every annotator (``email``, ``annotator_id``).

    The annotators, bounded by the people who may log in and checked against
    ``MAX_PAIRED_ANNOTATORS``, reach the tasks as the one value of a subquery
    and are expanded inside each row: the pairs are made where the items are and
    never shuffled or joined.
    """
    people = annotator_ids(annotators)
    if people.count() > MAX_PAIRED_ANNOTATORS:
        raise ValueError(f"more than {MAX_PAIRED_ANNOTATORS} annotators to pair with every item")
    everyone = people.agg(F.collect_list(F.struct("email", "annotator_id"))).scalar()
    return per_item.select("*", everyone.alias("_everyone")).select("*", F.inline("_everyone")).drop("_everyone")


def annotator_item_pairs(annotators: DataFrame, items: DataFrame, per_item: DataFrame) -> DataFrame:
    """Every (annotator, item) pair, for views that show each item to everyone.

    ``per_item`` rows (from :func:`labels_by_item`) are joined to the items
    first, so only item-sized tables are shuffled.
    """
    return with_annotators(items.select("original_index").join(per_item, "original_index", "left"), annotators)


def _own(column: str = "_by_annotator") -> Column:
    return F.try_element_at(F.col(column), F.col("annotator_id"))


def attach_annotations(
    annotators: DataFrame, items: DataFrame, labels: DataFrame, label_columns: Sequence[str]
) -> DataFrame:
    """Each item for each annotator, with that annotator's stored cells and ``touched``."""
    stored = labels_by_item(labels, F.struct(*[F.col(f"`{c}`") for c in label_columns]))
    pairs = annotator_item_pairs(annotators, items, stored)
    return pairs.select(
        "email",
        "annotator_id",
        "original_index",
        _own().isNotNull().alias("touched"),
        *[_own().getField(c).alias(c) for c in label_columns],
    )


def untouched_items(annotators: DataFrame, items: DataFrame, labels: DataFrame) -> DataFrame:
    """Items with no stored row for the annotator (all-blank rows count as touched)."""
    pairs = annotator_item_pairs(annotators, items, labels_by_item(labels, F.lit(True)))
    return pairs.where(_own().isNull()).select("email", *KEY)


def incomplete_items(
    annotators: DataFrame, items: DataFrame, labels: DataFrame, classification_columns: Sequence[str]
) -> DataFrame:
    """Items still to label for each annotator: untouched or partly labeled."""
    done = labels.where(is_complete(list(classification_columns)))
    pairs = annotator_item_pairs(annotators, items, labels_by_item(done, F.lit(True)))
    return pairs.where(_own().isNull()).select("email", *KEY)


def delete_annotations(labels: DataFrame, keys: DataFrame, on: Sequence[str] = KEY) -> DataFrame:
    """Drop the label rows matching ``keys`` on the columns ``on``: by item,
    by (annotator, item), or every row of an annotator.  A small key set is
    copied to the scan tasks instead of shuffling the labels."""
    wanted = replicate_small(keys.select(*on).distinct())
    return labels.join(wanted, list(on), "left_anti").select(*labels.columns)


def delete_blank_items(labels: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """Drop label rows of items whose text is null, empty or only white space."""
    blank = items.where(is_blank_text(text_column)).select("original_index")
    return delete_annotations(labels, blank, ["original_index"])


def delete_annotators(labels: DataFrame, annotator_keys: DataFrame) -> DataFrame:
    """Drop every row of the given annotators (a reset)."""
    return delete_annotations(labels, annotator_keys, ["annotator_id"])


def inactive_annotators(annotators: DataFrame) -> DataFrame:
    """Ids of annotators marked inactive (active exactly false; null is not false)."""
    return annotators.where(F.col("active") == F.lit(False)).select(annotator_id("email").alias("annotator_id"))


def append_annotations(first: DataFrame, second: DataFrame) -> DataFrame:
    """Stack two label layouts by column name; a column one side lacks is null."""
    return first.unionByName(second, allowMissingColumns=True)
