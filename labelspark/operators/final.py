"""What a finished or half-finished project says: its dataset, its pace and its estimates.

The label tables hold one row per annotator and item. The functions here turn
them into one row per item, follow how they grew day by day, and estimate the
whole corpus from the part that has labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelspark.functions.labels import is_complete, vocabulary_members
from labelspark.operators.edits import ROW, valid_edits
from labelspark.operators.votes import label_counts, leading
from labelspark.project import Task

ITEM = "original_index"


def _single_label(counts: str) -> Column:
    """The label with the most votes; null if several share them or nobody voted."""
    leaders = leading(counts)
    return F.when((F.size(leaders) == 1) & (leaders[0]["n"] > 0), leaders[0]["label"])


def _majority(counts: Column) -> Column:
    """The features that more than half of the votes name, joined as stored."""
    kept = F.filter(counts["named"], lambda c: 2 * c["n"] > counts["votes"])
    return F.array_join(F.transform(kept, lambda c: c["label"]), ", ")


def final_dataset(labels: DataFrame, items: DataFrame, tasks: Sequence[Task], columns: Sequence[str]) -> DataFrame:
    """One row per labeled item: its ``columns``, the number of annotators and their joint labels.

    A single-choice task has the label most annotators gave, null if tied. A
    feature task has the features that more than half of its votes name, in
    vocabulary order; a row votes if it names any feature of the vocabulary.
    All counts come from one aggregation by item, before item texts are joined.
    """
    counted, final = [], []
    for t in tasks:
        name = f"`{t.column}`"
        if not t.labels:
            final.append(F.lit(None if t.kind == "classification" else "").cast("string").alias(t.column))
        elif t.kind == "classification":
            counted.append(label_counts(t).alias(t.column))
            final.append(_single_label(name).alias(t.column))
        else:
            chosen = vocabulary_members(name, t.labels)
            named = [F.struct(F.count_if(F.array_contains(chosen, label)).alias("n"), F.lit(label).alias("label")) for label in t.labels]
            counted.append(F.struct(F.count_if(F.size(chosen) > 0).alias("votes"), F.array(*named).alias("named")).alias(t.column))
            final.append(_majority(F.col(name)).alias(t.column))
    joint = labels.groupBy(ITEM).agg(F.count("*").alias("annotators"), *counted).select(ITEM, "annotators", *final)
    taken = [c for c in dict.fromkeys(columns) if c in items.columns and c not in joint.columns]
    return items.select(ITEM, *taken).join(joint, ITEM).select(ITEM, *taken, *joint.columns[1:])


def completion_history(labels: DataFrame, edits: DataFrame, items: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Per annotator and day with edits: items complete at its end, and those finished and reopened that day.

    ``labels`` are the tables before any edit. An edit counts on the day it was
    made, whenever it arrived. Edits are first reduced to the last one of each
    cell and day, so a busy annotator's days are spread by item.
    """
    classes = [t.column for t in tasks if t.kind == "classification"]
    order = F.struct("edited_at", "edit_id")
    last = [F.max_by(F.struct(F.coalesce("value", F.lit("")).alias("v")), F.when(F.col("task") == c, order)).alias(c) for c in classes]
    daily = valid_edits(edits, tasks).groupBy(*ROW, F.to_date("edited_at").alias("day")).agg(*last, F.count("*").alias("_edits"))
    daily = daily.join(items.select(ITEM), ITEM, "left_semi")

    before = labels.select(*ROW, *[F.col(f"`{c}`").alias(f"_before_{c}") for c in classes])
    so_far = Window.partitionBy(*ROW).orderBy("day")
    cells = [F.coalesce(F.last(F.col(f"`{c}`")["v"], ignorenulls=True).over(so_far), F.col(f"_before_{c}")).alias(c) for c in classes]
    first = is_complete([f"_before_{c}" for c in classes])
    states = daily.join(before, ROW, "left").select(*ROW, "day", first.alias("_first"), *cells)
    states = states.select(*ROW, "day", "_first", is_complete(classes).alias("_now"))
    states = states.withColumn("_was", F.coalesce(F.lag("_now").over(so_far), "_first"))

    days = states.groupBy("annotator_id", "day").agg(
        F.count_if(F.col("_now") & ~F.col("_was")).alias("finished"), F.count_if(~F.col("_now") & F.col("_was")).alias("reopened")
    )
    resumed = labels.groupBy("annotator_id").agg(F.count_if(is_complete(classes)).alias("_resumed"))
    change = F.sum(F.col("finished") - F.col("reopened")).over(Window.partitionBy("annotator_id").orderBy("day"))
    complete = (F.coalesce("_resumed", F.lit(0)) + change).alias("complete")
    return days.join(resumed, "annotator_id", "left").select("annotator_id", "day", complete, "finished", "reopened")


def estimate_share(items: DataFrame, truth: DataFrame, groups: dict[str, Column], flag: str) -> DataFrame:
    """Per group of items, the share for which a label would be true, though flagged items were labeled more often.

    ``truth`` has one boolean ``label`` per labeled item. Items are divided by
    their ``flag`` (true, false, unknown), and each part's share among its labeled
    items counts by the part's size. ``share`` and ``std_error`` are null where a
    part has no labeled item. Null group values form groups of their own.
    """
    known = items.select(ITEM, F.col(flag).alias("_flag"), *[c.alias(name) for name, c in groups.items()])
    parts = known.join(truth.select(ITEM, "label"), ITEM, "left").groupBy(*groups, "_flag").agg(
        F.count("*").alias("_rows"), F.count("label").alias("_labeled"), F.count_if("label").alias("_true")
    )
    rows, n, true = F.col("_rows"), F.col("_labeled"), F.col("_true")
    part = F.try_divide(rows * true, n)
    spread = F.try_divide(rows.cast("double") * rows * true * (n - true), n.cast("double") * n * n)
    out = parts.groupBy(*groups).agg(
        F.sum(rows).alias("segments"), F.sum(n).alias("labeled"), F.sum(true).alias("labeled_true"),
        F.sum(part).alias("_share"), F.sum(spread).alias("_spread"), F.min(n).alias("_least"),
    )
    whole = F.col("_least") > 0
    return out.select(
        *groups, "segments", "labeled", "labeled_true",
        F.when(whole, F.col("_share") / F.col("segments")).alias("share"),
        F.when(whole, F.sqrt("_spread") / F.col("segments")).alias("std_error"),
    )
