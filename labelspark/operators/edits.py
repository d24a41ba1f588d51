"""Single-cell label edits: validation, quarantine, last-edit-wins and folding.

An edit sets one cell ``(annotator_id, original_index, task)`` of a label
table.  Edits arrive out of order and some twice, so the winner of a cell is
the valid edit with the latest ``edited_at``, ties to the higher ``edit_id``;
arrival order never matters.  That makes every step an aggregation keyed by
cell, which Spark pre-aggregates on the map side before shuffling, so a hot
annotator or item does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelspark.functions.labels import annotator_id, encode_features
from labelspark.operators.common import replicate_small
from labelspark.operators.items import lookup_items
from labelspark.project import Task

CELL = ["annotator_id", "original_index", "task"]
ROW = ["annotator_id", "original_index"]
EDIT_COLUMNS = ["edit_id", "user_email", "original_index", "task", "value", "edited_at", "received_at"]


def label_rule(tasks: Sequence[Task]):
    """True when a value is acceptable for its task: any value for feature
    tasks; null, '' or an exact label for classification tasks."""
    rule = None
    for t in tasks:
        if t.kind == "classification":
            ok = F.col("value").isNull() | (F.col("value") == "") | F.col("value").isin(*t.labels)
        else:
            ok = F.lit(True)
        rule = F.when(F.col("task") == t.column, ok) if rule is None else rule.when(F.col("task") == t.column, ok)
    return rule.otherwise(F.lit(False)) if rule is not None else F.lit(False)


def known_task(tasks: Sequence[Task]):
    return F.col("task").isin(*[t.column for t in tasks]) if tasks else F.lit(False)


def _reason(unknown_item: Column, tasks: Sequence[Task]) -> Column:
    return (
        F.when(unknown_item, "unknown_item")
        .when(~known_task(tasks), "unknown_task")
        .when(~label_rule(tasks), "unknown_label")
    )


def checked_edits(edits: DataFrame, items: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Distinct edits with ``annotator_id`` and ``reason`` (null when valid).

    Reasons, in order: unknown_item (no such original_index), unknown_task
    (not exactly a task column) and unknown_label (a classification value
    that is not null, '' or exactly one of the task's labels).  Copies of an
    edit are identical rows, so a plain distinct (hash aggregation on every
    column, combined map-side) collapses them into one.
    """
    edits = edits.distinct()
    known = lookup_items(items, edits).withColumn("_known", F.lit(True))
    return (
        edits.join(known, "original_index", "left")
        .withColumn("reason", _reason(F.col("_known").isNull(), tasks))
        .withColumn("annotator_id", annotator_id("user_email"))
        .drop("_known")
    )


def quarantine_edits(edits: DataFrame, items: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Edits that cannot be applied, each once, with every column and a reason.

    Only the invalid edits, a small share, are deduplicated. The edits are not
    shuffled to meet the items: their distinct positions are, and the few that
    name no item are copied to every task.
    """
    positions = edits.select("original_index").distinct()
    missing = positions.join(items.select("original_index"), "original_index", "left_anti").withColumn("_missing", F.lit(True))
    unknown = F.col("_missing").isNotNull() | F.col("original_index").isNull()
    checked = edits.join(replicate_small(missing), "original_index", "left").withColumn("reason", _reason(unknown, tasks))
    return checked.where(F.col("reason").isNotNull()).select(*EDIT_COLUMNS, "reason").distinct()


def _locally_valid(edits: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    # The task and label checks need no other table; run them before any shuffle.
    return edits.where(known_task(tasks) & label_rule(tasks))


def valid_edits(edits: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Edits of known tasks with acceptable values, with ``annotator_id``; their items are not checked."""
    return _locally_valid(edits, tasks).withColumn("annotator_id", annotator_id("user_email"))


def _order():
    return F.struct(F.col("edited_at"), F.col("edit_id"))


def stored_value(tasks: Sequence[Task], value="value", task="task"):
    """The string a winning edit leaves in its cell.

    Classification: the value, null stored as ''.  Features: the vocabulary
    members among its comma-split trimmed items, in vocabulary order.
    """
    out = None
    for t in tasks:
        enc = F.coalesce(F.col(value), F.lit("")) if t.kind == "classification" else encode_features(value, t.labels)
        out = F.when(F.col(task) == t.column, enc) if out is None else out.when(F.col(task) == t.column, enc)
    return out if out is not None else F.lit(None).cast("string")


def cell_winners(edits: DataFrame, items: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """The winning valid edit of every edited cell.

    Columns: annotator_id, original_index, task, value (as stored), cleared,
    edit_id, edited_at, received_at.  The item check is a semi join of the
    aggregated cells, which are far fewer than the edits.
    """
    valid = _locally_valid(edits, tasks).withColumn("annotator_id", annotator_id("user_email"))
    win = valid.groupBy(*CELL).agg(
        F.max_by(F.struct("edit_id", "edited_at", "received_at", "value"), _order()).alias("_w")
    )
    keys = lookup_items(items, valid)
    return (
        win.join(keys, "original_index", "left_semi")
        .select(*CELL, "_w.edit_id", "_w.edited_at", "_w.received_at", "_w.value")
        .withColumn("value", stored_value(tasks))
        .withColumn("cleared", F.col("value") == "")
        .select(*CELL, "value", "cleared", "edit_id", "edited_at")
    )


def superseded_edits(edits: DataFrame, items: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Valid edits that lost to another edit of their cell, each once.

    ``arrived_late`` is true when the loser was received after the winner.
    """
    return _superseded(checked_edits(edits, items, tasks))


def _superseded(checked: DataFrame) -> DataFrame:
    valid = checked.where(F.col("reason").isNull())
    win = valid.groupBy(*CELL).agg(
        F.max_by(F.struct("edit_id", "received_at"), _order()).alias("_w")
    )
    return (
        valid.join(win, CELL)
        .where(F.col("edit_id") != F.col("_w.edit_id"))
        .select(
            *CELL,
            "edit_id",
            "edited_at",
            "received_at",
            F.col("_w.edit_id").alias("winner_edit_id"),
            (F.col("received_at") > F.col("_w.received_at")).alias("arrived_late"),
        )
    )


def row_updates(edits: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Per touched row, the winning raw value of each edited task.

    One aggregation keyed by row does both the last-edit-wins choice and the
    pivot: each task column takes ``max_by`` over only its own edits.  A cell
    without edits stays null (its struct is null); an edited cell holds the
    winner's value, which may itself be null (a clear).
    """
    valid = _locally_valid(edits, tasks).withColumn("annotator_id", annotator_id("user_email"))
    aggs = [
        F.max_by(
            F.struct(F.col("value").alias("v")),
            F.when(F.col("task") == t.column, _order()),
        ).alias(t.column)
        for t in tasks
    ]
    return valid.groupBy(*ROW).agg(*aggs)


def fold_edits(
    labels: DataFrame,
    edits: DataFrame,
    items: DataFrame,
    tasks: Sequence[Task],
    apply_tasks: Sequence[Task] | None = None,
    copy_columns: Sequence[str] = ("datetime", "text"),
) -> DataFrame:
    """Apply the winning valid edits to a label table.

    A row touched for the first time copies ``copy_columns`` from its item and
    sets every other task cell to ''.  Unedited cells, copies and nulls of an
    existing row stay as they were.  Only ``apply_tasks`` (default: all) are
    applied; edits of other tasks are ignored but still checked for validity.
    """
    apply_tasks = list(apply_tasks) if apply_tasks is not None else list(tasks)
    applied = [t.column for t in apply_tasks]
    scoped = edits.where(F.col("task").isin(*applied)) if applied else edits.limit(0)
    updates = row_updates(scoped, apply_tasks)
    found = lookup_items(items, _locally_valid(scoped, apply_tasks), copy_columns)
    return combine_updates(labels, updates, found, tasks, applied, copy_columns)


def combine_updates(labels, updates, items, tasks, applied, copy_columns):
    """Merge per-row update structs into a label table (full outer join on the row key).

    ``items`` holds the edited items with ``copy_columns``; updates of any other
    item are dropped. It is joined last, so that an item's text is shuffled once
    and not with the row of every annotator who labeled the item.

    An edited cell takes its new stored value; an unedited cell keeps the old
    one, null included; a row new to the table takes the item's copies and ''
    in every cell that was not edited.
    """
    # Label-side columns are renamed so they cannot clash with the update
    # structs, which carry the task column names.
    old_cols = {c: f"_old_{c}" for c in labels.columns if c not in ROW}
    old = labels.select(*ROW, *[F.col(f"`{c}`").alias(a) for c, a in old_cols.items()], F.lit(True).alias("_old"))
    found = items.select(F.col("original_index").alias("_item"), *[F.col(c).alias(f"_item_{c}") for c in copy_columns])
    joined = old.join(updates.withColumn("_updated", F.lit(True)), ROW, "full_outer")
    joined = joined.join(found, (F.col("original_index") == F.col("_item")) & F.col("_updated"), "left")
    exists, known = F.col("_old").isNotNull(), F.col("_item").isNotNull()
    out = [F.col("annotator_id"), F.col("original_index")]
    for c in copy_columns:
        out.append(F.when(exists, F.col(f"_old_{c}")).otherwise(F.col(f"_item_{c}")).alias(c))
    for t in tasks:
        previous = F.when(exists, F.col(f"_old_{t.column}") if t.column in old_cols else F.lit(None).cast("string")).otherwise(
            F.lit("")
        )
        if t.column in applied:
            edited = F.col(f"`{t.column}`")
            new_value = (
                F.coalesce(edited.getField("v"), F.lit(""))
                if t.kind == "classification"
                else encode_features(edited.getField("v"), t.labels)
            )
            out.append(F.when(known & edited.isNotNull(), new_value).otherwise(previous).alias(t.column))
        else:
            out.append(previous.alias(t.column))
    return joined.where(exists | known).select(*out)


def edit_backlog(edits: DataFrame, items: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Per annotator: edits received, valid, winners, superseded, quarantined and late."""
    checked = checked_edits(edits, items, tasks)
    counts = checked.groupBy("annotator_id").agg(
        F.count("*").alias("received"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
    )
    # Counts and losers come from the same checked edits, computed once.
    lost = _superseded(checked).groupBy("annotator_id").agg(
        F.count("*").alias("superseded"), F.count_if("arrived_late").alias("late")
    )
    out = counts.join(lost, "annotator_id", "left").select(
        "annotator_id",
        "received",
        "valid",
        (F.col("valid") - F.coalesce("superseded", F.lit(0))).alias("winners"),
        F.coalesce("superseded", F.lit(0)).cast("bigint").alias("superseded"),
        (F.col("received") - F.col("valid")).alias("quarantined"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
    )
    return out


