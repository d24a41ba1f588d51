"""Work queues: where each annotator resumes and what comes next.

What is pending follows from what is done: items are numbered in order, and an
annotator's done items form stretches of neighbouring positions. The next
pending item after a position is the position after it, unless that lies in such
a stretch; then it is the one after the stretch. So only label rows are sorted
and shuffled, never annotators x items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelspark.functions.labels import is_complete
from labelspark.operators.annotations import KEY, annotator_ids, labels_by_item, with_annotators
from labelspark.operators.items import row_numbers

DEFAULT_BUCKET = 1 << 16


def after_stretches(done: DataFrame, total: int, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """For each done position, the next one in the ring of ``total`` that isn't done.

    ``done`` has the columns ``annotator_id`` and ``_pos``, no pair twice; the
    result adds ``_next``, null if the annotator has done everything. Positions
    are cut into buckets, so that no task sorts all of a busy annotator's items;
    a small table with a row per bucket says where a stretch that reaches its
    bucket's end goes on.
    """
    size, last = F.lit(bucket_size), F.lit(total)
    b = done.withColumn("_bucket", F.floor(F.col("_pos") / size))
    inside = Window.partitionBy("annotator_id", "_bucket")
    # Neighbouring positions have the same difference to their row number.
    b = b.withColumn("_stretch", F.col("_pos") - F.row_number().over(inside.orderBy("_pos")))
    b = b.withColumn("_end", F.max("_pos").over(Window.partitionBy("annotator_id", "_bucket", "_stretch")) + 1)
    begin, end = F.col("_bucket") * size, F.least((F.col("_bucket") + 1) * size, last)
    # The first free position in each bucket with done items, and the start of the next bucket if that has none.
    buckets = b.groupBy("annotator_id", "_bucket").agg(F.min("_pos").alias("_low"), F.min_by("_end", "_pos").alias("_low_end"))
    forward = Window.partitionBy("annotator_id").orderBy("_bucket")
    free = F.when(F.col("_low") > begin, begin).when(F.col("_low_end") < end, F.col("_low_end"))
    empty = F.coalesce(F.lead("_bucket").over(forward) != F.col("_bucket") + 1, F.lit(True)) & (end < last)
    buckets = buckets.select("annotator_id", "_bucket", free.alias("_free"), F.when(empty, end).alias("_tail"))
    first = F.coalesce("_free", "_tail")
    later = Window.partitionBy("annotator_id").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("annotator_id")
    start = F.when(F.min("_bucket").over(everything) > 0, F.lit(0)).otherwise(F.min(first).over(everything))
    carry = buckets.select("annotator_id", "_bucket", F.coalesce("_tail", F.min(first).over(later), start).alias("_carry"))
    joined = b.join(carry, ["annotator_id", "_bucket"])
    return joined.select("annotator_id", "_pos", F.when(F.col("_end") < end, F.col("_end")).otherwise(F.col("_carry")).cast("long").alias("_next"))


def next_pending_item(
    annotators: DataFrame,
    items: DataFrame,
    labels: DataFrame,
    classification_columns: Sequence[str] | None,
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """For every (annotator, item), the next item to label after it, wrapping.

    With ``classification_columns`` an item is pending unless its row is
    complete; with None it is pending only when it has no row at all (the
    legacy rule, where blank rows count as touched).
    """
    done = labels if classification_columns is None else labels.where(is_complete(list(classification_columns)))
    positions, total = item_positions(items), items.count()
    done = done.select(*KEY).join(positions, "original_index").select("annotator_id", "_pos")
    found = positions.select(F.col("_pos").alias("_next"), F.col("original_index").alias("next_index"))
    after = after_stretches(done, total, bucket_size).join(found, "_next", "left")
    # Both belong to the item before the position in question.
    before = F.pmod(F.col("_pos") - 1, F.lit(max(total, 1)))
    detours = labels_by_item(after.select("annotator_id", before.alias("_pos"), "next_index"), F.struct("next_index"), "_pos")
    follows = found.select(F.pmod(F.col("_next") - 1, F.lit(max(total, 1))).alias("_pos"), F.col("next_index").alias("_follows"))
    pairs = with_annotators(positions.join(follows, "_pos").join(detours, "_pos", "left"), annotators)
    detour = F.try_element_at("_by_annotator", "annotator_id")
    return pairs.select("email", "original_index", F.when(detour.isNull(), F.col("_follows")).otherwise(detour["next_index"]).alias("next_index"))


def item_positions(items: DataFrame) -> DataFrame:
    """Items numbered 0..N-1 in key order: ``(original_index, _pos)``."""
    return row_numbers(items, ["original_index"], ["original_index"], name="_pos")


def queue_state(labels: DataFrame, positions: DataFrame, total: int, classification_columns: Sequence[str]) -> DataFrame:
    """Per annotator with complete items: their number and the first item still pending.

    Work grows with the labels, not with annotators x items: the first pending
    position is 0 unless complete, else the smallest position right after a
    complete one that is itself not complete.  ``positions`` comes from
    :func:`item_positions` and ``total`` is its number of rows.
    """
    done = labels.where(is_complete(list(classification_columns))).select(*KEY).join(positions, "original_index").select("annotator_id", "_pos")
    counts = done.groupBy("annotator_id").agg(F.count(F.lit(1)).alias("complete_count"))
    starts = done.select("annotator_id", (F.col("_pos") + 1).alias("_pos")).unionByName(
        counts.select("annotator_id", F.lit(0).cast("long").alias("_pos"))
    )
    gaps = starts.join(done, ["annotator_id", "_pos"], "left_anti").where(F.col("_pos") < total)
    first = gaps.groupBy("annotator_id").agg(F.min("_pos").alias("_pos")).join(positions, "_pos")
    first = first.select("annotator_id", F.col("original_index").alias("first_pending"))
    return counts.join(first, "annotator_id", "left")


def queue_report(annotators: DataFrame, items: DataFrame, state: DataFrame, total: int) -> DataFrame:
    """Every annotator's counts and first pending item from their :func:`queue_state`."""
    first_item = F.lit(items.agg(F.min("original_index")).first()[0]).cast("bigint")
    started = F.col("complete_count").isNotNull()
    return annotator_ids(annotators).join(state, "annotator_id", "left").select(
        "email",
        "annotator_id",
        (F.lit(total) - F.coalesce("complete_count", F.lit(0))).cast("bigint").alias("pending_count"),
        F.coalesce("complete_count", F.lit(0)).cast("bigint").alias("complete_count"),
        F.when(started, F.col("first_pending")).otherwise(first_item).alias("first_pending"),
    )


def work_queue(annotators: DataFrame, items: DataFrame, labels: DataFrame, classification_columns: Sequence[str]) -> DataFrame:
    """Per annotator: pending and complete item counts and the first pending item."""
    total = items.count()  # Parquet counts read only metadata.
    return queue_report(annotators, items, queue_state(labels, item_positions(items), total, classification_columns), total)
