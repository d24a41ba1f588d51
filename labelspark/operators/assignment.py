"""Share open items among people so that enough different ones complete each.

Items are numbered, and people get ranges of the numbers. How long the ranges
are follows from a few counts for each person, so the driver sees counts, never
items, and each task deals out its own items without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.operators.items import row_numbers
from labelspark.session import ship_package

ITEM = "original_index"


def fill_evenly(loads: np.ndarray, room: np.ndarray, total: int) -> np.ndarray:
    """Divide ``total`` among people who have ``loads`` already and ``room`` for more, as evenly as possible."""
    total = min(int(total), int(room.sum()))
    low, high = int(loads.min()), int((loads + room).max())
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if np.clip(middle - loads, 0, room).sum() >= total else (middle + 1, high)
    more = np.clip(low - 1 - loads, 0, room)
    last = np.flatnonzero(np.clip(low - loads, 0, room) > more)
    more[last[: total - more.sum()]] += 1
    return more


def draw_weights(barred: np.ndarray) -> np.ndarray:
    """Each person's weight in the draws for items that need one more person.

    ``barred[i]`` items are closed to person i, and the last count is of those
    open to everybody. With these weights all people get about equal numbers,
    though nobody gets an item that is closed to them.
    """
    size = len(barred) - 1
    goal = fill_evenly(np.zeros(size, np.int64), barred.sum() - barred[:-1], barred.sum())
    weights = np.full(size, 1 / size)
    for _ in range(500):
        per_weight = barred / np.maximum(weights.sum() - np.append(weights, 0), 1e-12)
        weights = goal / np.maximum(per_weight.sum() - per_weight[:-1], 1e-12)
        weights = np.maximum(weights / max(weights.sum(), 1e-12), 1e-12)
    return weights


def ranges(weights: np.ndarray, barred: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The people who may get the ``count`` items closed to person ``barred``, and where each one's range ends."""
    people = np.flatnonzero(np.arange(len(weights)) != barred)
    if not len(people):
        return people, np.zeros(0, np.int64)
    shares = np.cumsum(weights[people])
    shares /= shares[-1]
    # Each kind of item is rounded at another point, so that errors don't add up.
    return people, np.floor(shares * count + barred * 0.6180339887 % 1).astype(np.int64)


def assign_items(items: DataFrame, workers: DataFrame, done: DataFrame) -> DataFrame:
    """One row per item and worker: who completes which item next.

    ``done`` has a row for each ``annotator_id`` and item completed. Each item
    gets as many different ``workers`` as it lacks of two people, or all who may
    take it if there are fewer; nobody gets an item they have completed. Loads
    are as even as that allows, up to rounding. The number of people, not of
    items, must fit into memory.
    """
    spark = items.sparkSession
    ship_package(spark)
    names = sorted(r[0] for r in workers.select("annotator_id").distinct().collect())
    schema = f"{ITEM} long, annotator_id string"
    if not names:
        return spark.createDataFrame([], schema)
    size = len(names)
    numbers = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "annotator_id string, person int")
    once = done.groupBy(ITEM).agg(F.count_distinct("annotator_id").alias("people"), F.min("annotator_id").alias("annotator_id"))
    # An item's kind: the number of the person it is closed to, or one of two more for all others.
    kind = F.when(F.col("people").isNull(), size + 1).otherwise(F.coalesce("person", F.lit(size)))
    open_items = items.select(ITEM).join(once, ITEM, "left").where("people is null or people < 2")
    open_items = open_items.join(F.broadcast(numbers), "annotator_id", "left").select(ITEM, kind.alias("kind"))
    numbered = row_numbers(open_items, ["kind", ITEM], ["kind", ITEM])

    counts = np.zeros(size + 2, np.int64)
    for row in numbered.groupBy("kind").count().collect():
        counts[row.kind] = row["count"]
    starts = np.cumsum(counts) - counts
    untouched = int(counts[-1])
    weights = draw_weights(counts[:-1])
    loads = np.zeros(size, np.int64)
    for barred in np.flatnonzero(counts[:-1]):
        people, ends = ranges(weights, barred, counts[barred])
        loads[people] += np.diff(ends, prepend=0)
    # Untouched items even out what the others left. Nobody's range is longer than
    # their number, so a place and the one that many places on belong to two people.
    rounds = min(size, 2)
    untouched_ends = np.cumsum(fill_evenly(loads, np.full(size, untouched), rounds * untouched))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, item, place = (batch.column(c).to_numpy() for c in ("kind", ITEM, "position"))
            place = place - starts[kinds]
            rows, chosen = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for found in np.unique(kinds):
                here = np.flatnonzero(kinds == found)
                if found == size + 1:
                    for turn in range(rounds):
                        rows.append(here)
                        chosen.append(np.searchsorted(untouched_ends, place[here] + turn * untouched, "right"))
                    continue
                people, ends = ranges(weights, found, counts[found])
                if len(people):
                    rows.append(here)
                    chosen.append(people[np.searchsorted(ends, place[here], "right")])
            names_chosen = pa.array(names, pa.string()).take(pa.array(np.concatenate(chosen)))
            yield pa.RecordBatch.from_pydict({ITEM: pa.array(item[np.concatenate(rows)], pa.int64()), "annotator_id": names_chosen})

    return numbered.mapInArrow(assign, schema)
