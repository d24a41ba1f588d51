"""How reliably each annotator recognizes each label when nobody knows the truth.

Annotators' error rates and the items' true labels are estimated in turns: the
rates from the items' label probabilities, then the probabilities from the
votes weighed by the rates. Votes are brought together by item once. Each round
then reads them where they are and shuffles only sums by annotator.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.project import Task
from labelspark.session import ship_package, work_root

ITEM = "original_index"


class Rates(NamedTuple):
    """By task: each label's share of the items, and by annotator, true label and given label its rate."""

    priors: np.ndarray
    given: np.ndarray


def gather_votes(labels: DataFrame, tasks: Sequence[Task], people: DataFrame) -> DataFrame:
    """One row per item and ``task`` (its number) with the numbers of its ``voters`` and of the labels they ``gave``.

    ``people`` numbers the annotators. An item holds one vote of each annotator at most.
    """
    places = [F.struct(F.lit(i).alias("task"), (F.array_position(F.array(*map(F.lit, t.labels)), F.col(f"`{t.column}`")) - 1).cast("int").alias("label")) for i, t in enumerate(tasks)]
    votes = labels.join(F.broadcast(people), "annotator_id").select(ITEM, "person", F.inline(F.array(*places))).where("label >= 0")
    together = votes.groupBy(ITEM, "task").agg(F.collect_list(F.struct("person", "label")).alias("votes"))
    return together.select(ITEM, "task", F.col("votes.person").alias("voters"), F.col("votes.label").alias("gave"))


def probabilities(batch: pa.RecordBatch, sizes: np.ndarray, rates: Rates | None) -> tuple[np.ndarray, ...]:
    """Each vote's task, voter, label and row, and each row's label probabilities: shares of votes without ``rates``."""
    task = batch.column("task").to_numpy()
    voters, gave = (batch.column(c).flatten().to_numpy() for c in ("voters", "gave"))
    row = np.repeat(np.arange(len(task)), np.diff(batch.column("voters").offsets.to_numpy()))
    width = int(sizes.max())
    chances = np.zeros((len(task), width))
    if rates is None:
        np.add.at(chances, (row, gave), 1.0)
    else:
        with np.errstate(divide="ignore"):
            chances += np.log(rates.priors[task])
        np.add.at(chances, row, np.log(rates.given[task[row], voters, :, gave]))
        chances = np.exp(chances - chances.max(axis=1, keepdims=True))
    return task[row], voters, gave, row, chances / chances.sum(axis=1, keepdims=True)


def estimate_rates(votes: DataFrame, sizes: Sequence[int], n_people: int, rounds: int = 20) -> tuple[Rates, np.ndarray]:
    """The rates after some rounds, and how many votes each annotator gave by task.

    ``sizes`` has each task's number of labels. Rates start from one imagined
    vote for each pair of labels, so none is 0.
    """
    ship_package(votes.sparkSession)
    sizes = np.asarray(sizes)
    width = int(sizes.max())
    shape = (len(sizes), n_people + 1, width, width)
    rates = None

    def sums_of(rates: Rates | None):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                if batch.num_rows:
                    task, voters, gave, row, chances = probabilities(batch, sizes, rates)
                    np.add.at(total.transpose(0, 1, 3, 2), (task, voters, gave), chances[row])
                    # The place after the last annotator holds the sums over items.
                    np.add.at(total[:, n_people, :, 0], batch.column("task").to_numpy(), chances)
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"place": pa.array(place), "n": pa.array(total.ravel()[place])})

        return add

    # Labels beyond a task's own have no votes; they get rate 1 so that logarithms stay finite.
    inside = np.arange(width) < sizes[:, None]
    both = (inside[:, :, None] & inside[:, None, :])[:, None]
    for _ in range(rounds):
        total = np.zeros(np.prod(shape))
        for found in votes.mapInArrow(sums_of(rates), "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).collect():
            total[found.place] = found.n
        total = total.reshape(shape)
        items, sums = total[:, n_people, :, 0], total[:, :n_people]
        priors = items / np.maximum(items.sum(axis=1, keepdims=True), 1e-300)
        given = np.where(both, (1 + sums) / (sizes[:, None, None, None] + sums.sum(axis=3, keepdims=True)), 1.0)
        rates = Rates(priors, given)
    return rates, np.rint(sums.sum(axis=(2, 3))).astype(np.int64)


def annotator_reliability(labels: DataFrame, tasks: Sequence[Task], rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """Each annotator's rates by task, and each item's label probabilities by task.

    The first table has, for every annotator with votes on a task and each pair
    of its labels, the ``rate`` at which the annotator gives ``given_label`` to
    items of ``true_label``, and the number of ``votes``. The second has
    ``original_index``, ``task``, ``label`` and ``probability``. Every task holds
    the rates of all annotators, a few hundred bytes for each person.
    """
    spark = labels.sparkSession
    work_root(spark)
    tasks = [t for t in tasks if t.labels]
    names = sorted(r[0] for r in labels.where("annotator_id IS NOT NULL").select("annotator_id").distinct().collect())
    rate_schema = "annotator_id string, task string, true_label string, given_label string, rate double, votes long"
    item_schema = f"{ITEM} long, task string, label string, probability double"
    if not tasks or not names:
        return spark.createDataFrame([], rate_schema), spark.createDataFrame([], item_schema)
    people = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "annotator_id string, person int")
    votes = gather_votes(labels, tasks, people).checkpoint()
    sizes = np.array([len(t.labels) for t in tasks])
    rates, counts = estimate_rates(votes, sizes, len(names), rounds)
    rows = [
        (name, t.column, true, given, float(rates.given[i, a, x, y]), int(counts[i, a]))
        for i, t in enumerate(tasks) for a, name in enumerate(names) if counts[i, a]
        for x, true in enumerate(t.labels) for y, given in enumerate(t.labels)
    ]
    columns, vocabulary = [t.column for t in tasks], [t.labels for t in tasks]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chances = probabilities(batch, sizes, rates)[-1]
                task = batch.column("task").to_pylist()
                n = sizes[task]
                yield pa.RecordBatch.from_pydict({
                    ITEM: batch.column(ITEM).take(pa.array(np.repeat(np.arange(len(n)), n))),
                    "task": pa.array([columns[t] for t in task for _ in vocabulary[t]]),
                    "label": pa.array([label for t in task for label in vocabulary[t]]),
                    "probability": pa.array(chances[np.arange(chances.shape[1]) < n[:, None]]),
                })

    return spark.createDataFrame(rows, rate_schema), votes.mapInArrow(judge, item_schema)
