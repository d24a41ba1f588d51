"""What several annotators say together: final labels, agreement, and checks of other signals.

A cell of a label table is a vote if it holds exactly one of its task's labels.
Everything here counts votes; which annotator gave them only matters for the
agreement between annotators.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelspark.operators.common import replicate_small
from labelspark.project import Task
from labelspark.session import ship_package

ITEM = "original_index"


def label_counts(task: Task) -> Column:
    """How many rows of a group have each label of a task, as structs of ``n`` and ``label``."""
    return F.array(*[F.struct(F.count_if(F.col(f"`{task.column}`") == label).alias("n"), F.lit(label).alias("label")) for label in task.labels])


def leading(counts: str) -> Column:
    """The labels with the highest count, among the structs of :func:`label_counts`."""
    return F.filter(counts, lambda c: c["n"] == F.array_max(F.transform(counts, lambda x: x["n"])))


def combine_votes(labels: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """The final label of each item and task with a vote: the one most annotators gave.

    ``votes`` counts all votes and ``top_votes`` those for the most frequent
    label. If several labels share them, ``label`` is null and ``disputed`` true.
    ``labels`` has at most one row per annotator and item. One aggregation by
    item counts all labels of all tasks, so votes are summed before the shuffle.
    """
    tasks = [t for t in tasks if t.labels]
    counted = [label_counts(t).alias(t.column) for t in tasks]
    if not counted:
        return labels.select(ITEM).limit(0).selectExpr(ITEM, "'' as task", "'' as label", "0L as votes", "0L as top_votes", "false as disputed")
    per_task = F.array(*[F.struct(F.lit(t.column).alias("task"), F.col(f"`{t.column}`").alias("counts")) for t in tasks])
    counts = labels.groupBy(ITEM).agg(*counted).select(ITEM, F.inline(per_task))
    number = F.transform("counts", lambda c: c["n"])
    top = F.array_max(number)
    leaders = leading("counts")
    return counts.select(
        ITEM,
        "task",
        F.when(F.size(leaders) == 1, F.get(leaders, F.lit(0))["label"]).alias("label"),
        F.aggregate(number, F.lit(0).cast("long"), lambda a, b: a + b).alias("votes"),
        top.alias("top_votes"),
        (F.size(leaders) > 1).alias("disputed"),
    ).where(F.col("votes") > 0)


#: Votes, and pairs of votes, that one task holds at a time, about.
GROUP_VOTES, HELD_PAIRS = 500_000, 4_000_000


def joint_counts(votes: DataFrame, n_labels: int) -> DataFrame:
    """On how many items annotator ``a`` gave label ``x`` and annotator ``b`` label ``y``, by task.

    ``votes`` has the columns ``item``, ``task``, ``annotator`` and ``label``, a
    number below ``n_labels``; ``a`` is before ``b``. Items are dealt into groups
    of bounded size. A task compares the votes on its items and adds them up at
    once, so that what is shuffled is a count for each pair of annotators, not a
    row for each pair of votes.
    """
    ship_package(votes.sparkSession)
    groups = max(-(-votes.count() // GROUP_VOTES), 1)

    def count(table: pa.Table) -> pa.Table:
        people, person = np.unique(table["annotator"].to_numpy(), return_inverse=True)
        item, label = table["item"].to_numpy(), table["label"].to_numpy()
        order = np.lexsort((person, item))
        item, vote = item[order], (person * n_labels + label)[order]
        cells, sums, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0

        def add_up() -> None:
            found, index = np.unique(np.concatenate(cells), return_inverse=True)
            cells[:], sums[:] = [found], [np.bincount(index, np.concatenate(sums), len(found)).astype(np.int64)]

        # Each vote meets the next one on its item, then the one after that, and so on.
        first, step = np.arange(len(item)), 0
        while len(first):
            step += 1
            first = first[first + step < len(item)]
            first = first[item[first] == item[first + step]]
            cells.append(vote[first] * len(people) * n_labels + vote[first + step])
            sums.append(np.ones(len(first), np.int64))
            held += len(first)
            if held > HELD_PAIRS:
                add_up()
                held = 0
        add_up()
        a, b = np.divmod(cells[0], len(people) * n_labels)
        columns = [pa.array(people[a // n_labels]), pa.array(people[b // n_labels]), pa.array(a % n_labels), pa.array(b % n_labels), pa.array(sums[0])]
        return pa.table([pa.repeat(table["task"][0], len(a)), *columns], ["task", "a", "b", "x", "y", "n"])

    dealt = votes.withColumn("_group", F.pmod(F.xxhash64("item"), F.lit(groups)))
    counted = dealt.groupBy("_group", "task").applyInArrow(count, "task string, a string, b string, x long, y long, n long")
    return counted.groupBy("task", "a", "b", "x", "y").agg(F.sum("n").alias("n"))


def annotator_agreement(labels: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """How far each two annotators agree on the items both voted on, by task.

    ``kappa`` is Cohen's: agreement beyond what their shares of each label would
    give by chance. It is null if both gave one and the same label throughout.
    Pairs without a common item have no row.
    """
    tasks = [t for t in tasks if t.labels]
    size = max((len(t.labels) for t in tasks), default=1)
    places = [
        F.struct(F.lit(t.column).alias("task"), (F.array_position(F.array(*map(F.lit, t.labels)), F.col(f"`{t.column}`")) - 1).alias("label"))
        for t in tasks
    ]
    cells = F.array(*places) if places else F.array().cast("array<struct<task:string,label:bigint>>")
    votes = labels.where(F.col("annotator_id").isNotNull()).select(F.col(ITEM).alias("item"), F.col("annotator_id").alias("annotator"), F.inline(cells))
    joint = joint_counts(votes.where(F.col("label") >= 0), size)
    sums = lambda side: [F.coalesce(F.sum(F.when(F.col(side) == i, F.col("n"))), F.lit(0)) for i in range(size)]
    chance = sum((x * y for x, y in zip(sums("x"), sums("y"))), F.lit(0))
    counts = joint.groupBy(F.col("a").alias("annotator_a"), F.col("b").alias("annotator_b"), "task").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("x") == F.col("y"), F.col("n"))), F.lit(0)).alias("agreed"), chance.alias("_chance")
    )
    rate = (100 * F.col("agreed") / F.col("n")).alias("percent_agreed")
    kappa = F.try_divide(F.col("n") * F.col("agreed") - F.col("_chance"), F.col("n") * F.col("n") - F.col("_chance")).alias("kappa")
    return counts.select("annotator_a", "annotator_b", "task", "n", "agreed", rate, kappa)


def evaluate_flags(items: DataFrame, final: DataFrame, flags: dict[str, str]) -> DataFrame:
    """How well each flag of the corpus tells the items with the final label 'True'.

    ``flags`` maps a flag to the task that asks the same; ``final`` comes from
    :func:`combine_votes`. Items without a final label are left out; an item whose
    flag is null counts in ``no_flag`` alone. Every flag has a row.
    """
    truth = final.where(F.col("label").isin("True", "False") & F.col("task").isin(*flags.values()))
    truth = truth.groupBy(ITEM).agg(*[F.max(F.when(F.col("task") == task, F.col("label") == "True")).alias(f"_{flag}") for flag, task in flags.items()])
    known = items.select(ITEM, *flags).join(truth, ITEM)

    def number(flag: str, said: bool | None, true: bool | None):
        says = F.col(flag).isNull() if said is None else F.col(flag) == F.lit(said)
        return F.count_if(says & (F.col(f"_{flag}").isNotNull() if true is None else F.col(f"_{flag}") == F.lit(true)))

    cases = {"true_pos": (True, True), "false_pos": (True, False), "false_neg": (False, True), "true_neg": (False, False), "no_flag": (None, None)}
    counts = known.agg(*[F.struct(F.lit(flag).alias("flag"), *[number(flag, *case).alias(name) for name, case in cases.items()]).alias(flag) for flag in flags])
    rows = counts.select(F.inline(F.array(*flags)))
    share = lambda other: F.try_divide(F.col("true_pos"), F.col("true_pos") + F.col(other))
    return rows.select("*", share("false_pos").alias("precision"), share("false_neg").alias("recall"))


def folded(text: str) -> str:
    """Text in which letters that differ only in case are equal."""
    return text.lower().replace("ς", "σ")


def keyword_matches(items: DataFrame, keywords: Sequence[str], text_column: str = "text") -> DataFrame:
    """Each item with each of the ``keywords`` that its text contains, once.

    Keywords are found anywhere in the text, also inside words and overlapping
    each other, whatever the case of their letters. An automaton finds all of
    them in one pass over the text, so the work doesn't grow with their number.
    """
    ship_package(items.sparkSession)
    places: dict[str, list[int]] = {}
    for place, keyword in enumerate(keywords):
        places.setdefault(folded(keyword), []).append(place)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for word, found in places.items():
            automaton.add_word(word, found)
        automaton.make_automaton()
        for batch in batches:
            rows, words = [], []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = {place for _, at in automaton.iter(folded(text)) for place in at} if text else ()
                rows += [item] * len(found)
                words += [keywords[place] for place in found]
            yield pa.RecordBatch.from_pydict({ITEM: pa.array(rows, pa.int64()), "keyword": pa.array(words, pa.string())})

    schema = f"{ITEM} long, keyword string"
    if not places:
        return items.sparkSession.createDataFrame([], schema)
    return items.select(F.col(ITEM).cast("long"), text_column).mapInArrow(match, schema)


def keyword_yield(items: DataFrame, keywords: Sequence[str], final: DataFrame, task: str, text_column: str = "text") -> DataFrame:
    """For each keyword, the items that contain it and those of them labeled 'True' and 'False'.

    ``final`` comes from :func:`combine_votes`; only its labels for ``task``
    count. Keywords found nowhere have zeros.
    """
    found = keyword_matches(items, keywords, text_column)
    truth = final.where((F.col("task") == task) & F.col("label").isNotNull()).select(ITEM, "label")
    counts = found.join(replicate_small(truth), ITEM, "left").groupBy("keyword").agg(
        F.count("*").alias("n_segments"),
        F.count_if(F.col("label") == "True").alias("labeled_true"),
        F.count_if(F.col("label") == "False").alias("labeled_false"),
    )
    listed = items.sparkSession.createDataFrame([(k,) for k in keywords], "keyword string")
    return listed.join(counts, "keyword", "left").na.fill(0)
