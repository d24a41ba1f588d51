"""Review samples: eligibility, per-flag quotas, exact and threshold draws.

Every random choice is a hash of ``(seed, stage, key)``, so a row's draw
does not depend on how the data is split, stored or re-read after a failure,
and the same seed and data always give the same sample.  Exact draws take the
``n`` smallest draw keys, a distributed top-k whose final merge holds only
``n`` rows per partition; ``n`` is a parameter, never a share of the data.
"""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelspark.operators.common import replicate_small
from labelspark.session import ship_package, work_root

KEY = "original_index"
_UNIT = float(1 << 53)


def draw_key(seed: int, stage: int, key: str = KEY) -> Column:
    """A pseudo-random 64-bit number for each key, fixed by seed and stage.

    The stage is part of the hash: otherwise rows passed over in one round
    would all have high keys and lose every later round too.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(int(stage)), F.col(key))


def uniform(seed: int, stage: int, key: str = KEY) -> Column:
    """A number in [0, 1) per key, from the low 53 bits of the draw key."""
    return F.pmod(draw_key(seed, stage, key), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def _flag_positive(df: DataFrame, flag: str) -> Column:
    dt = df.schema[flag].dataType
    if isinstance(dt, T.BooleanType):
        return F.col(flag) == F.lit(True)
    if isinstance(dt, T.NumericType):
        # Numeric flags count as true only when equal to 1.
        return F.col(flag) == F.lit(1)
    raise TypeError(f"flag {flag!r} must be boolean or numeric, not {dt.simpleString()}")


def drop_missing_flags(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Rows whose flags are all known (not null, and not NaN for floats)."""
    return df.na.drop(how="any", subset=list(flags)) if flags else df


def filter_positive(df: DataFrame, flag: str) -> DataFrame:
    """Rows where ``flag`` is true (numeric 1 also counts)."""
    return df.where(_flag_positive(df, flag))


def positives_by_flag(eligible: DataFrame, flags: Sequence[str], key: str = KEY) -> DataFrame:
    """One (flag, key) row for each flag that is true on an eligible row."""
    if not flags:
        return eligible.select(F.lit(None).cast("string").alias("flag"), key).limit(0)
    pairs = F.array(*[F.when(_flag_positive(eligible, f), F.lit(f)) for f in flags])
    return eligible.select(F.explode(pairs).alias("flag"), key).where(F.col("flag").isNotNull())


def union_selections(a: DataFrame, b: DataFrame, key: str = KEY) -> DataFrame:
    """Keys in either selection, each once."""
    return a.select(key).unionByName(b.select(key)).distinct()


def exclude_selected(candidates: DataFrame, selected: DataFrame, key: str = KEY) -> DataFrame:
    """Candidates whose key was not already chosen (by key, never by content).

    A small chosen set is copied to the scan tasks, so the candidates are not
    shuffled; a large one falls back to a shuffle join.
    """
    return candidates.join(replicate_small(selected.select(key).distinct()), key, "left_anti")


# Largest sample drawn as a top-k; the final merge of a top-k runs in one task.
MAX_TOP_K = 100_000


def sample_exact(df: DataFrame, n: int, seed: int, stage: int = 1, key: str = KEY) -> DataFrame:
    """Exactly min(n, rows) distinct rows, uniformly, reproducibly.

    Up to ``MAX_TOP_K`` rows this is a top-k on the draw key.  Larger samples
    number the rows in draw order with the distributed row index and keep
    the first ``n``, so no single task holds the sample.
    """
    order = [draw_key(seed, stage, key), F.col(key)]
    if n <= MAX_TOP_K:
        return df.orderBy(*order).limit(int(n))
    from labelspark.operators.items import with_row_index

    drawn = df.withColumn("_draw", order[0])
    ranked = with_row_index(drawn, ["_draw", key], name="_rank")
    return ranked.where(F.col("_rank") < F.lit(int(n))).drop("_draw", "_rank")


def sample_threshold(df: DataFrame, fraction: float, seed: int, key: str = KEY, stage: int = 0) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    A row's decision depends only on the seed and its key, so any subset of
    the data containing the row decides the same way.  No shuffle, no count.
    """
    return df.where(uniform(seed, stage, key) < F.lit(float(fraction)))


def quota_availability(eligible: DataFrame, flags: Sequence[str], minimums: Sequence[int]) -> DataFrame:
    """Per flag: priority, available positives, the minimum and the shortfall."""
    _check(flags, minimums)
    if not flags:
        raise ValueError("no flags configured")
    counts = eligible.agg(*[F.count_if(_flag_positive(eligible, f)).alias(f"c{i}") for i, f in enumerate(flags)])
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("flag"),
                F.lit(i + 1).alias("priority"),
                F.col(f"c{i}").alias("available"),
                F.lit(int(m)).cast("bigint").alias("minimum"),
            )
            for i, (f, m) in enumerate(zip(flags, minimums))
        ]
    )
    return counts.select(F.inline(rows)).withColumn(
        "shortfall", F.greatest(F.col("minimum") - F.col("available"), F.lit(0)).cast("bigint")
    )


def flag_distribution(eligible: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Per flag: total, true and false counts and percentages (one decimal, half to even)."""
    if not flags:
        raise ValueError("no flags configured")
    counts = eligible.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(_flag_positive(eligible, f)).alias(f"c{i}") for i, f in enumerate(flags)],
    )
    rows = F.array(
        *[F.struct(F.lit(f).alias("flag"), F.col(f"c{i}").alias("true_count")) for i, f in enumerate(flags)]
    )
    out = counts.select("total", F.inline(rows))
    return out.select(
        "flag",
        "total",
        "true_count",
        (F.col("total") - F.col("true_count")).alias("false_count"),
        percent("true_count", "total").alias("true_pct"),
        percent(F.col("total") - F.col("true_count"), "total").alias("false_pct"),
    )


def percent(part, whole) -> Column:
    """100 * part / whole to one decimal, exact halves to even; null when whole is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.bround(F.try_divide(p * F.lit(100.0), w), 1)


def _check(flags, minimums):
    if len(flags) != len(minimums):
        raise ValueError(f"{len(flags)} flags but {len(minimums)} minimums")


def _positive_flags(df: DataFrame, flags: Sequence[str]) -> Column:
    """A row's flags as text, '1' for each that is positive and '0' for the others."""
    return F.concat(F.lit(""), *[F.when(_flag_positive(df, f), "1").otherwise("0") for f in flags])


def lowest_draws(rows: DataFrame, size: int) -> DataFrame:
    """The ``size`` rows of each ``kind`` with the lowest ``draw``, and how many rows it has.

    ``rows`` has the columns ``kind``, ``draw`` and ``key``. Every task sums up
    its rows in one pass, and only these summaries are shuffled and merged.
    Returns ``kind``, ``key`` and ``place`` (0 for the lowest draw); one row per
    kind has no key, and its ``place`` is the number of rows.
    """
    ship_package(rows.sparkSession)

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        kept: dict[str, pa.Table] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for kind in pc.unique(batch.column("kind")).to_pylist():
                own = table.filter(pc.equal(table["kind"], kind))
                counts[kind] = counts.get(kind, 0) + own.num_rows
                both = pa.concat_tables([kept[kind], own]) if kind in kept else own
                kept[kind] = both.take(pc.select_k_unstable(both, size, [("draw", "ascending"), ("key", "ascending")]))
        for kind, table in kept.items():
            none, names = pa.nulls(1, pa.int64()), ["kind", "draw", "key", "n"]
            for batch in table.to_batches():
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.nulls(batch.num_rows, pa.int64())], names)
            yield pa.RecordBatch.from_arrays([pa.array([kind]), none, none, pa.array([counts[kind]])], names)

    parts = rows.select("kind", "draw", F.col("key").cast("long").alias("key")).mapInArrow(summary, "kind string, draw long, key long, n long").checkpoint()
    place = F.row_number().over(Window.partitionBy("kind").orderBy("draw", "key"))
    lowest = parts.where(F.col("n").isNull()).withColumn("place", place).where(F.col("place") <= size)
    totals = parts.where(F.col("n").isNotNull()).groupBy("kind").agg(F.sum("n").alias("place"))
    return lowest.select("kind", "key", (F.col("place") - 1).cast("long").alias("place")).unionByName(totals.withColumn("key", F.lit(None).cast("long")))


def share_quotas(sizes: dict[str, int], minimums: Sequence[int], total: int, seed: int) -> list[tuple[str, int, int, int]]:
    """How many rows each round takes from each combination of flags.

    ``sizes`` counts the rows by their flags, written as in '010'. Returns
    ``(flags, first, end, stage)``: the round takes the rows in places ``first``
    to ``end`` of the combination's random order. A round draws from all rows it
    may take alike: it draws places in all of them together, and counts how many
    fall into each combination.
    """
    taken, plan = dict.fromkeys(sorted(sizes), 0), []
    for stage, minimum in enumerate([*minimums, None], start=1):
        counts = (lambda flags: True) if minimum is None else (lambda flags, at=stage - 1: flags[at] == "1")
        room = int(total) - sum(taken.values())
        have = sum(n for flags, n in taken.items() if counts(flags))
        need = room if minimum is None else min(max(int(minimum) - have, 0), room)
        open_rows = {flags: sizes[flags] - n for flags, n in taken.items() if counts(flags)}
        ends = list(accumulate(open_rows.values()))
        available = ends[-1] if ends else 0
        drawn = random.Random(f"{seed} {stage}").sample(range(available), min(need, available))
        for flags, n in Counter(list(open_rows)[bisect_right(ends, place)] for place in drawn).items():
            plan.append((flags, taken[flags], taken[flags] + n, stage))
            taken[flags] += n
    return plan


def sample_with_quotas(
    eligible: DataFrame,
    flags: Sequence[str],
    minimums: Sequence[int],
    total: int,
    seed: int,
    key: str = KEY,
) -> DataFrame:
    """Keys of a sample with at least a minimum of positives per flag.

    Flags are served in priority order.  Round k counts flag k's positives
    already selected (one row can serve several quotas), and draws the rest
    of its minimum from unselected positives, taking all if too few.  A last
    round fills up to ``total`` from all unselected rows.  If the quotas
    alone exceed ``total``, rows of earlier rounds are kept first, so the
    lowest-priority quota gives way.  Returns ``(key, stage)`` with stages
    1..len(flags) and len(flags)+1 for the fill.

    The corpus is read once, whatever the number of flags. Rows with the same
    flags are alike to every round, so it is enough to know how many there are
    of each combination and which ``total`` of them come first in a random
    order; the rounds then only share out places in these orders.
    """
    _check(flags, minimums)
    work_root(eligible.sparkSession)  # the summaries go to the shared folder
    rows = eligible.select(_positive_flags(eligible, flags).alias("kind"), draw_key(seed, 0, key).alias("draw"), F.col(key).alias("key"))
    lowest = lowest_draws(rows, max(int(total), 1))
    sizes = {row.kind: row.place for row in lowest.where(F.col("key").isNull()).collect()}
    plan = share_quotas(sizes, minimums, total, seed)
    shares = eligible.sparkSession.createDataFrame(plan, "kind string, first long, end long, stage int")
    taken = lowest.where(F.col("key").isNotNull()).join(F.broadcast(shares), "kind").where("place >= first and place < end")
    return taken.select(F.col("key").alias(key), "stage")
