"""The corpus of items: positions, column choices, chunks and lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelspark.functions.labels import task_column
from labelspark.operators.common import replicate_small
from labelspark.project import Task
from labelspark.session import work_root

# Bits Spark's monotonically_increasing_id keeps for the row within a partition.
_ROW_BITS = 33


def row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    key: Sequence[str],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """The rows' ``key`` columns and their numbers 0..N-1, without gaps, in the given (total) order.

    No global window: rows are range-partitioned on the order, sorted inside
    each partition and numbered there; each partition's offset is the row
    count of the partitions before it, a table with one row per partition.
    Keys and numbers within partitions are checkpointed, because a second range
    partitioning would sample other boundaries and its counts would not fit the
    first; no other column is read, shuffled or stored unless the order needs it.
    The order must be total (end it with a unique key) so that the numbering
    does not depend on how the input is split, and a recomputed partition
    after a lost executor numbers its rows identically.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS))
        .select(*key, "_part", "_local")
        .checkpoint()
    )
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: a single-task window over it is cheap.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    position = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).alias(name)
    return ranged.join(F.broadcast(offsets), "_part").select(*key, position)


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "position",
    num_partitions: int | None = None,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with its rows numbered by :func:`row_numbers`.

    ``key`` names columns that tell the rows apart; a null counts as a value. By
    default it is the columns of ``order_by``, or every column where the order
    isn't given by names.
    """
    if key is None:
        key = list(order_by) if all(isinstance(c, str) for c in order_by) else df.columns
    numbers = row_numbers(df, order_by, key, name, num_partitions)
    if set(key) == set(df.columns):
        return numbers.select(*df.columns, name)
    own = [f"_key{i}" for i in range(len(key))]
    numbers = numbers.select(*[F.col(k).alias(o) for k, o in zip(key, own)], name)
    same = reduce(and_, [F.col(f"`{k}`").eqNullSafe(F.col(o)) for k, o in zip(key, own)])
    return df.join(numbers, same).drop(*own)


def select_output_columns(items: DataFrame, text_column: str, columns: Sequence[str], key: str = "original_index") -> DataFrame:
    """The key, then the configured columns that exist, in configured order.

    Listed names the table lacks are dropped.  With none left, only the text
    column is kept.  If the text column itself is missing, the first string
    column stands in and the list is ignored.
    """
    fields = {f.name: f for f in items.schema.fields}
    if text_column not in fields:
        first_string = next(
            (f.name for f in items.schema.fields if isinstance(f.dataType, T.StringType) and f.name != key), None
        )
        kept = [first_string] if first_string else []
    else:
        kept = [c for c in dict.fromkeys(columns) if c in fields and c != key] or [text_column]
    return items.select(key, *kept)


def init_label_columns(df: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Append each missing task column, in task order, filled with ''."""
    missing = {}
    for t in tasks:
        col = t.column or task_column(t.name, t.kind)
        if col not in df.columns and col not in missing:
            missing[col] = F.lit("")
    return df.withColumns(missing) if missing else df


def with_context(items: DataFrame, text_column: str, columns: Sequence[str], key: str = "original_index") -> DataFrame:
    """``context``: the shown extra columns as ordered (name, value-as-text) pairs.

    Missing columns and the text column are left out.  Timestamps are written
    'YYYY-MM-DD HH:MM:SS'; null stays null.
    """
    fields = {f.name: f for f in items.schema.fields}
    pairs = []
    for c in dict.fromkeys(columns):
        if c not in fields or c == text_column:
            continue
        dt = fields[c].dataType
        if isinstance(dt, T.TimestampNTZType):
            # date_format would read it in the session's time zone, which may lack that hour.
            value = F.substring(F.col(c).cast("string"), 1, 19)
        elif isinstance(dt, T.TimestampType):
            value = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
        else:
            value = F.col(c).cast("string")
        pairs.append(F.struct(F.lit(c).alias("name"), value.alias("value")))
    context = F.array(*pairs) if pairs else F.array().cast("array<struct<name:string,value:string>>")
    return items.select(key, context.alias("context"))


def slice_rows(items: DataFrame, start: int, size: int = 1000, key: str = "original_index") -> DataFrame:
    """Items with start <= position < start + size; a range filter the scan can use."""
    return items.where((F.col(key) >= F.lit(start)) & (F.col(key) < F.lit(start + size)))


def lookup_items(
    items: DataFrame, keys: DataFrame, columns: Sequence[str] = (), key: str = "original_index"
) -> DataFrame:
    """The items whose key is among ``keys``, with the requested columns.

    The corpus is the largest table by bytes, so it is not shuffled to meet
    a smaller key set: the distinct keys are counted and, when they are small
    enough, copied to every scan task, which then keeps only matching rows.
    A larger key set falls back to a shuffle join.
    """
    wanted = keys.select(key).distinct()
    return items.select(key, *columns).join(replicate_small(wanted), key, "left_semi")


def fetch_items(items: DataFrame, positions: DataFrame, key: str = "original_index") -> DataFrame:
    """Items at the given positions, each once; unknown positions give nothing."""
    cols = [c for c in items.columns if c != key]
    return lookup_items(items, positions, cols, key).select(*items.columns)


def dataset_info(df: DataFrame) -> DataFrame:
    """Row count and number of top-level columns, as one row."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)).cast("int"))
