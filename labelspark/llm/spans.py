"""Find pattern matches with their positions, using SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelspark.session import work_root

#: Characters before a match that are kept as its context.
CONTEXT = 16


def _matches(kind: str, pattern: str) -> Column:
    """Leftmost matches that don't overlap, each with the length and end of the text before it.

    Every match starts where the one before it ended, so the text is read once.
    """
    whole = F.lit(rf"(?s)\G(.*?)({pattern})")
    gaps = F.transform(F.regexp_extract_all("text", whole, F.lit(1)), lambda gap: F.struct(F.char_length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before")))
    pairs = F.zip_with(gaps, F.regexp_extract_all("text", whole, F.lit(2)), lambda gap, value: F.struct(F.lit(kind).alias("kind"), gap["gap"].alias("gap"), gap["before"].alias("before"), value.alias("value")))
    numbered = F.transform(pairs, lambda pair, i: F.struct(i.alias("number"), pair["kind"].alias("kind"), pair["gap"].alias("gap"), pair["before"].alias("before"), pair["value"].alias("value")))
    return F.when(F.col("text").rlike(pattern), numbered)


def scan(docs: DataFrame, patterns: dict[str, str], keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """All documents with a ``row`` number, and the matches in them.

    Matches have ``row``, the columns to ``keep``, ``kind``, ``value``, the text
    ``before`` them, and ``start`` and ``end`` in characters, end exclusive.
    The patterns must not have capturing groups.
    """
    work_root(docs.sparkSession)
    none = F.array().cast("array<struct<number: int, kind: string, gap: int, before: string, value: string>>")
    found = F.concat(*[F.coalesce(_matches(kind, pattern), none) for kind, pattern in patterns.items()])
    rows = docs.select("doc_id", *keep, found.alias("found")).checkpoint().withColumn("row", F.monotonically_increasing_id())
    each = rows.select("row", *keep, F.explode("found").alias("at")).select("row", *keep, "at.*")
    order = Window.partitionBy("row", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    length = F.char_length("value")
    each = each.withColumn("end", F.sum(F.col("gap") + length).over(order))
    return rows.select("row", "doc_id"), each.withColumn("start", F.col("end") - length).drop("gap", "number")


def character_count(column: str, characters: str) -> Column:
    """Number of characters of a class, such as ``0-9``, in a column."""
    return F.char_length(F.regexp_replace(column, f"[^{characters}]", "")).cast("double")
