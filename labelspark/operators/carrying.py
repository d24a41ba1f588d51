"""Carry labels over to a corpus whose rows were renumbered.

A label row holds a copy of its item's text and time, and only these tell which
row of the new corpus it belongs to. Texts are compared by their SHA-256 digests,
so that no text is shuffled, and equal rows of the new corpus are counted before
they meet the labels, however often a text repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _content(columns: Sequence[str]) -> Column:
    """One value per content: the columns' texts hashed, with null apart from any text."""
    parts = [F.coalesce(F.sha2(F.col(c).cast("string"), 256), F.lit("-")) for c in columns]
    return F.concat_ws(" ", *parts)


def match_labels(
    labels: DataFrame, corpus: DataFrame, position: str = "position", content: Sequence[str] = ("text", "datetime")
) -> DataFrame:
    """``labels`` with ``matches``, the number of corpus rows with the same content, and ``new_index``.

    Content is equal if every column is, character for character, null included.
    ``new_index`` is the ``position`` of the matching row if there is exactly one,
    else null: a label never goes to one of several equal rows.
    """
    rows = corpus.groupBy(_content(content).alias("_content")).agg(F.count("*").alias("_n"), F.min(position).alias("_position"))
    joined = labels.withColumn("_content", _content(content)).join(rows, "_content", "left")
    matches = F.coalesce("_n", F.lit(0)).cast("long")
    return joined.select(*labels.columns, F.when(matches == 1, F.col("_position")).alias("new_index"), matches.alias("matches"))
