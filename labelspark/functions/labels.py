"""Column expressions for annotator ids and stored label values.

Labels are stored as strings, exactly as the labeling app writes them: a
single choice is its label text ('' when cleared), a feature set is the chosen
features joined with ', ' in vocabulary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored values that the app treats as "no choice" when it restores a screen.
MISSING_TEXTS = ["", "nan", "None"]
# Stored values that make a classification cell count as unlabeled.
UNLABELED_TEXTS = ["", "None"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def annotator_id(email: str | Column) -> Column:
    """'user_' plus the first 8 hex digits of the MD5 of the exact UTF-8 email.

    No case folding or trimming: two spellings of one address are two
    annotators.  The id has only 32 bits, so collisions are possible.
    """
    return F.concat(F.lit("user_"), F.substring(F.md5(_col(email)), 1, 8))


def task_column(name: str, kind: str) -> str:
    """The label column of a task: lowercased, spaces to '_', plus a suffix."""
    suffix = "_label" if kind == "classification" else "_features"
    return name.lower().replace(" ", "_") + suffix


WHITE_SPACE = " \t\n\r\v\f\u0085\u00a0\u3000"


def split_items(c: str | Column) -> Column:
    """Comma-split, trim each item, drop empty items; null gives an empty list."""
    items = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), lambda x: F.trim(x, F.lit(WHITE_SPACE)))
    return F.filter(items, lambda x: x != "")


def decode_features(c: str | Column) -> Column:
    """Stored feature string to a list, keeping order and repeats.

    The whole values null, '', 'None' and 'nan' mean nothing was chosen.
    """
    col = _col(c)
    return F.when(col.isNull() | col.isin(*MISSING_TEXTS), F.array().cast("array<string>")).otherwise(
        split_items(col)
    )


def vocabulary_members(c: str | Column, labels: Sequence[str]) -> Column:
    """The vocabulary labels present among the item list, in vocabulary order."""
    items = split_items(c)
    vocab = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    return F.filter(vocab, lambda v: F.array_contains(items, v))


def encode_features(c: str | Column, labels: Sequence[str]) -> Column:
    """Stored form of a feature set: members joined by ', ' in vocabulary order."""
    return F.array_join(vocabulary_members(c, labels), ", ")


def decode_label(c: str | Column, labels: Sequence[str]) -> tuple[Column, Column]:
    """The chosen label (exact vocabulary match, else null) and its 1-based place (else 0)."""
    col = _col(c)
    vocab = F.array(*[F.lit(x) for x in labels])
    known = col.isin(*labels) if labels else F.lit(False)
    label = F.when(known, col)
    pos = F.coalesce(F.when(known, F.array_position(vocab, col)), F.lit(0)).cast("int")
    return label, pos


def has_label(c: str | Column) -> Column:
    """A classification cell counts as labeled unless null, '' or 'None'."""
    col = _col(c)
    return col.isNotNull() & ~col.isin(*UNLABELED_TEXTS)


def is_complete(columns: Sequence[str]) -> Column:
    """Every classification column labeled; with no columns nothing completes."""
    if not columns:
        return F.lit(False)
    out = has_label(columns[0])
    for c in columns[1:]:
        out = out & has_label(c)
    return out
