"""Small shared helpers: size-checked replication and driver-side scalars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table that may be copied to every task of a join.
MAX_REPLICATED_ROWS = 1_000_000


def replicate_small(df: DataFrame, max_rows: int = MAX_REPLICATED_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after checking that it really is small.

    Past the bound the table is left to the planner, which then shuffles both
    sides instead of copying one.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def scalar(df: DataFrame, column: str | None = None):
    """The single value of a one-row aggregate, read on the driver."""
    row = df.first()
    if row is None:
        return None
    return row[column] if column else row[0]
