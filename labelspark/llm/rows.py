"""Tell the rows of a table apart, whatever ids they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.session import work_root

NUMBER = "_row_number"


def with_numbers(table: DataFrame) -> DataFrame:
    """The table with a number of its own in each row, written once so that every read sees the same."""
    work_root(table.sparkSession)
    return table.withColumn(NUMBER, F.monotonically_increasing_id()).checkpoint()
