"""Draw bounded samples in which every group is present."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def draw_each(table: DataFrame, groups: list[str], key: list[str], rows: int) -> DataFrame:
    """About ``rows`` rows of each group, picked by a hash of ``key``; all rows of smaller groups.

    ``key`` should tell the rows apart. ``weight`` is the number of rows that
    each drawn row stands for. Rows with a null in ``groups`` are never drawn.
    """
    sizes = table.groupBy(*groups).agg(F.count("*").alias("members"))
    place = F.pmod(F.xxhash64(F.lit("draw"), *key), F.lit(_STEPS))
    drawn = table.join(F.broadcast(sizes), groups).where(place * F.col("members") < F.lit(float(rows) * _STEPS))
    return drawn.withColumn("weight", F.greatest(F.lit(1.0), F.col("members") / rows)).drop("members")
