"""Keyed JSON label records, one folder per annotator.

Each line is one record ``{"key": ..., "value": ...}`` whose value is the
label's JSON value itself (string, list, object, number or null), so files
stay valid JSON Lines and multi-line text stays on one line, escaped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_label_records(merged: DataFrame, path: str, partition_column: str = "annotator_id") -> str | None:
    """Write (annotator_id, key, value_json) rows as JSON Lines under ``path``.

    Annotators without keys get no folder; an empty table writes nothing.
    """
    if merged.isEmpty():
        return None
    key_json = F.to_json(F.struct(F.col("key").alias("key")))
    line = F.concat(
        F.expr("substring({0}, 1, length({0}) - 1)".format("_k")),
        F.lit(',"value":'),
        F.col("value_json"),
        F.lit("}"),
    )
    (
        merged.select(partition_column, key_json.alias("_k"), "value_json")
        .select(partition_column, line.alias("value"))
        .write.mode("errorifexists")
        .partitionBy(partition_column)
        .text(path)
    )
    return path


def read_label_records(spark: SparkSession, path: str, partition_column: str = "annotator_id") -> DataFrame:
    """Read the records back as (annotator_id, key, value_json)."""
    lines = spark.read.schema(f"value string, {partition_column} string").text(path)
    v = F.parse_json("value")
    return lines.select(
        partition_column,
        F.variant_get(v, "$.key", "string").alias("key"),
        F.coalesce(F.to_json(F.variant_get(v, "$.value", "variant")), F.lit("null")).alias("value_json"),
    )
