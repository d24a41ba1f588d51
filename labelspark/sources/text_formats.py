"""Corpora delivered as CSV or JSON.

Quoted multi-line CSV and whole-document JSON cannot be split inside a file,
so these readers scale with the number of files; each file is parsed by one
task and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Layout of the CSV files the labeling app exchanges: header row, fields
# quoted with " and inner quotes doubled, white space inside fields kept.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
# A quoted empty field is the empty string, an unquoted one null. No text equals this marker.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001", "emptyValue": ""}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV with a header; multi-line quoted text is kept intact.

    Pass a schema for label columns: without one types are inferred and a
    column of True/False would become boolean.  The text NA stays text.
    """
    reader = spark.read.options(**READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Write CSV in the same layout; nulls are unquoted and empty strings quoted."""
    (
        df.write.options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")})
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .mode("errorifexists")
        .csv(path)
    )
    return path


def read_json_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files that each hold one JSON array of records (or records per line
    when not multi-line).  A missing field and a JSON null both give null."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_json_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    key: str = "original_index",
    value_type: str = "string",
) -> DataFrame:
    """Read files that each hold one object of columns: {column: {row: value}}.

    Rows are reassembled by row label across columns and files; a column
    that lacks a label, or holds JSON null, gives null.  ``columns`` fixes
    the output columns and their order; otherwise they are discovered.
    """
    docs = spark.read.option("wholetext", "true").text(path)
    parsed = docs.select(F.from_json("value", f"map<string, map<string, {value_type}>>").alias("_doc"))
    cells = parsed.select(F.explode("_doc").alias("_column", "_cells")).select(
        "_column", F.explode("_cells").alias("_row", "_value")
    )
    if columns is None:
        columns = [r[0] for r in cells.select("_column").distinct().orderBy("_column").collect()]
    wide = cells.groupBy("_row").pivot("_column", list(columns)).agg(F.first("_value"))
    return wide.select(F.col("_row").cast("bigint").alias(key), *[F.col(f"`{c}`") for c in columns])


def read_json(
    spark: SparkSession,
    path: str,
    orient: str = "records",
    schema: StructType | str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a JSON table laid out as an array of records or an object of columns.

    ``orient="records"`` needs a schema; ``orient="columns"`` takes the
    column names (discovered when not given).
    """
    if orient == "records":
        if schema is None:
            raise ValueError("reading records needs a schema")
        return read_json_records(spark, path, schema)
    if orient == "columns":
        return read_json_columns(spark, path, columns)
    raise ValueError(f"unknown JSON layout {orient!r}: use 'records' or 'columns'")
