"""Resuming from the annotators' own label files.

Each annotator has files of their own, named by the annotator's id. Most files
hold the position of every labeled item, ``original_index``. Older ones lack it:
their rows stand in the order of the corpus, so a row's place in its file is the
item's position. That place is counted in each file by itself, and does not
depend on how the file is stored, split or read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from labelspark.operators.annotations import KEY, resume_labels
from labelspark.sources.feather import read_feather

#: The annotator's id in a label file's path.
ANNOTATOR_IN_PATH = "user_[0-9a-f]{8}"


def _placed_rows(spark: SparkSession, path: str, file_format: str, columns: StructType | None) -> DataFrame:
    """The files' rows with ``_file``, ``_row`` and ``keyed``: whether the file holds ``original_index``."""
    if file_format == "feather":
        if columns is None:
            raise ValueError("Feather label files are read with the columns they may have")
        key = StructField(KEY[1], LongType())
        rows = read_feather(spark, path, schema=StructType([key, *columns.fields]), with_positions=True)
        return rows.withColumn("keyed", F.array_contains("_columns", KEY[1])).drop("_columns")
    rows = spark.read.parquet(path)
    keyed = KEY[1] in rows.columns
    places = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"), F.lit(keyed).alias("keyed")]
    rows = rows.select("*", *places)
    return rows if keyed else rows.withColumn(KEY[1], F.lit(None).cast("long"))


def resume_label_files(
    spark: SparkSession, path: str, columns: StructType | None = None, annotator_id: str | None = None, file_format: str = "feather"
) -> DataFrame:
    """The labels in one file or a folder of files: ``annotator_id``, ``keyed``, ``original_index`` and the files' columns.

    ``keyed`` tells rows of files with ``original_index`` from those placed by
    their position in the file. Of rows that an annotator has twice for an item,
    the first in file order stays, files going by path. ``columns`` are those a
    Feather label file may have, the position left out; missing ones are null.
    Parquet files bring their own. Files without an ``annotator_id`` column
    belong to ``annotator_id`` or else to the id in their path.
    """
    rows = _placed_rows(spark, path, file_format, columns)
    if KEY[0] not in rows.columns:
        named = F.nullif(F.regexp_extract("_file", ANNOTATOR_IN_PATH, 0), F.lit(""))
        rows = rows.withColumn(KEY[0], F.lit(annotator_id) if annotator_id is not None else named)
    rows = rows.withColumn(KEY[1], F.when(F.col("keyed"), F.col(KEY[1])).otherwise(F.col("_row"))).withColumn("_order", F.struct("_file", "_row"))
    key = [KEY[0], "keyed", KEY[1]]
    others = [c for c in rows.columns if c not in (*key, "_file", "_row", "_order")]
    return resume_labels(rows.select(*key, *others, "_order"), "_order", key=key).drop("_order")


def load_annotations(
    spark: SparkSession, path: str, annotator_id: str | None = None, file_format: str = "parquet", columns: StructType | None = None
) -> DataFrame:
    """Saved labels of one folder or file as one label table, a row per annotator and item.

    As :func:`resume_label_files`; where both kinds of files label an item, the
    file that names the item counts.
    """
    labels = resume_label_files(spark, path, columns, annotator_id, file_format)
    labels = resume_labels(labels.withColumn("_order", ~F.col("keyed")), "_order").drop("_order", "keyed")
    return labels.select("original_index", "annotator_id", *[c for c in labels.columns if c not in KEY])
