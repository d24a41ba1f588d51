"""Uploaded JSON label dictionaries: validation and merging.

Each upload is one JSON object from key to any JSON value.  Payloads are
parsed with Spark's VARIANT type on the executors; an unreadable payload or a
top level other than an object is rejected and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Within one payload a repeated key keeps its last occurrence.
_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def _parsed(imports: DataFrame) -> DataFrame:
    # The duplicate-key rule is fixed into the plan when it is built, so the
    # session's own setting is restored right after.
    spark = imports.sparkSession
    before = spark.conf.get(_DUPLICATE_KEYS_CONF, None)
    spark.conf.set(_DUPLICATE_KEYS_CONF, "true")
    try:
        # The parser stops after the first value; as one of two list items, a payload with more text shows.
        alone = F.json_array_length(F.concat(F.lit("["), "payload", F.lit(",0]"))) == 2
        parsed = imports.withColumn("_v", F.when(alone, F.try_parse_json("payload"))).withColumn(
            "_obj", F.try_variant_get(F.col("_v"), "$", "map<string,variant>")
        )
    finally:
        if before is None:
            spark.conf.unset(_DUPLICATE_KEYS_CONF)
        else:
            spark.conf.set(_DUPLICATE_KEYS_CONF, before)
    return parsed


def rejected_imports(imports: DataFrame) -> DataFrame:
    """Uploads that change nothing, with a reason: invalid_json or not_an_object."""
    p = _parsed(imports)
    reason = F.when(F.col("_v").isNull(), "invalid_json").when(F.col("_obj").isNull(), "not_an_object")
    return p.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "import_id", "annotator_id", "uploaded_at", "file_name", "reason"
    )


def merge_imports(imports: DataFrame) -> DataFrame:
    """Per (annotator_id, key), the value of the latest upload holding the key.

    Uploads apply in order of uploaded_at, ties by import_id; a key replaces
    the whole earlier value.  Keys are kept exactly as written.  value_json
    is the value as JSON text (a JSON null gives 'null').
    """
    entries = _parsed(imports).where(F.col("_obj").isNotNull()).select(
        "annotator_id", "import_id", "uploaded_at", F.explode("_obj").alias("key", "_value")
    )
    win = entries.groupBy("annotator_id", "key").agg(
        F.max_by(
            F.struct(
                F.coalesce(F.to_json("_value"), F.lit("null")).alias("value_json"), F.col("import_id")
            ),
            F.struct("uploaded_at", "import_id"),
        ).alias("_w")
    )
    return win.select("annotator_id", "key", "_w.value_json", "_w.import_id")
