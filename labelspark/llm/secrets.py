"""Find credentials in documents, with a random forest that removes false alarms.

Long runs of letters, digits and signs are findings to be judged. The forest
looks at a finding's length, how often its characters change class, how much of
it is words of the corpus, a provider's prefix, the path it comes from and the
words before it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelspark.llm.draws import draw_each
from labelspark.llm.spans import character_count, scan

_SIGNS = r"A-Za-z0-9+\x2F_=-"
FINDING = {"secret": rf"(?:\G|(?<![{_SIGNS}]))[{_SIGNS}]{{16,}}+"}
#: Names to which credentials are assigned.
CREDENTIAL_NAMES = "token|secret|passw|api.?key|credential|auth"
#: Prefixes that providers give to their keys.
KNOWN_PREFIXES = "^(AKIA|ASIA|ghp_|gho_|xoxb-|xoxp-|sk_live_|AIza|glpat-)"
#: Documents in which a word must stand alone to count as one.
LEAST_DOCUMENTS = 3


def features() -> dict[str, Column]:
    """What the trees see of a candidate."""
    before = F.lower("before")
    return {
        "length": F.char_length("value").cast("double"),
        "digits": character_count("value", "0-9") / F.char_length("value"),
        "capitals": character_count("value", "A-Z") / F.char_length("value"),
        "transitions": F.size(F.regexp_extract_all("value", F.lit("([0-9]+|[a-z]+|[A-Z]+)"), F.lit(1))) / F.char_length("value"),
        "words": F.col("word_chars") / F.char_length("value"),
        "prefix": F.col("value").rlike(KNOWN_PREFIXES).cast("double"),
        "path_depth": F.size(F.split(F.coalesce("path", F.lit("")), "/")).cast("double"),
        "test_path": F.coalesce(F.col("path").rlike("(?i)test|example|sample"), F.lit(False)).cast("double"),
        "named": before.rlike(CREDENTIAL_NAMES).cast("double"),
        "assigned": before.rlike(r"[=:]\s*[\x22\x27]?$").cast("double"),
    }


def weak_label() -> Column:
    """1 for findings with a provider's prefix or assigned to a credential's name, else 0."""
    named = F.lower("before").rlike(rf"(?:{CREDENTIAL_NAMES})\w*[\x22\x27]?\s*[=:]\s*[\x22\x27]?$") & F.col("value").rlike("[0-9]")
    return (named | F.col("value").rlike(KNOWN_PREFIXES)).cast("double")


def with_word_chars(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Findings with ``word_chars``, the number of their letters in words that documents use on their own."""
    alone = F.array_distinct(F.split(F.lower("text"), r"[\s.,;:!?()\x22]+"))
    words = docs.select(F.explode(alone).alias("word")).where(F.col("word").rlike("^[a-z]{3,}$"))
    words = words.groupBy("word").agg(F.count("*").alias("documents")).where(F.col("documents") >= LEAST_DOCUMENTS).select("word")
    parts = F.regexp_extract_all("value", F.lit("([A-Z]?[a-z]{2,}|[A-Z]{3,})"), F.lit(1))
    parts = found.select("value").distinct().select("value", F.explode(parts).alias("part")).select("value", F.lower("part").alias("word"))
    known = parts.join(words, "word").groupBy("value").agg(F.sum(F.char_length("word")).alias("word_chars"))
    return found.join(known, "value", "left").withColumn("word_chars", F.coalesce("word_chars", F.lit(0)))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source", sample_rows: int = 5000, threshold: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id`` and its ``secrets`` with ``start``, ``end`` and ``score``.

    ``labelled`` holds judged findings with ``value``, ``before``, ``path`` and
    ``label``. Without it, the corpus' own findings are labelled by
    ``weak_label``. The forest learns from up to about ``sample_rows`` of them,
    half of each label if there are enough, and both labels weigh the same. If
    all labels are alike, there is nothing to learn and the label decides. Null
    and empty texts have no secrets; repeated rows each get a row.
    """
    docs = docs.select("doc_id", "text", F.col(path).cast("string").alias("path"))
    rows, found = scan(docs, FINDING, ("path",))
    found = with_word_chars(found.withColumn("label", weak_label()).checkpoint(), docs).checkpoint()
    assembler = VectorAssembler(inputCols=list(features()), outputCol="features")
    if labelled is None:
        known = draw_each(found, ["label"], ["row", "start"], sample_rows // 2)
    else:
        known = with_word_chars(draw_each(labelled, ["label"], ["value", "before", "path"], sample_rows // 2), docs)
    known = assembler.transform(known.withColumns(features())).select("features", "label").checkpoint()
    sizes = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        judged = found.withColumn("score", F.col("label"))
    else:
        known = known.withColumn("weight", F.when(F.col("label") == 1, sum(sizes.values()) / sizes[1]).otherwise(sum(sizes.values()) / sizes[0]))
        forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=1, weightCol="weight").fit(known)
        judged = forest.transform(assembler.transform(found.withColumns(features()))).withColumn("score", vector_to_array("probability")[1])
    span = F.struct(F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), "score")
    secrets = judged.where(F.col("score") >= threshold).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("secrets"))
    none = F.array().cast("array<struct<start: bigint, end: bigint, score: double>>")
    return rows.join(secrets, "row", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))
