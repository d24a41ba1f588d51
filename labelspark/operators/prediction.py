"""Learn a yes-or-no label from the labeled part of a corpus and score the rest."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.session import work_root

ITEM = "original_index"
#: Columns of hashed words.
WORD_COLUMNS = 1 << 14


def score_unlabeled(items: DataFrame, labeled: DataFrame, label: str, text_column: str = "text", regularization: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """The probability that ``label`` would be true for each item without one, and a report of its quality.

    ``labeled`` lists the keys of the labeled items, whose boolean ``label`` is
    a column of ``items``; items listed with a null label count as unlabeled.
    A logistic regression learns from the words of all labeled texts. The report
    comes from one that did not see a fifth of them: their number, share of true
    labels, mean score and ``auc``, the chance that a true one scores above a
    false one. Scores are null if all labels are alike, and the report is empty if
    either part lacks true or false ones.
    """
    work_root(items.sparkSession)
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text_column, F.lit(""))), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))
    keys = labeled.select(ITEM).distinct().withColumn("_listed", F.lit(True))
    table = items.select(ITEM, F.col(label).cast("double").alias("label"), words.alias("words")).join(keys, ITEM, "left")
    known = F.col("_listed").isNotNull() & F.col("label").isNotNull()
    hashing = HashingTF(numFeatures=WORD_COLUMNS, binary=True, inputCol="words", outputCol="features")
    examples = hashing.transform(table.where(known)).select("label", "features", (F.pmod(F.xxhash64(ITEM), F.lit(5)) == 0).alias("kept_out")).checkpoint()
    rest = table.where(~known)
    counts = {(r.kept_out, r.label): r["count"] for r in examples.groupBy("kept_out", "label").count().collect()}

    def score(learned_from: DataFrame, scored: DataFrame) -> DataFrame:
        model = LogisticRegression(regParam=regularization).fit(learned_from)
        return model.transform(scored).withColumn("score", vector_to_array("probability")[1])

    quality = "n long, share_true double, mean_score double, auc double"
    report = items.sparkSession.createDataFrame([], quality)
    if len(counts) == 4:
        judged = score(examples.where("not kept_out"), examples.where("kept_out")).select("label", "score").checkpoint()
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(judged)
        report = judged.agg(F.count("*").alias("n"), F.avg("label").alias("share_true"), F.avg("score").alias("mean_score")).withColumn("auc", F.lit(auc))
    if len({value for _, value in counts}) < 2:
        return rest.select(ITEM, F.lit(None).cast("double").alias("score")), report
    return score(examples, hashing.transform(rest)).select(ITEM, "score"), report
