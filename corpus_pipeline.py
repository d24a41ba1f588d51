"""Turn raw documents into packed training rows.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame. All but the last return the
columns of ``documents``. Stages are written as Parquet and read again, so a
run can be watched, and resumed from the last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from labelspark.llm import contamination, mixing, packing, quality, similarity
from labelspark.llm.toxicity import read_labels
from labelspark.session import work_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality.filter_documents(docs, quality.learned_rules(docs, read_labels(spark, sf_dir)))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity.drop_similar(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some repeatedly, so that the sources reach their target weights."""
    return mixing.mix_documents(docs)


def pack_token_rows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mixed documents and pack them into rows of equal length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("similar documents", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token rows", pack_token_rows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result stays in the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
