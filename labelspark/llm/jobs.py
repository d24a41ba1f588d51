"""Jobs over the document tables: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelspark.llm import contamination, language_model, lines, mixing, packing, passages, quality, search, similarity, windows
from labelspark.llm import private_data as private_data_search
from labelspark.llm import secrets as secret_search
from labelspark.llm.toxicity import read_labels


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with a Jaccard similarity of 85% or more on four-word shingles."""
    return similarity.similar_documents(_table(spark, tables_dir, "documents"), width=4, percent=85)


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token rows of equal length, packed from all documents."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def windowed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of each document lie in windows that hold all sources by their shares."""
    return windows.window_pieces(windows.pack_windows(_table(spark, tables_dir, "documents")))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    docs = _table(spark, tables_dir, "documents")
    return quality.quality_report(docs, quality.learned_rules(docs, read_labels(spark, tables_dir)))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words inside benchmark passages, and a digest of the items found."""
    found = contamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item; ``ranked_documents.sql`` states the same in SQL."""
    found = search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("item_id", "rank", "doc_id", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from each document."""
    planned = mixing.plan_mix(_table(spark, tables_dir, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines whose templates recur across documents."""
    return lines.drop_recurring_lines(_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest and all spans."""
    found = private_data_search.find_private_data(_table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in private_data_search.STRICT]
    spans = private_data_search.span_list(F.array_sort(F.concat("base", "added")))
    return found.select("doc_id", *counts, F.sha2(private_data_search.span_list("base"), 256).alias("base_sha256"), spans.alias("spans"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document that has any, with their places and scores."""
    return secret_search.find_secrets(_table(spark, tables_dir, "documents")).where(F.size("secrets") > 0)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document; a seventh of the documents is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = language_model.score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
