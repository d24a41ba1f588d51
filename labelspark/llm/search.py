"""Rank documents for every text of a query table by the terms they share.

Scores are those of BM25 in whole numbers: a term counts more the fewer documents
hold it, and less with each repetition and in longer documents. The search is one
for the largest inner products. Each task keeps its documents as sparse vectors
over the terms that the queries ask for, and searches them with trees of balls.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelspark.llm.ball_tree import BallTree, Best, Vectors
from labelspark.llm.sums import sum_arrays
from labelspark.llm.textarrays import ALPHANUMERIC, find_words, text_bytes, text_slices, word_hashes
from labelspark.session import ship_package, work_root

#: Share of a document's length in its terms' weights, in percent.
LENGTH_PERCENT = 75
#: Most terms of the queries searched at once, and most numbers in the centroids of one tree.
BLOCK_TERMS, TREE_CELLS = 1 << 15, 1 << 23
#: Stands for a missing doc_id while numbers are compared, so that it comes last.
NO_ID = np.iinfo(np.int64).max


class Queries(NamedTuple):
    """Some items and their terms: ``counts`` holds how often an item has each of ``terms``."""

    first: int
    items: list
    terms: np.ndarray
    counts: np.ndarray


def _term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and where those of each text begin."""
    data = text_bytes(texts, lower=True)
    words = find_words(data, ALPHANUMERIC)
    return word_hashes(data, words), words.bounds


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The items in blocks that have few enough terms to be sent to every task."""
    first, block, hashes, size = 0, [], [], 0

    def made() -> Queries:
        terms, index = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.zeros((len(block), len(terms)), np.int64)
        np.add.at(counts, (np.repeat(np.arange(len(block)), [len(x) for x in hashes]), index), 1)
        return Queries(first, block, terms, counts)

    for item_id, text in items.select("item_id", "text").toLocalIterator():
        found, _ = _term_hashes(pa.array([text], pa.string()))
        if block and size + len(found) > BLOCK_TERMS:
            yield made()
            first, block, hashes, size = first + len(block), [], [], 0
        block.append(item_id)
        hashes.append(found)
        size += len(found)
    if block:
        yield made()


def term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Some documents a row: how often each has which of ``terms``, as arrays of numbers.

    ``holders`` and ``total`` count the documents with any term at all and all
    their terms. Documents that have none of ``terms`` aren't kept.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(terms)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, bounds = _term_hashes(batch.column("text"))
            sizes, owner = np.diff(bounds), np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            place = np.minimum(np.searchsorted(wanted.value, hashes), max(len(wanted.value) - 1, 0))
            known = wanted.value[place] == hashes if len(wanted.value) else np.zeros(len(hashes), bool)
            cells, counts = np.unique(owner[known] * len(wanted.value) + place[known], return_counts=True)
            rows, entries = np.unique(cells // max(len(wanted.value), 1), return_counts=True)
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            arrays = {
                "ids": ids[rows],
                "sizes": sizes[rows],
                "entries": entries.astype(np.int64),
                "terms": (cells % max(len(wanted.value), 1)).astype(np.int64),
                "counts": counts.astype(np.int64),
            }
            columns = {name: pa.array([values.tobytes()], pa.binary()) for name, values in arrays.items()}
            yield pa.RecordBatch.from_pydict({"holders": [int((sizes > 0).sum())], "total": [int(sizes.sum())]} | columns)

    fields = "holders long, total long, ids binary, sizes binary, entries binary, terms binary, counts binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(vectors, fields).checkpoint()


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(name).to_pylist()), np.int64)


def term_weights(vectors: DataFrame, n_terms: int, holders: int) -> np.ndarray:
    """floor(1000 ln((2 N + 2) / (2 df + 1))) for each term; df of the N documents hold it."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((np.bincount(_numbers(batch, "terms"), minlength=n_terms) for batch in batches), np.zeros(n_terms))

    frequency = sum_arrays(vectors.select("terms"), frequencies, n_terms)
    return np.floor(1000 * np.log((2 * holders + 2) / (2 * frequency + 1))).astype(np.int64)


def _search_block(docs: DataFrame, queries: Queries, top: int, id_type: str) -> DataFrame:
    """The best documents of every task for each item of a block."""
    vectors, n_terms = term_vectors(docs, queries.terms), len(queries.terms)
    holders, total = vectors.agg(F.coalesce(F.sum("holders"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    shared = docs.sparkSession.sparkContext.broadcast((queries, term_weights(vectors, n_terms, holders)))
    tree_docs = 64 * max(TREE_CELLS // max(n_terms, 1), 1)

    def weighted(batches: list[pa.RecordBatch], weights: np.ndarray) -> Vectors:
        ids, sizes, entries, terms, counts = (np.concatenate([_numbers(batch, name) for batch in batches]) for name in ("ids", "sizes", "entries", "terms", "counts"))
        spread = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * sizes * holders) // total
        values = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * np.repeat(spread, entries)))
        return Vectors(np.concatenate(([0], np.cumsum(entries))), terms, values, ids)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (first, items, _, counts), weights = shared.value
        best = [Best(top) for _ in items]
        floats = counts.astype(np.float64)

        def search_tree(part: list[pa.RecordBatch]) -> None:
            tree = BallTree(weighted(part, weights), n_terms)
            for query, bounds, found in zip(counts, tree.upper_bounds(floats), best, strict=True):
                tree.search(query, bounds, found)

        part, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                documents = len(batch.column("ids")[row].as_buffer()) // 8
                if part and size + documents > tree_docs:
                    search_tree(part)
                    part, size = [], 0
                if documents:
                    part.append(batch.slice(row, 1))
                    size += documents
        if part:
            search_tree(part)
        rows = [(first + at, items[at], None if doc == NO_ID else doc, -score) for at, found in enumerate(best) for score, doc in found.found]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), item_kind, pa.int64(), pa.int64()), strict=True)], ["item", "item_id", "doc_id", "score"])

    item_kind = pa.int64() if id_type == "long" else pa.string()
    return vectors.mapInArrow(search, f"item long, item_id {id_type}, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and characters outside ASCII; only A-Z
    are lower-cased. A term adds its weight to the score each time the item has it.
    Only scores above 0 count, so an item that shares no term with a document, or
    has a null or empty text, has no rows. Equal scores go by ascending doc_id, a
    missing one last. Repeated rows are documents, or items, of their own; ``item``
    tells items with the same item_id apart. Texts are read whole.

    The items are taken in blocks of about 32,000 terms, each searched in a pass
    over the documents. Per block and task, ``top`` documents an item are shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    id_type = "long" if items.schema["item_id"].dataType.typeName() in ("byte", "short", "integer", "long") else "string"
    items = items.select(F.col("item_id").cast(id_type).alias("item_id"), "text")
    found = spark.createDataFrame([], f"item long, item_id {id_type}, doc_id long, score long")
    for queries in query_blocks(items):
        found = found.unionByName(_search_block(docs, queries, top, id_type))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score", "item")
