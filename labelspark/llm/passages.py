"""Remove passages that repeat across the corpus, by sliding runs of sentences.

For each sentence, the shortest runs of consecutive sentences that are long
enough and begin or end with it are hashed, so that every sentence of a repeated
passage is in a run that does not leave the passage. Runs with the same words are brought together over all
documents, and every sentence in a run that is not the first of its kind goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.llm.removal import Passages, cut_passages
from labelspark.llm.textarrays import SPACED, Texts, find_words, mix, range_hashes, text_bytes, text_slices, word_hashes
from labelspark.session import ship_package, work_root


def sentence_runs(texts: Texts, least_words: int) -> tuple[Passages, np.ndarray]:
    """Shortest runs of at least two sentences and ``least_words`` words from and up to each sentence, and their hashes.

    A sentence ends at a line's end or at ``.``, ``!`` or ``?`` before white
    space. A sentence of twice ``least_words`` is a run of its own. A run's mark
    depends on its words and on its place in the text.
    """
    data, words = texts.data, find_words(texts, SPACED)
    hashes = word_hashes(texts, words)
    final = np.isin(data[words.ends - 1], np.frombuffer(b".!?", np.uint8))
    lines = np.concatenate(([0], np.cumsum(data == 0x0A)))
    opens = np.ones(len(words.starts), bool)
    opens[1:] = final[:-1] | (lines[words.starts[1:]] > lines[words.starts[:-1]])
    opens[words.bounds[:-1][words.counts > 0]] = True

    first = np.flatnonzero(opens)
    after = np.append(first, len(opens))
    owner = words.texts[first]
    sentence = np.arange(len(first))
    long = after[1:] - first >= 2 * least_words
    stop = np.searchsorted(after, first + least_words)
    stop = np.where(long, sentence + 1, np.maximum(stop, sentence + 2))
    whole = stop <= np.searchsorted(first, words.bounds[1:])[owner]
    start = np.searchsorted(first, after[1:] - least_words, "right") - 1
    start = np.where(long, sentence, np.minimum(start, sentence - 1))
    inside = start >= np.searchsorted(first, words.bounds[:-1])[owner]
    both = np.concatenate((sentence[whole] * len(after) + stop[whole], start[inside] * len(after) + sentence[inside] + 1))
    sentence, stop = np.divmod(np.unique(both), len(after))
    owner = owner[sentence]
    runs = range_hashes(hashes, first[sentence], after[stop])
    begins = words.starts[first[sentence]]
    ends = np.where(after[stop] < words.bounds[1:][owner], np.append(words.starts, 0)[after[stop]], texts.offsets[1:][owner])
    marks = mix(runs ^ mix((begins - texts.offsets[owner]).astype(np.uint64)))
    return Passages(begins, ends, marks, owner), runs


#: Keys that hold at least this share of a table's rows are split; there are at most 4,096 of them.
SPLIT_SHARE = 1 / 4096
#: Tasks that a split key's rows go to.
SPLITS = 64


def join_spread(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``keyed``, which has one row for each ``key`` and ``n``, its number of ``rows``.

    Very common keys are split by document, and their single row is copied to each split.
    """
    total = keyed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = F.col("n") >= max(total * SPLIT_SHARE, 2)
    split = F.broadcast(keyed.where(common).select(key, F.lit(SPLITS).alias("_splits")))
    rows = rows.join(split, key, "left").withColumn("_split", F.when(F.col("_splits").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(SPLITS)).cast("int")))
    copies = F.when(common, F.sequence(F.lit(0), F.lit(SPLITS - 1))).otherwise(F.array(F.lit(0)))
    return rows.drop("_splits").join(keyed.withColumn("_split", F.explode(copies)).drop("n"), [key, "_split"]).drop("_split")


def remove_repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without repeated passages, ``removed_chars``.

    The occurrence in the document with the smallest ``doc_id`` stays, and in it
    the first. Null and empty texts stay as they are, and so do rows without a
    ``doc_id``. Repeated rows count as one document.
    """
    work_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = text_bytes(batch.column("text"))
            found, runs = sentence_runs(texts, least_words)
            place = found.begins - texts.offsets[found.texts]
            yield pa.RecordBatch.from_pydict({"run": pa.array(runs.view(np.int64)), "doc_id": batch.column("doc_id").take(pa.array(found.texts)), "place": pa.array(place, pa.int64()), "mark": pa.array(found.marks.view(np.int64))})

    runs = docs.where("doc_id is not null").mapInArrow(scan, "run long, doc_id long, place long, mark long")
    me = F.struct("doc_id", "place")
    first = runs.groupBy("run").agg(F.min(me).alias("first"), F.max(me).alias("last"), F.count("*").alias("n")).where("first < last")
    first = first.select("run", "first", "n").checkpoint()
    repeated = join_spread(runs, first, "run").where(me > F.col("first")).select("doc_id", "mark")
    return cut_passages(docs, repeated, lambda texts: sentence_runs(texts, least_words)[0])
