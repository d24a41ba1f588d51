"""Learn from labelled documents which beginnings of words mark toxic text.

The first four and the first six bytes of each word are hashed. A beginning is
marked if clearly more toxic documents have it than the toxic share of their
languages explains, so a language with many toxic documents is not itself a
sign. A text's score is the sum of its marks' weights per word, and the limit
is the one that errs least on the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelspark.llm.draws import draw_each
from labelspark.llm.sums import sum_arrays
from labelspark.llm.textarrays import ALPHANUMERIC, Words, find_words, mix, text_bytes, text_slices, word_hashes
from labelspark.session import ship_package, work_root

WIDTHS = (4, 6)
BITS = 16
#: Standard deviations above the expected number of toxic documents from which a beginning is marked.
CLEAR = 3.0


def _beginnings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed beginnings of all words, the text that each is in, and the words of each text."""
    texts = text_bytes(column, lower=True)
    words = find_words(texts, ALPHANUMERIC)
    owner, found, owners = words.texts, [], []
    for width in WIDTHS:
        long = np.flatnonzero(words.ends - words.starts >= width)
        cut = Words(words.starts[long], words.starts[long] + width, words.bounds)
        found.append(mix(word_hashes(texts, cut) + np.uint64(width)) >> np.uint64(64 - BITS))
        owners.append(owner[long])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), words.counts


class ToxicMarks(NamedTuple):
    """Weights of hashed beginnings, and the score per word above which a text is toxic."""

    weights: np.ndarray
    limit: float

    def scores(self, column: pa.Array) -> np.ndarray:
        found, owner, counts = _beginnings(column)
        return np.bincount(owner, self.weights[found], len(column)) / np.maximum(counts, 1)

    def rejects(self, column: pa.Array) -> np.ndarray:
        return self.scores(column) > self.limit


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """The ``labels`` table, or None if the folder has none."""
    try:
        return spark.read.parquet(f"{tables_dir}/labels.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def learn_toxic_marks(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000) -> ToxicMarks | None:
    """Marks learned from up to about ``sample_rows`` toxic and as many clean documents of each language.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Documents without a
    ``lang`` count as one language. None if no toxic or no clean document is
    labelled, or if nothing sets them apart.
    """
    work_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    judged = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = judged.join(docs.select("doc_id", lang.alias("lang")).dropDuplicates(["doc_id"]), "doc_id")
    drawn = draw_each(known, ["toxic", "lang"], ["doc_id"], sample_rows).checkpoint()
    shares = drawn.groupBy("lang").agg(F.avg("toxic").alias("share"))
    drawn = drawn.join(F.broadcast(shares), "lang").select("doc_id", "toxic", "share", "weight")
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic", "share", "weight").checkpoint()

    size = 1 << BITS

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((3, size))
        for batch in text_slices(batches):
            found, owner, _ = _beginnings(batch.column("text"))
            once = np.unique(owner << BITS | found)
            found, owner = once & (size - 1), once >> BITS
            toxic, share = (np.asarray(batch.column(name), np.float64)[owner] for name in ("toxic", "share"))
            for row, values in zip(total, (toxic, share, share * (1 - share)), strict=True):
                row += np.bincount(found, values, size)
        return total.ravel()

    toxic, expected, variance = sum_arrays(sample, count, 3 * size).reshape(3, size)
    clear = toxic - expected > CLEAR * np.sqrt(variance + 0.5)
    marks = ToxicMarks(np.where(clear, np.log((toxic + 0.5) / (expected + 0.5)), 0), 0.0)
    if not clear.any():
        return None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            steps = np.ceil(1000 * marks.scores(batch.column("text"))).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"step": pa.array(steps), "toxic": batch.column("toxic"), "weight": batch.column("weight")})

    gain = F.sum(F.when(F.col("toxic") == 1, F.col("weight")).otherwise(-F.col("weight")))
    steps = sample.mapInArrow(score, "step long, toxic int, weight double").groupBy("step").agg(gain.alias("gain")).collect()
    best, total, limit = 0.0, 0.0, None
    for row in sorted(steps, key=lambda row: -row.step):
        total += row.gain
        if row.step > 0 and total > best:
            best, limit = total, (row.step - 1) / 1000
    return None if limit is None else marks._replace(limit=limit)
