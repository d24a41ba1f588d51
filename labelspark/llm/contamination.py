"""Find benchmark passages in documents by a prefix-filtered set join.

Every benchmark item is cut into windows of ten words. A document contains a
window only if it contains every shingle of it, so one shingle is enough to
look for: the rarest in the corpus, the window's necessary prefix. Documents
report where such shingles stand, together with the words around them. A join
on the shingle then brings each place to the windows it may belong to, the
word positions rule out windows that would not fit into the text, and the
words themselves are compared at last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelspark.llm.rows import NUMBER, with_numbers
from labelspark.llm.textarrays import ALPHANUMERIC, find_words, text_bytes, text_slices, word_hashes, word_runs
from labelspark.session import ship_package, work_root

#: Bits of the filter of benchmark shingles that every task gets: 1 MB at any benchmark size.
FILTER_BITS = 23


def _item_words(benchmark: DataFrame) -> DataFrame:
    """Words of each item as text, with A-Z in lower case."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lowered, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))
    return benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce(words, F.array().cast("array<string>")).alias("words"))


def item_windows(benchmark: DataFrame, width: int = 10, shingle: int = 3) -> DataFrame:
    """A row for each shingle of each window: its words, and where in the window it stands.

    An item of fewer than ``width`` words is one window; a window of fewer than
    ``shingle`` words is one shingle.
    """
    n = F.size("words")
    windows = _item_words(benchmark).where(n > 0).select("item_id", F.explode(F.transform(F.sequence(F.lit(1), F.greatest(n - width + 1, F.lit(1))), lambda i: F.slice("words", i, width))).alias("window"))
    last = F.greatest(F.size("window") - shingle, F.lit(0))
    places = windows.distinct().withColumn("place", F.explode(F.sequence(F.lit(0), last)))
    return places.withColumn("shingle", F.concat_ws(" ", F.slice("window", F.col("place") + 1, shingle)))


def _filter_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _shingle_filter(shingles: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bitmap of fixed size over the shingles' hashes, and the word counts that occur.

    Its pieces are put together by Spark, so the driver gets no more than the bitmap.
    """

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("shingle"))
            words = find_words(texts, ALPHANUMERIC)
            index, runs = word_runs(word_hashes(texts, words), words, 64)
            at = _filter_bits(runs)
            yield pa.RecordBatch.from_pydict({"part": pa.array(at >> 6), "bits": pa.array(np.left_shift(np.uint64(1), (at & 63).astype(np.uint64)).view(np.int64)), "n": pa.array(words.counts, pa.int64())})

    rows = shingles.select("shingle").distinct().mapInArrow(bits, "part long, bits long, n long")
    table = rows.groupBy("part").agg(F.bit_or("bits").alias("bits"), F.collect_set("n").alias("n")).toPandas()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[table.part] = table.bits
    return bitmap.view(np.uint8), sorted({int(n) for ns in table.n for n in ns})


def _occurrences(docs: DataFrame, shingles: DataFrame, around: int) -> DataFrame:
    """A row per document with the places of shingles that the filter lets through.

    A place holds the shingle's words, the number of its first word, and the
    words from ``around`` before to ``around`` after it; the latter only if
    ``around`` is above 0.
    """
    ship_package(docs.sparkSession)
    bitmap, sizes = _shingle_filter(shingles)
    place = pa.struct([("shingle", pa.string()), ("position", pa.int64()), ("before", pa.int64()), ("words", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.unpackbits(bitmap, bitorder="little").view(bool)
        for batch in text_slices(batches):
            texts = text_bytes(batch.column("text"), lower=True)
            words = find_words(texts, ALPHANUMERIC)
            hashes, owner = word_hashes(texts, words), words.texts
            places = [[] for _ in range(batch.num_rows)]
            for size in sizes:
                index, runs = word_runs(hashes, words, size)
                for i in index[present[_filter_bits(runs)]].tolist():
                    doc = owner[i]
                    low, high = words.bounds[doc], words.bounds[doc + 1]
                    if i + size > high:
                        continue
                    cut = lambda a, b: " ".join(texts.data[s:e].tobytes().decode() for s, e in zip(words.starts[a:b].tolist(), words.ends[a:b].tolist(), strict=True))
                    first = max(low, i - around)
                    places[doc].append({"shingle": cut(i, i + size), "position": i - low, "before": i - first, "words": cut(first, min(high, i + around + 1)) if around else None})
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": pa.array(words.counts, pa.int64()), "places": pa.array(places, pa.list_(place))})

    fields = "doc_id long, n_words long, places array<struct<shingle: string, position: long, before: long, words: string>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, fields)


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, shingle: int = 3) -> DataFrame:
    """One row per document: its words, those inside a benchmark window, and the items found.

    Words are runs of letters, digits and non-ASCII characters with A-Z in
    lower case. A document word counts as hit if any occurrence of a window
    covers it. Null and empty texts have no words and no hits; items without
    words have no windows; an item with a null id is searched for but not
    listed. Repeated rows each get a row.
    """
    work_root(docs.sparkSession)
    every = item_windows(benchmark, width, shingle).checkpoint()
    seen = _occurrences(docs, every, 0).select(F.explode("places.shingle").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("seen"))
    order = F.struct(F.coalesce("seen", F.lit(0)), "shingle", "place")
    rarest = every.join(seen, "shingle", "left").groupBy("item_id", "window").agg(F.min_by(F.struct("shingle", "place"), order).alias("rarest"))
    prefixes = rarest.select("item_id", "window", F.concat_ws(" ", "window").alias("content"), "rarest.*").checkpoint()

    found = _occurrences(docs, prefixes, width - 1).checkpoint().withColumn("row", F.monotonically_increasing_id())
    places = found.select("row", "n_words", F.explode("places").alias("at")).select("row", "n_words", "at.*")
    start, size = F.col("position") - F.col("place"), F.size("window")
    matches = (
        places.join(prefixes, "shingle")
        .where((F.col("place") <= F.col("before")) & (start + size <= F.col("n_words")))
        .where(F.concat_ws(" ", F.slice(F.split("words", " "), (F.col("before") - F.col("place") + 1).cast("int"), size)) == F.col("content"))
        .select("row", "item_id", start.alias("start"), (start + size).alias("end"))
    )
    spans = matches.groupBy("row", "start").agg(F.max("end").alias("end"))
    reached = F.max("end").over(Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(reached, F.lit(0))), F.lit(0))
    hits = spans.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    items = matches.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    none = F.array().cast("array<string>")
    return (
        found.select("row", "doc_id", "n_words")
        .join(hits, "row", "left")
        .join(items, "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10, shingle: int = 3) -> DataFrame:
    """The documents without any benchmark window, with all their columns.

    Every row is judged by its own text, also if its ``doc_id`` is null or repeated.
    """
    rows = with_numbers(docs)
    found = find_contamination(rows.select(F.col(NUMBER).alias("doc_id"), "text"), benchmark, width, shingle)
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias(NUMBER))
    return rows.join(hit, NUMBER, "left_anti").select(docs.columns)
