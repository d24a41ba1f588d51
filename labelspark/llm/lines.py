"""Drop recurring lines by their templates, found with a tree of fixed depth.

The tree sorts lines by their number of words, then by their leading words; each
leaf holds lines that may share a template. How often each word stands at each
position of a leaf tells its constant words from its variable fields: 'Posted by
<name> in <section>' keeps three words, whoever posts. Words with a digit are
always fields. Lines go if enough documents have one with the same template. A
template needs constant words, so lines of numbers alone only go if the very same
line recurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.llm.removal import Passages, cut_passages
from labelspark.llm.textarrays import LINES, SPACED, Texts, find_words, mix, range_hashes, text_bytes, text_slices, word_hashes
from labelspark.session import ship_package, work_root

#: Stands for any word with a digit.
FIELD = 1
#: The largest filter of leaves that tasks get, 16 MB. Beyond what it can tell apart, more lines are looked at.
MOST_FILTER_BITS = 27


def _lines(texts: Texts, leading: int) -> tuple[Passages, np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold a word, marked by their words; their leaves; all words' values; each line's first word and its end."""
    lines, words = find_words(texts, LINES), find_words(texts, SPACED)
    digits = np.concatenate(([0], np.cumsum((texts.data >= 0x30) & (texts.data <= 0x39))))
    exact = word_hashes(texts, words)
    values = np.where(digits[words.ends] > digits[words.starts], np.uint64(FIELD), exact)
    low, high = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    filled = high > low
    low, high, owner = low[filled], high[filled], lines.texts[filled]
    ends = np.minimum(lines.ends[filled] + 1, texts.offsets[1:][owner])
    leaves = mix(range_hashes(values, low, np.minimum(low + leading, high)) ^ mix((high - low).astype(np.uint64)))
    return Passages(lines.starts[filled], ends, range_hashes(exact, low, high), owner), leaves, values, np.stack((low, high))


def exact_lines(texts: Texts) -> Passages:
    """Every line that holds a word, with a mark that equal lines share."""
    return _lines(texts, 0)[0]


def _leaf_filter(leaves: DataFrame) -> np.ndarray:
    """A bit for each leaf, at the place that the leaf's highest bits name."""
    bits = min(max(int(leaves.count()).bit_length() + 4, 10), MOST_FILTER_BITS)
    slots = leaves.select(F.shiftrightunsigned("leaf", 64 - bits).alias("slot"))
    parts = slots.groupBy(F.shiftright("slot", 6).alias("part")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    found = np.zeros(1 << (bits - 6), np.int64)
    for row in parts.toLocalIterator():
        found[row.part] = row.bits
    return found.view(np.uint8)


def recurring_lines(docs: DataFrame, least_documents: int = 10, leading: int = 2) -> DataFrame:
    """``doc_id`` and ``mark`` of each line whose template, or the line itself, is in ``least_documents``.

    A word of a line is constant if ``least_documents`` documents have it in the
    same place of the same leaf, or, in a second template of the line, half of the
    leaf's documents. Lines that recur as they are don't count there. Three words
    in five that hold no digit must be constant, and three in all, or two if only
    words with digits vary.
    """
    ship_package(docs.sparkSession)
    work_root(docs.sparkSession)

    def leaves_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines, leaves, _, _ = _lines(text_bytes(batch.column("text")), leading)
            _, once = np.unique(mix(leaves ^ mix(lines.texts.astype(np.uint64))), return_index=True)
            yield pa.RecordBatch.from_pydict({"leaf": pa.array(leaves[once].view(np.int64)), "doc_id": batch.column("doc_id").take(pa.array(lines.texts[once]))})

    least = F.lit(least_documents)
    leaves = docs.mapInArrow(leaves_of, "leaf long, doc_id long").groupBy("leaf").agg(F.count("*").alias("documents"))
    leaves = leaves.where(F.col("documents") >= least).select("leaf").checkpoint()
    wanted = docs.sparkSession.sparkContext.broadcast(_leaf_filter(leaves))

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(wanted.value, bitorder="little").view(bool)
        shift = np.uint64(64 - (len(known).bit_length() - 1))
        for batch in text_slices(batches):
            lines, leaves, values, (low, high) = _lines(text_bytes(batch.column("text")), leading)
            _, once = np.unique(mix(lines.marks ^ mix(lines.texts.astype(np.uint64))), return_index=True)
            once = once[known[(leaves[once] >> shift).astype(np.int64)]]
            sizes = (high - low)[once]
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            words = values[np.repeat(low[once] - bounds[:-1], sizes) + np.arange(bounds[-1])].view(np.int64)
            columns = {"leaf": leaves[once].view(np.int64), "mark": lines.marks[once].view(np.int64)}
            listed = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(words))
            yield pa.RecordBatch.from_pydict({name: pa.array(x) for name, x in columns.items()} | {"doc_id": batch.column("doc_id").take(pa.array(lines.texts[once])), "words": listed})

    lines = docs.mapInArrow(lines_of, "leaf long, mark long, doc_id long, words array<long>").join(leaves, "leaf", "left_semi").checkpoint()
    kinds = lines.groupBy("leaf", "mark").agg(F.count("*").alias("documents"), F.first("words").alias("words")).checkpoint()
    same = kinds.where(F.col("documents") >= least).select("mark")

    rest = kinds.where(F.col("documents") < least)
    placed = rest.select("leaf", "mark", "documents", F.posexplode("words").alias("place", "word"))
    uses = placed.groupBy("leaf", "place", "word").agg(F.sum("documents").alias("uses"))
    totals = rest.groupBy("leaf").agg(F.sum("documents").alias("total"))
    # Only these can be constant; every other word is a field and needs no lookup.
    common = uses.join(totals, "leaf").where((F.col("word") != FIELD) & ((F.col("uses") >= least) | (2 * F.col("uses") >= F.col("total"))))
    common = common.select("leaf", "place", "word", (F.col("uses") >= least).alias("often"), (2 * F.col("uses") >= F.col("total")).alias("mostly"))
    found = placed.join(common, ["leaf", "place", "word"])
    value = F.xxhash64("place", "word")
    levels = [F.struct(F.count_if(level).alias("constant"), F.bit_xor(F.when(F.col(level), value)).alias("template"), F.lit(level).alias("level")) for level in ("often", "mostly")]
    templates = found.groupBy("leaf", "mark").agg(F.array(*levels).alias("levels")).select("leaf", "mark", F.inline("levels"))
    plain = F.size(F.filter("words", lambda word: word != FIELD))
    templates = templates.join(rest.select("mark", "leaf", plain.alias("plain")), ["leaf", "mark"])
    enough = (5 * F.col("constant") >= 3 * F.col("plain")) & (F.col("constant") >= F.when(F.col("constant") < F.col("plain"), 3).otherwise(2))
    templates = templates.where(enough).select("leaf", "mark", "level", "template").checkpoint()
    shared = ["leaf", "level", "template"]
    # A document may have several lines of one template.
    holders = templates.join(lines.select("leaf", "mark", "doc_id"), ["leaf", "mark"]).select(*shared, "doc_id").distinct()
    recurring = holders.groupBy(*shared).agg(F.count("*").alias("documents")).where(F.col("documents") >= least)
    marks = same.unionByName(templates.join(recurring, shared, "left_semi").select("mark")).distinct()
    return lines.join(marks, "mark", "left_semi").select("doc_id", "mark")


def drop_recurring_lines(docs: DataFrame, least_documents: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without boilerplate lines, ``removed_chars``.

    Lines go if they or their template (see :func:`recurring_lines`) occur in
    ``least_documents`` documents or more. Lines without a word stay. Null and
    empty texts stay as they are, and so do rows without a ``doc_id``. Rows with
    the same ``doc_id`` are cut alike, but each counts as a document where lines
    are counted as they are. Texts are read whole; other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return cut_passages(docs, recurring_lines(docs.where("doc_id is not null"), least_documents), exact_lines)
