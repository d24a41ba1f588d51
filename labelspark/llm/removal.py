"""Cut marked passages out of documents.

A marker finds the passages of each text and gives each a 64-bit mark. Jobs
decide from the marks of all documents which passages go; the texts are then
read again, marked in the same way and cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.llm.textarrays import Texts, covered, mix, text_bytes, text_slices


class Passages(NamedTuple):
    """Byte ranges of passages, their marks and the number of the text that each is in."""

    begins: np.ndarray
    ends: np.ndarray
    marks: np.ndarray
    texts: np.ndarray


def cut_passages(docs: DataFrame, marked: DataFrame, find: Callable[[Texts], Passages]) -> DataFrame:
    """One row per document: ``doc_id``, its ``text`` without the marked passages, ``removed_chars``.

    ``marked`` has ``doc_id`` and ``mark``. The number of characters removed is
    0 and the text unchanged where nothing is marked. A null text stays null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = text_bytes(batch.column("text"))
            found, wanted = find(texts), batch.column("marks")
            rows = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()) if len(wanted) else 0)
            wanted = mix(wanted.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ mix(rows.astype(np.uint64)))
            goes = np.isin(mix(found.marks ^ mix(found.texts.astype(np.uint64))), wanted)
            gone = covered(found.begins[goes], found.ends[goes], len(texts.data))
            offsets = np.concatenate(([0], np.cumsum(~gone)))[texts.offsets]
            left = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(texts.data[~gone]))
            left = pa.array(left.to_pylist(), pa.string(), mask=np.asarray(batch.column("text").is_null()))
            characters = np.concatenate(([0], np.cumsum(gone & ((texts.data & 0xC0) != 0x80))))[texts.offsets]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": left, "removed_chars": pa.array(np.diff(characters), pa.int64())})

    marks = marked.where("doc_id is not null").groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))
    joined = docs.select("doc_id", "text").join(marks, "doc_id", "left")
    joined = joined.withColumn("marks", F.coalesce("marks", F.array().cast("array<long>")))
    return joined.mapInArrow(cut, "doc_id long, text string, removed_chars long")
