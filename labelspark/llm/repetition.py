"""Find stretches of text that say the same words over and over, and keep one copy.

A run is a stretch of words with a period: words that far apart are equal. Runs
are found from a dictionary of basic factors. Every sequence of 8, 16, 32 ...
words gets a name, equal for equal sequences. Where the next place with the same
name lies no further away than the sequence is long, its distance is a period,
and neighbouring places with the same distance make up one run. A sequence that
stands only once in its text has no longer repeated sequence around it, so few
places are left after the first step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.llm.textarrays import SPACED, Texts, Words, covered, find_words, mix, text_bytes, text_slices, word_hashes
from labelspark.session import ship_package

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _join(names: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """Names of the sequences twice as long that begin at ``places``."""
    return mix(names[places] * _STEP + names[places + width])


def find_runs(hashes: np.ndarray, words: Words, min_length: int = 24, min_repeats: int = 3) -> np.ndarray:
    """Start, length and smallest period of every run, by start and then period.

    A run is as long as it can be, at least ``min_length`` words and
    ``min_repeats`` periods. Starts count the words of all texts. With three
    periods or more, some sequence as long as the period or longer, but less
    than twice as long, repeats inside the run, so that no run is missed.
    """
    if min_repeats < 3:
        raise ValueError("runs need three periods at least")
    last = np.repeat(words.bounds[1:], words.counts)
    names, width = mix(hashes ^ mix(words.texts.astype(np.uint64))), 1
    places = np.arange(len(names))
    while width * 2 * 3 <= min_length:
        places = places[places + 2 * width <= last[places]]
        names[places] = _join(names, places, width)
        width *= 2
    found = [np.zeros((0, 3), np.int64)]
    while len(places):
        order = places[np.argsort(names[places], kind="stable")]
        same = names[order[1:]] == names[order[:-1]]
        distance = np.zeros(len(names), np.int64)
        distance[order[:-1][same]] = np.diff(order)[same]
        near = np.flatnonzero((distance > 0) & (distance <= width))
        periods = distance[near]
        first = np.flatnonzero(np.concatenate(([True], (np.diff(near) > 1) | (np.diff(periods) != 0)))[: len(near)])
        starts, periods = near[first], periods[first]
        lengths = near[np.append(first[1:], len(near)) - 1] + periods + width - starts if len(near) else near
        long = lengths >= np.maximum(min_length, min_repeats * periods)
        found.append(np.stack((starts, lengths, periods), axis=1)[long])
        repeated = np.zeros(len(names), bool)
        repeated[order[:-1][same]] = repeated[order[1:][same]] = True
        places = np.flatnonzero(repeated)
        places = places[places + 2 * width <= last[places]]
        places = places[repeated[places + width]]
        names[places] = _join(names, places, width)
        width *= 2
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _joined_words(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    data, index = texts.data.copy(), np.flatnonzero(kept)
    followed = np.zeros(len(index), bool)
    followed[:-1] = words.texts[index[1:]] == words.texts[index[:-1]]
    ends = words.ends[index]
    data[ends[followed]] = 0x20
    stays = covered(words.starts[index], ends + followed, len(data))
    offsets = np.concatenate(([0], np.cumsum(stays)))[texts.offsets]
    return pa.LargeStringArray.from_buffers(len(texts.offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[stays])).cast(pa.string())


def collapse_repetition(docs: DataFrame, min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, its ``runs`` and its ``text`` without their repeats.

    Words end at ASCII white space. Each of ``runs`` has the number of its first
    word, its length and its period in words, by start and then period. ``text``
    holds the words that stay, with one space between them: those outside runs,
    and the first period of each run unless another run repeats it. A null or
    empty text has no runs and becomes an empty one. Texts are searched whole,
    repeated rows each for themselves, and other columns are left out.
    """
    ship_package(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = text_bytes(batch.column("text"))
            words = find_words(texts, SPACED)
            runs = find_runs(word_hashes(texts, words), words, min_length, min_repeats)
            starts, lengths, periods = runs.T
            gone = covered(starts + periods, starts + lengths, len(words.starts))
            owners = words.texts[starts]
            fields = [pa.array(starts - words.bounds[owners]), pa.array(lengths), pa.array(periods)]
            bounds = np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), listed, _joined_words(texts, words, ~gone)], ["doc_id", "runs", "text"])

    fields = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(collapse, fields)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document, its number of runs, the run with the most periods and digests of all runs and of the words that stay."""
    found = collapse_repetition(docs)
    most = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    exponent = F.expr("1000 * most.length div most.period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "most.start", "most.length", "most.period", exponent, "runs_sha256", "collapsed_sha256")
