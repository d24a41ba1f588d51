"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

An Arrow column of strings already holds its texts end to end in one buffer.
The helpers here find words in that buffer and give each a 64-bit hash without
a Python loop over texts or words, which keeps text jobs near the speed of
reading the table. Null texts count as empty. Temporary arrays are made for
``BLOCK`` bytes at a time where they would be many times the text's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
SLICE_BYTES = 4 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_WRAP = (1 << 64) - 1


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_POWERS = _powers(_MULTIPLIER, BLOCK)
_INVERSES = _powers(_INVERSE, BLOCK)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes of words that end at ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of ASCII letters and digits, and of anything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Bytes of lines.
LINES = np.ones(256, bool)
LINES[0x0A] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Texts(NamedTuple):
    """The bytes of all texts, and where each begins; the last offset is the end."""

    offsets: np.ndarray
    data: np.ndarray


class Words(NamedTuple):
    """Byte ranges of words; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(column: pa.Array, lower: bool = False) -> Texts:
    """Bytes of a string column; ``lower`` turns A-Z into a-z and nothing else."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Texts(np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8))
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return Texts(offsets - offsets[0], _LOWER[data] if lower else data)


def find_words(texts: Texts, inside: np.ndarray) -> Words:
    """Longest runs of bytes for which ``inside`` is true; none crosses a text's end."""
    offsets, data = texts
    mask = inside[data]
    begins, ends = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    ends[:-1] &= ~mask[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = mask[first]
    ends[first[1:] - 1] = mask[first[1:] - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal wherever the word stands.

    The hash is a polynomial in the word's bytes, taken from running sums over
    the whole buffer and shifted back to the word's start.
    """
    data, points = texts.data, (words.starts, words.ends)
    at = [np.empty(len(p), np.uint64) for p in points]
    carry = np.uint64(0)
    for begin in range(0, len(data) + 1, BLOCK):
        part = data[begin : begin + BLOCK]
        sums = np.zeros(len(part) + 1, np.uint64)
        scale = np.uint64(pow(_MULTIPLIER, begin, 1 << 64))
        np.cumsum(_VALUES[part] * _POWERS[: len(part)] * scale, out=sums[1:])
        sums += carry
        carry = sums[-1]
        for p, out in zip(points, at, strict=True):
            low, high = np.searchsorted(p, (begin, begin + BLOCK))
            out[low:high] = sums[p[low:high] - begin]
    blocks = np.array([pow(_INVERSE, b, 1 << 64) for b in range(0, len(data) + 1, BLOCK)], np.uint64)
    shift = _INVERSES[words.starts % BLOCK] * blocks[words.starts // BLOCK]
    return mix((at[1] - at[0]) * shift + (words.ends - words.starts).astype(np.uint64))


def word_runs(hashes: np.ndarray, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word, and hash, of every ``width`` consecutive words.

    A text of fewer words has one run, its whole sequence; one without words has none.
    """
    counts, first = words.counts, words.bounds[:-1]
    runs, whole = np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), bool)
    rolling = np.zeros(len(hashes), np.uint64)
    for k in range(1, width + 1):
        rolling = rolling[: max(len(hashes) - k + 1, 0)]
        rolling = mix(rolling * np.uint64(_MULTIPLIER) + hashes[k - 1 :] + np.uint64(k))
        if k < width:
            short = first[counts == k]
            runs[short], whole[short] = rolling[short], True
    last = np.repeat(words.bounds[1:], counts) - width
    full = np.flatnonzero(np.arange(len(hashes)) <= last)
    runs[full], whole[full] = rolling[full], True
    index = np.flatnonzero(whole)
    return index, runs[index]


def range_hashes(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of words, equal for equal sequences of words."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_MULTIPLIER, max(len(hashes), 1))[: len(hashes)])))
    shift = _powers(_INVERSE, len(hashes) + 1)[begins]
    return mix((sums[ends] - sums[begins]) * shift + (ends - begins).astype(np.uint64))


def covered(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mark the positions inside any of the given ranges."""
    steps = np.bincount(begins, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column)).offsets[1:]
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, base + SLICE_BYTES, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop
