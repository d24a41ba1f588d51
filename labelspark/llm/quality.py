"""Quality rules for documents, applied as a short-circuit cascade.

A document is kept only if no rule rejects it, so the rules may run in any
order. Each task measures every rule's cost and rejections on a small sample
of its own documents, then runs the rules by rejections per second, each only
on the documents that the rules before it left. The order changes the time a
run takes and never its result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labelspark.llm.textarrays import (
    ALPHANUMERIC,
    LINES,
    SPACED,
    Texts,
    Words,
    covered,
    find_words,
    mix,
    text_bytes,
    text_slices,
    word_hashes,
    word_runs,
)
from labelspark.llm.toxicity import learn_toxic_marks
from labelspark.session import ship_package

#: Insults; a document in which they are frequent is rejected, also where no labels are at hand.
BLOCKED_WORDS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


class Rule(NamedTuple):
    """A named test that marks the texts it rejects."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


def _per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of marked bytes in each text."""
    out, filled = np.zeros(len(offsets) - 1, np.int64), offsets[:-1] < offsets[1:]
    if filled.any():
        out[filled] = np.add.reduceat(mask.view(np.uint8), offsets[:-1][filled], dtype=np.int64)
    return out


def _among(data: np.ndarray, characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table[data]


def repeated_words(texts: Texts, words: Words) -> np.ndarray:
    """Words per text inside a run of eight words that the text holds more than once."""
    index, runs = word_runs(word_hashes(texts, words), words, REPEAT_WINDOW)
    owner = words.texts
    _, which, counts = np.unique(mix(runs ^ mix(owner[index].astype(np.uint64))), return_inverse=True, return_counts=True)
    repeated = index[counts[which] > 1]
    inside = covered(repeated, repeated + REPEAT_WINDOW, len(owner))
    return np.bincount(owner[inside], minlength=len(words.bounds) - 1)


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines per text that hold a word and equal an earlier line of the text."""
    lines = find_words(texts, LINES)
    filled = np.concatenate(([0], np.cumsum(SPACED[texts.data])))
    filled = filled[lines.ends] > filled[lines.starts]
    owner, n = lines.texts[filled], len(lines.bounds) - 1
    _, first = np.unique(mix(word_hashes(texts, lines)[filled] ^ mix(owner.astype(np.uint64))), return_index=True)
    return np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)


def text_measures(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts that describe each text; a null text has none of anything."""
    texts = text_bytes(column)
    words = find_words(texts, SPACED)
    characters = SPACED[texts.data] & ((texts.data & 0xC0) != 0x80)
    return {
        "n_words": words.counts,
        "word_chars": _per_text(characters, texts.offsets),
        "n_symbols": _per_text(_among(texts.data, SYMBOLS), texts.offsets),
        "n_dup_lines": duplicate_lines(texts),
        "n_repeat_words": repeated_words(texts, words),
    }


def _too_short(column: pa.Array, least: int = 20) -> np.ndarray:
    return find_words(text_bytes(column), SPACED).counts < least


def _repetitive(column: pa.Array, most: float = 0.3) -> np.ndarray:
    texts = text_bytes(column)
    words = find_words(texts, SPACED)
    return repeated_words(texts, words) > most * words.counts


def _symbol_heavy(column: pa.Array, most: float = 0.1) -> np.ndarray:
    texts = text_bytes(column)
    return _per_text(_among(texts.data, SYMBOLS), texts.offsets) > most * find_words(texts, SPACED).counts


def _shouting(column: pa.Array, most: float = 0.5) -> np.ndarray:
    texts = text_bytes(column)
    capitals = _per_text(_among(texts.data, bytes(range(0x41, 0x5B))), texts.offsets)
    return capitals > most * _per_text(ALPHANUMERIC[texts.data], texts.offsets)


def _same_lines(column: pa.Array, most: float = 0.3) -> np.ndarray:
    texts = text_bytes(column)
    return duplicate_lines(texts) > most * np.maximum(find_words(texts, LINES).counts, 3)


def _odd_word_length(column: pa.Array, least: float = 2, most: float = 20) -> np.ndarray:
    texts = text_bytes(column)
    characters = _per_text(SPACED[texts.data] & ((texts.data & 0xC0) != 0x80), texts.offsets)
    mean = characters / np.maximum(find_words(texts, SPACED).counts, 1)
    return (mean < least) | (mean > most)


def _insulting(column: pa.Array, most: float = 0.002) -> np.ndarray:
    listed = text_bytes(pa.array(BLOCKED_WORDS))
    blocked = word_hashes(listed, find_words(listed, ALPHANUMERIC))
    texts = text_bytes(column, lower=True)
    words = find_words(texts, ALPHANUMERIC)
    found = np.isin(word_hashes(texts, words), blocked)
    return np.bincount(words.texts[found], minlength=len(column)) > most * words.counts


#: The two tests that ``quality_report`` takes from the counts themselves.
BASIC_RULES = (Rule("too_short", _too_short), Rule("repetitive", _repetitive))
RULES = (
    *BASIC_RULES,
    Rule("symbol_heavy", _symbol_heavy),
    Rule("shouting", _shouting),
    Rule("same_lines", _same_lines),
    Rule("odd_word_length", _odd_word_length),
    Rule("insulting", _insulting),
)


def learned_rules(docs: DataFrame, labels: DataFrame | None) -> tuple[Rule, ...]:
    """``RULES``, with the one against insults extended to what labelled toxic documents have in common.

    Without labels, or if nothing can be learned from them, these are ``RULES``.
    """
    marks = None if labels is None else learn_toxic_marks(docs, labels)
    if marks is None:
        return RULES

    def toxic(column: pa.Array) -> np.ndarray:
        return _insulting(column) | marks.rejects(column)

    return tuple(Rule("toxic", toxic) if rule.rejects is _insulting else rule for rule in RULES)


class Cascade:
    """Rules in the order that rejects the most per second on the first texts seen."""

    def __init__(self, rules: Sequence[Rule], sample_rows: int = 200):
        self.rules, self.sample_rows, self.ordered = tuple(rules), sample_rows, False

    def _order(self, column: pa.Array) -> None:
        gain = {}
        for rule in self.rules:
            began = time.perf_counter()
            rejected = int(rule.rejects(column).sum())
            gain[rule.name] = (rejected + 0.5) / (time.perf_counter() - began + 1e-9)
        self.rules = tuple(sorted(self.rules, key=lambda rule: -gain[rule.name]))
        self.ordered = True

    def keeps(self, column: pa.Array) -> np.ndarray:
        """True for each text that no rule rejects."""
        if not self.ordered and len(column):
            self._order(column[: self.sample_rows])
        left = np.arange(len(column))
        for rule in self.rules:
            if not len(left):
                break
            left = left[~rule.rejects(column.take(pa.array(left)))]
        kept = np.zeros(len(column), bool)
        kept[left] = True
        return kept


def filter_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 200) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    Null and empty texts have no words and go with the short ones. Repeated
    rows are judged alike. ``sample_rows`` is how many documents each task
    tries all rules on before it settles their order.
    """
    ship_package(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules, sample_rows)
        for batch in text_slices(batches):
            yield batch.filter(pa.array(cascade.keeps(batch.column("text"))))

    return docs.mapInArrow(keep, docs.schema)


def quality_report(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 200) -> DataFrame:
    """One row per document: its counts, the two basic tests and the verdict.

    ``base_failed`` marks texts of fewer than 20 words or with over 30% of
    their words in repeated runs. ``kept`` also needs every rule to pass.
    """
    ship_package(docs.sparkSession)
    fields = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade([rule for rule in rules if rule not in BASIC_RULES], sample_rows)
        for batch in text_slices(batches):
            found = text_measures(batch.column("text"))
            failed = (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
            kept, passed = np.zeros(len(failed), bool), np.flatnonzero(~failed)
            kept[passed] = cascade.keeps(batch.column("text").take(pa.array(passed)))
            found = {name: pa.array(x, pa.int64()) for name, x in found.items()}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **found, "base_failed": pa.array(failed), "kept": pa.array(kept)})

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(judge, fields)
