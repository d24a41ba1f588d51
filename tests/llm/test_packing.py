"""Packing: exact round trip of token ids, and the tightest fit against a plain search."""

from __future__ import annotations

import base64
import random
from collections import Counter

import numpy as np
import pytest

from labelspark.llm import packing

END = 256


@pytest.fixture(scope="module")
def ranks(tmp_path_factory):
    """A vocabulary of all single bytes."""
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_text("\n".join(f"{base64.b64encode(bytes([i])).decode()} {i}" for i in range(256)))
    return str(path)


def plain_best_fit(lengths, length):
    rows = []
    for size in sorted(lengths, reverse=True):
        fits = [row for row in rows if sum(row) + size <= length]
        if fits:
            max(fits, key=sum).append(size)
        else:
            rows.append([size])
    return Counter(sum(row) for row in rows)


def test_rows_are_as_full_as_those_of_a_plain_search():
    rng = random.Random(1)
    for length in (1, 7, 64, 100):
        lengths = [rng.randint(1, length) for _ in range(200)]
        rows = packing.best_fit(lengths, length)
        assert sorted(i for row in rows for i in row) == list(range(200))
        assert Counter(sum(lengths[i] for i in row) for row in rows) == plain_best_fit(lengths, length)


def test_every_document_comes_back(spark, ranks):
    texts = ["", None, "two  spaces ", "é漢\n\n x", "long text " * 700, *("t" * n for n in range(60))]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, input_ids string")
    pieces = {}
    for row in packing.pack_documents(docs, 128, ranks, END, pool_tokens=3000).collect():
        ids = np.frombuffer(row.input_ids, "<u2")
        assert len(ids) == 128 and row.position_resets == row.segment_bounds[:-1]
        assert (ids[row.segment_bounds[-1] :] == END).all()
        for doc, offset, start, end in zip(row.doc_ids, row.doc_offsets, row.segment_bounds, row.segment_bounds[1:]):
            assert (doc, offset) not in pieces
            pieces[doc, offset] = ids[start:end].tolist()
    for doc, text, _ in rows:
        ids = [i for key in sorted(k for k in pieces if k[0] == doc) for i in pieces[key]]
        assert ids[-1] == END and bytes(ids[:-1]).decode() == (text or "")


def test_repeated_rows_and_empty_table(spark, ranks):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, 128, ranks, END).collect()
    assert sorted((d for r in rows for d in r.doc_ids), key=str) == [1, 1, None]
    assert packing.pack_documents(docs.limit(0), 128, ranks, END).count() == 0
