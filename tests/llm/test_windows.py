"""Windows: exact round trip of token ids, and every source near its share."""

from __future__ import annotations

import base64
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from labelspark.llm.windows import pack_windows, serve_queues, window_bounds, window_pieces


@pytest.fixture(scope="module")
def ranks(tmp_path_factory):
    """A vocabulary of all single bytes."""
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_text("\n".join(f"{base64.b64encode(bytes([i])).decode()} {i}" for i in range(256)))
    return str(path)


def test_queues_are_served_whole_and_by_share():
    rng = random.Random(3)
    for stretch in (1, 8, 30):
        queues = [[rng.randint(1, 200) for _ in range(rng.randint(0, 80))] for _ in range(6)] + [[1], [5000]]
        sizes, served, given = [sum(queue) for queue in queues], [0] * len(queues), 0
        left = [[(doc, at) for doc, size in enumerate(queue) for at in range(size)] for queue in queues]
        for queue, doc, start, count in serve_queues(queues, 100, stretch):
            assert left[queue][:count] == [(doc, start + i) for i in range(count)]
            assert count >= stretch or start + count == queues[queue][doc]
            del left[queue][:count]
            served[queue], given = served[queue] + count, given + count
            share = given * sizes[queue] / sum(sizes)
            assert abs(served[queue] - share) <= 100 + len(queues) * stretch
        assert not any(left)


def test_windows_end_in_powers_of_two():
    assert window_bounds(0, 8).tolist() == [0]
    assert window_bounds(16, 8).tolist() == [0, 8, 16]
    assert window_bounds(23, 8).tolist() == [0, 8, 16, 20, 22, 23]


def test_every_token_lies_in_one_window(spark, ranks):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), "x" * rng.randint(0, 90) + str(i), 0) for i in range(400)]
    rows += [(1000, "a", None, 0), (1001, "rare", "", 0), (1002, "b", "long é " * 3000, 0), (None, "b", "no id", 0), (7, "c", "repeated", 0), (7, "c", "repeated", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, shard int").repartition(5)
    windows = pack_windows(docs, 64, ranks, end_token=255, stretch=4, shard_tokens=1000).checkpoint()
    found, shares, sizes = defaultdict(list), [], defaultdict(int)
    for row in windows.collect():
        ids = np.frombuffer(row.input_ids, "<u4")
        assert len(ids) == 64 or len(ids) & (len(ids) - 1) == 0
        at, here = 0, defaultdict(int)
        for piece in row.segments:
            assert piece.offset == at
            at += piece.length
            here[piece.source] += piece.length
            sizes[piece.source] += piece.length
            found[piece.doc_id, piece.doc_tokens].append((piece.start, bytes(ids[piece.offset : at].astype(np.uint8))))
        assert at == len(ids)
        if len(ids) == 64:
            shares.append(here)
    wanted = defaultdict(list)
    for doc, _, text, _ in rows:
        data = (text or "").encode() + b"\xff"
        wanted[doc, len(data)].append(data)
    for key, texts in wanted.items():
        pieces = sorted(found.pop(key))
        assert b"".join(data for _, data in pieces)[: len(texts[0])] == texts[0] or len(texts) > 1
        assert sum(len(data) for _, data in pieces) == sum(map(len, texts))
    assert not found
    total = sum(sizes.values())
    for source in "ab":
        off = [abs(here[source] - 64 * sizes[source] / total) for here in shares]
        assert np.mean(off) < 12
    pieces = window_pieces(windows).collect()
    assert len(pieces) == windows.selectExpr("sum(size(segments))").first()[0]
    one = next(p for p in pieces if p.doc_id == 1001)
    assert (one.ids_crc32, one.length, one.start) == (zlib.crc32(np.array([255], "<u4").tobytes()), 1, 0)


def test_an_empty_table_has_no_windows(spark, ranks):
    assert pack_windows(spark.createDataFrame([], "doc_id long, source string, text string"), ranks_path=ranks).count() == 0
