"""Tokenise documents and pack them into rows of equal length.

Documents are packed best fit first, longest first: each goes into the open row
with the least room that still holds it. A segment tree over the rooms finds
that row in a few steps. Longer documents are cut into pieces of a whole row,
so no token is lost. Each task packs its own documents in pools of bounded
size, and no document leaves the task that read it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelspark.llm.textarrays import text_slices
from labelspark.session import ship_package

#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Byte-pair ids of whole texts as little-endian 16-bit numbers.

    The pattern's look-ahead only matters where white space is longer than one
    character or ends the text. Other texts take the same pattern without it,
    which splits at about twice the speed.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.full, self.plain = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens={})
            for name, pattern in (("full", SPLIT_PATTERN), ("plain", SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")))
        )

    def encode(self, text: str) -> bytes:
        single = len(" ".join(text.split())) == len(text)
        return np.array((self.plain if single else self.full).encode_ordinary(text), "<u2").tobytes()


class Rooms:
    """Open rows by the room they have left, with a search for the tightest fit.

    The leaves of the tree stand for the rooms 0 to ``length``; each node holds
    how many open rows lie below it.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``need``, and its room."""
        node = need + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], length: int) -> list[list[int]]:
    """Indexes of the pieces in each row. No piece may exceed ``length``."""
    rooms, rows = Rooms(length), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = rooms.take(lengths[piece])
        if found is None:
            found = len(rows), length
            rows.append([])
        row, room = found
        rows[row].append(piece)
        if room > lengths[piece]:
            rooms.add(row, room - lengths[piece])
    return rows


def pack_documents(docs: DataFrame, length: int = 2048, ranks_path: str | None = None, end_token: int = 50256, pool_tokens: int = 1 << 22) -> DataFrame:
    """Rows of up to ``length`` token ids, each from one or more documents.

    ``input_ids`` holds ``length`` little-endian 16-bit ids, filled up with
    ``end_token``. ``segment_bounds`` are the cumulative lengths of the row's
    segments from 0, ``position_resets`` the places where positions start again
    at 0, ``doc_ids`` the segments' documents and ``doc_offsets`` their first
    token's place in its document. Every document ends with ``end_token``, so a
    null or empty text is that token alone. Repeated rows are packed each.

    ``ranks_path`` names a byte-pair rank file on the driver, by default
    ``byte_bpe_50k.tiktoken`` in the folder of the environment variable
    TOKENIZER_DIR. A task packs documents of about ``pool_tokens`` at a time.
    """
    ship_package(docs.sparkSession)
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_token], "<u2").tobytes()

    def packed(pieces: list[tuple[int | None, int, bytes]]) -> Iterator[pa.RecordBatch]:
        rows = best_fit([len(ids) // 2 for _, _, ids in pieces], length)
        for at in range(0, len(rows), 1000):
            out: dict[str, list] = {"input_ids": [], "segment_bounds": [], "position_resets": [], "doc_ids": [], "doc_offsets": []}
            for row in rows[at : at + 1000]:
                ids = b"".join(pieces[i][2] for i in row)
                bounds = np.cumsum([0, *(len(pieces[i][2]) // 2 for i in row)])
                out["input_ids"].append(ids + end * (length - len(ids) // 2))
                out["segment_bounds"].append(bounds)
                out["position_resets"].append(bounds[:-1])
                out["doc_ids"].append([pieces[i][0] for i in row])
                out["doc_offsets"].append([pieces[i][1] for i in row])
            kinds = {"input_ids": pa.binary(), "segment_bounds": pa.list_(pa.int32()), "position_resets": pa.list_(pa.int32()), "doc_ids": pa.list_(pa.int64()), "doc_offsets": pa.list_(pa.int64())}
            yield pa.RecordBatch.from_pydict({name: pa.array(values, kinds[name]) for name, values in out.items()})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces, pooled = TextEncoder(ranks.value), [], 0
        for batch in text_slices(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encoder.encode(text or "") + end
                pieces += [(doc, at // 2, ids[at : at + 2 * length]) for at in range(0, len(ids), 2 * length)]
                pooled += len(ids) // 2
                if pooled >= pool_tokens:
                    yield from packed(pieces)
                    pieces, pooled = [], 0
        yield from packed(pieces)

    fields = "input_ids binary, segment_bounds array<int>, position_resets array<int>, doc_ids array<long>, doc_offsets array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, fields)
