"""Pack documents into windows in which every source has its share of the tokens.

Each source is a queue of documents. Deficit round-robin fills the windows: in
each round every source is credited with its share of one window, and it is
served once its credit covers a stretch worth cutting. What it isn't given stays
to its credit in the next window.

The queues are laid over all tasks without a leading one. Every document knows
its place in its source's queue, and each shard of the output takes the stretch
of every queue that the source's share entitles it to by then. These places come
from the totals since the first shard, so a part of a token that one shard owes a
source is in the next one.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelspark.llm.packing import TextEncoder
from labelspark.llm.textarrays import text_slices
from labelspark.operators.common import replicate_small
from labelspark.session import ship_package, work_root


def serve_queues(queues: Sequence[Sequence[int]], length: int, stretch: int) -> list[tuple[int, int, int, int]]:
    """Serve queues of documents, given by their lengths, in turn until all are empty.

    Returns queue, document, first token and number of tokens of each piece in
    the order served. In each round a queue is credited with its share of
    ``length`` tokens. Its next document is served as far as the credit goes,
    but a piece shorter than ``stretch`` only if it ends the document. A heap
    holds the round in which each queue can next be served, so idle rounds cost
    nothing.
    """
    sizes = [sum(queue) for queue in queues]
    total, served, places = sum(sizes), [0] * len(queues), [(0, 0)] * len(queues)
    pieces: list[tuple[int, int, int, int]] = []

    def due(queue: int) -> tuple[int, int]:
        """The first round whose credit covers the queue's next piece."""
        doc, start = places[queue]
        need = served[queue] + min(stretch, queues[queue][doc] - start)
        return -(-need * total // (sizes[queue] * length)), queue

    waiting = [due(queue) for queue, size in enumerate(sizes) if size]
    heapq.heapify(waiting)
    while waiting:
        turn, queue = waiting[0]
        credit = min(turn * length * sizes[queue] // total, sizes[queue]) - served[queue]
        doc, start = places[queue]
        while credit and credit >= min(stretch, (rest := queues[queue][doc] - start)):
            count = min(rest, credit)
            pieces.append((queue, doc, start, count))
            credit, served[queue], start = credit - count, served[queue] + count, start + count
            if count == rest:
                doc, start = doc + 1, 0
        places[queue] = doc, start
        if served[queue] < sizes[queue]:
            heapq.heapreplace(waiting, due(queue))
        else:
            heapq.heappop(waiting)
    return pieces


def window_bounds(total: int, length: int) -> np.ndarray:
    """Where windows begin and end: as many of ``length`` as fit, then powers of two."""
    rest = total % length
    short = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return np.cumsum([0, *[length] * (total // length), *short])


def tokenise(docs: DataFrame, ranks_path: str | None, end_token: int) -> DataFrame:
    """Token ids of every document as little-endian 16-bit numbers, written once.

    ``task`` is the task that read the document and ``place`` the number of
    tokens that this task has of the same source before it.
    """
    ship_package(docs.sparkSession)
    work_root(docs.sparkSession)
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_token], "<u2").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, places = TextEncoder(ranks.value), TaskContext.get().partitionId(), {}
        for batch in text_slices(batches):
            ids = [encoder.encode(text or "") + end for text in batch.column("text").to_pylist()]
            before = []
            for source, tokens in zip(batch.column("source").to_pylist(), ids, strict=True):
                before.append(places.get(source, 0))
                places[source] = before[-1] + len(tokens) // 2
            columns = {"doc_id": batch.column("doc_id"), "source": batch.column("source"), "task": pa.array([task] * len(ids), pa.int64())}
            yield pa.RecordBatch.from_pydict(columns | {"place": pa.array(before, pa.int64()), "ids": pa.array(ids, pa.binary())})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    tokens = docs.mapInArrow(encode, "doc_id long, source string, task long, place long, ids binary").checkpoint()
    return tokens.withColumn("doc_tokens", (F.octet_length("ids") / 2).cast("long"))


def _shard_pieces(tokens: DataFrame, shard_tokens: int) -> DataFrame:
    """Documents cut where their source's queue passes from one shard to the next."""
    sums = tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("tokens"))
    queue = Window.partitionBy("source")
    before = F.sum("tokens").over(queue.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    queues = sums.select("source", "task", F.coalesce(before, F.lit(0)).alias("before"), F.sum("tokens").over(queue).alias("queue_tokens"))
    total = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    shards = F.lit(max(-(-total // shard_tokens), 1))
    a, b = tokens.alias("a"), replicate_small(queues).alias("b")
    placed = a.join(b, F.expr("a.source <=> b.source and a.task = b.task")).select("a.*", (F.col("before") + F.col("place")).alias("first"), "queue_tokens")
    # Shard s starts where s / shards of the queue ends, rounded down. Products need more than 64 bits.
    wide, one = F.col("first").cast("decimal(20,0)"), F.lit(1).cast("decimal(1,0)")
    placed = placed.withColumns({"shards": shards.cast("decimal(15,0)"), "head": wide + one, "tail": wide + F.col("doc_tokens")})
    shard = F.explode(F.sequence(F.expr("(head * shards - 1) div queue_tokens"), F.expr("(tail * shards - 1) div queue_tokens")))
    cut = placed.withColumn("shard", shard)
    begin = F.greatest(F.expr("cast(shard as decimal(15,0)) * queue_tokens div shards") - F.col("first"), F.lit(0))
    end = F.least(F.expr("cast(shard + 1 as decimal(15,0)) * queue_tokens div shards") - F.col("first"), "doc_tokens")
    cut = cut.withColumns({"start": begin, "end": end})
    return cut.select("shard", "source", (F.col("first") + F.col("start")).alias("place"), "doc_id", "start", "doc_tokens", F.expr("substring(ids, int(2 * start + 1), int(2 * (end - start)))").alias("ids"))


def pack_windows(docs: DataFrame, length: int = 1024, ranks_path: str | None = None, end_token: int = 0, stretch: int = 64, shard_tokens: int = 1 << 21) -> DataFrame:
    """Windows of ``length`` tokens in which each source has its share of all tokens.

    To reach other shares, mix the documents first. ``input_ids`` holds
    little-endian 32-bit ids and ``segments`` where they come from: document and
    source, the segment's first token in its document (``start``) and in the
    window (``offset``), its ``length`` and the document's tokens. Every document
    ends with ``end_token``, so a null or empty text is that token alone. Each
    token lies in one window, repeated rows each for themselves. Windows need no
    padding: what is left of a shard goes into windows as long as powers of two.

    A null source is a queue of its own. A source may run ahead of or behind its
    share by about ``stretch`` tokens, so that documents aren't cut to crumbs.
    ``ranks_path`` names a byte-pair rank file on the driver, by default
    ``byte_bpe_50k.tiktoken`` in the folder of the environment variable
    TOKENIZER_DIR. One task holds ``shard_tokens`` tokens at a time, and at most
    one more for each source.
    """

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("source", "ascending"), ("place", "ascending")]).combine_chunks()
        ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), "<u2")
        sizes = np.array([len(x.as_buffer()) // 2 for x in table.column("ids")])
        codes = table.column("source").combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        heads = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        queues = [part.tolist() for part in np.split(sizes, heads[1:])]
        queue, doc, begin, count = np.array(serve_queues(queues, length, stretch), np.int64).T
        row, at = heads[queue] + doc, np.cumsum(count) - count
        bounds = window_bounds(len(ids), length)
        cuts = np.union1d(at, bounds)
        piece = np.searchsorted(at, cuts[:-1], "right") - 1
        window = np.searchsorted(bounds, cuts[:-1], "right") - 1
        inside, sizes_cut = begin[piece] + cuts[:-1] - at[piece], np.diff(cuts)
        first = (np.cumsum(sizes) - sizes)[row[piece]] + inside
        stream = ids[np.repeat(first - cuts[:-1], sizes_cut) + np.arange(len(ids))].astype("<u4")
        taken = table.select(["doc_id", "source", "doc_tokens", "start"]).take(pa.array(row[piece])).combine_chunks()
        columns = {name: taken.column(name).combine_chunks() for name in taken.column_names}
        columns["start"] = pa.array(columns["start"].to_numpy() + inside)
        columns |= {"offset": pa.array(cuts[:-1] - bounds[window]), "length": pa.array(sizes_cut)}
        names = ["doc_id", "source", "start", "length", "offset", "doc_tokens"]
        segments = pa.StructArray.from_arrays([columns[name] for name in names], names)
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(cuts, bounds).astype(np.int32)), segments)
        rows = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(stream)])
        numbers = pa.array((key[0].as_py() << 32) + np.arange(len(bounds) - 1))
        return pa.table({"sequence_id": numbers, "input_ids": rows, "segments": lists})

    segment = "struct<doc_id: long, source: string, start: long, length: long, offset: long, doc_tokens: long>"
    pieces = _shard_pieces(tokenise(docs, ranks_path, end_token), shard_tokens)
    return pieces.groupBy("shard").applyInArrow(fill, f"sequence_id long, input_ids binary, segments array<{segment}>")


def window_pieces(windows: DataFrame) -> DataFrame:
    """One row per segment of each window, with the CRC-32 of its token ids."""
    ids = lambda piece: F.substring("input_ids", (4 * piece["offset"] + 1).cast("int"), (4 * piece["length"]).cast("int"))
    fields = lambda piece: [piece[name].alias(name) for name in ("doc_id", "start", "length")]
    pieces = F.transform("segments", lambda piece: F.struct(*fields(piece), F.crc32(ids(piece)).alias("ids_crc32"), piece["doc_tokens"].alias("doc_tokens"), F.col("sequence_id"), piece["offset"].alias("offset")))
    return windows.select(F.inline(pieces))
