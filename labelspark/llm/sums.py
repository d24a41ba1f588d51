"""Sum large arrays that every task computes, without sending them whole to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE = 1 << 13


def sum_arrays(table: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum over all tasks of the ``size`` numbers that ``compute`` makes of a task's batches.

    Arrays are cut into pieces, and pieces of the same place are summed by the
    same task. The driver gets one array, whatever the number of tasks.
    """
    fields = "piece long, numbers binary"

    def batch(pieces: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"piece": pa.array(list(pieces), pa.int64()), "numbers": pa.array([x.tobytes() for x in pieces.values()], pa.binary())})

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = compute(batches).astype(np.float32)
        pieces = {at // PIECE: numbers[at : at + PIECE] for at in range(0, size, PIECE)}
        yield batch({at: x for at, x in pieces.items() if x.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for part in batches:
            for at, numbers in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                total[at] = total.get(at, 0) + np.frombuffer(numbers.as_buffer(), np.float32).astype(np.float64)
        yield batch(total)

    out = np.zeros(size)
    for row in table.mapInArrow(make, fields).repartition("piece").mapInArrow(add, fields).toLocalIterator():
        numbers = np.frombuffer(row.numbers, np.float64)
        out[row.piece * PIECE : row.piece * PIECE + len(numbers)] = numbers
    return out
