"""Count arrays of fixed size, filled by all tasks and summed by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Cells per row of a shuffled sketch.
BLOCK = 1 << 16

_PART = pa.schema([("block", pa.int32()), ("cells", pa.binary()), ("counts", pa.binary())])


def summed_cells(rows: DataFrame, cells_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                 n_cells: int, cap: int | None = None, reached: int | None = None) -> np.ndarray:
    """How often ``cells_of`` names each of ``n_cells`` cells, over all rows.

    Each partition counts into one array and sends on only its non-empty
    cells, block by block; each block is summed as its parts stream past, so
    memory depends on ``n_cells`` alone. The driver gets the summed array,
    whose size ``n_cells`` fixes too. With a ``cap`` of at most 255 counts
    stop there and take a byte each, else the sums come as 32-bit floats. With
    ``reached``, the array has only a bit for each cell, packed as by
    ``numpy.packbits``, that tells whether its count is at least that number.
    """
    kind = np.uint8 if cap else np.uint32
    total = np.uint8 if cap else np.float32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_cells, kind)
        for batch in batches:
            for cells in cells_of(batch):
                if cap:
                    cells, n = np.unique(cells, return_counts=True)
                    sums[cells] = np.minimum(sums[cells] + n, cap)
                else:
                    np.add.at(sums, cells, np.uint32(1))
        for begin in range(0, n_cells, BLOCK):
            own = sums[begin:begin + BLOCK]
            full = np.flatnonzero(own)
            if len(full):
                yield pa.RecordBatch.from_pydict({
                    "block": [begin // BLOCK], "cells": [full.astype(np.uint16).tobytes()],
                    "counts": [own[full].tobytes()]}, _PART)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells, counts in zip(*(c.to_pylist() for c in batch.columns)):
                at, n = np.frombuffer(cells, np.uint16), np.frombuffer(counts, kind)
                own = sums.setdefault(block, np.zeros(BLOCK, np.uint8 if cap else np.int64))
                own[at] = np.minimum(own[at].astype(np.int64) + n, cap) if cap else own[at] + n
        for block, own in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"block": [block], "counts": [(np.packbits(own >= reached) if reached else own.astype(total)).tobytes()]},
                pa.schema([("block", pa.int32()), ("counts", pa.binary())]))

    parts = rows.mapInArrow(count, "block int, cells binary, counts binary")
    summed = parts.repartition("block").mapInArrow(merge, "block int, counts binary")
    cell, size = (np.uint8, BLOCK // 8) if reached else (total, BLOCK)
    out = np.zeros(-(-n_cells // BLOCK) * size, cell)
    for row in summed.toLocalIterator():
        out[row.block * size:(row.block + 1) * size] = np.frombuffer(row.counts, cell)
    return out[:-(-n_cells // 8) if reached else n_cells]
