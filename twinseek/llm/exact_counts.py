"""Exact counts of 64-bit keys, kept as packed rows of a Spark table.

A row holds part of the keys in ascending order and how often each occurs.
Tasks sum up what they read before they send it, so a frequent key costs one
entry for every few million keys read, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twinseek.llm.words import mixed

# Keys that a task holds before it sums them up and sends them on.
HELD = 1 << 21

COUNTS = "part int, keys binary, counts binary"
_COUNTS = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def packed(values: np.ndarray) -> bytes:
    """Numbers as differences, with as many bytes as the largest needs: all lowest
    bytes first, which compress well. The lowest bit of a difference is its sign."""
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    steps = (steps << 1 ^ steps >> 63).view(np.uint64)
    width = -(-int(steps.max()).bit_length() // 8) or 1 if len(steps) else 1
    return bytes([width]) + steps.view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    columns = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    steps = np.zeros((columns.shape[1], 8), np.uint8)
    steps[:, :data[0]] = columns.T
    steps = steps.view(np.uint64).ravel()
    return np.cumsum((steps >> np.uint64(1)).view(np.int64) ^ -(steps & np.uint64(1)).view(np.int64))


def rows_of(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """The rows of a batch one by one, so that only one packed row is copied at a time."""
    columns = [batch.column(name) for name in names]
    for k in range(batch.num_rows):
        yield tuple(c[k].as_py() for c in columns)


def part_of(keys: np.ndarray, parts: int, class_bits: int) -> np.ndarray:
    """Part of each key; keys that differ in their class alone share one."""
    return (mixed((keys >> class_bits).astype(np.uint64), 71) % np.uint64(parts)).astype(np.int64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in ascending order, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def by_part(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs and the places where it does, in order."""
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(edges)).tolist():
        yield p, order[edges[p]:edges[p + 1]]


def count_keys(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
               parts: int, class_bits: int) -> DataFrame:
    """Count the keys (from 0 to 2^63) that ``keys_of`` finds in ``rows``.

    Returns one row for each part: part, keys and counts, both ``packed``. The
    lowest ``class_bits`` of a key name a class; the classes of one key are
    found next to each other.
    """
    def row(part: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"part": [part], "keys": [packed(keys)], "counts": [packed(counts)]}, _COUNTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def sent() -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            for part, at in by_part(part_of(keys, parts, class_bits), parts):
                yield row(part, keys[at], counts[at])

        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                if sum(map(len, held)) >= HELD:
                    yield from sent()
        if held:
            yield from sent()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, counts, waiting = -1, np.empty(0, np.int64), np.empty(0, np.int64), []

        def together() -> tuple[np.ndarray, np.ndarray]:
            return summed(*(np.concatenate(x) for x in zip((keys, counts), *waiting)))

        for batch in batches:
            for part, k, n in rows_of(batch, "part", "keys", "counts"):
                if part != current:
                    if current >= 0:
                        yield row(current, *together())
                    current, keys, counts, waiting = part, keys[:0], counts[:0], []
                waiting.append((unpacked(k), unpacked(n)))
                if sum(len(w[0]) for w in waiting) > max(HELD, len(keys)):
                    keys, counts = together()
                    waiting = []
        if current >= 0:
            yield row(current, *together())

    return (rows.mapInArrow(count, COUNTS).repartitionById(parts, "part").sortWithinPartitions("part")
            .mapInArrow(merge, COUNTS))
