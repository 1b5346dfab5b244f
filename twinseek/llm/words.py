"""Hashes of words and word windows, computed for whole Arrow batches.

A text column's UTF-8 buffer is hashed in one pass: every byte adds a random
64-bit value times a power of an odd base to a running sum, so the hash of
any word, and of any run of words, is the difference of two sums brought to a
common power. All arithmetic is modulo 2^64 and ends in a bit mixer. No
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Bytes hashed at a time: texts are taken together up to this size, and a
# longer text is taken alone and whole.
SLICE_BYTES = 1 << 18


def byte_values(separators: bytes, fold_case: bool, seed: int = 7) -> np.ndarray:
    """Random value per byte; separators get 0, and capital ASCII letters the
    value of their small ones if ``fold_case``."""
    values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


# Words of letters, digits and non-ASCII characters, ASCII case folded.
PLAIN = byte_values(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), True)
# Words between ASCII white space, as they stand.
SPACED = byte_values(b" \t\n\x0b\x0c\r", False)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread permutation of 64-bit values, another one for each seed."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 to base^(n-1); kept up to the sizes that batches usually have."""
    known = _POWERS.get(int(base), np.empty(0, np.uint64))
    if len(known) < n:
        known = np.full(n if n > 2 * SLICE_BYTES else max(n, SLICE_BYTES + (1 << 17)), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 2 * SLICE_BYTES:
            _POWERS[int(base)] = known
    return known[:n]


@dataclass
class Words:
    """Words of consecutive texts.

    hashes: one value per word. first: for each text, the index of its first
    word, and at the end the number of words. starts, ends: byte positions
    of the words in ``data``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string array; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of texts that together hold about ``size`` bytes."""
    _, at = text_buffers(texts)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(at, at[begin] + size, "right")) - 1
        end = min(len(texts), max(end, begin + 1))
        yield begin, end
        begin = end


def words_of(texts: pa.Array, values: np.ndarray = PLAIN) -> Words:
    data, at = text_buffers(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), np.zeros(len(at), np.int64), none, none, data)
    v = values[data]
    inside = v != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = at[:-1][(at[:-1] < len(data)) & (at[:-1] > 0)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    v *= powers(BASE, len(v))
    sums = np.zeros(len(v) + 1, np.uint64)
    np.cumsum(v, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(v))[starts])
    return Words(hashes, np.searchsorted(starts, at), starts, ends, data)


def windows(words: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of
    each run's first word. Texts of fewer words have none."""
    h = words.hashes
    n = len(h)
    if n < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(h * powers(BASE, n), out=sums[1:])
    runs = (sums[size:] - sums[:-size]) * powers(INVERSE, n)[:n - size + 1]
    whole = np.ones(n - size + 1, bool)
    for back in range(1, size):
        cut = words.first[1:-1] - back
        whole[cut[(cut >= 0) & (cut < len(whole))]] = False
    at = np.flatnonzero(whole)
    return mixed(runs[at], seed), at
