"""Byte-pair encoding in which passages shared by documents are encoded once.

A rolling hash over the last few bytes cuts texts where the content says so,
hence equal passages are cut alike wherever they stand. Chunks that occur
again are encoded once and their ids are sent to every text that has them.
All else is encoded in its place. Where two pieces meet, ids near the join
may differ from those of the whole text, so the text around each join is
encoded anew, up to places on both sides at which old and new ids agree.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from twinseek.llm.sketches import summed_cells
from twinseek.llm.words import BASE, INVERSE, byte_values, mixed, powers, slices, text_buffers
from twinseek.sources.tables import read_table

# Bytes that decide on a cut, and the mean size of a chunk.
ROLLING = 24
CHUNK_BYTES = 1024

# Rows of the sketch that tells which chunks occur again, and cells in each.
ROWS, CELLS = 3, 1 << 23

BYTES, OTHER_BYTES = byte_values(b"", False, seed=9), byte_values(b"", False, seed=10)
OTHER_BASE = np.uint64(0xD1342543DE82EF95)
OTHER_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))

# How byte-level BPE splits a text before merging. The repeats are possessive,
# which changes no match.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

# Between two ASCII letters a space always begins a new piece of the split,
# whatever stands around them.
SURE = re.compile(rb"[A-Za-z](?= [A-Za-z])")

# Characters beyond these blocks may be classed differently by the Unicode
# versions of two libraries; texts that have any go to the slower one.
UNUSUAL = re.compile("[^\x00-ɏΑ-Ρα-ωА-я‐-‧‰-⁞€"
                     "、-。ぁ-ゖァ-ヺ一-龥가-힣]")


class Encoder:
    """Ids of whole texts, equal to those of the tokenizers library."""

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        as_byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        tokens = {i: len(t) for t, i in ranks.items()} | {i: len(t.encode()) for t, i in special.items()}
        self.lengths = np.zeros(max(tokens) + 1, np.int64)
        self.lengths[list(tokens)] = list(tokens.values())

    @cached_property
    def full(self) -> Tokenizer:
        """The tokenizers library's own encoder, built when first needed."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        # Very long runs of white space would exhaust the fast library's regex.
        if UNUSUAL.search(text) or (len(text) > 100_000 and re.search(r"\s{10000}", text)):
            return np.asarray(self.full.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.asarray(self.fast.encode_to_numpy(text, allowed_special="all"), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self.fast.decode_bytes(ids.tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def joined_ids(text: bytes, pieces: list[tuple[int, int, np.ndarray | None]], enc: Encoder) -> np.ndarray:
    """Ids of a text, given as pieces (begin, end, ids or None) that cover it."""
    out: list[np.ndarray] = []
    begin, ids = 0, np.empty(0, np.uint32)
    at = 0  # where the ids in hand begin; always a place where a split is sure
    for k, (start, end, own) in enumerate(pieces):
        own = enc.encode(text[start:end].decode()) if own is None else own
        if k == 0:
            at, ids, begin = start, own, end
            continue
        left, reach = None, 64
        while left is None and begin - reach // 8 > at:
            found = list(SURE.finditer(text, max(at, begin - reach), begin))
            for m in reversed(found):
                place = np.searchsorted(ends := np.cumsum(enc.lengths[ids]), m.end() - at)
                if place < len(ends) and ends[place] == m.end() - at:
                    left = m.end()
                    ids = ids[:place + 1]
                    break
            reach *= 8
        if left is None:
            left, ids = at, ids[:0]
        right, rest = end, own[:0]
        for m in SURE.finditer(text, start, end):
            place = np.searchsorted(ends := np.cumsum(enc.lengths[own]), m.end() - start)
            if place < len(ends) and ends[place] == m.end() - start:
                right, rest = m.end(), own[place + 1:]
                break
        middle = enc.encode(text[left:right].decode())
        if right < end:
            out += [ids, middle]
            at, ids = right, rest
        else:
            out.append(ids)
            at, ids = left, middle
        begin = end
    return np.concatenate([*out, ids]) if out else ids


def chunks(texts: pa.Array, mean: int = CHUNK_BYTES) -> tuple[np.ndarray, ...]:
    """Content-defined chunks: text index, begin and end within the text's
    bytes, and two hashes of the content."""
    data, at = text_buffers(texts)
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTES[data] * powers(BASE, n), out=sums[1:])
    inverse = powers(INVERSE, n + 1)
    cut = np.zeros(n + 1, bool)
    if n > ROLLING:
        rolled = (sums[ROLLING:] - sums[:-ROLLING]) * inverse[:n - ROLLING + 1]
        cut[ROLLING:] = mixed(rolled) % np.uint64(mean) == 0
        cut[:-1] &= (data & 0xC0) != 0x80  # never inside a character
    cut[at] = True
    edges = np.flatnonzero(cut)
    begin, end = edges[:-1], edges[1:]
    text = np.searchsorted(at, begin, "right") - 1
    whole = mixed((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
    other = np.zeros(n + 1, np.uint64)
    np.cumsum(OTHER_BYTES[data] * powers(OTHER_BASE, n), out=other[1:])
    other = mixed((other[end] - other[begin]) * powers(OTHER_INVERSE, n + 1)[begin])
    return text, begin - at[text], end - at[text], whole, other


_CHUNK = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("text", pa.string())])
_USE = pa.schema([("key", pa.binary()), ("a", pa.int64()), ("b", pa.int64())])
_OPEN = pa.schema([("key", pa.binary()), ("doc_id", pa.int64()), ("text", pa.string())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])


def _key(text: str) -> bytes:
    return hashlib.blake2b(text.encode(), digest_size=16).digest()


def encode_texts(docs: DataFrame, definition: str, mean: int = CHUNK_BYTES) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text).

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Returns
    for every row doc_id, ids (binary, little-endian unsigned 32-bit) and
    decoded (string). Special tokens are found in texts but never added. A
    null text is encoded as an empty one; null and repeated doc_ids keep
    their rows. Extra columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sent = spark.sparkContext.broadcast(definition)

    def cells(hashes: np.ndarray) -> np.ndarray:
        return np.stack([(mixed(hashes, k + 31) & np.uint64(CELLS - 1)) + np.uint64(k * CELLS)
                         for k in range(ROWS)]).astype(np.int64)

    def counted(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        texts = batch.column("text")
        for begin, end in slices(texts):
            yield cells(chunks(texts.slice(begin, end - begin), mean)[3]).ravel()

    repeated = spark.sparkContext.broadcast(summed_cells(source.select("text"), counted, ROWS * CELLS, cap=2, reached=2))

    def split(texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Chunks, and whether each may occur again."""
        found = chunks(texts, mean)
        again = np.ones(len(found[0]), bool)
        for cell in cells(found[3]):
            again &= (repeated.value[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
        return *found, again

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Parts of batches with their chunks and, for each text, whether a
        chunk of it may occur again."""
        for batch in batches:
            for first, last in slices(batch.column("text")):
                part = batch.slice(first, last - first)
                found = split(part.column("text"))
                open_ = np.zeros(last - first, bool)
                open_[found[0][found[-1]]] = True
                yield part, found, open_

    def shared_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (text, begin, end, a, b, again), _ in sliced(batches):
            raw, at = text_buffers(part.column("text"))
            pick = np.flatnonzero(again)
            pick = pick[np.unique(np.stack([a[pick], b[pick]]), axis=1, return_index=True)[1]]
            strings = [raw[at[t] + s:at[t] + e].tobytes().decode() for t, s, e in zip(text[pick], begin[pick], end[pick])]
            yield pa.RecordBatch.from_arrays([
                pa.array(a[pick].view(np.int64)), pa.array(b[pick].view(np.int64)), pa.array(strings, pa.string())], schema=_CHUNK)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(sent.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                batch.column("a"), batch.column("b"),
                pa.array([enc.encode(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())], ["a", "b", "ids"])

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (text, _, _, a, b, again), _ in sliced(batches):
            strings, own = part.column("text").to_pylist(), text[again].tolist()
            keys = {t: _key(strings[t]) for t in set(own)}
            yield pa.RecordBatch.from_arrays([
                pa.array([keys[t] for t in own], pa.binary()), pa.array(a[again].view(np.int64)),
                pa.array(b[again].view(np.int64))], schema=_USE)

    def open_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, open_ in sliced(batches):
            part = part.filter(pa.array(open_))
            yield pa.RecordBatch.from_arrays([
                pa.array([_key(t) for t in part.column("text").to_pylist()], pa.binary()),
                part.column("doc_id"), part.column("text")], schema=_OPEN)

    def result(doc_ids: pa.Array, ids: list[np.ndarray], enc: Encoder) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            doc_ids, pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
            pa.array([enc.decode(i) for i in ids], pa.string())], schema=_RESULT)

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(sent.value)
        for part, _, open_ in sliced(batches):
            part = part.filter(pa.array(~open_))
            yield result(part.column("doc_id"), [enc.encode(t) for t in part.column("text").to_pylist()], enc)

    def stitched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(sent.value)
        for part in (b.slice(first, last - first) for b in batches for first, last in slices(b.column("text"))):
            ids = []
            for text, shared in zip(*(part.column(c) for c in ("text", "parts"))):
                text = text.as_py()
                known = {(p["a"].as_py(), p["b"].as_py()): np.frombuffer(p["ids"].as_buffer(), np.uint32) for p in shared}
                _, begin, end, a, b = chunks(pa.array([text]), mean)
                pieces: list[tuple[int, int, np.ndarray | None]] = []
                for s, e, *key in zip(*(x.tolist() for x in (begin, end, a.view(np.int64), b.view(np.int64)))):
                    code = known.get(tuple(key))
                    if code is None and pieces and pieces[-1][2] is None:
                        pieces[-1] = (pieces[-1][0], e, None)
                    else:
                        pieces.append((s, e, code))
                ids.append(joined_ids(text.encode(), pieces, enc))
            yield result(part.column("doc_id"), ids, enc)

    codes = (source.select("text").mapInArrow(shared_chunks, "a long, b long, text string")
             .dropDuplicates(["a", "b"]).mapInArrow(encoded, "a long, b long, ids binary"))
    parts = (source.select("text").mapInArrow(uses, "key binary, a long, b long").distinct().join(codes, ["a", "b"])
             .groupBy("key").agg(F.collect_list(F.struct("a", "b", "ids")).alias("parts")))
    shape = "doc_id long, ids binary, decoded string"
    return source.mapInArrow(alone, shape).unionByName(
        source.mapInArrow(open_texts, "key binary, doc_id long, text string").join(parts, "key").mapInArrow(stitched, shape))


def tokenizer_definition(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the 50k byte-level one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded text."""
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return token_digests(encode_texts(read_table(spark, data_dir, "documents"), tokenizer_definition()))
