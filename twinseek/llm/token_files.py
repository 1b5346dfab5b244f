"""Token ids of a corpus as flat files that training jobs map into memory.

The documents stand in ascending order of doc_id over numbered shards. A shard
has three files of little-endian integers without headers:

``<name>.ids``      the token ids of its documents, one after another
``<name>.offsets``  64-bit places in it at which documents begin, and its end
``<name>.docs``     the documents' 64-bit doc_ids

The table ``shards`` lists them in order with their bases: how many tokens
and documents stand in the shards before, by prefix sums over the sizes that
the writing tasks report. A document's place in the corpus is its shard's base
plus its offset. A task that is tried again writes files of a new name, and
only files named in the table count.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from twinseek.llm.words import slices
from twinseek.session import materialize, scratch_path
from twinseek.sources.tables import read_table

# The id that ends each document.
END_ID = 2

# Bytes of text encoded together, words whose ids a worker remembers, and the
# longest word that it does.
ENCODED_BYTES, KNOWN_WORDS, KNOWN_LENGTH = 1 << 22, 1_000_000, 64

# Tokens read from a shard at a time.
READ_TOKENS = 1 << 20

# Letters that stand for themselves whatever surrounds them, but for their case.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(f"[{LETTERS}]+")

_SHARD = pa.schema([("shard", pa.int32()), ("name", pa.string()), ("n_docs", pa.int64()),
                    ("n_null", pa.int64()), ("n_tokens", pa.int64())])
SHARDS = "shard int, name string, n_docs long, n_null long, n_tokens long, first_doc long, first_token long, width int"


def words_apart(texts: pa.Array) -> pa.ListArray:
    """Parts of each text that can be encoded one by one: what stands between
    ASCII white space, cut again between a letter and a punctuation mark."""
    return pc.ascii_split_whitespace(pc.replace_substring_regex(texts, f"([{LETTERS}])([.,;:!?])", r"\1 \2"))


class WordEncoder:
    """Ids of texts under a tokenizer that splits at white space and drops it,
    so that equal words have equal ids wherever they stand."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        # Byte-level models name each byte of UTF-8 by a printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.names = {b: 256 + k for k, b in enumerate(others)}
        self.known: dict[str, bytes] = {}

    def ids_of_word(self, word: str) -> bytes:
        """The ids of one word, as unsigned 32-bit integers. A word of plain
        letters is one piece, so the merges can begin at once."""
        if PLAIN_WORD.fullmatch(word):
            piece = word.lower()
            if not piece.isascii():
                piece = piece.encode().decode("latin-1").translate(self.names)
            ids = [token.id for token in self.model.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def ids_of_words(self, words: list[str]) -> list[bytes]:
        """``ids_of_word`` of each word. What comes first is remembered; most
        common words do."""
        known, out = self.known, []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = self.ids_of_word(word)
                if len(known) < KNOWN_WORDS and len(word) <= KNOWN_LENGTH:
                    known[word] = ids
            out.append(ids)
        return out

    def encode(self, texts: pa.Array, end: int, kind: np.dtype) -> pa.Array:
        """The ids of each text and ``end``, as binary values of type ``kind``."""
        split = words_apart(texts)
        words = split.flatten().dictionary_encode()
        ids = self.ids_of_words(words.dictionary.to_pylist())
        flat = np.frombuffer(b"".join([*ids, array("I", [end]).tobytes()]), np.uint32).astype(kind)
        sizes = np.asarray([*(len(i) // 4 for i in ids), 1])
        begins = np.cumsum(sizes) - sizes
        # Each text's words, then the end, which is the last entry.
        stops = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        at = np.insert(words.indices.to_numpy(), stops, len(ids))
        n = sizes[at]
        total = np.cumsum(n)
        out = flat[np.repeat(begins[at] - total + n, n) + np.arange(total[-1] if len(n) else 0)]
        edges = np.concatenate([[0], total[stops + np.arange(len(stops))]]) * kind.itemsize
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(stops), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(out)])


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _bytes_of(ids: pa.LargeBinaryArray) -> memoryview | bytes:
    """The values of a binary array, one after another."""
    _, offsets, data = ids.buffers()
    at = np.frombuffer(offsets, np.int64)[ids.offset:ids.offset + len(ids) + 1]
    return memoryview(data)[at[0]:at[-1]] if data is not None else b""


def _write_shard(batches: Iterator[pa.RecordBatch], path: str, width: int) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents, in the order they come, as one shard."""
    store, folder = fs.FileSystem.from_uri(path)
    shard = TaskContext.get().partitionId()
    name = f"{shard:06d}-{uuid.uuid4().hex[:12]}"
    n_docs = n_null = n_tokens = 0
    files = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if not files:
            files = [store.open_output_stream(f"{folder}/{name}.{kind}") for kind in ("ids", "offsets", "docs")]
            files[1].write(np.zeros(1, "<i8").tobytes())
        sizes = pc.binary_length(batch.column("ids")).to_numpy().astype(np.int64) // width
        files[0].write(_bytes_of(batch.column("ids")))
        files[1].write((n_tokens + np.cumsum(sizes)).astype("<i8").tobytes())
        files[2].write(batch.column("doc_id").fill_null(0).to_numpy().astype("<i8").tobytes())
        n_docs, n_null, n_tokens = n_docs + len(sizes), n_null + batch.column("doc_id").null_count, n_tokens + int(sizes.sum())
    for file in files:
        file.close()
    if n_docs:
        yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, "n_docs": n_docs, "n_null": n_null,
                                           "n_tokens": n_tokens}], _SHARD)


def write_token_files(docs: DataFrame, path: str, definition: str, end: int = END_ID,
                      shards: int | None = None) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write them under ``path``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer that drops
    white space. Ids take two bytes if the vocabulary allows it, else four.
    ``end`` follows each document. There are as many ``shards`` as the session
    shuffles into, if not given. A null text is an empty one and has ``end``
    alone. Rows without a doc_id come first; rows that share one are ordered by
    a hash of the text. An empty table gives no shards. Extra columns are
    ignored. ``path`` must be new and within reach of all executors.
    """
    spark = docs.sparkSession
    width = 2 if max(Tokenizer.from_str(definition).get_vocab_size(), end + 1) <= 1 << 16 else 4
    kind = np.dtype(f"<u{width}")
    sent = spark.sparkContext.broadcast(definition)
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(sent.value)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for begin, stop in slices(texts, ENCODED_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(begin, stop - begin),
                                                  encoder.encode(texts.slice(begin, stop - begin), end, kind)], ["doc_id", "ids"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ranges = source.repartitionByRange(shards, *order) if shards else source.repartitionByRange(*order)
    written = materialize(ranges.sortWithinPartitions(*order).mapInArrow(
        lambda batches: _write_shard(encoded(batches), path, width),
        "shard int, name string, n_docs long, n_null long, n_tokens long"), "shards")
    # One row per shard, however many documents.
    rows = written.orderBy("shard").collect()
    bases = [accumulate((r[c] for r in rows), initial=0) for c in ("n_docs", "n_tokens")]
    spark.createDataFrame([(*r, *base, width) for r, *base in zip(rows, *bases)], SHARDS).coalesce(1).write.parquet(
        os.path.join(path, "shards"))


def mapped(store: fs.FileSystem, path: str) -> pa.NativeFile:
    """An open file; a local one is mapped into memory instead of read."""
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def numbers(file: pa.NativeFile, kind: str, begin: int, end: int) -> np.ndarray:
    """The numbers from place ``begin`` up to ``end`` of a flat file."""
    width = np.dtype(kind).itemsize
    file.seek(begin * width)
    return np.frombuffer(file.read_buffer((end - begin) * width), kind)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids
    (binary, little-endian unsigned 32-bit) of every document under ``path``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, docs = (mapped(store, f"{folder}/{shard['name']}.{kind}") for kind in ("ids", "offsets", "docs"))
            begin, n = 0, shard["n_docs"]
            while begin < n:
                at = numbers(offsets, "<i8", begin, min(n, begin + 10_000) + 1)
                stop = max(int(np.searchsorted(at, at[0] + READ_TOKENS, "right")) - 1, 1)
                at = at[:stop + 1]
                part = numbers(ids, f"<u{shard['width']}", int(at[0]), int(at[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array(numbers(docs, "<i8", begin, begin + stop), mask=np.arange(begin, begin + stop) < shard["n_null"]),
                    pa.array(shard["first_token"] + at[:-1]), pa.array(np.diff(at)),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), stop, [
                        None, pa.py_buffer((at - at[0]) * 4), pa.py_buffer(part)]).cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])
                begin += stop

    shards = spark.read.schema(SHARDS).parquet(os.path.join(path, "shards"))
    return (shards.repartition(max(shards.count(), 1), "shard")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def word_tokenizer_definition(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the 49k one of words in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to flat files and read them back:
    where each document begins, its length and a checksum of its ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, word_tokenizer_definition())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
