"""Removal of long passages that already stand in an earlier document.

A count-min sketch, summed over all partitions, overestimates how often each
passage occurs. Only windows that it holds for repeated are then grouped
exactly, so none is lost and few are shuffled in vain.

The sketch doesn't count the windows themselves, which are as many as the
corpus has words, but their anchors: the smallest hash among the runs of
``window // 2 + 1`` words inside a window. Equal windows have equal anchors,
and neighbouring windows mostly share one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.llm.sketches import summed_cells
from twinseek.llm.words import SPACED, Words, mixed, slices, windows, words_of
from twinseek.sources.tables import read_table

WINDOW = 50

# Rows of the sketch, and cells in each. More repeated-looking windows pass
# when the corpus has more anchors than this; the result stays the same.
CELLS = 1 << 25
ROWS = 4

LAST_ID = (1 << 63) - 1

_WINDOW = pa.schema([("a", pa.int64()), ("b", pa.int32()), ("id", pa.int64()), ("key", pa.int64()),
                     ("at", pa.int32()), ("known", pa.bool_())])
_TEXT = pa.schema([("id", pa.int64()), ("doc_id", pa.int64()), ("key", pa.int64()),
                   ("text", pa.string()), ("n_words", pa.int64()), ("kept_sha256", pa.string())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                     ("kept_sha256", pa.string()), ("kept", pa.string())])


def anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window and the index of the window's first word."""
    part = size // 2 + 1
    runs = np.full(max(len(words.hashes), 1), np.iinfo(np.uint64).max)
    found, at = windows(words, part)
    runs[at] = found
    least, width, span = runs, 1, size - part + 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0]
        width *= 2
    if span > width:
        rest = span - width
        least = np.minimum(least[:-rest], least[rest:]) if len(least) > rest else least[:0]
    count = np.diff(words.first)
    starts = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], count)
    at = np.flatnonzero(starts + size <= np.repeat(count, count))
    return least[at], at


def cells_of_anchors(anchor: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each anchor in every row of the sketch."""
    return np.stack([(mixed(anchor, k + 1) & np.uint64(cells - 1)) + np.uint64(k * cells)
                     for k in range(ROWS)]).astype(np.int64)


def _keys(words: Words) -> np.ndarray:
    """A hash of each text's word sequence."""
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    np.cumsum(mixed(words.hashes + place.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)), out=sums[1:])
    return mixed(sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, cells: int = CELLS,
                             with_text: bool = True) -> DataFrame:
    """Take out each word that lies in a window of ``window`` words which also
    starts in a document with a smaller doc_id.

    Words stand between ASCII white space and are compared unchanged. Windows
    are judged on the input, not on what is left. Returns, for every row,
    doc_id, n_words, n_removed, kept_sha256 and kept (the words left, joined
    by one space; null without ``with_text``, which spares moving the texts
    that lose nothing).

    A null text has no words. A null doc_id counts as the largest id, and
    rows with the same id are never smaller than each other, so repeated rows
    keep their words. Texts shorter than a window keep all of theirs. Extra
    columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def anchor_cells(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        texts = batch.column("text")
        for begin, end in slices(texts):
            anchor, at = anchors(words_of(texts.slice(begin, end - begin), SPACED), window)
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
            yield cells_of_anchors(anchor[new], cells).ravel()

    repeated = spark.sparkContext.broadcast(summed_cells(source.select("text"), anchor_cells, ROWS * cells, cap=2, reached=2))

    def suspects(words: Words) -> np.ndarray:
        """Indices of the words at which a window starts that may be repeated."""
        anchor, at = anchors(words, window)
        found = np.ones(len(at), bool)
        for cell in cells_of_anchors(anchor, cells):
            found &= (repeated.value[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
        return at[found]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("doc_id").fill_null(LAST_ID).to_numpy()
            for begin, end in slices(texts):
                words = words_of(texts.slice(begin, end - begin), SPACED)
                at = suspects(words)
                if not len(at):
                    continue
                one, starts = windows(words, window)
                other, _ = windows(Words(mixed(words.hashes, 3), words.first, words.starts, words.ends,
                                         words.data), window)
                own = np.searchsorted(starts, at)
                one, other = one[own].view(np.int64).copy(), other[own].view(np.int64) >> 32
                text = words.text_of_word()[at]
                doc = ids[begin:end][text]
                # Of a window that many texts here share, only the smallest id
                # has to meet other tasks' rows. The rest are later for sure
                # and are dealt out by place instead of by window.
                order = np.lexsort((doc, other, one))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(one[order]) != 0) | (np.diff(other[order]) != 0)
                known = np.empty(len(order), bool)
                known[order] = doc[order] > doc[order][new][np.cumsum(new) - 1]
                place = mixed(doc.astype(np.uint64) + at.astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(known, place, one)), pa.array(other.astype(np.int32)),
                    pa.array(doc), pa.array(_keys(words)[text]),
                    pa.array((at - words.first[text]).astype(np.int32)), pa.array(known)], schema=_WINDOW)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows in order of window and id, those after the window's first id."""
        last, last_id = None, 0
        for batch in batches:
            a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "id"))
            known = batch.column("known").to_numpy(zero_copy_only=False)
            if not len(a):
                continue
            new = np.ones(len(a), bool)
            new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (known[1:] != known[:-1])
            new[0] = last != (a[0], b[0], known[0])
            group = np.cumsum(new)
            firsts = np.concatenate([[last_id], ids[new]])
            last, last_id = (a[-1], b[-1], known[-1]), firsts[group[-1]]
            yield batch.filter(pa.array(known | (ids > firsts[group]))).select(["id", "key", "at"])

    found = source.mapInArrow(candidates, "a long, b int, id long, key long, at int, known boolean")
    removed = (found.repartition("a").sortWithinPartitions("known", "a", "b", "id")
               .mapInArrow(later, "id long, key long, at int")
               .groupBy("id", "key").agg(F.collect_set("at").alias("at")))

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts without suspects are done here; only the others travel."""
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("doc_id")
            for begin, end in slices(texts):
                own = texts.slice(begin, end - begin)
                words = words_of(own, SPACED)
                open_ = np.zeros(end - begin, bool)
                open_[words.text_of_word()[suspects(words)]] = True
                plain = [b" ".join((t or "").encode().split()) for t in own.to_pylist()]
                moved = [t.decode() if o or with_text else None for t, o in zip(plain, open_)]
                yield pa.RecordBatch.from_arrays([
                    ids.slice(begin, end - begin).fill_null(LAST_ID), ids.slice(begin, end - begin),
                    pa.array(_keys(words)), pa.array(moved, pa.string()),
                    pa.array(np.diff(words.first)),
                    pa.array([None if o else hashlib.sha256(t).hexdigest() for t, o in zip(plain, open_)], pa.string())],
                    schema=_TEXT)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, n, digest, at in zip(*(batch.column(c).to_pylist() for c in (
                    "doc_id", "text", "n_words", "kept_sha256", "at"))):
                gone = 0
                if at:
                    cover = np.zeros(n + 1, np.int64)
                    np.add.at(cover, at, 1)
                    np.add.at(cover, np.asarray(at) + window, -1)
                    stays = np.cumsum(cover[:-1]) == 0
                    gone = n - int(stays.sum())
                    text = " ".join(w for w, s in zip(text.split(" "), stays) if s)
                if at or digest is None:
                    digest = hashlib.sha256(text.encode()).hexdigest()
                out.append((doc_id, n, gone, digest, text if with_text else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 5, _RESULT)], schema=_RESULT)

    texts = source.mapInArrow(prepared, "id long, doc_id long, key long, text string, n_words long, kept_sha256 string")
    return (texts.join(removed, ["id", "key"], "left")
            .mapInArrow(kept, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many words an earlier document already has, and a digest of the others."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"),
                                    with_text=False).drop("kept")
