"""Cross-entropy difference of two n-gram models.

One model is counted on target documents, the other on all the rest, over
one vocabulary. A document whose words the target model predicts better than
the background model resembles the target.

All counts are exact. The vocabulary, the most frequent words, is bounded and
sent to all tasks. Counts of word pairs grow with the corpus and stay in a
Spark table. Pairs that make up more than a fixed share of the corpus are few,
whatever its size, and are sent to all tasks, too; so no task that looks up the
others gets much of one pair.

Each model exists twice, once for either half of the texts. A text is scored
by the models of the half it isn't in, so none is judged by its own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.llm.exact_counts import COUNTS, by_part, count_keys, packed, part_of, rows_of, summed, unpacked
from twinseek.llm.words import slices, words_of
from twinseek.session import broadcast_if_small, materialize
from twinseek.sources.tables import read_table

# Largest vocabulary; all other words count as one unknown word.
VOCABULARY = 1 << 20

# Pairs with more than this fraction of all words are sent to all tasks.
FREQUENT = 1 / (1 << 19)

# Occurrences in both corpora from which on a word belongs to the vocabulary.
LEAST = 2

# How many observations of a preceding word weigh as much as the word alone.
BACKOFF = 5.0

# Text bytes for each part of the tables of counts.
PART_BYTES = 1 << 25

# Places to look up that a task holds before it sends them on.
HELD = 1 << 20

# Losses are added up as whole numbers of this size, in any order alike.
UNIT = 1e-6

# A key's two lowest bits: the half of its text, then whether that is a target.
_CLASS_BITS = 2

_LOSS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                   ("target", pa.int64()), ("background", pa.int64())])
_LOSS_DDL = "row long, doc_id long, n_tokens long, target long, background long"


def _by_class(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key without its class, and its counts in the four classes."""
    plain, each = np.unique(keys >> _CLASS_BITS, return_inverse=True)
    table = np.zeros((len(plain), 1 << _CLASS_BITS), np.int64)
    table[each, keys & 3] = counts
    return plain, table


def _word_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(3)).astype(np.int64)


def _rank(counts: np.ndarray) -> np.ndarray:
    """Steps of frequency: four for each doubling."""
    return np.floor(4 * np.log2(counts)).astype(np.int32)


class Models:
    """Smoothed models of both halves: index 0 is the background, 1 the target."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, totals: np.ndarray):
        self.words = words
        both = counts.T.reshape(2, 2, -1).astype(np.float64)
        totals = totals.reshape(2, 2).astype(np.float64)
        self.known = both.sum(1) >= LEAST
        # Background counts are brought to the size of the target corpus.
        self.scale = np.ones((2, 2))
        self.scale[:, 0] = np.where(totals[:, 1] > 0, totals[:, 1] / np.maximum(totals[:, 0], 1), 1)
        unknown = (totals - (both * self.known[:, None]).sum(2)) * self.scale
        whole = totals * self.scale + self.known.sum(1)[:, None] + 1
        self.counts = np.where(self.known[:, None], both * self.scale[..., None], 0).astype(np.float32)
        self.unknown = (unknown + 1) / whole
        self.whole = whole

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary, or -1."""
        if not len(self.words):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, at, -1)

    def losses(self, model: np.ndarray, before: np.ndarray, word: np.ndarray, pairs: np.ndarray) -> list[np.ndarray]:
        """Losses of words under the background and the target model of the
        halves ``model``, in ``UNIT``. ``pairs`` has the counts of each word's
        pair in both; ``before`` and ``word`` are places in the vocabulary."""
        out = []
        for k in (0, 1):
            known = (word >= 0) & self.known[model, word] if self.known.size else np.zeros(len(word), bool)
            alone, context = self.unknown[model, k], np.zeros(len(word))
            alone[known] = (self.counts[model[known], k, word[known]] + 1.0) / self.whole[model[known], k]
            has = before >= 0
            context[has] = self.counts[model[has], k, before[has]]
            together = np.where(known & (context > 0), np.minimum(pairs[:, k] * self.scale[model, k], context), 0)
            out.append(np.rint(-np.log((together + BACKOFF * alone) / (context + BACKOFF)) / UNIT).astype(np.int64))
        return out


def _vocabulary(counted: DataFrame) -> Models:
    """The most frequent words of a table of counts, and all classes' totals."""
    def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, n in rows_of(batch, "keys", "counts"):
                _, table = _by_class(unpacked(k), unpacked(n))
                rank, each = np.unique(_rank(table.sum(1)), return_inverse=True)
                sums = np.zeros((len(rank), 4), np.int64)
                np.add.at(sums, each, table)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rank, np.bincount(each), *sums.T)],
                                                 names=["rank", "n", "c0", "c1", "c2", "c3"])

    found = counted.mapInArrow(ranks, "rank int, n long, c0 long, c1 long, c2 long, c3 long").groupBy("rank").agg(
        *(F.sum(c).alias(c) for c in ("n", "c0", "c1", "c2", "c3"))).orderBy(F.desc("rank")).collect()
    least, size = int(_rank(np.array([LEAST]))[0]), 0
    for r in found:
        size += r.n
        if size > VOCABULARY:
            least = max(least, r["rank"] + 1)
            break

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, n in rows_of(batch, "keys", "counts"):
                words, table = _by_class(unpacked(k), unpacked(n))
                keep = _rank(table.sum(1)) >= least
                yield pa.RecordBatch.from_pydict({"words": [words[keep].tobytes()], "counts": [table[keep].tobytes()]})

    words, counts = _gathered(counted.mapInArrow(frequent, "words binary, counts binary"))
    return Models(words, counts, np.array([[r[c] for c in ("c0", "c1", "c2", "c3")] for r in found], np.int64).reshape(-1, 4).sum(0))


def _gathered(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in ascending order with the counts of their classes. Callers bound their number."""
    parts = [(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64).reshape(-1, 4)) for a, b in rows.toLocalIterator()]
    keys = np.concatenate([np.empty(0, np.int64), *(p[0] for p in parts)])
    counts = np.concatenate([np.empty((0, 4), np.int64), *(p[1] for p in parts)])
    order = np.argsort(keys)
    return keys[order], counts[order]


def _found(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among ``keys``, and their counts or zeros."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros((len(wanted), 4), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    there = keys[at] == wanted
    return there, np.where(there[:, None], counts[at], 0)


def _own_pair_counts(table: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Background and target counts of the halves ``model``."""
    return np.take_along_axis(table, np.stack([2 * model, 2 * model + 1], 1), 1)


def score_by_difference(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, text) by likeness to those listed in ``target_ids`` (doc_id).

    Returns for every row doc_id, n_tokens, target_loss and background_loss
    (mean negative log probability of a word), and difference (the first less
    the second: the lower, the more like the target). Texts without words,
    null ones too, have losses and a difference of 0. Equal texts get equal
    scores. Without target documents the target model knows no word and all
    its words are equally likely. Rows with a null doc_id are background.
    """
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    source = source.withColumn("half", (F.xxhash64("text") % 2 == 0).cast("long"))
    targets = target_ids.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    marked = source.join(broadcast_if_small(targets.withColumn("target", F.lit(1))), "doc_id", "left").select(
        "text", (2 * F.col("half") + F.coalesce("target", F.lit(0))).alias("class"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-size // PART_BYTES))

    def words(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        kind = batch.column("class").to_numpy()
        for begin, end in slices(batch.column("text")):
            own = words_of(batch.column("text").slice(begin, end - begin))
            yield _word_keys(own.hashes) << _CLASS_BITS | kind[begin:end][own.text_of_word()]

    models = _vocabulary(materialize(count_keys(marked, words, parts, _CLASS_BITS), "word-counts"))
    total = float(models.whole.sum())
    sent = spark.sparkContext.broadcast(models)

    def places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, vocabulary place, and place of the word before, for each word."""
        own = words_of(texts)
        text, word = own.text_of_word(), sent.value.ids(_word_keys(own.hashes))
        before = np.full(len(word), -1)
        before[1:] = np.where(text[1:] == text[:-1], word[:-1], -1)
        return text, word, before

    def pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        kind = batch.column("class").to_numpy()
        for begin, end in slices(batch.column("text")):
            text, word, before = places(batch.column("text").slice(begin, end - begin))
            at = np.flatnonzero((word >= 0) & (before >= 0))
            yield (before[at] * VOCABULARY + word[at]) << _CLASS_BITS | kind[begin:end][text[at]]

    counted = materialize(count_keys(marked, pairs, parts, _CLASS_BITS), "pair-counts")

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, n in rows_of(batch, "keys", "counts"):
                keys, table = _by_class(unpacked(k), unpacked(n))
                keep = table.sum(1) > total * FREQUENT
                yield pa.RecordBatch.from_pydict({"pairs": [keys[keep].tobytes()], "counts": [table[keep].tobytes()]})

    common = spark.sparkContext.broadcast(_gathered(counted.mapInArrow(frequent, "pairs binary, counts binary")))

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Losses of all words but those whose pair must be looked up; these
        come as packed rows of one part each: texts and pairs with their half."""
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def looked_up() -> Iterator[pa.RecordBatch]:
            row, keys = (np.concatenate(x) for x in zip(*held))
            held.clear()
            for part, at in by_part(part_of(keys, parts, 1), parts):
                # The first text's row names those who asked.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[:1]), *(pa.nulls(1, t) for t in _LOSS.types[1:])] + [pa.array([part], pa.int32()), pa.array([packed(keys[at])], pa.binary()),
                                                             pa.array([packed(row[at])], pa.binary())], schema=mixed_rows)

        mixed_rows = pa.schema([*_LOSS, ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
        for batch in batches:
            rows, half = batch.column("row").to_numpy(), batch.column("half").to_numpy()
            for begin, end in slices(batch.column("text")):
                text, word, before = places(batch.column("text").slice(begin, end - begin))
                n, model = end - begin, 1 - half[begin:end][text]
                pair = before * VOCABULARY + word
                paired = (word >= 0) & (before >= 0)
                there, table = _found(*common.value, np.where(paired, pair, -1))
                rare = paired & ~there
                losses = sent.value.losses(model, before, word, _own_pair_counts(table, model))
                sums = [np.zeros(n, np.int64) for _ in losses]
                for out, loss in zip(sums, losses):
                    np.add.at(out, text[~rare], loss[~rare])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(begin, n), batch.column("doc_id").slice(begin, n), pa.array(np.bincount(text, minlength=n)),
                     pa.array(sums[1]), pa.array(sums[0]), *(pa.nulls(n, t) for t in (pa.int32(), pa.binary(), pa.binary()))], schema=mixed_rows)
                held.append((rows[begin:end][text[rare]], pair[rare] << 1 | model[rare]))
                if sum(len(h[0]) for h in held) >= HELD:
                    yield from looked_up()
        if held:
            yield from looked_up()

    def remote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed losses of looked-up words, added up by text. Each part's counts come first."""
        current, known = -1, (np.empty(0, np.int64), np.empty((0, 4), np.int64))
        for batch in batches:
            for part, place, asker, k, n in rows_of(batch, "part", "place", "row", "keys", "counts"):
                if place == 0:
                    current, known = part, _by_class(unpacked(k), unpacked(n))
                    continue
                keys, rows = unpacked(k), unpacked(n)
                model, pair = keys & 1, keys >> 1
                _, table = _found(*(known if part == current else (pair[:0], None)), pair)
                losses = sent.value.losses(model, pair // VOCABULARY, pair % VOCABULARY, _own_pair_counts(table, model))
                (row, target), (_, background) = summed(rows, losses[1]), summed(rows, losses[0])
                yield pa.RecordBatch.from_pydict({"asker": [asker], "rows": [packed(row)], "target": [packed(target)], "background": [packed(background)]})

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text from the answers of all parts, which stand together."""
        current, sums = None, []

        def texts() -> pa.RecordBatch:
            (row, target), (_, background) = (summed(np.concatenate([x[0] for x in sums]), np.concatenate([x[k] for x in sums])) for k in (1, 2))
            return pa.RecordBatch.from_arrays([pa.array(row), pa.nulls(len(row), pa.int64()), pa.array(np.zeros(len(row), np.int64)),
                                               pa.array(target), pa.array(background)], schema=_LOSS)

        for batch in batches:
            for asker, *answer in rows_of(batch, "asker", "rows", "target", "background"):
                if asker != current and sums:
                    yield texts()
                    sums = []
                current = asker
                sums.append([unpacked(x) for x in answer])
        if sums:
            yield texts()

    first = materialize(source.withColumn("row", F.monotonically_increasing_id()).mapInArrow(local, f"{_LOSS_DDL}, {COUNTS}"), "losses")
    asked = first.where("part IS NOT NULL").select("part", F.lit(1).alias("place"), "row", "keys", "counts")
    answers = (counted.select("part", F.lit(0).alias("place"), F.lit(0).cast("long").alias("row"), "keys", "counts").unionAll(asked)
               .repartitionById(parts, "part").sortWithinPartitions("part", "place")
               .mapInArrow(remote, "asker long, rows binary, target binary, background binary")
               .repartition(parts, "asker").sortWithinPartitions("asker").mapInArrow(together, _LOSS_DDL))
    sums = first.where("part IS NULL").select(*_LOSS.names).unionAll(answers).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("target").alias("target"), F.sum("background").alias("background"))
    mean = {c: F.when(F.col("n_tokens") > 0, F.col(c) * UNIT / F.col("n_tokens")).otherwise(0.0) for c in ("target", "background")}
    return sums.select("doc_id", "n_tokens", mean["target"].alias("target_loss"), mean["background"].alias("background_loss")).withColumn(
        "difference", F.col("target_loss") - F.col("background_loss"))


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by likeness to those labelled as of good quality."""
    return score_by_difference(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "labels").where("quality = 1"))
