"""Phrases of two to four words that belong together, by dynamic itemset counting.

The corpus is cut into shards that are scanned in a cycle. Words are counted
from the first scan on. A longer phrase is counted from the scan after which
both its parts of one word less have reached the threshold, and for one full
cycle from there, so lengths overlap and most phrases need little more than
one pass of the corpus instead of one pass per length.

Which phrases have reached the threshold, and when, is sent to all tasks as an
array of fixed size with a cell per hash. If phrases share a cell, some others
are counted without need or from an earlier scan on, but always for one full
cycle, so that the counts are right all the same.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.llm.ranking import best_rows
from twinseek.llm.sketches import summed_cells
from twinseek.llm.words import Words, byte_values, mixed, slices, words_of
from twinseek.session import materialize, scratch_path
from twinseek.sources.tables import read_table

LEAST, MOST, LONGEST = 30, 2000, 4

# Shards of a cycle. Each scan has its own jobs and merges all counts that are
# still open, which more shards would do more often.
SHARDS = 2

# Occurrences that a task gathers before it counts them.
HELD_PHRASES = 1 << 19

# Cells for each phrase that reaches the threshold in the first scan, and the most there are.
CELLS_PER_PHRASE, MOST_CELLS = 32, 1 << 26

# Bytes of phrases that may be named to the driver at once; of more, their
# cells are summed by all tasks first.
NAMED_BYTES = 1 << 26

# Words whose spelling is looked up in one pass.
SPELLED_WORDS = 1 << 22

NEVER = 255

BREAKS = b".,;:!?\n\x0b\x0c\r"
SPOKEN = byte_values(b" \t" + BREAKS, True)
_BREAK = np.isin(np.arange(256), list(BREAKS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

WORDS = [f"w{k + 1}" for k in range(LONGEST)]


@dataclass
class Counts:
    """Counts of phrases of ``k`` words. words: their hashes, a row per place;
    single words have their language's in a second row, and phrases of no
    words have only that. start: the scan from which a phrase is counted.
    reached: the scan in which it reached the threshold."""

    k: int
    words: np.ndarray
    n: np.ndarray
    start: np.ndarray
    reached: np.ndarray

    def hashes(self) -> np.ndarray:
        return reduce(longer, self.words[1:max(self.k, 1)], mixed(self.words[0]))

    def pick(self, rows: np.ndarray | slice) -> Counts:
        return Counts(self.k, self.words[:, rows], self.n[rows], self.start[rows], self.reached[rows])

    def pack(self) -> bytes:
        return b"".join(x.tobytes() for x in (self.words, self.n, self.start, self.reached))

    @staticmethod
    def unpack(k: int, data: pa.Buffer) -> Counts:
        width = 2 if k == 1 else max(k, 1)
        n = len(data) // (8 * width + 10)
        ends = np.cumsum([8 * n * width, 8 * n, n, n])
        words, counts, start, reached = (np.frombuffer(data, kind, (b - a) // np.dtype(kind).itemsize, a) for kind, a, b in zip(
            ("<u8", "<i8", "u1", "u1"), np.append(0, ends), ends))
        return Counts(k, words.reshape(width, n), counts, start, reached)

    @staticmethod
    def merged(parts: list[Counts]) -> tuple[Counts, np.ndarray]:
        """One row per phrase in order of hashes, and these."""
        k = parts[0].k
        words, n, start, reached = (np.concatenate([getattr(p, x) for p in parts], axis=-1) for x in ("words", "n", "start", "reached"))
        both = Counts(k, words, n, start, reached)
        hashes = both.hashes()
        order = np.argsort(hashes)
        both, hashes = both.pick(order), hashes[order]
        first = np.flatnonzero(np.concatenate([[True], (both.words[:, 1:] != both.words[:, :-1]).any(0)]))
        return Counts(k, both.words[:, first], np.add.reduceat(both.n, first), both.start[first],
                      np.minimum.reduceat(both.reached, first)), hashes[first]


def longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return mixed(phrase * np.uint64(0x9FB21C651E98DF25) + word)


def language_hashes(langs: pa.Array) -> np.ndarray:
    names = langs.dictionary_encode()
    found = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in names.dictionary.to_pylist()]
    return np.asarray(found, np.uint64)[names.indices.to_numpy()]


def spoken_words(langs: pa.Array, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, a hash of each with its language, and the language's hash."""
    words = words_of(texts, SPOKEN)
    lang = language_hashes(langs)[words.text_of_word()]
    return words, mixed(words.hashes ^ lang), lang


def phrases_due(langs: pa.Array, texts: pa.Array, step: int, reached: np.ndarray, shards: int) -> Iterator[Counts]:
    """Occurrences of all phrases that are due in a scan, and as phrases of no
    words all words of each language."""
    words, h, lang = spoken_words(langs, texts)
    n = len(h)
    if not n:
        return
    piece = words.text_of_word() + np.cumsum(_BREAK[words.data])[words.starts]
    phrase, cell = mixed(h), np.uint64(len(reached) - 1)
    since = np.zeros(n, np.uint8)  # when the phrase of k words that begins here may be counted
    if step < shards:
        yield _ones(0, lang[None], since)
    for k in range(1, LONGEST + 1):
        due = np.flatnonzero((since <= step) & (step < since.astype(np.int64) + shards))
        if len(due):
            yield _ones(k, np.stack([h[due], lang[due]] if k == 1 else [h[due + j] for j in range(k)]), since[due])
        if k == LONGEST or n <= k:
            return
        # Both parts must have reached the threshold, within one piece of text.
        when = reached[phrase & cell]
        since = np.maximum(when[:-1], when[1:])
        since[piece[:n - k] != piece[k:]] = NEVER
        phrase = longer(phrase[:-1], h[k:])


def _ones(k: int, words: np.ndarray, start: np.ndarray) -> Counts:
    n = words.shape[1]
    return Counts(k, words, np.ones(n, np.int64), start, np.full(n, NEVER, np.uint8))


_PACKED = pa.schema([("k", pa.int32()), ("bucket", pa.int32()), ("phrases", pa.binary())])
PACKED = "k int, bucket int, phrases binary"


def _sent_on(parts: list[Counts], buckets: int) -> Iterator[pa.RecordBatch]:
    """Phrases dealt to buckets by their hashes."""
    both, hashes = Counts.merged(parts)
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    begin = np.flatnonzero(np.diff(bucket, prepend=-1))
    for a, b in zip(begin, np.append(begin[1:], len(bucket))):
        yield pa.RecordBatch.from_pylist([{"k": both.k, "bucket": int(bucket[a]), "phrases": both.pick(slice(a, b)).pack()}], _PACKED)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.Buffer]]:
    """Packed rows one by one; the phrases aren't copied."""
    for batch in batches:
        for k, bucket, data in zip(batch.column("k").to_pylist(), batch.column("bucket").to_pylist(), batch.column("phrases")):
            yield k, bucket, data.as_buffer()


def _merge_scan(batches: Iterator[pa.RecordBatch], step: int, least: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each bucket, which come in order, and tell phrases
    that are still counted from those that are done and frequent. Phrases that
    have just reached the threshold are named once more."""
    schema = _PACKED.append(pa.field("kind", pa.string()))

    def told(parts: list[Counts], bucket: int) -> Iterator[pa.RecordBatch]:
        both, _ = Counts.merged(parts)
        enough = both.n >= least
        both.reached = np.where((both.reached == NEVER) & enough, np.uint8(step), both.reached)
        done = both.start.astype(np.int64) + shards <= step + 1
        new = (both.reached == step) & (0 < both.k < LONGEST)
        for kind, rows in (("active", ~done), ("frequent", done & (enough | (both.k == 0))), ("new", new)):
            if rows.any():
                yield pa.RecordBatch.from_pylist([{"k": both.k, "bucket": bucket, "phrases": both.pick(np.flatnonzero(rows)).pack(),
                                                   "kind": kind}], schema)

    held, parts, size = None, [], 0
    for k, bucket, data in _rows(batches):
        if held != (k, bucket):
            if parts:
                yield from told(parts, held[1])
            held, parts, size = (k, bucket), [], 0
        parts.append(Counts.unpack(k, data))
        size += len(parts[-1].n)
        if size > max(HELD_PHRASES, 2 * len(parts[0].n)):
            parts = [Counts.merged(parts)[0]]
            size = len(parts[0].n)
    if parts:
        yield from told(parts, held[1])


def _discard(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that this run wrote."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def frequent_phrases(texts: DataFrame, least: int = LEAST) -> DataFrame:
    """k, w1 to w4 (hashes of the words, 0 beyond the phrase's end), lang (its
    hash, for single words) and n of all phrases that occur ``least`` times in
    a language. A phrase of no words has all words of its language as its count.

    ``texts`` has lang, text and shard, by which it should be partitioned."""
    spark, root = texts.sparkSession, scratch_path(texts.sparkSession, "phrases")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    reached, tables, active, step, last = np.full(1, NEVER, np.uint8), [], None, 0, 0

    def counter(step: int, sent: Broadcast):
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: dict[int, list[Counts]] = {}
            for batch in batches:
                for begin, end in slices(batch.column("text")):
                    own = batch.slice(begin, end - begin)
                    for found in phrases_due(own.column("lang"), own.column("text"), step, sent.value, SHARDS):
                        parts = held.setdefault(found.k, [])
                        parts.append(found)
                        if sum(len(p.n) for p in parts) > HELD_PHRASES:
                            yield from _sent_on(held.pop(found.k), buckets)
            for parts in held.values():
                yield from _sent_on(parts, buckets)
        return counted

    def cells(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for k, _, data in _rows([batch]):
            yield (Counts.unpack(k, data).hashes() & np.uint64(len(reached) - 1)).astype(np.int64)

    # A phrase that is first due in scan ``last`` is counted until ``last + SHARDS``.
    while step < last + SHARDS:
        sent = spark.sparkContext.broadcast(reached)
        found = texts.where(F.col("shard") == step % SHARDS).select("lang", "text").mapInArrow(counter(step, sent), PACKED)
        rows = found if active is None else found.unionByName(active)
        path = os.path.join(root, f"scan-{step}")
        (rows.repartition("k", "bucket").sortWithinPartitions("k", "bucket")
         .mapInArrow(partial(_merge_scan, step=step, least=least, shards=SHARDS), f"{PACKED}, kind string")
         .write.partitionBy("kind").parquet(path))
        table = spark.read.schema(f"{PACKED}, kind string").parquet(path)
        active = table.where("kind = 'active'").drop("kind")
        tables.append(table.where("kind = 'frequent'").drop("kind"))
        new = table.where("kind = 'new'").drop("kind")
        if size := new.agg(F.sum(F.octet_length("phrases").cast("long"))).first()[0]:
            if len(reached) == 1:
                reached = np.full(min(MOST_CELLS, 1 << (CELLS_PER_PHRASE * size // 26).bit_length()), NEVER, np.uint8)
            if size <= NAMED_BYTES:
                hit = np.zeros(len(reached), bool)
                for own in (c for batch in new.toArrow().to_batches() for c in cells(batch)):
                    hit[own] = True
            else:
                hit = summed_cells(new, cells, len(reached), cap=1) > 0
            reached = np.where((reached == NEVER) & hit, np.uint8(step + 1), reached)
            last = step + 1
        sent.unpersist()
        if step:
            _discard(spark, os.path.join(root, f"scan-{step - 1}", "kind=active"))
        step += 1

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, _, data in _rows(batches):
            found = Counts.unpack(k, data)
            none = np.zeros(len(found.n), np.int64)
            words = found.words.view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(none), k, np.int32)), *(pa.array(words[j] if j < k else none) for j in range(LONGEST)),
                pa.array(words[-1] if k < 2 else none), pa.array(found.n)], ["k", *WORDS, "lang", "n"])

    return reduce(DataFrame.unionAll, tables).mapInArrow(rows_of, "k int, w1 long, w2 long, w3 long, w4 long, lang long, n long")


def spellings(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """w (hash of a word and its language) and word, for the ``wanted`` w."""
    spark = texts.sparkSession

    def finder(sent: Broadcast):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            missing = sent.value
            for batch in batches:
                for begin, end in slices(batch.column("text")):
                    if not len(missing):
                        return
                    own = batch.slice(begin, end - begin)
                    words, h, _ = spoken_words(own.column("lang"), own.column("text"))
                    at = np.minimum(np.searchsorted(missing, h), len(missing) - 1)
                    here = np.flatnonzero(missing[at] == h)
                    here = here[np.unique(h[here], return_index=True)[1]]
                    spelled = [_LOWER[words.data[a:b]].tobytes().decode() for a, b in zip(words.starts[here], words.ends[here])]
                    yield pa.RecordBatch.from_arrays([pa.array(h[here].view(np.int64)), pa.array(spelled, pa.string())], ["w", "word"])
                    missing = np.setdiff1d(missing, h[here], assume_unique=True)
        return found

    turns = -(-wanted.count() // SPELLED_WORDS) or 1
    tables = []
    for k in range(turns):
        own = wanted.where(F.pmod("w", F.lit(turns)) == k).toPandas()["w"].to_numpy(np.int64)
        sent = spark.sparkContext.broadcast(np.sort(own.view(np.uint64)))
        tables.append(texts.select("lang", "text").mapInArrow(finder(sent), "w long, word string").dropDuplicates(["w"]))
    return reduce(DataFrame.unionAll, tables)


def _phrase(*words: Column | str) -> Column:
    """The columns of a phrase's key, as one struct."""
    return F.struct(*[(F.col(w) if isinstance(w, str) else w).alias(name)
                      for w, name in zip([*words, *[F.lit(0).cast("long")] * LONGEST], WORDS)])


def collocations(docs: DataFrame, least: int = LEAST, most: int = MOST) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: for each language of ``docs``
    (lang, text) the ``most`` phrases whose words belong together most.

    Phrases stand between punctuation marks and line ends; case is ignored from
    A to Z. A phrase that occurs ``a`` times is cut in two where its parts,
    which occur ``l`` and ``r`` times, speak least for it; its score is
    2000000 a / (l + r), rounded down. Phrases that mostly occur as part of a
    longer one are left out. ``n`` is the number of words in the language. A
    null lang is ``und``; a null text is an empty one. Repeated rows count each
    time. Extra columns are ignored.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "texts")
    (docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                 F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                 (F.monotonically_increasing_id() % SHARDS).alias("shard"))
     .write.partitionBy("shard").parquet(path))
    texts = spark.read.schema("lang string, text string, shard int").parquet(path)
    counts = materialize(frequent_phrases(texts, least), "phrases")
    phrases = counts.where("k > 1").select("k", *WORDS, F.col("n").alias("a"))

    # A longer phrase that has this one has a part of one word more that has it, too.
    parts = F.array(F.when(F.col("k") == 3, _phrase("w1", "w2")).otherwise(_phrase("w1", "w2", "w3")), _phrase("w2", "w3", "w4"))
    within = (phrases.where("k > 2").select("a", F.explode(parts).alias("p")).select("a", "p.*")
              .groupBy(*WORDS).agg(F.max("a").alias("most")))
    free = (phrases.join(within, WORDS, "left")
            .where("most IS NULL OR 100 * CAST(most AS DECIMAL(20)) < 80 * CAST(a AS DECIMAL(20))").drop("most"))

    cuts = F.array(*[F.struct(F.lit(k).alias("cut"), _phrase(*WORDS[:k]).alias("left"), _phrase(*WORDS[k:]).alias("right"))
                     for k in range(1, LONGEST)])
    cut = free.select(*WORDS, "a", F.explode(F.slice(cuts, F.lit(1), F.col("k") - 1)).alias("c")).select(*WORDS, "a", "c.*")
    known = counts.where("k > 0").select(_phrase(*WORDS).alias("part"), "n")
    langs = counts.where("k = 1").select("w1", "lang")
    scored = (cut.join(known.select(F.col("part").alias("left"), F.col("n").alias("l")), "left")
              .join(known.select(F.col("part").alias("right"), F.col("n").alias("r")), "right")
              .withColumn("score", F.expr("(2000000 * CAST(a AS DECIMAL(20))) DIV (CAST(l AS DECIMAL(20)) + r)"))
              .groupBy(*WORDS, "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("s"))
              .join(langs, "w1").select("lang", *WORDS, "a", "s.score", "s.l", "s.r"))
    first = materialize(best_rows(scored, "lang", "w2", [F.desc("score"), F.desc("a")], most, ties=True).drop("rank"), "best")

    placed = first.select(*WORDS, F.posexplode(F.array(*WORDS)).alias("place", "w")).where("w <> 0")
    spelled = (placed.join(spellings(texts, placed.select("w").distinct()), "w")
               .groupBy(*WORDS).agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
               .select(*WORDS, F.array_join("words.word", " ").alias("phrase")))
    best = best_rows(first.join(spelled, WORDS), "lang", "phrase", [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    names = texts.select("lang").distinct().mapInArrow(_named_languages, "lang long, name string")
    return best.join(counts.where("k = 0").select("lang", "n"), "lang").join(names, "lang").select(
        F.col("name").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _named_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(language_hashes(batch.column("lang")).view(np.int64)), batch.column("lang")],
                                         ["lang", "name"])


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language in the documents whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
