"""Near-duplicate documents by Order MinHash.

A document's words form overlapping runs of five. Each run is labelled with
how often it occurred before, so that no two are equal within one text. For
each of several hash functions the smallest few labelled runs are taken, in
the order in which they stand in the text, and hashed together: two texts
agree on such a sample when they share its runs and keep their order, which
is likely only for texts a few edits apart.

Documents that agree on a sample are compared by aligning their runs. Within
a sample's group, documents are sorted by their other samples, and each is
compared with the group's first one and with its nearest neighbours, never
with all. Links that pass the alignment then join documents into classes.

That finds most links at little cost. The rest, between documents of
different classes, are found exactly by prefix filtering: if all runs are
brought into one order, two texts that are similar enough share one of the
first fifth of their runs. Common runs come last in this order. Texts of
different classes that share such a run are compared by bitmaps that bound
their similarity from above. Texts that may be similar enough, directly or
by way of others, form a cluster. Its texts meet in one task, which aligns
them and tells only which classes belong together.

No step writes all pairs of a group: a task keeps track of what it has joined
and passes on at most one link per member.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.llm.sketches import summed_cells
from twinseek.llm.words import Words, mixed, slices, windows, words_of
from twinseek.operators.components import connected_components
from twinseek.session import broadcast_if_small, materialize
from twinseek.sources.tables import read_table

RUN = 5
SIMILARITY = 0.8
SAMPLES = 12
PER_SAMPLE = 3
NEIGHBOURS = 3

# Most ids that are sent to every task when texts are looked up (8 MB).
MAX_SENT_IDS = 1_000_000

# Cells for the counts of all runs, which put common runs last. They change the
# order of runs only, not which links are found.
CELLS = 1 << 22

# Bits in the smallest bitmap of a text's runs.
BITS = 1024

# Texts with the same run that one task compares with each other, and bytes
# of texts of one cluster that one task aligns.
MEMBERS = 4096
CLUSTER_BYTES = 1 << 24

_TOP = np.iinfo(np.uint64).max
_SKETCH = pa.schema([("doc_id", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("n_words", pa.int64()),
                     ("samples", pa.list_(pa.int64()))])
_PREFIX = pa.schema([("id", pa.int64()), ("n_runs", pa.int64()), ("bitmap", pa.binary()), ("runs", pa.list_(pa.int64()))])
_LINK = pa.schema([("id_a", pa.int64()), ("id_b", pa.int64())])
_CLASSES = pa.schema([("class_a", pa.int64()), ("class_b", pa.int64())])
_PAIR = pa.schema([("id_a", pa.int64()), ("id_b", pa.int64()), ("sample", pa.int64())])


def labelled_runs(words: Words, size: int = RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each run with its occurrence number, its text, and its place there."""
    runs, at = windows(words, size)
    text = words.text_of_word()[at]
    own = mixed(runs ^ mixed(text.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = own[order][1:] != own[order][:-1]
    begin = np.flatnonzero(new)
    nth = np.empty(len(order), np.uint64)
    nth[order] = np.arange(len(order)) - np.repeat(begin, np.diff(np.append(begin, len(order))))
    return mixed(runs + nth * np.uint64(0xC2B2AE3D27D4EB4F)), text, at - words.first[text]


def ordered_samples(words: Words, n_samples: int = SAMPLES, per_sample: int = PER_SAMPLE) -> np.ndarray:
    """One row per text: hashes of its smallest labelled runs in text order.
    Texts without runs get zeros."""
    runs, text, _ = labelled_runs(words)
    out = np.zeros((len(words.first) - 1, n_samples), np.uint64)
    if not len(runs):
        return out
    own = np.flatnonzero(np.diff(text, prepend=-1))
    count = np.diff(np.append(own, len(runs)))
    for k in range(n_samples):
        v = mixed(runs, 11 + k)
        places, chosen = [], []
        for _ in range(per_sample):
            least = np.minimum.reduceat(v, own)
            at = np.flatnonzero((v == np.repeat(least, count)) & (v != _TOP))
            place = np.full(len(own), len(runs))
            place[np.searchsorted(own, at, "right") - 1] = at
            places.append(place)
            chosen.append(least)
            v[at] = _TOP
        order = np.argsort(np.stack(places), axis=0, kind="stable")
        chosen = np.take_along_axis(np.stack(chosen), order, 0)
        key = np.full(len(own), k + 1, np.uint64)
        for part in chosen:
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + part)
        out[text[own], k] = key
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, ids = batch.column("text"), batch.column("doc_id")
        for begin, end in slices(texts):
            words = words_of(texts.slice(begin, end - begin))
            n = np.diff(words.first)
            place = (np.arange(len(words.hashes)) - np.repeat(words.first[:-1], n)).astype(np.uint64)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(words.hashes + mixed(place, s)))]) for s in (1, 2)]
            a, b = ((s[words.first[1:]] - s[words.first[:-1]]).view(np.int64) for s in sums)
            samples = ordered_samples(words).view(np.int64)
            rows = np.where(n >= RUN, SAMPLES, 0)
            yield pa.RecordBatch.from_arrays([
                ids.slice(begin, end - begin), pa.array(a), pa.array(b), pa.array(n),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(rows)]).astype(np.int32),
                                         samples[n >= RUN].ravel())], schema=_SKETCH)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs to compare, from rows in order of sample; the first and last
    sample of the partition also come with one id, as they may go on in the
    partitions beside it."""
    keys, ids, leaders = (np.empty(0, np.int64) for _ in range(3))
    first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.concatenate([keys, batch.column("sample").to_numpy()])
        ids = np.concatenate([ids, batch.column("id").to_numpy()])
        old = len(leaders)
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(new)
        now = ids[starts][np.cumsum(new) - 1]
        if old:
            now[keys == keys[old - 1]] = leaders[-1]
        leaders = now
        first = first or (keys[0], leaders[0])
        pairs = [(leaders[old:], ids[old:])]
        for back in range(1, NEIGHBOURS + 1):
            at = np.arange(max(old, back), len(keys))
            at = at[keys[at] == keys[at - back]]
            pairs.append((ids[at - back], ids[at]))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        pair = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1]), pa.nulls(pair.shape[1], pa.int64())], schema=_PAIR)
        keys, ids, leaders = keys[-NEIGHBOURS:], ids[-NEIGHBOURS:], leaders[-NEIGHBOURS:]
    if first:
        yield pa.RecordBatch.from_pydict({"id_a": [first[1], leaders[-1]], "id_b": [None, None],
                                          "sample": [first[0], keys[-1]]}, _PAIR)


def _longest_chain(places: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    if len(places) < 2 or (np.diff(places) > 0).all():
        return len(places)
    tails: list[int] = []
    for p in places.tolist():
        k = bisect_left(tails, p)
        tails[k:k + 1] = [p]
    return len(tails)


def aligned_similarity(left: pa.Array, right: pa.Array, least: float = SIMILARITY) -> np.ndarray:
    """Share of labelled runs that two texts have in common and in the same
    order, for each pair of texts; 0 where it can't reach ``least``.

    The alignment is the longest chain of common runs, looked for within a
    band: a run whose place differs by more than the number of unmatched runs
    that ``least`` allows can't be part of a good enough one.
    """
    (ra, ta, pa_), (rb, tb, pb) = (labelled_runs(words_of(t)) for t in (left, right))
    na, nb = (np.bincount(t, minlength=len(left)) for t in (ta, tb))
    ka, kb = (r ^ mixed(t.astype(np.uint64), 5) for r, t in ((ra, ta), (rb, tb)))
    _, ia, ib = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
    band = ((na + nb) * (1 - least) / (1 + least)).astype(np.int64) + 1
    near = np.abs(pa_[ia] - pb[ib]) <= band[ta[ia]]
    ia, ib = ia[near], ib[near]
    order = np.argsort(ia)
    text, place = ta[ia][order], pb[ib][order]
    common = np.bincount(text, minlength=len(left))
    total = np.maximum(na + nb, 1)
    begin = np.concatenate([[0], np.cumsum(common)])
    out = np.zeros(len(left))
    for k in np.flatnonzero(common / (total - common) >= least):
        chain = _longest_chain(place[begin[k]:begin[k + 1]])
        out[k] = chain / (total[k] - chain)
    return np.where(out >= least, out, 0.0)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch.column("text_a"), batch.column("text_b")
        keep = [aligned_similarity(a.slice(begin, end - begin), b.slice(begin, end - begin)) > 0
                for begin, end in slices(a)]
        if keep:
            yield batch.select(["id_a", "id_b"]).filter(pa.array(np.concatenate(keep)))


def run_cells(runs: np.ndarray) -> np.ndarray:
    return (mixed(runs, 3) & np.uint64(CELLS - 1)).astype(np.int64)


def run_bitmaps(runs: np.ndarray, text: np.ndarray, n: np.ndarray) -> list[bytes]:
    """For each text the parities of its runs by hash, in at least as many
    bits as it has runs, so that unlike texts of any length differ widely."""
    size = np.maximum(BITS, 1 << np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(size)])
    at = first[text] + (mixed(runs, 4) & (size[text] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(at, minlength=first[-1]) & 1).astype(np.uint8))
    return [packed[begin:end].tobytes() for begin, end in zip(first[:-1] // 8, first[1:] // 8)]


def run_prefixes(words: Words, level: np.ndarray, least: float = SIMILARITY) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """For each text the number of its labelled runs and their bitmap, then
    the runs of all prefixes and how many each text has.

    Two texts with a similarity of ``least`` share at least that part of
    either one's runs, so the first run that they share has no more than the
    rest before it.
    """
    runs, text, _ = labelled_runs(words)
    n = np.bincount(text, minlength=len(words.first) - 1)
    size = np.where(n > 0, n - np.ceil(least * n - 1e-9).astype(np.int64) + 1, 0)
    order = np.lexsort((runs, level[run_cells(runs)], text))
    place = np.arange(len(runs)) - np.repeat(np.cumsum(n) - n, n)
    return n, run_bitmaps(runs, text, n), runs[order][place < size[text]], size


class Bitmaps:
    """Compares bitmaps whose sizes differ by a factor of two at most: the
    halves of the larger one, combined, are the smaller one of the same text."""

    def __init__(self, stored: list[bytes]):
        self.size = np.array([len(s) for s in stored], np.int64)
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in np.unique(self.size).tolist():
            own, larger = (np.flatnonzero(self.size == s) for s in (size, 2 * size))
            rows = np.frombuffer(b"".join([stored[k] for k in own]), np.uint64).reshape(len(own), -1)
            halves = np.frombuffer(b"".join([stored[k] for k in larger]), np.uint64).reshape(len(larger), 2, rows.shape[1])
            place = np.full(len(stored), -1)
            place[np.concatenate([own, larger])] = np.arange(len(own) + len(larger))
            self.tables[size] = place, np.concatenate([rows, halves[:, 0] ^ halves[:, 1]])

    def differing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of bits that differ, for each pair. Runs that only one text
        has flip bits, so at least as many runs differ."""
        size = np.minimum(self.size[a], self.size[b])
        out = np.zeros(len(a), np.int64)
        for s in np.unique(size).tolist():
            place, table = self.tables[s]
            k = np.flatnonzero(size == s)
            out[k] = np.bitwise_count(table[place[a[k]]] ^ table[place[b[k]]]).sum(1, dtype=np.int64)
        return out


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[k] and b[k] in turn, and tell which pairs joined two.
    Each place of ``label`` holds the first place of its set, before and after."""
    def first(k: int) -> int:
        while label[k] != k:
            label[k] = k = label[label[k]]
        return k

    joined = np.zeros(len(a), bool)
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = first(x), first(y)
        if x != y:
            label[max(x, y)] = min(x, y)
            joined[k] = True
    if joined.any():
        while (label[label] != label).any():
            label[:] = label[label]
    return joined


def _whole_groups(batches: Iterator[pa.RecordBatch], names: tuple[str, ...]) -> Iterator[pa.Table]:
    """Rows that come in order of ``names``, cut only between groups."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = [batch.column(c).to_numpy() for c in names]
        other = np.flatnonzero(np.any([k != k[-1] for k in key], axis=0))
        whole = int(other[-1]) + 1 if len(other) else 0
        if whole or (kept and any(kept[-1].column(c)[-1].as_py() != k[0] for c, k in zip(names, key))):
            yield pa.Table.from_batches([*kept, batch.slice(0, whole)])
            kept = []
        kept.append(batch.slice(whole))
    if kept:
        yield pa.Table.from_batches(kept)


def _joining_pairs(rows: pa.Table, key: str, n: np.ndarray, bitmaps: Bitmaps, label: np.ndarray,
                   alike: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group that are similar enough and join two sets of
    ``label``. Without ``alike``, all that the bitmaps don't rule out are."""
    group, low, high, block, classes = (rows.column(c).to_numpy() for c in (key, "low", "high", "block", "class_id"))
    new = np.ones(len(group), bool)
    new[1:] = (group[1:] != group[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    begin = np.flatnonzero(new)
    place = np.arange(len(group)) - np.repeat(begin, np.diff(np.append(begin, len(group))))
    at, back = np.flatnonzero(place >= 1), 1
    while len(at):
        a, b = at - back, at
        most = (n[a] + n[b]) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9
        able = ((label[a] != label[b]) & (classes[a] != classes[b]) & (np.abs(n[a] - n[b]) <= most)
                & ((low[a] == high[a]) | (block[a] != block[b])))
        a, b, most = a[able], b[able], most[able]
        close = bitmaps.differing(a, b) <= most
        a, b = a[close], b[close]
        if alike and len(a):
            good = alike(a, b)
            a, b = a[good], b[good]
        joined = join_labels(label, a, b)
        yield a[joined], b[joined]
        back += 1
        at = at[place[at] >= back]


def _close_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join all texts which share a run in their prefixes and may
    be similar enough, from rows in order of run and blocks."""
    for rows in _whole_groups(batches, ("run", "low", "high")):
        ids = rows.column("id").to_numpy()
        bitmaps = Bitmaps(rows.column("bitmap").to_pylist())
        for a, b in _joining_pairs(rows, "run", rows.column("n_runs").to_numpy(), bitmaps, np.arange(len(ids))):
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], schema=_LINK)


def _joined_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join all classes with texts that align, from rows in order
    of cluster and blocks."""
    for rows in _whole_groups(batches, ("cluster", "low", "high")):
        texts = rows.column("text").combine_chunks()
        counts, stored = [], []
        for begin, end in slices(texts):
            runs, text, _ = labelled_runs(words_of(texts.slice(begin, end - begin)))
            counts.append(np.bincount(text, minlength=end - begin))
            stored += run_bitmaps(runs, text, counts[-1])

        def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            left, right = texts.take(pa.array(a)), texts.take(pa.array(b))
            return np.concatenate([aligned_similarity(left.slice(begin, end - begin), right.slice(begin, end - begin)) > 0
                                   for begin, end in slices(left)])

        classes = rows.column("class_id").to_numpy()
        _, first, nth = np.unique(classes, return_index=True, return_inverse=True)
        for a, b in _joining_pairs(rows, "cluster", np.concatenate(counts), Bitmaps(stored), first[nth], alike):
            yield pa.RecordBatch.from_arrays([pa.array(classes[a]), pa.array(classes[b])], schema=_CLASSES)


def _dealt(members: DataFrame, key: str) -> DataFrame:
    """Deal the members of each ``key`` to its n_blocks blocks and bring each
    two blocks together, in order."""
    block = F.pmod(F.xxhash64("id"), F.col("n_blocks"))
    return (members.withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other", "n_blocks")
            .repartition(key, "low", "high").sortWithinPartitions(key, "low", "high"))


def _clusters(source: DataFrame, classes: DataFrame) -> DataFrame:
    """(id, cluster) of documents that may be similar enough to one of another
    class; two such documents are in one cluster. ``classes`` has the id and
    class_id of one document for each text."""
    spark = source.sparkSession

    def counted(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for begin, end in slices(batch.column("text")):
            yield run_cells(labelled_runs(words_of(batch.column("text").slice(begin, end - begin)))[0])

    counts = summed_cells(source.select("text"), counted, CELLS)
    level = spark.sparkContext.broadcast(np.log2(counts + 1).astype(np.uint8))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                n, bitmaps, runs, size = run_prefixes(words_of(batch.column("text").slice(begin, end - begin)), level.value)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(begin, end - begin), pa.array(n), pa.array(bitmaps, pa.binary()),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(size)]).astype(np.int32), runs.view(np.int64))],
                    schema=_PREFIX)

    known = materialize(source.where("doc_id IS NOT NULL")
                        .mapInArrow(prefixes, "id long, n_runs long, bitmap binary, runs array<long>").where("n_runs > 0")
                        .join(broadcast_if_small(classes, MAX_SENT_IDS), "id"), "prefixes")
    # Only runs that more than one class has can lead to a new link.
    shared = materialize(known.select(F.explode("runs").alias("run"), "class_id").groupBy("run").agg(
        F.count(F.lit(1)).alias("n"), F.min("class_id").alias("first"), F.max("class_id").alias("last"))
        .where("first < last").select("run", F.ceil(F.col("n") / MEMBERS).cast("long").alias("n_blocks")), "runs")
    members = (known.select("id", F.explode("runs").alias("run")).join(broadcast_if_small(shared, MAX_SENT_IDS), "run")
               .join(known.drop("runs"), "id"))
    close = _dealt(members, "run").mapInArrow(_close_members, "id_a long, id_b long")
    return connected_components(close).select("id", F.col("group_id").alias("cluster"))


def _links_across(source: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of classes that join all classes with texts that align."""
    clusters = materialize(_clusters(source, classes).join(classes, "id"), "clusters")
    texts = materialize(source.withColumnRenamed("doc_id", "id").join(broadcast_if_small(clusters, MAX_SENT_IDS), "id"), "texts")
    sizes = texts.groupBy("cluster").agg(
        F.ceil((F.sum(F.octet_length("text")) + 1) / CLUSTER_BYTES).cast("long").alias("n_blocks"))
    return (_dealt(texts.join(sizes, "cluster"), "cluster")
            .select("cluster", "low", "high", "block", "class_id", "text")
            .mapInArrow(_joined_classes, "class_a long, class_b long"))


def _links(source: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose texts align."""
    ids = pairs.select(F.explode(F.array("id_a", "id_b")).alias("doc_id")).distinct()
    wanted = materialize(source.join(broadcast_if_small(ids, MAX_SENT_IDS), "doc_id", "left_semi"), "texts")
    return (pairs.join(wanted.select(F.col("doc_id").alias("id_a"), F.col("text").alias("text_a")), "id_a")
            .join(wanted.select(F.col("doc_id").alias("id_b"), F.col("text").alias("text_b")), "id_b")
            .mapInArrow(_verified, "id_a long, id_b long"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id of every row of ``docs`` (doc_id, text).

    Documents whose runs of five words align to a similarity of 0.8 or more
    are linked, and linked documents share a class, named by its smallest
    doc_id. Words ignore ASCII case and punctuation. Texts with the same
    words are copies and always share a class; that is the only way for texts
    of one to four words. Texts without words, null ones too, are alone. Rows
    with a null doc_id can't be named: they get a null class_id, unless a
    copy has an id. Rows that share a doc_id count as one document. Extra
    columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(source.mapInArrow(
        _sketches, "doc_id long, a long, b long, n_words long, samples array<long>"), "sketches")
    texts = materialize(sketches.where("n_words > 0").groupBy("a", "b").agg(
        F.min("doc_id").alias("id"), F.min("samples").alias("samples")), "texts")

    # The samples that follow in the sketch sort documents within a group.
    turn = F.transform(F.sequence(F.lit(1), F.lit(SAMPLES)), lambda k: F.struct(
        F.element_at("samples", k).alias("sample"),
        F.element_at("samples", k % SAMPLES + 1).alias("next"),
        F.element_at("samples", (k + 1) % SAMPLES + 1).alias("after")))
    rows = (texts.where("id IS NOT NULL AND size(samples) > 0")
            .select("id", F.explode(turn).alias("s")).select("id", "s.*"))
    found = materialize(rows.repartitionByRange("sample", "next", "after", "id")
                        .sortWithinPartitions("sample", "next", "after", "id")
                        .mapInArrow(_neighbours, "id_a long, id_b long, sample long"), "pairs")
    across = (found.where("id_b IS NULL").groupBy("sample").agg(F.sort_array(F.collect_set("id_a")).alias("ids"))
              .select(F.explode(F.arrays_zip(F.expr("slice(ids, 1, size(ids) - 1)").alias("id_a"),
                                             F.expr("slice(ids, 2, size(ids))").alias("id_b"))).alias("p")).select("p.*")
              .where("id_b IS NOT NULL"))
    pairs = materialize(found.where("id_b IS NOT NULL").select("id_a", "id_b").unionByName(across).distinct(), "pairs")

    groups = connected_components(_links(source, pairs)).select("id", F.col("group_id").alias("class_id"))

    classes = materialize(texts.where("id IS NOT NULL").select("id").distinct().join(groups, "id", "left")
                          .select("id", F.coalesce("class_id", "id").alias("class_id")), "classes")
    joined = (connected_components(_links_across(source, classes), "class_a", "class_b")
              .select(F.col("id").alias("class_id"), "group_id"))
    final = classes.join(joined, "class_id", "left").select("id", F.coalesce("group_id", "class_id").alias("class_id"))

    named = texts.select("a", "b", "id").join(final, "id", "left").select("a", "b", "class_id")
    return (sketches.select("doc_id", "a", "b").join(named, ["a", "b"], "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
