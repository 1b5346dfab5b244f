"""Ranked search of a corpus by the words of many queries at once.

The corpus is scanned once for the words of all queries. The documents of a
block are then searched query by query. Bitmaps tell which of a query's terms
each document has, and documents with the same terms form one group. No
document of a group can score more than the sum of its terms' best scores in
the block, so groups are scored from the highest such sum down, until the next
one can't reach the best documents already found. The rest is never scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.llm.ranking import best_rows
from twinseek.llm.words import PLAIN, slices, words_of
from twinseek.session import materialize
from twinseek.sources.tables import read_table

MOST = 50

# Query terms searched for together; more are taken in turn.
SLICE_TERMS = 1 << 21

# Documents scored before the first look at what is left.
FIRST_SCORED = 128

# Cells of the largest bitmap: a query's terms times the documents of a block.
BITMAP_CELLS = 1 << 27

_TERM = pa.schema([("item", pa.int64()), ("term", pa.int64())])
_FOUND = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each term of each item."""
    for batch in batches:
        for begin, end in slices(batch.column("text")):
            words = words_of(batch.column("text").slice(begin, end - begin), PLAIN)
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(words.text_of_word() + begin)),
                                              pa.array(words.hashes.view(np.int64))], schema=_TERM)


def postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each text its number of words; then text, term and count of each
    of the sorted ``terms`` in it, by text and term."""
    words = words_of(texts, PLAIN)
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = terms[at] == words.hashes
    pairs, counts = np.unique(words.text_of_word()[known] * len(terms) + at[known], return_counts=True)
    return np.diff(words.first), pairs // len(terms), pairs % len(terms), counts


class Block:
    """Scores of query terms in some documents, by document and by term."""

    def __init__(self, doc_ids: np.ndarray, first: np.ndarray, terms: np.ndarray, scores: np.ndarray, n_terms: int):
        self.doc_ids, self.first, self.terms, self.scores = doc_ids, first, terms, scores
        order = np.argsort(terms, kind="stable")
        self.docs = np.repeat(np.arange(len(doc_ids)), np.diff(first))[order]
        self.begin = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.best = np.zeros(n_terms, np.int64)
        full = np.flatnonzero(np.diff(self.begin))
        if len(full):
            self.best[full] = np.maximum.reduceat(scores[order], self.begin[full])

    def groups(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents that may score ``least``, sorted by which of ``terms``
        they have, then where each group begins and the most it can score."""
        terms = terms[np.argsort(-self.best[terms], kind="stable")]
        terms = terms[self.best[terms] > 0]
        # A document needs one of the terms before those that together fall short.
        needed = np.cumsum(self.best[terms][::-1])[::-1] >= least
        lists = [self.docs[self.begin[t]:self.begin[t + 1]] for t in terms]
        bits = np.zeros((-(-len(terms) // 64) * 64, len(self.doc_ids)), bool)
        for row, own in zip(bits, lists):
            row[own] = True
        docs = np.flatnonzero(bits[:len(terms)][needed].any(0))
        if not len(docs):
            return docs, docs, docs
        masks = np.ascontiguousarray(np.packbits(bits[:, docs], axis=0).T).view(np.uint64)
        order = np.lexsort(masks.T)
        masks, docs = masks[order], docs[order]
        begin = np.flatnonzero(np.concatenate([[True], (masks[1:] != masks[:-1]).any(1)]))
        return docs, begin, self.best[terms] @ bits[:len(terms), docs[begin]]

    def score(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Sum of the scores of the ``wanted`` terms in each document."""
        n = self.first[docs + 1] - self.first[docs]
        total = np.cumsum(n)
        at = np.repeat(self.first[docs] - total + n, n) + np.arange(total[-1])
        sums = np.concatenate([[0], np.cumsum(np.where(wanted[self.terms[at]], self.scores[at], 0))])
        return sums[total] - sums[total - n]


def search_block(block: Block, terms: np.ndarray, wanted: np.ndarray, best: tuple[np.ndarray, np.ndarray],
                 most: int) -> tuple[np.ndarray, np.ndarray]:
    """The best scores and their documents, given those found before. Both
    are in order: highest first, equal ones by ascending id."""
    scores, ids = best
    least = int(scores[-1]) if len(scores) == most else 1
    docs, begin, bounds = block.groups(terms, least)
    if not len(docs):
        return best
    end = np.append(begin[1:], len(docs))
    order = np.argsort(-bounds, kind="stable")
    taken, step = 0, FIRST_SCORED
    while taken < len(order) and bounds[order[taken]] >= least:
        able = int(np.searchsorted(-bounds[order], -least, "right"))
        sizes = np.cumsum(end[order[taken:able]] - begin[order[taken:able]])
        stop = taken + int(np.searchsorted(sizes, step)) + 1
        own = np.concatenate([docs[begin[g]:end[g]] for g in order[taken:min(stop, able)]])
        found = block.score(own, wanted)
        own, found = own[found >= least], found[found >= least]
        scores, ids = np.concatenate([scores, found]), np.concatenate([ids, block.doc_ids[own]])
        keep = np.lexsort((ids, -scores))[:most]
        scores, ids = scores[keep], ids[keep]
        least = int(scores[-1]) if len(scores) == most else 1
        taken, step = stop, step * 4
    return scores, ids


def _ranked_slice(docs: DataFrame, items: DataFrame, most: int) -> DataFrame:
    """item, doc_id and score: for each item the best documents of each task."""
    spark = docs.sparkSession
    # At most about SLICE_TERMS terms.
    rows = items.collect()
    known = np.unique(np.concatenate([np.asarray(r.terms, np.int64).view(np.uint64) for r in rows]))
    own_terms = [np.searchsorted(known, np.asarray(r.terms, np.int64).view(np.uint64)) for r in rows]
    sent = spark.sparkContext.broadcast((known, [r.item for r in rows], own_terms))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = sent.value[0]
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                n, text, term, count = postings(batch.column("text").slice(begin, end - begin), terms)
                edges = pa.array(np.searchsorted(text, np.arange(end - begin + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(begin, end - begin), pa.array(n),
                    pa.ListArray.from_arrays(edges, pa.array(term.astype(np.int32))),
                    pa.ListArray.from_arrays(edges, pa.array(count.astype(np.int32)))], ["doc_id", "n", "terms", "counts"])

    index = materialize(docs.mapInArrow(indexed, "doc_id long, n long, terms array<int>, counts array<int>")
                        .where("n > 0"), "postings")
    n_docs, n_words = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(known), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        df[r.term] = r["count"]
    weight = np.asarray([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    weights = spark.sparkContext.broadcast(weight)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, names, own = sent.value
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(names)
        wanted = np.zeros(len(terms), bool)
        size = max(BITMAP_CELLS // (64 + max(map(len, own))), 1)
        for batch in (b.slice(at, size) for b in batches for at in range(0, b.num_rows, size)):
            first = batch.column("terms").offsets.to_numpy().astype(np.int64)
            first -= first[0]
            term, count = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            length = 50 + (50 * batch.column("n").to_numpy() * n_docs) // n_words
            scores = weights.value[term] * ((1_000_000_000 * count) // (1000 * count + 20 * np.repeat(length, np.diff(first))))
            block = Block(batch.column("doc_id").to_numpy(), first, term, scores, len(terms))
            for k, item in enumerate(own):
                wanted[item] = True
                best[k] = search_block(block, item, wanted, best[k], most)
                wanted[item] = False
        for name, (scores, ids) in zip(names, best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), name)), pa.array(ids), pa.array(scores)],
                                                 schema=_FOUND)

    return index.where("doc_id IS NOT NULL").mapInArrow(searched, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = MOST) -> DataFrame:
    """item_id, rank (from 1), doc_id and score: the ``most`` documents of
    ``docs`` (doc_id, text) that score highest, above 0, for each of ``items``
    (item_id, text); equal scores by ascending doc_id.

    Terms are runs of letters and digits, whose case is ignored from A to Z.
    A rare term weighs more, further occurrences add less and less, and long
    documents count for less; all in whole numbers, so that scores don't depend
    on the order of additions. A null text has no terms. Documents without a
    doc_id count for the weights but aren't listed; rows that share one are
    ranked one by one. Items that share an item_id, or have none, are searched
    as one with all their terms. Extra columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ids = materialize(items.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    named = items.select("item_id", F.col("text").cast("string").alias("text")).join(
        ids.withColumnRenamed("item_id", "_id"), F.col("item_id").eqNullSafe(F.col("_id")))
    own = materialize(named.select("item", "text").mapInArrow(item_terms, "item long, term long")
                      .groupBy("item").agg(F.collect_set("term").alias("terms")), "item-terms")
    total = own.agg(F.sum(F.size("terms"))).first()[0]
    if not total:
        return ids.select("item_id", F.lit(1).alias("rank"), F.lit(1).cast("long").alias("doc_id"),
                          F.lit(1).cast("long").alias("score")).where("false")
    turns = -(-total // SLICE_TERMS)
    found = reduce(DataFrame.unionAll, [
        _ranked_slice(docs, own.where(F.pmod(F.xxhash64("item"), F.lit(turns)) == k), most) for k in range(turns)])
    best = best_rows(found, "item", "doc_id", [F.desc("score"), F.asc("doc_id")], most)
    return best.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item the 50 documents whose words are most like its own."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
