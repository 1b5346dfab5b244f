"""Verdicts on URLs from rules and from the words in their hosts and paths.

Where no rule fits, a multinomial naive Bayes model decides. Host names run
words together, so each part of a host is first split into the words that
make it likeliest under a unigram model, by the Viterbi method. Each word
counts once for a host, however many pages that has, in arrays of fixed size,
which all tasks share. Hosts with a telling word serve as examples of unwanted ones; the model learns from
them what other words go with those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.llm.sketches import summed_cells
from twinseek.llm.words import BASE, INVERSE, PLAIN, Words, mixed, powers, slices, words_of
from twinseek.sources.tables import read_table

# (verdict, host and path): a rule holds for the host and all below it.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

# Words that mark a host as unwanted when the model is trained.
TELLING_WORDS = ("casino", "poker", "slots", "bets", "betting", "pills", "viagra", "porn", "xxx", "ads", "adserver", "spam")

CELLS = 1 << 20

# Longest word looked for, and longest part of a host name (the limit of DNS);
# longer parts stay whole.
LONGEST_WORD, LONGEST_PART = 20, 63

_HELD = pa.schema([("host", pa.int64()), ("cell", pa.int64())])
_RESULT = pa.schema([("page_id", pa.int64()), ("host", pa.string()), ("path", pa.string()),
                     ("host_words", pa.string()), ("block_score", pa.float64())])


def url_host(url: Column) -> Column:
    """The host, with A to Z in small letters; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for what, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def word_cells(hashes: np.ndarray) -> np.ndarray:
    return (mixed(hashes, 61) & np.uint64(CELLS - 1)).astype(np.int64)


def _held_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of the words that each host has in its name and its paths. Those
    that show a word to stand alone, in a path or as a top-level name, come
    once more, with CELLS added. Paths that repeat a part of their own host's
    name say nothing about it."""
    for batch in batches:
        for begin, end in slices(batch.column("host")):
            host, path = (words_of(batch.column(c).slice(begin, end - begin)) for c in ("host", "path"))
            of_host, of_path = host.text_of_word(), path.text_of_word()
            keys = np.zeros(end - begin, np.uint64)
            np.add.at(keys, of_host, mixed(host.hashes + (np.arange(len(of_host)) - host.first[of_host]).astype(np.uint64), 62))
            own, there = (mixed(h + mixed(t.astype(np.uint64), 63)) for h, t in ((host.hashes, of_host), (path.hashes, of_path)))
            new = ~np.isin(there, own)
            last = np.arange(len(of_host)) == host.first[of_host + 1] - 1
            alone = word_cells(np.concatenate([host.hashes[last], path.hashes[new]]))
            owner = np.concatenate([of_host[last], of_path[new]])
            pairs = np.stack([keys.view(np.int64)[np.concatenate([of_host, owner, owner])],
                              np.concatenate([word_cells(host.hashes), alone, alone + CELLS])])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(pairs, axis=1)], schema=_HELD)


def split_parts(words: Words, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Likeliest words of each part: the part's index, and begin and end of
    each word in ``words.data``, in order. ``counts`` has a row for all words
    and one for those that stand alone."""
    none = np.empty(0, np.int64)
    if not len(words.hashes):
        return none, none, none
    total = np.log(counts[0].sum() + 1.0)
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(PLAIN[words.data] * powers(BASE, len(words.data)), out=sums[1:])
    inverse = powers(INVERSE, len(words.data) + 1)
    _, one, each = np.unique(words.hashes, return_index=True, return_inverse=True)
    start, length = words.starts[one], (words.ends - words.starts)[one]
    short = np.where(length <= LONGEST_PART, length, 0)
    cost = np.full((len(one), short.max() + 1), np.inf)
    cost[:, 0] = 0
    step = np.zeros(cost.shape, np.int64)
    for end in range(1, cost.shape[1]):
        rows = np.flatnonzero(short >= end)
        for size in range(1, min(end, LONGEST_WORD) + 1):
            at = start[rows] + end - size
            # That a part occurs in host names doesn't make it one word.
            n = counts[(short[rows] == size).astype(np.int64), word_cells(mixed((sums[at + size] - sums[at]) * inverse[at]))]
            # An unseen word is ten times less likely with every letter.
            own = total - np.where(n > 0, np.log(np.maximum(n, 1)), -size * np.log(10.0))
            better = cost[rows, end - size] + own < cost[rows, end]
            cost[rows[better], end] = (cost[rows, end - size] + own)[better]
            step[rows[better], end] = size
    part, begin, finish = [np.flatnonzero(short == 0)], [start[short == 0]], [(start + length)[short == 0]]
    left = short.copy()
    while (rows := np.flatnonzero(left > 0)).size:
        size = step[rows, left[rows]]
        part.append(rows)
        finish.append(start[rows] + left[rows])
        begin.append(finish[-1] - size)
        left[rows] -= size
    part, begin, finish = (np.concatenate(x) for x in (part, begin, finish))
    order = np.lexsort((begin, part))
    part, begin, finish = part[order], begin[order], finish[order]
    # Back from distinct parts to all.
    first, count = np.searchsorted(part, np.arange(len(one))), np.bincount(part, minlength=len(one))
    many = count[each]
    inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    own = np.repeat(first[each], many) + inner
    shift = np.repeat(words.starts - start[each], many)
    return np.repeat(np.arange(len(each)), many), begin[own] + shift, finish[own] + shift


def url_words(hosts: pa.Array, paths: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Cells of all words of each URL that don't begin with a digit, their
    URLs, and each host's words as text."""
    host, path = words_of(hosts), words_of(paths)
    part, begin, end = split_parts(host, counts)
    owner = host.text_of_word()[part]
    sums = np.zeros(len(host.data) + 1, np.uint64)
    np.cumsum(PLAIN[host.data] * powers(BASE, len(host.data)), out=sums[1:])
    hashes = mixed((sums[end] - sums[begin]) * powers(INVERSE, len(host.data) + 1)[begin])
    raw = host.data.tobytes()
    found: list[list[str]] = [[] for _ in range(len(hosts))]
    for u, b, e in zip(owner.tolist(), begin.tolist(), end.tolist()):
        found[u].append(raw[b:e].decode("utf-8", "replace"))
    letters = [~((d[at] >= 48) & (d[at] <= 57)) if len(at) else np.empty(0, bool)
               for d, at in ((host.data, begin), (path.data, path.starts))]
    cells = word_cells(np.concatenate([hashes[letters[0]], path.hashes[letters[1]]]))
    return cells, np.concatenate([owner[letters[0]], path.text_of_word()[letters[1]]]), [" ".join(w) for w in found]


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES,
               telling: tuple[str, ...] = TELLING_WORDS) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (the longest that fits, else null),
    verdict (``allow`` or ``block``: the rule's, else the model's),
    host_words and block_score (the model's log odds for ``block``). A URL
    that is null or has no ``://`` has an empty host and path and is allowed,
    as is any URL without words while most URLs are wanted. Repeated rows and
    null ids stay; extra columns are ignored.
    """
    spark = pages.sparkSession
    url = F.col("url").cast("string")
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))

    def counted(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch.column("cell").to_numpy()

    held = source.select("host", "path").mapInArrow(_held_words, "host long, cell long").distinct()
    unigrams = summed_cells(held.select("cell"), counted, 2 * CELLS).reshape(2, CELLS)
    telling_cells = np.unique(word_cells(words_of(pa.array(telling, pa.string())).hashes))
    unigrams[:, telling_cells] += 1  # known even where no URL has them alone
    sent = spark.sparkContext.broadcast(unigrams.astype(np.float32))

    def examples(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Cell 0 of either class counts URLs, the others words."""
        for begin, end in slices(batch.column("host")):
            cells, owner, _ = url_words(*(batch.column(c).slice(begin, end - begin) for c in ("host", "path")), sent.value)
            unwanted = np.zeros(end - begin, np.int64)
            unwanted[owner[np.isin(cells, telling_cells)]] = 1
            yield unwanted * (CELLS + 1)
            yield unwanted[owner] * (CELLS + 1) + 1 + cells

    wanted, unwanted = summed_cells(source.select("host", "path"), examples, 2 * (CELLS + 1)).reshape(2, -1).astype(float)
    vocabulary = np.count_nonzero(wanted[1:] + unwanted[1:]) + 1
    odds = np.log((unwanted[1:] + 1) / (unwanted[1:].sum() + vocabulary)) - np.log((wanted[1:] + 1) / (wanted[1:].sum() + vocabulary))
    prior = float(np.log((unwanted[0] + 1) / (wanted[0] + 1)))
    weights = spark.sparkContext.broadcast(odds.astype(np.float32))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("host")):
                part = batch.slice(begin, end - begin)
                cells, owner, words = url_words(part.column("host"), part.column("path"), sent.value)
                score = prior + np.bincount(owner, weights.value[cells], end - begin)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(words, pa.string()), pa.array(score)], schema=_RESULT)

    judged = source.mapInArrow(scored, "page_id long, host string, path string, host_words string, block_score double")
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    return judged.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when((F.col("block_score") > 0) & (F.col("host") != ""), "block").otherwise("allow")).alias("verdict"),
        "host_words", "block_score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
