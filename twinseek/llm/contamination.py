"""Benchmark passages in training texts, found with a positional inverted index.

The index stores, for each term of the benchmark, the training documents and
positions at which it stands. A passage is looked up from its rarest terms:
each of their positions, less the term's offset in the passage, is a place
where the passage may begin. Places that the rarest terms agree on, give or
take a few words, are proximity matches; those where all terms stand exactly
in their places are phrase matches.

Everything is built from column expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.session import broadcast_if_small, materialize
from twinseek.sources.tables import read_table

WINDOW = 13
RAREST = 3
SLACK = 2

# Most benchmark terms, windows or document ids sent to every task; with more,
# the same joins shuffle.
MAX_SENT_ROWS = 1_000_000

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def folded(text: Column) -> Column:
    """Small letters for A to Z; other letters keep their case."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def word_list(text: Column) -> Column:
    """Words of a text, with an empty string at either end where a separator
    stands; a null text has none."""
    return F.split(folded(F.coalesce(text.cast("string"), F.lit(""))), SEPARATORS)


def word_count(words: Column) -> Column:
    ends = (F.element_at(words, 1) == "").cast("long") + (F.element_at(words, -1) == "").cast("long")
    return F.greatest(F.size(words) - ends, F.lit(0)).cast("long")


def passage_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """item_id, window (an id for its words) and terms, for each distinct run
    of ``size`` words of an item; a shorter item is one window."""
    words = F.filter(word_list(F.col("text")), lambda w: w != "")
    items = benchmark.select("item_id", words.alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (items.select("item_id", "words", F.explode(starts).alias("at"))
            .select("item_id", F.slice("words", F.col("at"), size).alias("terms")).distinct()
            .withColumn("window", F.sha2(F.array_join("terms", " "), 256)))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """term, doc_id and place of every occurrence of the given terms."""
    words = docs.select("doc_id", F.posexplode(word_list(F.col("text"))).alias("place", "word"))
    return words.join(broadcast_if_small(terms, MAX_SENT_ROWS), "word").select("term", "doc_id", "place")


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """doc_id, item_id, place, length and exact, for each place in ``docs``
    where a window of a benchmark item stands.

    ``exact`` is false for proximity matches only: places where the window's
    rarest terms stand no more than ``slack`` words from where they should.
    Words ignore the case of A to Z. Texts that are null or have no words
    match nothing, nor do rows with a null doc_id or item_id.
    """
    docs = docs.where("doc_id IS NOT NULL")
    windows = materialize(passage_windows(benchmark.where("item_id IS NOT NULL"), size), "windows")
    distinct = windows.select("window", "terms").distinct()
    words = distinct.select(F.explode("terms").alias("word")).distinct()
    terms = materialize(words.select("word", F.monotonically_increasing_id().alias("term")), "terms")
    index = materialize(positional_index(docs, terms), "postings")

    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    placed = (distinct.select("window", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "word"))
              .join(terms, "word").join(counts, "term", "left"))
    ranked = materialize(placed.groupBy("window", "length").agg(F.sort_array(F.collect_list(
        F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term"))).alias("t")), "windows")
    # A window with a term that no document has stands nowhere.
    ranked = ranked.where("t[0].n > 0")

    def terms_of(which: str) -> DataFrame:
        return ranked.select("window", "length", F.explode(F.expr(which)).alias("t")).select("window", "length", "t.term", "t.offset")

    first = terms_of("slice(t, 1, 1)")
    starts = materialize(index.join(broadcast_if_small(first, MAX_SENT_ROWS), "term").select(
        "window", "doc_id", (F.col("place") - F.col("offset")).alias("start")), "places")

    # The next rarest terms of each window have to stand near their places.
    others = terms_of(f"slice(t, 2, {RAREST - 1})")
    wanted = starts.join(others, "window").select("window", "doc_id", "start", "term", "offset")
    rare = index.join(broadcast_if_small(others.select("term").distinct(), MAX_SENT_ROWS), "term", "left_semi")
    beside = (rare.join(wanted, ["doc_id", "term"])
              .where(F.abs(F.col("place") - F.col("start") - F.col("offset")) <= slack)
              .groupBy("window", "doc_id", "start").agg(F.count_distinct("offset").alias("n_near")))
    lengths = ranked.select("window", "length")
    near = materialize(
        starts.join(beside, ["window", "doc_id", "start"], "left").join(lengths, "window")
        .where(F.coalesce("n_near", F.lit(0)) == F.least(F.col("length") - 1, F.lit(RAREST - 1)))
        .select("window", "doc_id", "start", "length"), "places")

    # A phrase has every term in its place.
    due = near.join(terms_of("t").drop("length"), "window").select(
        "window", "doc_id", "start", "term", (F.col("start") + F.col("offset")).alias("place"))
    held = index.join(broadcast_if_small(near.select("doc_id").distinct(), MAX_SENT_ROWS), "doc_id", "left_semi")
    phrases = (held.join(due, ["doc_id", "term", "place"])
               .groupBy("window", "doc_id", "start").agg(F.count_distinct("place").alias("n_exact")))
    matches = near.join(phrases, ["window", "doc_id", "start"], "left").select(
        "window", "doc_id", "start", "length", (F.coalesce("n_exact", F.lit(0)) == F.col("length")).alias("exact"))
    return matches.join(windows.select("window", "item_id"), "window").select(
        "doc_id", "item_id", F.col("start").alias("place"), "length", "exact")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """How much of each document stands in a benchmark.

    Returns for every row doc_id, n_words, n_hit (words inside a passage of
    ``size`` words of an item, or inside a shorter item), n_items and
    items_sha256 (items with such passages), contaminated (at least a
    twentieth of the words are hit) and n_near (items of which a passage's
    rarest terms stand together, exact or not). Rows with a null doc_id have
    no hits; rows that share a doc_id share their hits.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    matches = materialize(find_passages(docs, benchmark, size), "matches")
    exact = matches.where("exact")
    hit = (exact.select("doc_id", "place", "length").distinct()
           .select("doc_id", F.explode(F.expr("sequence(place, place + length - 1)")).alias("word"))
           .groupBy("doc_id").agg(F.count_distinct("word").alias("n_hit")))
    items = (matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("items"),
        F.count_distinct("item_id").alias("n_near")))
    counted = docs.select("doc_id", word_count(word_list(F.col("text"))).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    item_list = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(items.join(hit, "doc_id", "left"), "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(item_list).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_list, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
