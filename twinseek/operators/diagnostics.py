"""Checks of the export and of the index: rule violations, questions that
can never match, and hash buckets where different words mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.functions.hashing import with_term_bucket
from twinseek.functions.text import WS_CLASS, clean_text, split_corpus_tags, strip_ws, tokenize
from twinseek.sources.questions import distinct_questions

# Checks of corpus_validate, in report order.
CHECKS = ("repeated_row", "null_title", "null_body", "blank_body", "no_tags",
          "untrimmed_tag", "empty_tag_piece", "repeated_tag", "no_tokens")


def corpus_validate(raw: DataFrame) -> DataFrame:
    """(check, rows), one row per check, zeros included.

    repeated_row counts rows beyond the first of each group of identical
    rows; the other checks count distinct ids. Texts are reduced to digests
    and flags before rows are compared, so none is shuffled.
    """
    digests = [F.unhex(F.sha2(name, 256)).alias(name) if kind == "string" else F.col(name)
               for name, kind in raw.dtypes]
    repeats = (raw.select(*digests).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("rows"))
               .select(F.lit("repeated_row").alias("check"), "rows"))
    pieces = F.split(F.col("tags"), "\\|", -1)
    trimmed = F.transform(pieces, strip_ws)
    names = F.filter(trimmed, lambda t: t != F.lit(""))
    tag_list = split_corpus_tags("tags")
    flags = {
        "null_title": F.col("title").isNull(),
        "null_body": F.col("body").isNull(),
        "blank_body": F.col("body").isNotNull() & F.regexp_like(
            F.col("body"), F.lit("^" + WS_CLASS + "*\\z")),
        "no_tags": F.size(tag_list) == 0,
        "untrimmed_tag": F.coalesce(F.exists(pieces, lambda p: p != strip_ws(p)), F.lit(False)),
        "empty_tag_piece": F.coalesce(
            F.exists(trimmed, lambda t: t == F.lit("")) & (F.size(tag_list) > 0), F.lit(False)),
        "repeated_tag": F.coalesce(F.size(names) != F.size(F.array_distinct(names)), F.lit(False)),
        "no_tokens": F.size(tokenize(clean_text("body"))) == 0,
    }
    q = distinct_questions(raw.select("id", *[cond.alias(name) for name, cond in flags.items()]))
    counts = q.agg(*[F.count_if(F.col(name)).alias(name) for name in flags])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).alias("rows")) for name in flags
    ])).alias("c")).select("c.check", F.coalesce("c.rows", F.lit(0)).cast("bigint").alias("rows"))
    return repeats.unionByName(stacked)


def empty_documents(vectors: DataFrame) -> DataFrame:
    """(id, reason): 'no_tokens' for an empty body, 'zero_norm' when every
    bucket has idf 0. Such questions still count in N."""
    reason = (F.when(F.size("indices") == 0, F.lit("no_tokens"))
              .when(F.col("norm") == 0, F.lit("zero_norm")))
    return vectors.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


def bucket_collisions(tokens: DataFrame, idf: DataFrame, num_features: int) -> DataFrame:
    """(bucket, terms, df) for buckets holding two or more distinct words.

    Distinct words are found with a shuffle by word, then hashed once each.
    """
    words = tokens.select(F.explode("tokens").alias("term")).distinct()
    hashed = with_term_bucket(words, "term", num_features=num_features)
    per_bucket = (hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("terms"))
                  .where(F.col("terms") >= 2))
    return per_bucket.join(F.broadcast(idf.select("bucket", "df")), "bucket").select(
        "bucket", "terms", "df")
