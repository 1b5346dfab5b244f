"""Jobs over the question export: cleaning, tokens, tags, features, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.jobs.common import corpus_index, questions
from twinseek.functions.text import clean_text as clean_expr, split_corpus_tags, tokenize as tokenize_expr
from twinseek.operators import diagnostics, features
from twinseek.operators.tags import question_tags, tag_index, tag_frequency as tag_counts
from twinseek.sources.questions import distinct_questions, question_project as project


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, cleaned): each body normalized as the index does."""
    q = distinct_questions(questions(spark, data_dir).select("id", "body"))
    return q.select("id", clean_expr("body").alias("cleaned"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, tokens, n_tokens): each cleaned body split into words."""
    return features.question_tokens(questions(spark, data_dir)).select(
        "id", "tokens", F.col("n_tokens").cast("int"))


def question_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title, tags, cleaned_body), one row per question."""
    return project(questions(spark, data_dir))


# Each question's tag list, in SQL over the questions table: split at '|',
# pieces trimmed of space, tab, LF, VT, FF and CR, empties and later repeats
# dropped, first-appearance order kept.
CORPUS_TAGS_SPLIT_SQL = """
SELECT DISTINCT id,
       list_filter(l, lambda x, i: x <> '' AND list_position(l, x) = i) AS tags
FROM (SELECT id,
             list_transform(string_split(coalesce(tags, ''), '|'),
                            lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS l
      FROM questions)
"""


def corpus_tags_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, tags): each question's tag list."""
    return question_tags(questions(spark, data_dir))


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, bucket, tf): raw term frequencies per hash bucket."""
    counts = features.document_counts(questions(spark, data_dir).select("id", "title", "body", "tags"))
    return features.hashed_tf(counts)


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bucket, df, idf) over the whole corpus."""
    return corpus_index(spark, data_dir).idf


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, tags, bucket, tf, weight, norm): the postings of the index."""
    return corpus_index(spark, data_dir).postings()


def vector_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, n_buckets, norm) for every question."""
    v = corpus_index(spark, data_dir).vectors
    return v.select("id", F.size("indices").cast("int").alias("n_buckets"), "norm")


def corpus_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """(check, rows): rows breaking each cleanliness rule of the export."""
    return diagnostics.corpus_validate(questions(spark, data_dir))


def empty_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, reason): questions that can never match a request."""
    return diagnostics.empty_documents(corpus_index(spark, data_dir).vectors)


# Questions per tag and their share of all questions, in SQL over the
# questions table: pieces between '|' trimmed of space, tab, LF, VT, FF and CR.
TAG_FREQUENCY_SQL = """
WITH q AS (SELECT DISTINCT id, tags FROM questions),
pieces AS (SELECT id, unnest(string_split(tags, '|')) AS piece FROM q WHERE tags IS NOT NULL),
named AS (SELECT id, trim(piece, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tag
          FROM pieces)
SELECT tag, count(DISTINCT id) AS questions,
       count(DISTINCT id) / (SELECT count(*) FROM q) AS share
FROM named WHERE tag <> '' GROUP BY tag
"""


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tag, questions, share): how many comparisons each tag filter implies."""
    tagged = question_tags(questions(spark, data_dir)).persist()
    n = tagged.count()
    return tag_counts(tag_index(tagged), n)


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bucket, terms, df): buckets where different words mix."""
    idx = corpus_index(spark, data_dir)
    # Words are made distinct later, so repeated rows may stay.
    toks = questions(spark, data_dir).select(tokenize_expr(clean_expr("body")).alias("tokens"))
    return diagnostics.bucket_collisions(toks, idx.idf, idx.num_features)
