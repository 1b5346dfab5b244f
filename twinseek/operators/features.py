"""Term counts, IDF, TF-IDF weights and norms.

A document is reduced to ascending hash buckets with raw counts before the
corpus is shuffled. IDF is fitted with a partial aggregation per bucket, and
weights come from a broadcast join with the IDF table, which has at most
``num_features`` rows whatever the corpus size.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from twinseek.config import NUM_FEATURES
from twinseek.functions.hashing import with_term_counts
from twinseek.functions.text import clean_text, split_corpus_tags, tokenize
from twinseek.functions.weights import weighed
from twinseek.sources.questions import distinct_questions


def question_tokens(raw: DataFrame) -> DataFrame:
    """(id, tokens, n_tokens) per distinct id: the cleaned body's words."""
    return (distinct_questions(raw.select("id", "body"))
            .select("id", tokenize(clean_text("body")).alias("tokens"))
            .withColumn("n_tokens", F.size("tokens")))


def document_counts(raw: DataFrame, num_features: int = NUM_FEATURES,
                    drop_empty: bool = False) -> DataFrame:
    """(id, title, tags, indices, tfs): per question, the ascending buckets of
    its body tokens and their raw counts.

    Hashing happens before the shuffle that collapses repeated rows, so the
    shuffle carries compact counts instead of the raw body text, and the
    result is hash-partitioned by id.
    """
    docs = raw.select("id", "title", split_corpus_tags("tags").alias("tags"),
                      tokenize(clean_text("body"), drop_empty).alias("tokens"))
    counted = with_term_counts(docs, "tokens", num_features=num_features).drop("tokens")
    return distinct_questions(counted)


def text_counts(df: DataFrame, key: str, text: str = "text",
                num_features: int = NUM_FEATURES, carry: tuple[str, ...] = (),
                drop_empty: bool = False) -> DataFrame:
    """(key, *carry, indices, tfs) for free text, cleaned and split as
    bodies are."""
    toks = df.select(key, *carry, tokenize(clean_text(text), drop_empty).alias("tokens"))
    return with_term_counts(toks, "tokens", num_features=num_features).drop("tokens")


def hashed_tf(counts: DataFrame, key: str = "id") -> DataFrame:
    """(key, bucket, tf): one row per key and bucket with a nonzero count."""
    return (counts.select(key, F.inline(F.arrays_zip(F.col("indices").alias("bucket"),
                                                     F.col("tfs").alias("tf")))))


def fit_idf(counts: DataFrame, num_docs: int) -> DataFrame:
    """(bucket, df, idf) with idf = ln((N + 1) / (df + 1)) and no minimum df.

    The per-bucket count is aggregated partially on every task, so at most
    ``num_features`` rows per task reach the shuffle.
    """
    return (counts.select(F.explode("indices").alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
            .withColumn("idf", F.log((F.lit(num_docs) + 1.0) / (F.col("df") + 1.0))))


def unseen_idf(num_docs: int) -> float:
    """Weight of a bucket no stored question has: ln(N + 1)."""
    return math.log(num_docs + 1.0)


def weigh(counts: DataFrame, idf: DataFrame, key: str, carry: tuple[str, ...] = (),
          unseen: float | None = None) -> DataFrame:
    """Turn (key, indices, tfs, *carry) into (key, *carry, indices, tfs,
    values, norm), with values = tf * idf aligned with ascending indices and
    norm the L2 norm of values (0 for no tokens).

    Buckets missing from ``idf`` take ``unseen`` (request side) or are kept
    with weight 0 when ``unseen`` is None. The IDF side is broadcast: it has
    at most one row per hash bucket. When ``counts`` is hash-partitioned by
    ``key`` the regrouping needs no shuffle.
    """
    idf_b = F.broadcast(idf.select("bucket", F.col("idf").alias("__idf")))
    fill = F.lit(0.0 if unseen is None else unseen)
    exploded = counts.select(key, *carry, F.inline_outer(F.arrays_zip(
        F.col("indices").alias("bucket"), F.col("tfs").alias("tf"))))
    weighted = (exploded.join(idf_b, "bucket", "left")
                .withColumn("weight", F.col("tf") * F.coalesce(F.col("__idf"), fill)))
    entry = F.when(F.col("bucket").isNotNull(), F.struct("bucket", "tf", "weight"))
    aggs = [F.first(c).alias(c) for c in carry]
    grouped = weighted.groupBy(key).agg(
        *aggs,
        F.sort_array(F.collect_list(entry)).alias("__v"),
        F.coalesce(F.sqrt(F.sum(F.col("weight") * F.col("weight"))), F.lit(0.0)).alias("norm"))
    return grouped.select(
        key, *carry,
        F.col("__v.bucket").alias("indices"),
        F.col("__v.tf").alias("tfs"),
        F.col("__v.weight").alias("values"),
        "norm")


def postings_of(vectors: DataFrame, key: str = "id", carry: tuple[str, ...] = ("tags",)) -> DataFrame:
    """(key, *carry, bucket, tf, weight, norm): a vector table in row form."""
    return vectors.select(key, *carry, F.inline(F.arrays_zip(
        F.col("indices").alias("bucket"), F.col("tfs").alias("tf"),
        F.col("values").alias("weight"))), "norm")


def dense_table(idf: DataFrame, column: str = "idf", num_features: int = NUM_FEATURES) -> np.ndarray:
    """A column of the IDF table as a dense array indexed by bucket (0 for
    absent ones).

    Its size is fixed by ``num_features`` (8 MB for 2^20 buckets), not by
    the corpus, so it may be collected and broadcast like a fitted model.
    """
    pdf = idf.select("bucket", column).toPandas()
    table = np.zeros(num_features)
    table[pdf["bucket"].to_numpy(dtype=np.int64)] = pdf[column].to_numpy(dtype=np.float64)
    return table


def weigh_in_place(counts: DataFrame, idf: DataFrame,
                   num_features: int = NUM_FEATURES) -> DataFrame:
    """(id, title, tags, indices, tfs, values, norm) without a shuffle.

    The dense IDF array is broadcast and documents are weighted with NumPy, a
    few at a time: values = tfs * idf[indices], aligned with the ascending
    indices, and the L2 norm per document. Unlike an explode, join and regroup
    by id, no posting ever crosses the network.
    """
    spark = counts.sparkSession
    table = spark.sparkContext.broadcast(dense_table(idf, num_features=num_features))
    cols = counts.select("id", "title", "tags", "indices", "tfs")
    schema = StructType(list(cols.schema.fields) + [
        StructField("values", ArrayType(DoubleType())), StructField("norm", DoubleType())])

    return cols.mapInArrow(lambda batches: weighed(batches, table.value), schema)
