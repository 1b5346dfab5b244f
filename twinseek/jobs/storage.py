"""Jobs that build and store the index and read it back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.functions.vectors import from_half_bits, half_bits
from twinseek.jobs.common import corpus_index, questions
from twinseek.operators.quantize import quantize_vectors
from twinseek.operators.tags import question_tags, tag_index
from twinseek.plans.index import load_index, load_model, write_model, write_tag_index
from twinseek.session import scratch_path

VECTOR_COLUMNS = ("id", "title", "tags", "size", "indices", "values", "norm")


def index_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the whole index; returns the stored vectors read back."""
    path = out_dir or scratch_path(spark, "index")
    corpus_index(spark, data_dir).write(path)
    return load_index(spark, path).vector_table().select(*VECTOR_COLUMNS)


def model_save(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store meta and idf; returns the saved idf table read back."""
    path = out_dir or scratch_path(spark, "model")
    write_model(corpus_index(spark, data_dir), path)
    return load_model(spark, path)[1].select("bucket", "df", "idf")


def model_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the model, load it back and report its settings."""
    path = out_dir or scratch_path(spark, "model")
    write_model(corpus_index(spark, data_dir), path)
    meta, idf = load_model(spark, path)
    settings = meta.first()
    return idf.agg(
        F.lit(settings["num_docs"]).cast("bigint").alias("num_docs"),
        F.lit(settings["num_features"]).cast("int").alias("num_features"),
        F.lit(settings["drop_empty"]).cast("boolean").alias("drop_empty"),
        F.count(F.lit(1)).alias("n_buckets"),
        F.sum("df").cast("bigint").alias("df_sum"),
        F.sum("idf").alias("idf_sum"))


def vector_table_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the vectors by id; returns (id, title, size, indices, values) read back."""
    path = out_dir or scratch_path(spark, "vectors")
    idx = corpus_index(spark, data_dir)
    idx.vector_table().sortWithinPartitions("id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("id", "title", "size", "indices", "values")


def tag_index_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the tag-to-question index; returns it read back."""
    path = out_dir or scratch_path(spark, "tag_index")
    write_tag_index(tag_index(question_tags(questions(spark, data_dir))), path)
    return spark.read.parquet(path).select("tag", "id")


def weights_quantize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the vector table with half-precision weights of two bytes each;
    returns it read back."""
    path = out_dir or scratch_path(spark, "vectors-half")
    q = quantize_vectors(corpus_index(spark, data_dir).vectors)
    (q.select("id", "title", "tags", "indices", F.transform("values_q", half_bits).alias("values"), F.col("norm_q").alias("norm"))
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path).select(
        "id", "indices", F.transform("values", from_half_bits).alias("values_q"), F.col("norm").alias("norm_q"))
