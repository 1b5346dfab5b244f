"""Loading inputs and building the shared index for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinseek.plans.index import Index, build_index, load_index
from twinseek.plans.search import prepared_requests
from twinseek.sources.tables import read_table


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_messages")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "question_changes")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "question_pages")


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_links")


def corpus_index(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> Index:
    """The index stored at ``index_dir``, or else one of the stored questions,
    built in this session."""
    return load_index(spark, index_dir) if index_dir else build_index(questions(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per job from the request topic, tags cleaned."""
    return prepared_requests(messages(spark, data_dir))
