"""The question export: one row per question id, and its projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.functions.text import clean_text, split_corpus_tags


def distinct_questions(raw: DataFrame) -> DataFrame:
    """Collapse whole-row repeats of overlapping export files.

    Rows that share an id are copies, so one row per id is kept. The
    aggregation runs partially before the shuffle, so repeated rows are
    dropped map-side.
    """
    return raw.dropDuplicates(["id"])


def question_project(raw: DataFrame) -> DataFrame:
    """id, title as stored, tag list and cleaned body, one row per id."""
    return (distinct_questions(raw.select("id", "title", "body", "tags"))
            .select("id", "title",
                    split_corpus_tags("tags").alias("tags"),
                    clean_text("body").alias("cleaned_body")))
