"""Exact copies: questions whose cleaned bodies are identical."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.functions.text import WS_CLASS, clean_text
from twinseek.sources.questions import distinct_questions


def exact_duplicates(raw: DataFrame) -> DataFrame:
    """(id, body_group, copies) for ids whose cleaned body equals another's.

    Bodies are grouped by the SHA-256 digest and length of the cleaned text,
    so the shuffle carries 40 bytes per question instead of its text. Group
    sizes are aggregated partially before the shuffle and joined back to the
    ids; a body copied a million times is split across tasks by adaptive
    skew-join handling instead of landing in one window partition.
    """
    cleaned = clean_text("body")
    keyed = distinct_questions(
        raw.where(F.col("body").isNotNull()
                  & ~F.regexp_like(F.col("body"), F.lit("^" + WS_CLASS + "*\\z")))
        .select("id", F.unhex(F.sha2(cleaned, 256)).alias("digest"), F.length(cleaned).alias("len")))
    groups = (keyed.groupBy("digest", "len")
              .agg(F.min("id").alias("body_group"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    return keyed.join(groups, ["digest", "len"]).select("id", "body_group", "copies")
