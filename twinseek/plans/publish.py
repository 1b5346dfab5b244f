"""Turning new questions from the change feed into request messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Alphabet of job ids: digits, upper-case and lower-case letters.
JOB_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
JOB_LENGTH = 8
_SPACE = len(JOB_ALPHABET) ** JOB_LENGTH
# Multiplier and offset of the affine map that spreads ids over the job space;
# the multiplier is coprime with 62, so distinct ids below 62^8 stay distinct.
_MULT = 3_141_592_653
_OFFSET = 271_828_182_845


def job_id(qid: Column) -> Column:
    """An 8-character [0-9A-Za-z] job id derived from a question id: the same
    on every run and on every task retry, and distinct for ids below 62^8."""
    x = F.pmod(qid.cast("decimal(38,0)") * F.lit(_MULT) + F.lit(_OFFSET),
               F.lit(_SPACE).cast("decimal(38,0)"))
    digits = [F.substring(F.lit(JOB_ALPHABET),
                          (F.floor(x / F.lit(len(JOB_ALPHABET) ** i)) % len(JOB_ALPHABET)
                           ).cast("int") + 1, 1)
              for i in range(JOB_LENGTH - 1, -1, -1)]
    return F.concat(*digits)


def request_messages(new_questions: DataFrame) -> DataFrame:
    """(question_id, job, text, tags, payload) for latest upserts of new
    questions; payload is JSON with exactly text, tags and index."""
    out = new_questions.select(
        "question_id", job_id(F.col("question_id")).alias("job"),
        F.coalesce(F.col("body"), F.lit("")).alias("text"), "tags")
    return out.withColumn("payload", F.to_json(F.struct(
        "text", "tags", F.col("job").alias("index"))))


def write_messages(messages: DataFrame, path: str) -> None:
    """Write payloads as a folder of JSON lines, replacing earlier output."""
    messages.select(F.col("payload").alias("value")).write.mode("overwrite").text(path)
