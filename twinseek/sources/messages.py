"""Request messages: decoding, validation, rejects and per-job deduplication.

A valid payload is UTF-8 text holding one JSON object whose ``index`` is a
non-empty string, ``text`` a string and ``tags`` an array of strings without
nulls. An object that repeats a key has no single meaning and counts as no
JSON. Decoding uses Spark's VARIANT type, so key order, extra fields and
``\\u`` escapes do not matter and no Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reject reasons, in the order they are checked.
REJECT_REASONS = ("not_utf8", "not_json", "not_object", "missing_field", "wrong_type")


def _absent(field: Column) -> Column:
    return field.isNull() | F.call_function("is_variant_null", field)


def _kind(field: Column) -> Column:
    return F.call_function("schema_of_variant", field)


def with_request_fields(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``reason`` (null when valid), ``valid``, ``job``, ``text`` and
    ``tags`` decoded from the binary ``payload`` column."""
    s = F.col(payload).cast("string")
    utf8 = F.call_function("is_valid_utf8", s)
    v = F.when(utf8, F.call_function("try_parse_json", s))
    # One document only: the parser stops after the first, so the payload is
    # also parsed as the first of exactly two elements of an array.
    pair = F.call_function("try_parse_json", F.concat(F.lit("["), s, F.lit(',"end of payload"]')))
    second, third = (F.call_function("try_variant_get", pair, F.lit(f"$[{k}]"), F.lit("string")) for k in (1, 2))
    single = F.coalesce((second == "end of payload") & third.isNull(), F.lit(False))
    kind = _kind(v)
    index, text, tags = (F.call_function("variant_get", v, F.lit(f"$.{n}"))
                         for n in ("index", "text", "tags"))
    tag_list = F.call_function("try_variant_get", tags, F.lit("$"), F.lit("array<string>"))
    tags_ok = (_kind(tags).isin("ARRAY<STRING>", "ARRAY<VOID>")
               & ~F.exists(tag_list, lambda t: t.isNull()))
    index_str = F.call_function("variant_get", index, F.lit("$"), F.lit("string"))
    reason = (F.when(~utf8, F.lit("not_utf8"))
              .when(v.isNull() | ~single, F.lit("not_json"))
              .when(~kind.startswith("OBJECT"), F.lit("not_object"))
              .when(_absent(index) | _absent(text) | _absent(tags), F.lit("missing_field"))
              .when((_kind(index) != "STRING") | (_kind(text) != "STRING") | ~tags_ok
                    | (index_str == F.lit("")), F.lit("wrong_type")))
    valid = reason.isNull()
    return (messages
            .withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("job", F.when(valid, index_str))
            .withColumn("text", F.when(valid, F.call_function(
                "variant_get", text, F.lit("$"), F.lit("string"))))
            .withColumn("tags", F.when(valid, tag_list)))


def parse_requests(messages: DataFrame) -> DataFrame:
    """One row per message: its key, ``valid``, and job, text and tags
    (null for invalid messages)."""
    return with_request_fields(messages).select(
        "msg_partition", "msg_offset", "valid", "job", "text", "tags")


def request_rejects(messages: DataFrame) -> DataFrame:
    """Messages that are not valid requests, with the first failing check."""
    return (with_request_fields(messages)
            .where(~F.col("valid"))
            .select("msg_partition", "msg_offset", "msg_ts", "payload", "reason"))


def dedupe_requests(parsed: DataFrame) -> DataFrame:
    """One request per job: the valid message with the smallest
    (msg_ts, msg_partition, msg_offset), and how many valid copies there were.

    ``parsed`` needs msg_ts, msg_partition, msg_offset, valid, job, text and
    tags. ``min_by`` aggregates partially before the shuffle, so a job
    repeated many times never gathers its copies in one task.
    """
    order = F.struct("msg_ts", "msg_partition", "msg_offset")
    kept = F.min_by(F.struct("text", "tags", "msg_ts"), order)
    return (parsed.where(F.col("valid"))
            .groupBy("job")
            .agg(kept.alias("k"), F.count(F.lit(1)).alias("copies"))
            .select("job", "k.text", "k.tags", "k.msg_ts", "copies"))


def requests_from_messages(messages: DataFrame) -> DataFrame:
    """Decode and deduplicate raw messages into (job, text, tags, msg_ts, copies)."""
    return dedupe_requests(with_request_fields(messages))
