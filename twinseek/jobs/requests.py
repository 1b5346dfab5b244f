"""Jobs over the request topic and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.jobs.common import changes, corpus_index, messages, questions, requests
from twinseek.operators.features import hashed_tf
from twinseek.plans.publish import request_messages, write_messages
from twinseek.plans.search import vectorize_requests
from twinseek.session import scratch_path
from twinseek.sources import messages as msg
from twinseek.sources.changes import latest_changes, new_questions


def request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_partition, msg_offset, valid, job, text, tags) per message."""
    return msg.parse_requests(messages(spark, data_dir))


def request_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invalid messages with the reason, written to a rejects table and read back."""
    path = out_dir or scratch_path(spark, "rejects")
    msg.request_rejects(messages(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def request_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, text, tags, msg_ts, copies): one request per job."""
    return msg.requests_from_messages(messages(spark, data_dir))


def query_tags_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, tags, n_tags): each request's clean tag list."""
    return requests(spark, data_dir).select(
        "job", "tags", F.size("tags").cast("int").alias("n_tags"))


def query_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, bucket, tf, weight, norm): request vectors in the corpus's space."""
    rv = vectorize_requests(requests(spark, data_dir), corpus_index(spark, data_dir))
    return rv.select("job", "norm", F.inline(F.arrays_zip(
        F.col("indices").alias("bucket"), F.col("tfs").alias("tf"),
        F.col("values").alias("weight")))).select("job", "bucket", "tf", "weight", "norm")


# The latest change per question, in SQL over the change feed: replayed
# records (same change_id) count once; greatest edited_at, then change_id.
UPDATE_LATEST_VERSION_SQL = """
WITH once AS (SELECT DISTINCT * FROM question_changes),
ranked AS (SELECT *,
                  row_number() OVER (PARTITION BY question_id
                                     ORDER BY edited_at DESC, change_id DESC) AS rn,
                  count(*) OVER (PARTITION BY question_id) AS changes
           FROM once),
latest AS (SELECT *,
                  list_transform(string_split(coalesce(tags, ''), '|'),
                                 lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS l
           FROM ranked WHERE rn = 1)
SELECT question_id, change_id, op, edited_at, title, body,
       list_filter(l, lambda x, i: x <> '' AND list_position(l, x) = i) AS tags, changes
FROM latest
"""


def update_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest change per question from the change feed."""
    return latest_changes(changes(spark, data_dir))


def request_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Request messages for new questions of the change feed, also written as
    a folder of JSON lines."""
    fresh = new_questions(latest_changes(changes(spark, data_dir)),
                          questions(spark, data_dir).select("id"))
    out = request_messages(fresh).persist()
    write_messages(out, out_dir or scratch_path(spark, "request-topic"))
    return out


def hashed_request_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, bucket, tf) of the request texts."""
    rv = vectorize_requests(requests(spark, data_dir), corpus_index(spark, data_dir))
    return hashed_tf(rv, key="job")
