"""Loading the input tables of a data folder by name, with fixed column types."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types of the inputs, by table; columns are selected by name.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "questions": [
        ("id", "bigint"), ("title", "string"), ("body", "string"), ("tags", "string"),
        ("creation_date", "timestamp"), ("last_activity_date", "timestamp"),
        ("score", "int"), ("view_count", "bigint"), ("answer_count", "int"),
        ("accepted_answer_id", "bigint"), ("owner_user_id", "bigint"),
    ],
    "question_changes": [
        ("change_id", "bigint"), ("question_id", "bigint"), ("op", "string"),
        ("edited_at", "timestamp"), ("title", "string"), ("body", "string"),
        ("tags", "string"),
    ],
    "request_messages": [
        ("msg_partition", "int"), ("msg_offset", "bigint"), ("msg_ts", "timestamp"),
        ("msg_key", "binary"), ("payload", "binary"),
    ],
    "question_pages": [
        ("page_id", "bigint"), ("url", "string"), ("fetched_at", "timestamp"),
        ("http_status", "int"), ("html", "string"),
    ],
    "post_links": [
        ("link_id", "bigint"), ("post_id", "bigint"), ("related_post_id", "bigint"),
        ("link_type", "string"), ("created_at", "timestamp"),
    ],
    "served_vectors": [("vector_id", "bigint"), ("question_id", "bigint"), ("written_at", "timestamp")],
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def ddl(name: str) -> str:
    """The table's schema as a DDL string, for streaming readers."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when the files give fewer splits.

    A large export arrives as many files and keeps its scan splits; a small
    file with one row group would otherwise run all per-row text work in
    one or two tasks.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, selecting and typing the known
    columns by name so that extra or reordered columns do not matter."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = SCHEMAS.get(name)
    if cols is not None:
        df = df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])
    return spread(df) if name in ("questions", "question_pages") else df
