"""The search index: fitted model, raw counts, vectors, postings, tag index.

Stored layout under one folder (each a Parquet table):

``meta``       one row: num_docs, num_features, drop_empty
``idf``        bucket, df, idf
``counts``     id, title, tags, indices, tfs  (raw counts, kept for updates)
``vectors``    id, title, tags, indices, tfs, values, norm, size
``postings``   id, tags, bucket, tf, weight, norm
``tag_index``  tag, id  (range-partitioned by tag)
``deleted``    id, applied_at, applied_change  (questions removed by changes)

Only the body is featurized; the title is kept for display.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.config import NUM_FEATURES
from twinseek.operators.features import document_counts, fit_idf, postings_of, weigh_in_place
from twinseek.session import materialize


@dataclass
class Index:
    """A fitted index. When built in this session, ``counts``, ``idf`` and
    ``vectors`` are Parquet stages in the shared checkpoint folder."""

    counts: DataFrame
    idf: DataFrame
    vectors: DataFrame
    num_docs: int
    num_features: int = NUM_FEATURES
    drop_empty: bool = False
    deleted: DataFrame | None = None
    stored_tags: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.vectors.sparkSession

    def meta(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(self.num_docs, self.num_features, self.drop_empty)],
            "num_docs bigint, num_features int, drop_empty boolean")

    def vector_table(self) -> DataFrame:
        """(id, title, tags, size, indices, values, norm)."""
        return self.vectors.select(
            "id", "title", "tags", F.lit(self.num_features).alias("size"),
            "indices", "values", "norm")

    def postings(self) -> DataFrame:
        """(id, tags, bucket, tf, weight, norm)."""
        return postings_of(self.vectors)

    def tag_index(self) -> DataFrame:
        """(tag, id), one row per distinct pair; tag lists hold no repeats. A
        loaded index has it as a table of its own."""
        if self.stored_tags is not None:
            return self.stored_tags
        return self.vectors.select(F.explode("tags").alias("tag"), "id")

    def deleted_questions(self) -> DataFrame:
        """(id, applied_at, applied_change) of questions that a change removed.
        They count for nothing but to tell which later changes are outdated."""
        if self.deleted is not None:
            return self.deleted
        return self.spark.createDataFrame([], "id bigint, applied_at timestamp, applied_change bigint")

    def write(self, path: str) -> None:
        """Store every table under ``path``, replacing an earlier index there."""
        write_model(self, path)
        self.counts.write.mode("overwrite").parquet(os.path.join(path, "counts"))
        self.deleted_questions().write.mode("overwrite").parquet(os.path.join(path, "deleted"))
        (self.vectors.withColumn("size", F.lit(self.num_features)).sortWithinPartitions("id")
         .write.mode("overwrite").parquet(os.path.join(path, "vectors")))
        (self.postings().sortWithinPartitions("id", "bucket")
         .write.mode("overwrite").parquet(os.path.join(path, "postings")))
        write_tag_index(self.tag_index(), os.path.join(path, "tag_index"))


def write_model(index: Index, path: str) -> None:
    """Store ``meta`` and ``idf``, replacing an earlier model at ``path``."""
    index.meta().coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "meta"))
    index.idf.write.mode("overwrite").parquet(os.path.join(path, "idf"))


def write_tag_index(tag_index: DataFrame, path: str) -> None:
    """Range-partition the tag index by tag so a literal tag filter prunes
    files and row groups; a rebuild replaces the earlier index."""
    (tag_index.repartitionByRange("tag", "id").sortWithinPartitions("tag", "id")
     .write.mode("overwrite").parquet(path))


def index_from_counts(counts: DataFrame, num_features: int = NUM_FEATURES,
                      drop_empty: bool = False) -> Index:
    """Fit IDF over ``counts`` (id, title, tags, indices, tfs) and weigh it.

    ``counts`` should already be materialized; N counts every id, including
    questions without tokens.
    """
    num_docs = counts.count()
    idf = materialize(fit_idf(counts, num_docs))
    vectors = materialize(weigh_in_place(counts, idf, num_features))
    return Index(counts=counts, idf=idf, vectors=vectors, num_docs=num_docs,
                 num_features=num_features, drop_empty=drop_empty)


def build_index(questions: DataFrame, num_features: int = NUM_FEATURES,
                drop_empty: bool = False) -> Index:
    """Build the index from the raw export (id, title, body, tags, ...).

    Runs of white space leave empty tokens, which count as a term unless
    ``drop_empty``. Requests and changes are later split in the same way.
    """
    counts = materialize(document_counts(
        questions.select("id", "title", "body", "tags"), num_features, drop_empty))
    return index_from_counts(counts, num_features, drop_empty)


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``meta`` and ``idf`` tables of a stored model."""
    return (spark.read.parquet(os.path.join(path, "meta")),
            spark.read.parquet(os.path.join(path, "idf")))


def load_index(spark: SparkSession, path: str) -> Index:
    """Open a stored index; its settings come from ``meta``."""
    meta, idf = load_model(spark, path)
    row = meta.first()
    counts = spark.read.parquet(os.path.join(path, "counts"))
    vectors = spark.read.parquet(os.path.join(path, "vectors")).drop("size")
    return Index(counts=counts, idf=idf, vectors=vectors,
                 num_docs=int(row["num_docs"]), num_features=int(row["num_features"]),
                 drop_empty=bool(row["drop_empty"]),
                 deleted=spark.read.parquet(os.path.join(path, "deleted")),
                 stored_tags=spark.read.parquet(os.path.join(path, "tag_index")))
