"""Applying the change feed to the index micro-batch by micro-batch.

Each micro-batch with id e reads the newest complete index version not
newer than e, applies the batch's changes and writes version e + 1, so a
replayed micro-batch rewrites the same version from the same base. Source
progress is checkpointed; a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinseek.plans.index import Index, load_index
from twinseek.plans.update import list_versions, update_index, version_path, write_version


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Apply one micro-batch of changes as version ``batch_id + 1``."""
    base = max(v for v in list_versions(spark, root) if v <= batch_id)
    index = load_index(spark, version_path(root, base))
    write_version(update_index(index, batch), root, batch_id + 1)


def start_index_updates(stream: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True, interval: str = "1 minute"):
    """Start applying a change stream to the versions under ``root``, which
    must already hold version 0."""
    spark = stream.sparkSession
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: apply_batch(spark, df, bid, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()


def latest_index(spark: SparkSession, root: str) -> Index:
    """The newest complete index version under ``root``."""
    return load_index(spark, version_path(root, list_versions(spark, root)[-1]))
