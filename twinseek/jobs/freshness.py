"""How far the served index lags behind the questions' changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.sources.changes import latest_changes
from twinseek.sources.tables import read_table


def stale_vectors(served: DataFrame, changes: DataFrame) -> DataFrame:
    """(id, vector_at, changed_at, stale, lag_seconds) per served question:
    whether its latest vector is older than its latest change, deletes too."""
    vectors = served.groupBy(F.col("question_id").alias("id")).agg(F.max("written_at").alias("vector_at"))
    latest = latest_changes(changes).select(F.col("question_id").alias("id"), F.col("edited_at").alias("changed_at"))
    lag = F.expr("(unix_micros(changed_at) - unix_micros(vector_at)) div 1000000")
    return (vectors.join(latest, "id", "left")
            .withColumn("stale", F.coalesce(F.col("vector_at") < F.col("changed_at"), F.lit(False)))
            .withColumn("lag_seconds", F.when(F.col("stale"), lag).otherwise(F.lit(0)).cast("bigint")))


def stale_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staleness of every question that the served index holds."""
    return stale_vectors(read_table(spark, data_dir, "served_vectors"), read_table(spark, data_dir, "question_changes"))
