"""Half-precision storage of weights, as the compact vector store keeps them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.functions.vectors import array_norm, to_half_precision


def quantize_vectors(vectors: DataFrame) -> DataFrame:
    """Add values_q (weights rounded to binary16, kept as FLOAT) and norm_q."""
    q = vectors.withColumn("values_q", F.transform("values", to_half_precision))
    return q.withColumn("norm_q", array_norm(F.col("values_q")))


def quantized_view(vectors: DataFrame) -> DataFrame:
    """The vector table with values and norm replaced by their rounded forms,
    widened back to double for scoring."""
    q = quantize_vectors(vectors)
    return (q.withColumn("values", F.col("values_q").cast("array<double>"))
            .withColumn("norm", F.col("norm_q")).drop("values_q", "norm_q"))
