"""Feature hashing with Spark ML's HashingTF.

HashingTF hashes each term's UTF-8 bytes with standard MurmurHash3 x86_32
(seed 42) into 2^20 buckets and counts tokens per bucket; different words in
one bucket add up. It runs inside the JVM, so no Python worker is involved.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.config import NUM_FEATURES

_VEC = "__twinseek_tf_vec"


def with_term_counts(df: DataFrame, tokens: str, indices: str = "indices",
                     tfs: str = "tfs", num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ascending bucket ``indices`` and aligned raw counts ``tfs`` for the
    token array column ``tokens``. Empty token arrays give empty arrays."""
    hasher = HashingTF(inputCol=tokens, outputCol=_VEC, numFeatures=num_features)
    hashed = hasher.transform(df)
    unwrapped = F.unwrap_udt(F.col(_VEC))
    return (hashed
            .withColumn(indices, unwrapped.getField("indices"))
            .withColumn(tfs, unwrapped.getField("values"))
            .drop(_VEC))


def with_term_bucket(df: DataFrame, term: str, bucket: str = "bucket",
                     num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the hash bucket of the single string column ``term``."""
    tmp = "__twinseek_term_arr"
    out = with_term_counts(df.withColumn(tmp, F.array(F.col(term))), tmp,
                           indices="__twinseek_idx", tfs="__twinseek_tf",
                           num_features=num_features)
    return (out.withColumn(bucket, F.col("__twinseek_idx").getItem(0))
            .drop(tmp, "__twinseek_idx", "__twinseek_tf"))
