"""Exact top-k per request and title lookup.

Ranking uses ``row_number`` over a window per request with a filter on the
rank, which Spark plans as a partial ``WindowGroupLimit`` before the shuffle:
each task sends at most k rows per request, so a request with millions of
candidates never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinseek.config import DEFAULT_K, SCORE_DECIMALS
from twinseek.session import broadcast_if_small


def top_k(scored: DataFrame, k: int = DEFAULT_K, key: str = "job", item: str = "id",
          score: str = "score", rank: str = "rank") -> DataFrame:
    """(key, rank, item, score) for the k best positive scores per key:
    score rounded to 6 decimals descending, then item ascending; rank from 0."""
    order = Window.partitionBy(key).orderBy(
        F.round(F.col(score), SCORE_DECIMALS).desc(), F.col(item).asc())
    return (scored.where(F.col(score) > 0)
            .withColumn("__rn", F.row_number().over(order))
            .where(F.col("__rn") <= k)
            .select(key, (F.col("__rn") - 1).cast("bigint").alias(rank), item, score))


def attach_titles(ranked: DataFrame, vectors: DataFrame, item: str = "id",
                  small: bool | None = None) -> DataFrame:
    """Add each ranked item's stored title, which may be null.

    Every ranked item has one stored row, so an inner join loses nothing and
    lets Spark broadcast the ranked rows (at most k per request), when they
    are known to be few or pass a size check, while the stored table is
    streamed, column-pruned to id and title.
    """
    few = broadcast_if_small(ranked, small=small)
    titles = vectors.select(F.col("id").alias(item), "title")
    return few.join(titles, item)
