"""The best rows of each group, without gathering a large group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts that a group is ranked in before its best rows meet.
PARTS = 64


def best_rows(rows: DataFrame, group: str, spread: str, order: list[Column], most: int, ties: bool = False) -> DataFrame:
    """The first ``most`` rows of each group by ``order``, with their ``rank``
    from 1; with ``ties``, also all rows equal to the last of them.

    A group is dealt to parts by the column ``spread``. Each task, and then
    each part, sends on its best rows only.
    """
    rank = F.rank() if ties else F.row_number()
    part = F.pmod(F.xxhash64(spread), F.lit(PARTS))
    first = (rows.withColumn("_part", part)
             .withColumn("rank", rank.over(Window.partitionBy(group, "_part").orderBy(*order)))
             .where(F.col("rank") <= most).drop("_part", "rank"))
    return first.withColumn("rank", rank.over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= most)
