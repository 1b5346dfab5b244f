"""Connected components of an undirected graph given as an edge table.

Each round every node moves to the node of lowest priority within two steps,
where priorities are hashes that change from round to round. Edges are then
redrawn between the nodes that are left, until none remains. A star shrinks
to one node in a single round and a chain to a fraction of its length,
whatever order its ids have, so the number of rounds grows with the logarithm
of the longest chain. All steps are joins and partially aggregated minima;
each round's tables are written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.session import materialize


def _moves(edges: DataFrame, round_no: int) -> DataFrame:
    """(u, to): where each node of ``edges`` goes in this round."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("u"), F.col("v").alias("v")),
        F.struct(F.col("v").alias("u"), F.col("u").alias("v")),
        F.struct(F.col("u").alias("u"), F.col("u").alias("v")),
        F.struct(F.col("v").alias("u"), F.col("v").alias("v")))).alias("e")).select("e.*")
    near = ends.groupBy("u").agg(F.min(F.struct(
        F.xxhash64(F.lit(round_no), "v").alias("priority"), F.col("v").alias("to"))).alias("least"))
    return (ends.join(near.withColumnRenamed("u", "v"), "v")
            .groupBy("u").agg(F.min("least").alias("least")).select("u", "least.to"))


def connected_components(edges: DataFrame, src: str = "id_a", dst: str = "id_b") -> DataFrame:
    """(id, group_id, group_size) for every node in at least one edge, where
    group_id is the smallest id of the group. Edges with a null end and edges
    from a node to itself are ignored."""
    left = materialize(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
                       .where(F.col("u") != F.col("v")))
    labels = None
    round_no = 0
    while labels is None or not left.isEmpty():
        moves = materialize(_moves(left, round_no))
        if labels is None:
            labels = moves.select(F.col("u").alias("id"), F.col("to").alias("label"))
        else:
            labels = materialize(labels.join(moves.withColumnRenamed("u", "label"), "label", "left")
                                 .select("id", F.coalesce("to", "label").alias("label")))
        left = materialize(
            left.join(moves.select("u", F.col("to").alias("a")), "u")
            .join(moves.select(F.col("u").alias("v"), F.col("to").alias("b")), "v")
            .where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct())
        round_no += 1
    groups = labels.groupBy("label").agg(F.min("id").alias("group_id"),
                                         F.count(F.lit(1)).alias("group_size"))
    return labels.join(groups, "label").select("id", "group_id", "group_size")
