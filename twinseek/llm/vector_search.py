"""Nearest neighbours by cosine over balanced posting lists.

Centroids fitted on a bounded sample cut the space into lists. A vector near
a border goes into every list that is almost as close as its own, so that a
query finds it from either side. A query walks a graph that links each
centroid to its nearest ones, and searches only the lists whose distance is
within a ratio of the nearest. How many lists and which ratio it takes is
measured on the sample, as vectors without clusters need far more of them than
clustered ones. Long lists are cut into parts of similar size,
so no list, however many equal vectors it has, makes one large task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinseek.session import broadcast_if_small, materialize
from twinseek.sources.tables import read_table

# Most vectors that centroids are fitted on, and most centroids.
SAMPLE_ROWS, MAX_LISTS = 20_000, 2_048
# Vectors per list aimed at, and per part of a list at most; queries per block.
LIST_ROWS, PART_ROWS, QUERY_ROWS = 256, 1_024, 256
# Lists that may hold a vector, and how much farther than the nearest they
# may be.
COPIES, BORDER = 4, 1.1
# The same for the lists that a query searches, at least. Both are raised until
# this share of the nearest neighbours of TRIED sampled vectors is found.
PROBES, REACH, FOUND, TRIED = 24, 1.6, 0.97, 400
LINKS = 16


def matrix(vectors: pa.Array, dim: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors as rows of doubles, and their places in ``vectors``.

    A vector is of no use if it is null, has a null or non-finite component,
    is zero, or has another length than ``dim`` (by default, the commonest).
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    length = np.where(vectors.is_valid().to_numpy(zero_copy_only=False),
                      vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), 0)
    dim = dim or int(np.bincount(length[length > 0]).argmax() if (length > 0).any() else 1)
    at = np.flatnonzero(length == dim)
    flat = vectors.take(pa.array(at)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    rows = flat.reshape(len(at), dim)
    good = np.isfinite(rows).all(axis=1) & (rows != 0).any(axis=1)
    return rows[good], at[good]


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, as squares may leave the range of doubles."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


@dataclass
class ListGraph:
    """Unit centroids, each linked to its nearest others."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, rounds: int = 8) -> ListGraph:
        """Spherical k-means; a centroid left without vectors takes over one
        of the fullest list's."""
        random = np.random.default_rng(3)
        centroids = sample[random.permutation(len(sample))[:n_lists]]
        for _ in range(rounds):
            own = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
            sums = np.zeros_like(centroids)
            np.add.at(sums, own, sample)
            size = np.bincount(own, minlength=len(centroids))
            for empty in np.flatnonzero((size == 0) | ~(sums != 0).any(axis=1)):
                sums[empty] = sample[random.choice(np.flatnonzero(own == size.argmax()))]
            centroids = unit(sums)
        near = np.argsort(-(centroids @ centroids.T), axis=1)[:, 1:LINKS + 1]
        return cls(centroids, near)

    def distances(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * (rows @ self.centroids.T), 0))

    def holders(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists that hold each row, as pairs of row and list."""
        distance = self.distances(rows)
        near = np.argsort(distance, axis=1, kind="stable")[:, :COPIES]
        far = np.take_along_axis(distance, near, 1)
        row, nth = np.nonzero(far <= BORDER * far[:, :1] + 1e-12)
        return row, near[row, nth]

    def effort(self, sample: np.ndarray, k: int) -> tuple[int, float]:
        """Number of lists to search, and how much farther than the nearest
        they may be, to find enough of the ``k`` nearest in ``sample``. In a
        larger table the nearest are closer and no harder to find."""
        tried = np.unique(np.linspace(0, len(sample) - 1, TRIED).astype(int))
        score = sample[tried] @ sample.T
        score[np.arange(len(tried)), tried] = -np.inf
        k = min(k, len(sample) - 1)
        if k < 1:
            return PROBES, REACH
        best = np.argpartition(-score, k - 1, axis=1)[:, :k].ravel()
        distance = self.distances(sample[tried])
        turn = np.argsort(np.argsort(distance, axis=1, kind="stable"), axis=1)
        row, held = self.holders(sample[best])
        needed, ratio = np.full(len(best), len(self.centroids)), np.full(len(best), np.inf)
        np.minimum.at(needed, row, turn[row // k, held] + 1)
        np.minimum.at(ratio, row, distance[row // k, held] / np.maximum(distance.min(axis=1)[row // k], 1e-12))
        share = (1 + FOUND) / 2
        return (max(PROBES, int(np.quantile(needed, share, method="higher"))),
                max(REACH, float(np.quantile(ratio, share, method="higher"))))

    def nearest(self, query: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest centroids and their distances, found by
        following links from the best ones known."""
        known = np.unique(np.linspace(0, len(self.centroids) - 1, 2 * width).astype(int))
        closeness = self.centroids[known] @ query
        done = np.zeros(len(self.centroids), bool)
        seen = np.zeros(len(self.centroids), bool)
        seen[known] = True
        while True:
            best = np.argsort(-closeness, kind="stable")[:width]
            known, closeness = known[best], closeness[best]
            open_ = known[~done[known]]
            if not len(open_):
                return known, np.sqrt(np.maximum(2 - 2 * closeness, 0))
            done[open_] = True
            new = np.unique(self.links[open_])
            new = new[~seen[new]]
            seen[new] = True
            known = np.concatenate([known, new])
            closeness = np.concatenate([closeness, self.centroids[new] @ query])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and score, in double precision; ties go to the smaller vec_id. A
    query doesn't find the vector with its own id. Vectors that are null,
    zero, of another length than most, or hold null or non-finite components
    take no part, nor do rows with a null vec_id; of rows with the same id
    the nearest counts. A query whose lists hold fewer than ``k`` vectors
    searches all lists. Extra columns are ignored.
    """
    spark = vectors.sparkSession

    def typed(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("vec_id"),
                         F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id IS NOT NULL")

    vectors, queries = typed(vectors), typed(queries)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    rows, _ = matrix(sample.column("embedding")) if sample.num_rows else (np.empty((0, 1)), None)
    if not len(rows):
        return empty
    dim = rows.shape[1]
    n_lists = int(np.clip(vectors.count() // LIST_ROWS, 1, min(MAX_LISTS, max(len(rows) // 8, 1))))
    fitted = ListGraph.fit(unit(rows), n_lists)
    probes, reach = fitted.effort(unit(rows), k)
    sent = spark.sparkContext.broadcast(fitted)

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = matrix(batch.column("embedding"), dim)
            if not len(at):
                continue
            row, held = sent.value.holders(unit(rows))
            yield pa.RecordBatch.from_arrays([
                pa.array(held.astype(np.int32)), *(batch.column(c).take(pa.array(at[row])) for c in ("vec_id", "embedding"))],
                ["list", "vec_id", "embedding"])

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = sent.value
        for batch in batches:
            rows, at = matrix(batch.column("embedding"), dim)
            lists, owner = [], []
            for k_, query in enumerate(unit(rows) if len(at) else ()):
                near, distance = graph.nearest(query, probes)
                near = near[distance <= reach * distance[0] + 1e-12]
                lists.append(near)
                owner.append(np.full(len(near), at[k_]))
            if lists:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(lists).astype(np.int32)),
                    *(batch.column(c).take(pa.array(np.concatenate(owner))) for c in ("vec_id", "embedding"))],
                    ["list", "vec_id", "embedding"])

    def packed(rows: DataFrame, sizes: DataFrame, most: int, name: str) -> DataFrame:
        """One row for each part of a list with at most about ``most`` vectors."""
        part = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / most).cast("long"))
        return (rows.join(F.broadcast(sizes), "list").groupBy("list", part.alias(f"{name}_part"))
                .agg(F.collect_list("vec_id").alias(f"{name}_ids"), F.collect_list("embedding").alias(f"{name}_vectors")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (ids, own), (query_ids, query) = (
                    (batch.column(f"{n}_ids")[row].values.to_numpy(), matrix(batch.column(f"{n}_vectors")[row].values, dim)[0])
                    for n in ("list", "query"))
                # einsum gives equal vectors equal scores wherever they stand.
                score = np.einsum("ij,kj->ik", unit(query), unit(own))
                score[query_ids[:, None] == ids[None]] = -np.inf
                order = np.lexsort((np.broadcast_to(ids, score.shape), -score), axis=1)[:, :k]
                best = np.take_along_axis(score, order, 1)
                q, nth = np.nonzero(best > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[q]), pa.array(ids[order[q, nth]]), pa.array(best[q, nth])], ["query_id", "vec_id", "score"])

    shape = "list int, vec_id long, embedding array<double>"
    postings = materialize(vectors.mapInArrow(posted, shape), "postings")
    sizes = postings.groupBy("list").agg(F.count(F.lit(1)).alias("n"))
    lists = materialize(packed(postings, sizes, PART_ROWS, "list"), "lists")

    def search(routes: DataFrame) -> DataFrame:
        blocks = packed(routes, routes.groupBy("list").agg(F.count(F.lit(1)).alias("n")), QUERY_ROWS, "query")
        found = (lists.join(blocks, "list").select("list_ids", "list_vectors", "query_ids", "query_vectors")
                 .mapInArrow(compared, "query_id long, vec_id long, score double")
                 .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return materialize(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                           .select("query_id", "rank", "vec_id", "score"), "neighbours")

    first = search(materialize(queries.mapInArrow(routed, shape), "routes"))
    enough = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    rest = materialize(queries.join(broadcast_if_small(enough), "vec_id", "left_anti"), "queries")
    if rest.isEmpty():
        return first
    everywhere = rest.select(F.explode(F.sequence(F.lit(0), F.lit(n_lists - 1))).alias("list"), "vec_id", "embedding")
    usable = everywhere.mapInArrow(
        lambda batches: (b.take(pa.array(matrix(b.column("embedding"), dim)[1])) for b in batches), shape)
    again = search(materialize(usable, "routes"))
    return first.join(enough.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").select(
        *first.columns).unionByName(again)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of each whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
