"""Candidate pairs by tag and their cosine scores.

Requests are sent to every task in slices of a checked size, and the stored
vectors are streamed once per slice and multiplied block by block. Requests
too large for that are joined instead: each stored question is exploded by tag
and matched to the requests carrying that tag; a pair sharing several tags is
kept only for its first shared tag. The pair's postings are then joined, and
the products are summed per pair with a partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinseek.config import DEFAULT_K, MAX_BROADCAST_BYTES
from twinseek.functions.block_scores import RequestBatch, scored_blocks
from twinseek.session import broadcast_if_small

# Estimated size of a broadcast row of numbers with its place in the hash table.
ROW_BYTES = 96

# Requests answered at a time. Every task holds some 16 KB for each, however short it is.
MOST_REQUESTS = 8192


def _tag_match(mode: str) -> tuple[Column, Column]:
    """(request tag expression, pair condition) for a tag mode."""
    if mode == "any":
        first_shared = F.element_at(F.array_intersect("doc_tags", "job_tags"), 1)
        return F.explode("tags"), F.col("tag") == first_shared
    if mode == "all":
        return (F.element_at("tags", 1),
                F.size(F.array_except("job_tags", "doc_tags")) == 0)
    raise ValueError(f"unknown tag mode {mode!r}; use 'any' or 'all'")


def candidate_pairs(requests: DataFrame, vectors: DataFrame, mode: str = "any",
                    doc_cols: tuple[str, ...] = (), shared_tags: bool = False,
                    small: bool | None = None) -> DataFrame:
    """(job, id, *doc_cols) for stored questions sharing a request tag
    ('any') or carrying every request tag ('all'). Each pair appears once.
    With ``shared_tags``, adds n_shared_tags, the number of request tags the
    question carries.

    ``requests`` has job and tags (a clean, repeat-free list); ``vectors``
    has id and tags. ``small`` tells whether the request side may be
    broadcast; when None its size is checked here.
    """
    tag_expr, cond = _tag_match(mode)
    req = (requests.where(F.size("tags") > 0)
           .select("job", tag_expr.alias("tag"), F.col("tags").alias("job_tags")))
    req = broadcast_if_small(req, small=small)
    docs = vectors.select("id", F.col("tags").alias("doc_tags"),
                          F.explode("tags").alias("tag"), *doc_cols)
    extra = [F.size(F.array_intersect("doc_tags", "job_tags")).alias("n_shared_tags")] \
        if shared_tags else []
    return docs.join(req, "tag").where(cond).select("job", "id", *doc_cols, *extra)


def score_pairs(pairs: DataFrame, request_vectors: DataFrame,
                small: bool | None = None) -> DataFrame:
    """(job, id, shared_terms, dot, score) for pairs with a positive dot.

    ``pairs`` carries the stored side's indices, values and norm;
    ``request_vectors`` has job, indices, values and norm.
    """
    qpost = (request_vectors.where(F.col("norm") > 0)
             .select("job", F.col("norm").alias("q_norm"),
                     F.inline(F.arrays_zip(F.col("indices").alias("bucket"),
                                           F.col("values").alias("qw")))))
    qpost = broadcast_if_small(qpost, small=small)
    dpost = pairs.select("job", "id", F.col("norm").alias("d_norm"),
                         F.inline(F.arrays_zip(F.col("indices").alias("bucket"),
                                               F.col("values").alias("w"))))
    return (dpost.join(qpost, ["job", "bucket"])
            .groupBy("job", "id")
            .agg(F.count(F.lit(1)).cast("int").alias("shared_terms"),
                 F.sum(F.col("qw") * F.col("w")).alias("dot"),
                 F.first("d_norm").alias("d_norm"), F.first("q_norm").alias("q_norm"))
            .where(F.col("dot") > 0)
            .select("job", "id", "shared_terms", "dot",
                    F.try_divide(F.col("dot"), F.col("q_norm") * F.col("d_norm")).alias("score")))


def request_slices(request_vectors: DataFrame, k: int = DEFAULT_K,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> list[tuple[DataFrame, bool]]:
    """Split a batch into slices whose tags, postings and ``k`` ranked rows per
    request fit into a broadcast.

    Returns (slice, fits) pairs that together hold every request once. Requests
    are dealt to 4,096 parts by hash, one aggregation measures the parts, and
    parts are joined up to ``max_bytes`` and ``MOST_REQUESTS``. Parts that are larger by themselves
    make a last slice, which doesn't fit and is to be joined by a shuffle.
    """
    part = F.pmod(F.xxhash64("job"), F.lit(4096))
    name = F.coalesce(F.octet_length(F.col("job").cast("string")), F.lit(0)) + ROW_BYTES
    tag_row = name + F.octet_length(F.array_join("tags", " ")) + 16 * F.size("tags")
    size = name * (k + F.size("indices")) + F.when(F.size("tags") > 0, F.size("tags") * tag_row).otherwise(0)
    # At most 4,096 rows, whatever the batch.
    sizes = (request_vectors.select(part.alias("part"), size.cast("long").alias("size"))
             .groupBy("part").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("requests")).orderBy("part").collect())
    small, large, taken, held = [], [], 0, 0
    for row in sizes:
        if row["size"] > max_bytes:
            large.append(row["part"])
            continue
        if taken + row["size"] > max_bytes or held + row["requests"] > MOST_REQUESTS or not small:
            small.append([])
            taken = held = 0
        small[-1].append(row["part"])
        taken += row["size"]
        held += row["requests"]
    slices = [(own, True) for own in small] + ([(large, False)] if large else [])
    if len(slices) <= 1:
        return [(request_vectors, not large)]
    return [(request_vectors.where(part.isin(own)), fits) for own, fits in slices]


def block_scores(request_vectors: DataFrame, vectors: DataFrame, mode: str = "any", k: int | None = None,
                 by_tag: bool = False) -> DataFrame:
    """As ``cosine_scores``, for a batch that is known to fit into every task.
    With ``by_tag``, ``vectors`` has a row for each tag of a question, named in
    the column tag; a pair still comes once, with the question's title."""
    cols = ["job", "tags", "indices", "values", "norm"]
    table = (request_vectors.where((F.col("norm") > 0) & (F.size("tags") > 0)).select(*cols)).toArrow().combine_chunks()
    jobs, *lists = (table.column(c).combine_chunks() for c in cols[:4])
    sent = request_vectors.sparkSession.sparkContext.broadcast(
        RequestBatch(jobs, *lists, table.column("norm").to_numpy()))
    job = request_vectors.schema["job"].dataType.simpleString()
    more = ["tag", "title"] if by_tag else []
    return (vectors.where(F.col("norm") > 0).select("id", "tags", "indices", "values", "norm", *more)
            .mapInArrow(lambda batches: scored_blocks(batches, sent.value, mode == "all", k, by_tag),
                        f"job {job}, id long, shared_terms int, dot double, score double" + ", title string" * by_tag))


def cosine_scores(request_vectors: DataFrame, vectors: DataFrame, mode: str = "any",
                  small: bool | None = None, k: int | None = None) -> DataFrame:
    """Cosine of each request with each of its tag candidates.

    ``request_vectors`` should be persisted. ``small`` tells whether it fits
    into every task; when None the batch is measured here and scored slice by
    slice. With ``k``, pairs that can't be among a request's k best may be left
    out.
    """
    if mode not in ("any", "all"):
        raise ValueError(f"unknown tag mode {mode!r}; use 'any' or 'all'")
    if small is None:
        return reduce(DataFrame.unionAll, [cosine_scores(part, vectors, mode, small=fits, k=k)
                                           for part, fits in request_slices(request_vectors)])
    if small:
        return block_scores(request_vectors, vectors, mode, k)
    live = vectors.where(F.col("norm") > 0)
    pairs = candidate_pairs(request_vectors.where(F.col("norm") > 0), live, mode,
                            doc_cols=("indices", "values", "norm"), small=small)
    return score_pairs(pairs, request_vectors, small=small)
