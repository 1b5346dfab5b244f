"""Search jobs: candidates, scores, ranking, presentation and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.config import DEFAULT_K, DUPLICATE_THRESHOLD, SCORE_DECIMALS
from twinseek.functions.format import packed_result, result_link as link_expr, score_text
from twinseek.jobs.common import changes, corpus_index, questions, requests
from twinseek.operators import tags as tag_ops
from twinseek.operators.quantize import quantized_view
from twinseek.operators.scoring import candidate_pairs, cosine_scores
from twinseek.operators.topk import attach_titles, top_k
from twinseek.plans.index import Index
from twinseek.plans.results import display_rows, read_results, write_results
from twinseek.plans.search import rank_matches, search, vectorize_requests
from twinseek.session import materialize, persisted, scratch_path
from twinseek.sources.changes import latest_changes, new_questions
from twinseek.sources.questions import distinct_questions


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return persisted(tag_ops.question_tags(questions(spark, data_dir)))


def tag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, tag, id) for each request tag and each question carrying it."""
    return tag_ops.tag_lookup(requests(spark, data_dir),
                              tag_ops.tag_index(_tagged(spark, data_dir)))


def unknown_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, tag) for request tags no stored question carries."""
    return tag_ops.unknown_tags(persisted(requests(spark, data_dir)),
                                tag_ops.tag_index(_tagged(spark, data_dir)))


def candidates_any_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, id, n_shared_tags) for questions sharing a request tag."""
    return candidate_pairs(requests(spark, data_dir), _tagged(spark, data_dir), "any",
                           shared_tags=True).withColumn(
        "n_shared_tags", F.col("n_shared_tags").cast("int"))


def candidates_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, id) for questions carrying every request tag."""
    return candidate_pairs(requests(spark, data_dir), _tagged(spark, data_dir), "all")


def candidate_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, n_tags, unknown, any_count, all_count) per request."""
    reqs = persisted(requests(spark, data_dir))
    tagged = _tagged(spark, data_dir)
    unknown = tag_ops.unknown_tags(reqs, tag_ops.tag_index(tagged)).groupBy("job").agg(
        F.count(F.lit(1)).alias("unknown"))
    out = (reqs.select("job", F.size("tags").cast("int").alias("n_tags"))
           .join(unknown, "job", "left").join(tag_ops.candidate_counts(reqs, tagged), "job", "left"))
    return out.select("job", "n_tags", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                         for c in ("unknown", "any_count", "all_count")])


def vector_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, id, indices, values, norm) for every any-tag candidate."""
    idx = corpus_index(spark, data_dir)
    return candidate_pairs(requests(spark, data_dir), idx.vectors, "any",
                           doc_cols=("indices", "values", "norm"))


def _scores(spark: SparkSession, data_dir: str, k: int | None = None) -> tuple[DataFrame, Index]:
    """Scores of all candidates or, with ``k``, at least of each request's k best."""
    idx = corpus_index(spark, data_dir)
    rv = persisted(vectorize_requests(requests(spark, data_dir), idx))
    return cosine_scores(rv, idx.vectors, "any", k=k), idx


def cosine_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, id, shared_terms, dot, score) for candidates with a positive dot."""
    return _scores(spark, data_dir)[0]


def topk_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, rank, id, score): the five best candidates per request."""
    return top_k(_scores(spark, data_dir, DEFAULT_K)[0])


def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, rank, id, title) for each ranked match."""
    scored, idx = _scores(spark, data_dir, DEFAULT_K)
    return attach_titles(top_k(scored), idx.vectors).select("job", "rank", "id", "title")


def score_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, rank, score_text, packed) for each ranked match."""
    return top_k(_scores(spark, data_dir, DEFAULT_K)[0]).select(
        "job", "rank", score_text(F.col("score")).alias("score_text"),
        packed_result(F.col("id"), F.col("score")).alias("packed"))


# Links of every stored question, in SQL over the questions table.
RESULT_LINK_SQL = """
SELECT DISTINCT id,
       'https://qa.example.com/questions/' || CAST(id AS VARCHAR) || '/'
         || replace(coalesce(title, ''), ' ', '-') AS url
FROM questions
"""


def result_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, url): the link shown beside each stored question."""
    q = distinct_questions(questions(spark, data_dir).select("id", "title"))
    return q.select("id", link_expr(F.col("id"), F.col("title")).alias("url"))


def similar_search(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """(job, rank, id, score, title, url): for each request, the five most
    similar stored questions sharing at least one of its tags. Searches the
    index stored at ``index_dir``, if given."""
    return search(requests(spark, data_dir), corpus_index(spark, data_dir, index_dir))


def similar_search_all_tags(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """As similar_search, with candidates carrying every request tag."""
    return search(requests(spark, data_dir), corpus_index(spark, data_dir, index_dir), mode="all")


def quantized_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """As similar_search, against half-precision stored weights."""
    idx = corpus_index(spark, data_dir)
    # Stored, since each slice of the requests reads them.
    qidx = Index(counts=idx.counts, idf=idx.idf, vectors=materialize(quantized_view(idx.vectors), "half-vectors"),
                 num_docs=idx.num_docs, num_features=idx.num_features)
    return search(requests(spark, data_dir), qidx)


def result_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, rank, score_text, packed, title, url) as the client shows them."""
    return display_rows(similar_search(spark, data_dir))


def result_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Search results stored partitioned by the request's UTC date, read back."""
    reqs = persisted(requests(spark, data_dir))
    res = search(reqs, corpus_index(spark, data_dir))
    batch = reqs.select("job", F.date_format("msg_ts", "yyyy-MM-dd").alias("batch_id"))
    path = out_dir or scratch_path(spark, "results")
    write_results(res.join(batch, "job"), path)
    return read_results(spark, path).select(
        "batch_id", "job", "rank", "id", "score", "title", "url")


def new_question_duplicates(spark: SparkSession, data_dir: str,
                            threshold: float = DUPLICATE_THRESHOLD,
                            index_dir: str | None = None) -> DataFrame:
    """(question_id, match_id, score): new questions of the change feed whose
    best tag-sharing stored match reaches the threshold."""
    q = questions(spark, data_dir)
    fresh = new_questions(latest_changes(changes(spark, data_dir)), q.select("id"))
    reqs = fresh.select(F.col("question_id").alias("job"),
                        F.coalesce("body", F.lit("")).alias("text"), "tags")
    idx = corpus_index(spark, data_dir, index_dir)
    rv = persisted(vectorize_requests(reqs, idx))
    best = top_k(cosine_scores(rv, idx.vectors, "any", k=1), k=1)
    return (best.where(F.round("score", SCORE_DECIMALS) >= threshold)
            .select(F.col("job").alias("question_id"), F.col("id").alias("match_id"), "score"))
