"""Similar-question search: featurize requests in the corpus's frozen feature
space, pick candidates by tag, score by cosine and keep the best k.

Requests are a table, so one plan answers a whole batch; there is no loop
over requests on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.config import DEFAULT_K, DEFAULT_SITE
from twinseek.functions.format import result_link
from twinseek.functions.text import split_query_tags
from twinseek.operators.features import text_counts, unseen_idf, weigh
from twinseek.operators.scoring import cosine_scores, request_slices
from twinseek.operators.topk import attach_titles, top_k
from twinseek.plans.index import Index
from twinseek.session import persisted
from twinseek.sources.messages import requests_from_messages

RESULT_COLUMNS = ("job", "rank", "id", "score", "title", "url")


def prepared_requests(messages: DataFrame) -> DataFrame:
    """(job, text, tags, msg_ts, copies): one request per job from raw
    messages, tags split and cleaned as the submit form does."""
    return (requests_from_messages(messages)
            .withColumn("tags", split_query_tags("tags")))


def vectorize_requests(requests: DataFrame, index: Index) -> DataFrame:
    """(job, tags, indices, tfs, values, norm) in the index's feature space.

    Buckets the corpus never saw weigh ln(N + 1); the model is not refitted.
    Requests without tokens keep a row with empty arrays and norm 0.
    """
    counts = text_counts(requests.select("job", "text", "tags"), "job",
                         num_features=index.num_features, carry=("tags",),
                         drop_empty=index.drop_empty)
    return weigh(counts, index.idf, "job", carry=("tags",),
                 unseen=unseen_idf(index.num_docs))


def rank_matches(scored: DataFrame, index: Index, k: int = DEFAULT_K,
                 site: str = DEFAULT_SITE, small: bool | None = None) -> DataFrame:
    """Best k per job with stored title and link. ``small`` says whether
    the batch's ranked rows (at most k per request) may be broadcast."""
    ranked = attach_titles(top_k(scored, k), index.vectors, small=small)
    return ranked.select("job", "rank", "id", "score", "title",
                         result_link(F.col("id"), F.col("title"), site).alias("url"))


def answer(request_vectors: DataFrame, index: Index, k: int = DEFAULT_K, mode: str = "any",
           site: str = DEFAULT_SITE) -> DataFrame:
    """As ``search``, for requests already in the index's feature space. They
    should be persisted; the caller releases them."""
    return reduce(DataFrame.unionAll, [
        rank_matches(cosine_scores(part, index.vectors, mode, small=fits, k=k), index, k, site, small=fits)
        for part, fits in request_slices(request_vectors, k)])


def search(requests: DataFrame, index: Index, k: int = DEFAULT_K, mode: str = "any",
           site: str = DEFAULT_SITE) -> DataFrame:
    """(job, rank, id, score, title, url): the k stored questions most similar
    to each request among those sharing at least one of its tags (``any``) or
    carrying all of them (``all``). Only positive scores are kept."""
    return answer(persisted(vectorize_requests(requests, index)), index, k, mode, site)
