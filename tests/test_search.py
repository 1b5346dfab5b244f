import math

import pytest
from pyspark.sql import functions as F

from twinseek.jobs.search import similar_search
from twinseek.jobs.storage import index_build
from twinseek.operators.scoring import candidate_pairs, cosine_scores, request_slices, score_pairs
from twinseek.operators.topk import top_k
from twinseek.plans.index import build_index, load_index
from twinseek.plans.search import answer, rank_matches, search, vectorize_requests

CORPUS = [
    (1, "Dedupe a list", "remove duplicates from list", "python|list"),
    (2, "Unique list items", "remove duplicates from list", "python"),
    (13, "Dedupe a set", "remove duplicates from set", "python|set"),
    (24, "Sort a list", "sort list list", "python|list"),
    (35, "Join tables", "join two tables", "sql"),
    (46, "Delete rows", "remove rows from tables", "sql|python"),
    (57, "Empty question", None, "python"),
]


@pytest.fixture(scope="module")
def index(spark):
    q = spark.createDataFrame(CORPUS, "id bigint, title string, body string, tags string")
    return build_index(q)


def _ranked(df):
    out = {}
    for r in df.orderBy("job", "rank").collect():
        out.setdefault(r.job, []).append((r.id, round(r.score, 6)))
    return out


def test_model_and_vectors(index):
    assert index.num_docs == 7
    idf = sorted({round(r.idf, 6) for r in index.idf.collect()})
    assert idf == [0.470004, 0.693147, 0.980829, 1.386294]
    norms = {r.id: round(r.norm, 6) for r in index.vectors.collect()}
    assert norms == {1: 1.184362, 2: 1.184362, 13: 1.686438, 24: 1.960516, 35: 2.192179,
                     46: 1.823635, 57: 0.0}
    assert index.postings().count() == 21
    assert index.tag_index().count() == 11


def test_rankings(spark, index):
    reqs = spark.createDataFrame([
        ("a", "remove duplicates from list", ["python"]),
        ("b", "remove duplicates from list", ["python", "list"]),
        ("c", "sort list quickly", ["list", "set"]),
        ("d", "join tables", ["sql", "nosuch"]),
        ("e", "join tables", ["SQL"]),
        ("f", "join tables", []),
        ("g", "REMOVE Duplicates FROM list", ["python"]),
    ], "job string, text string, tags array<string>")
    anyr = _ranked(search(reqs, index))
    full = [(1, 1.0), (2, 1.0), (13, 0.461741), (24, 0.413834), (46, 0.204555)]
    assert anyr["a"] == full and anyr["b"] == full and anyr["g"] == full
    assert anyr["c"] == [(24, 0.566947), (1, 0.156415)]
    assert anyr["d"] == [(35, 0.774657), (46, 0.310644)]
    assert "e" not in anyr and "f" not in anyr
    allr = _ranked(search(reqs, index, mode="all"))
    assert allr["b"] == [(1, 1.0), (24, 0.413834)]
    assert "d" not in allr and "f" not in allr
    for job, rows in allr.items():
        assert set(i for i, _ in rows) <= set(i for i, _ in anyr.get(job, []))


def test_reloaded_index_answers_the_same(spark, index, scratch):
    index.write(scratch)
    again = load_index(spark, scratch)
    reqs = spark.createDataFrame([("a", "remove duplicates from list", ["python"])],
                                 "job string, text string, tags array<string>")
    assert _ranked(search(reqs, again)) == _ranked(search(reqs, index))
    index.write(scratch)
    assert spark.read.parquet(scratch + "/vectors").count() == 7


def test_empty_tokens_can_be_left_out(spark, scratch):
    texts = [(1, "a", "sort  the   list", "python"), (2, "b", "join tables", "python")]
    questions = spark.createDataFrame(texts, "id bigint, title string, body string, tags string")
    assert {r.id: len(r.indices) for r in build_index(questions).vectors.collect()} == {1: 4, 2: 2}
    build_index(questions, drop_empty=True).write(scratch)
    stored = load_index(spark, scratch)
    assert {r.id: len(r.indices) for r in stored.vectors.collect()} == {1: 3, 2: 2}
    # Requests follow the stored setting, so the spacing makes no difference.
    reqs = spark.createDataFrame([("a", "sort the  list", ["python"])], "job string, text string, tags array<string>")
    assert _ranked(search(reqs, stored)) == {"a": [(1, 1.0)]}


def test_cosine_of_sparse_pair(spark):
    left = (list(range(0, 40)), [float(i) for i in range(0, 40)])
    right = (list(range(5, 70)), [float(i) for i in range(5, 70)])
    norm_l = math.sqrt(sum(v * v for v in left[1]))
    norm_r = math.sqrt(sum(v * v for v in right[1]))
    req = spark.createDataFrame([("q", ["t"], left[0], left[1], norm_l)],
                                "job string, tags array<string>, indices array<int>, values array<double>, norm double")
    docs = spark.createDataFrame([(1, ["t"], right[0], right[1], norm_r),
                                  (2, ["t"], [100], [0.0], 0.0),
                                  (3, ["t"], left[0], [2 * v for v in left[1]], 2 * norm_l)],
                                 "id bigint, tags array<string>, indices array<int>, values array<double>, norm double")
    pairs = candidate_pairs(req, docs.where("norm > 0"), doc_cols=("indices", "values", "norm"))
    got = {r.id: r for r in score_pairs(pairs, req).collect()}
    assert got[1].shared_terms == 35 and got[1].dot == 20510.0
    assert abs(got[1].score - 0.4278763941916053) < 1e-12
    assert abs(got[3].score - 1.0) < 1e-12
    assert 2 not in got


def test_top_k_is_exact(spark):
    scores = spark.createDataFrame([("j", i, s) for i, s in enumerate([0.9, 0.1, 0.1, 0.1, 0.8])],
                                   "job string, id bigint, score double").repartition(5)
    got = [(r.rank, r.id) for r in top_k(scores, k=2).orderBy("rank").collect()]
    assert got == [(0, 0), (1, 4)]


def test_slices_hold_every_request_once(spark, index):
    words = ["remove", "duplicates", "sort", "list", "join", "tables", "rows"]
    reqs = spark.createDataFrame([(f"job{i}", f"{words[i % 7]} {words[i % 5]} from", ["python", "sql"][:1 + i % 2])
                                  for i in range(60)], "job string, text string, tags array<string>")
    rv = vectorize_requests(reqs, index).persist()
    whole = _ranked(answer(rv, index))
    # Slices of a few requests each, and requests that are too large for any.
    for max_bytes, fits in ((12_000, True), (100, False)):
        slices = request_slices(rv, max_bytes=max_bytes)
        assert {f for _, f in slices} == {fits}
        assert sorted(r.job for part, _ in slices for r in part.collect()) == sorted(f"job{i}" for i in range(60))
        parts = [_ranked(rank_matches(cosine_scores(part, index.vectors, small=f), index, small=f)) for part, f in slices]
        assert {job: rows for part in parts for job, rows in part.items()} == whole
    assert len(request_slices(rv, max_bytes=12_000)) > 1 and len(request_slices(rv)) == 1
    rv.unpersist()


def test_large_batches_fit_into_more_slices(spark):
    rv = spark.range(2000).select(F.col("id").cast("string").alias("job"), F.array(F.lit("a")).alias("tags"),
                                  F.sequence(F.lit(1), F.lit(10)).alias("indices"))
    slices = request_slices(rv, max_bytes=30_000)
    assert len(slices) > 32 and all(fits for _, fits in slices)
    assert sum(part.count() for part, _ in slices[:3]) < 100


def test_search_job_over_a_stored_index(spark, tiny, scratch):
    index_build(spark, tiny, scratch)
    assert _ranked(similar_search(spark, tiny, scratch)) == _ranked(similar_search(spark, tiny))
