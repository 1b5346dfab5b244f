import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from twinseek.operators.scoring import candidate_pairs, score_pairs
from twinseek.operators.topk import top_k
from twinseek.plans.index import build_index
from twinseek.plans.search import search

CORPUS = [
    (1, "Dedupe a list", "remove duplicates from list", "python|list"),
    (2, "Unique list items", "remove duplicates from list", "python"),
    (13, "Dedupe a set", "remove duplicates from set", "python|set"),
    (24, "Sort a list", "sort list list", "python|list"),
]


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_plan_stays_in_the_jvm(spark):
    q = spark.createDataFrame(CORPUS, "id bigint, title string, body string, tags string")
    index = build_index(q)
    reqs = spark.createDataFrame([("a", "remove duplicates from list", ["python"])],
                                 "job string, text string, tags array<string>")
    res = search(reqs, index)
    res.collect()
    plan = _plan_text(res)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                   "CartesianProduct"):
        assert banned not in plan
    formatted = res._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "WindowGroupLimit" in formatted


vectors = st.dictionaries(st.integers(0, 30), st.floats(0.01, 50.0), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=vectors, b=vectors, scale=st.floats(0.1, 20.0))
def test_cosine_is_symmetric_bounded_and_scale_free(spark, a, b, scale):
    def row(key, v, s=1.0):
        idx = sorted(v)
        vals = [v[i] * s for i in idx]
        return (key, ["t"], idx, vals, math.sqrt(sum(x * x for x in vals)))

    schema = "{} string, tags array<string>, indices array<int>, values array<double>, norm double"
    reqs = spark.createDataFrame([row("a", a), row("b", b)], schema.format("job"))
    docs = spark.createDataFrame([(1,) + row("a", a, scale)[1:], (2,) + row("b", b)[1:]],
                                 schema.format("id").replace("id string", "id bigint"))
    pairs = candidate_pairs(reqs, docs, doc_cols=("indices", "values", "norm"))
    got = {(r.job, r.id): r.score for r in score_pairs(pairs, reqs).collect()}
    dot = sum(a[k] * b[k] for k in a if k in b)
    if dot > 0:
        assert abs(got[("a", 2)] - got[("b", 1)]) < 1e-9
        assert 0 < got[("a", 2)] <= 1 + 1e-9
    assert abs(got[("a", 1)] - 1.0) < 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scores=st.lists(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.8, 0.9, 1.0]), min_size=1, max_size=30),
       parts=st.integers(1, 6))
def test_top_k_ignores_partitioning(spark, scores, parts):
    rows = [("j", i, s) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "job string, id bigint, score double")
    got = [(r.rank, r.id) for r in top_k(df.repartition(parts), k=5).orderBy("rank").collect()]
    ranked = sorted([(-s, i) for _, i, s in rows if s > 0])[:5]
    assert got == [(r, i) for r, (_, i) in enumerate(ranked)]
