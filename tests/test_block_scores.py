"""Block-wise scores against the join of postings, and the rounding that ranks them."""

import math
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from twinseek.functions import block_scores
from twinseek.functions.block_scores import RequestBatch, rounded
from twinseek.operators.scoring import cosine_scores
from twinseek.operators.topk import top_k

SIDE = "{} {}, tags array<string>, indices array<int>, values array<double>, norm double"


@pytest.fixture(scope="module")
def sides(spark):
    pick = random.Random(4)

    def rows(keys, tags):
        out = []
        for key in keys:
            indices = sorted(pick.sample(range(60), pick.choice([0, 1, 8, 25])))
            values = [float(pick.randrange(4)) for _ in indices]
            out.append((key, pick.sample(tags, pick.choice([0, 1, 2, 4])), indices, values, math.sqrt(sum(v * v for v in values))))
        return out

    tags = ["a", "b", "c", "A", "é", "common"]
    docs = rows(range(400), tags) + [(1000 + k, ["common"], [3], [1.0], 1.0) for k in range(30)]
    requests = rows([f"job{k}" for k in range(40)], tags + ["unknown"]) + [("same", ["common"], [3], [2.0], 2.0)]
    return (spark.createDataFrame(requests, SIDE.format("job", "string")).persist(),
            spark.createDataFrame(docs, SIDE.format("id", "bigint")).repartition(3))


def table(df):
    return {(r.job, r.id): (r.shared_terms, round(r.dot, 9), round(r.score, 9)) for r in df.collect()}


@pytest.mark.parametrize("mode", ["any", "all"])
@pytest.mark.parametrize("products", [50, 1 << 22])
def test_blocks_give_the_rows_of_the_join(sides, mode, products, monkeypatch):
    monkeypatch.setattr(block_scores, "MOST_PRODUCTS", products)
    joined = table(cosine_scores(*sides, mode, small=False))
    blocks = table(cosine_scores(*sides, mode, small=True))
    assert blocks == joined and len(joined) > 100


def test_the_best_rows_survive_pruning(sides):
    def best(df):
        return sorted((r.job, r.rank, r.id) for r in top_k(df, 3).collect())

    assert best(cosine_scores(*sides, small=True, k=3)) == best(cosine_scores(*sides, small=False))


def test_scores_are_rounded_as_in_sql(spark):
    values = [k / 2_000_000 for k in range(0, 4001, 7)] + [0.1234565, 0.9999995, 1.0, 0.0000005, 1 / 3]
    sql = spark.createDataFrame([(v,) for v in values], "v double").select(F.round("v", 6)).collect()
    assert np.allclose(rounded(np.asarray(values)) / 1e6, [r[0] for r in sql], atol=1e-9, rtol=0)


def test_nothing_to_score(sides):
    requests, docs = sides
    assert cosine_scores(requests.where("false"), docs, small=True).count() == 0
    assert cosine_scores(requests, docs.where("false"), small=True, k=5).count() == 0


def test_requests_are_sent_once_whatever_their_tags():
    def size(n_tags):
        requests = 200
        batch = RequestBatch(pa.array([str(r) for r in range(requests)]), [[f"t{k}" for k in range(n_tags)]] * requests,
                             [list(range(100))] * requests, [[1.0] * 100] * requests, np.full(requests, 10.0))
        assert len(batch.by_tag) == n_tags
        return len(pickle.dumps(batch))

    assert size(8) < 1.2 * size(1)
