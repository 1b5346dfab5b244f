"""Jobs against rankings and counts worked out in plain Python from vectors and tags."""

import os
from collections import defaultdict

import pytest

from twinseek.jobs import common, search
from twinseek.plans.search import vectorize_requests


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def stored(spark, odd):
    index = common.corpus_index(spark, odd)
    return index, vectors_of(index.vectors, "id")


@pytest.fixture(scope="module")
def asked(spark, odd, stored):
    return vectors_of(vectorize_requests(common.requests(spark, odd), stored[0]), "job")


def vectors_of(df, key):
    return {r[key]: (set(r.tags), dict(zip(r.indices, r["values"])), r.norm) for r in df.collect()}


def cosine(a, b):
    dot = sum(w * b[1][bucket] for bucket, w in a[1].items() if bucket in b[1])
    return dot / (a[2] * b[2]) if dot > 0 else 0.0


def best(request, docs, k):
    scored = sorted((-round(s, 6), key) for key, doc in docs if (s := cosine(request, doc)) > 0)
    return [key for _, key in scored[:k]]


def heaviest(vector):
    return {b for _, b in sorted((-round(w, 6), b) for b, w in vector[1].items() if round(w, 6) > 0)[:5]}


@pytest.fixture(scope="module")
def without_tags(stored, asked):
    by_term = defaultdict(set)
    for key, doc in stored[1].items():
        for b in heaviest(doc):
            by_term[b].add(key)
    return {job: best(r, [(i, stored[1][i]) for i in set().union(*(by_term[b] for b in heaviest(r)))], 5) for job, r in asked.items()}


def with_tags(stored, request, k=5):
    return best(request, [(i, d) for i, d in stored[1].items() if d[0] & request[0]], k)


def test_candidates_of_each_request(spark, odd, stored, asked):
    known = set().union(*(d[0] for d in stored[1].values()))
    expected = {job: (len(tags), len(tags - known), sum(bool(tags & d[0]) for d in stored[1].values()),
                      sum(bool(tags) and tags <= d[0] for d in stored[1].values())) for job, (tags, _, _) in asked.items()}
    assert {r.job: tuple(r[1:]) for r in search.candidate_volume(spark, odd).collect()} == expected
