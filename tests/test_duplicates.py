import collections
import os

import pytest
from pyspark.sql import functions as F

from twinseek.operators.components import connected_components
from twinseek.operators.duplicates import exact_duplicates
from twinseek.plans.index import build_index
from twinseek.sources.tables import read_table


def _brute(index, block):
    rows = index.vectors.select("id", "tags", "indices", "values", "norm").collect()
    vec = {r.id: dict(zip(r.indices, r.values)) for r in rows}
    norm = {r.id: r.norm for r in rows}
    keys = {r.id: set(block(r)) for r in rows}
    ids = sorted(vec)
    out = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if not keys[a] & keys[b] or norm[a] == 0 or norm[b] == 0:
                continue
            dot = sum(w * vec[b].get(k, 0.0) for k, w in vec[a].items())
            out[(a, b)] = dot / (norm[a] * norm[b])
    return out


@pytest.fixture(scope="module")
def odd_index(spark, data_root):
    return build_index(read_table(spark, os.path.join(data_root, "odd"), "questions"))


def test_exact_duplicate_bodies(spark):
    q = spark.createDataFrame([
        (1, "A, b|c", "t"), (2, "a b c", "t"), (3, "a b  c", "t"), (4, "A B C\r", "t"),
        (5, "", "t"), (6, "", "t"), (7, None, "t"), (8, None, "t"), (1, "A, b|c", "t")],
        "id bigint, body string, tags string")
    got = {r.id: (r.body_group, r.copies) for r in exact_duplicates(q).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 4: (1, 3)}


def test_components(spark):
    edges = spark.createDataFrame([(5, 9), (1, 2), (2, 3), (3, 4), (7, 9), (10, 11), (4, 1)],
                                  "id_a bigint, id_b bigint")
    got = {r.id: (r.group_id, r.group_size) for r in connected_components(edges).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 3), 7: (5, 3), 9: (5, 3),
                   10: (10, 2), 11: (10, 2)}
