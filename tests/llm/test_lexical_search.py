"""Ranked search against scores computed text by text. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from twinseek.llm import lexical_search
from twinseek.llm.lexical_search import rank_documents

DOCS, ITEMS = "doc_id bigint, text string, score string", "item_id bigint, text string, rank string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_hand(docs, items, most):
    found = [(k, Counter(terms(t))) for k, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    for item, own in asked.items():
        scored = []
        for doc_id, c in found:
            m = 50 + 50 * c.total() * n_docs // n_words if c else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in own if c[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scored)[:most])]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    def text(n):
        return " ".join(f"W{int(pick.paretovariate(0.7)) % 3000}" for _ in range(n))
    docs = [(k, text(pick.choice([1, 5, 40, 300]))) for k in range(3000)]
    docs += [(5000 + k, docs[7][1]) for k in range(80)]  # equal scores beyond the last place
    docs += [(None, text(50)), (9000, None), (9001, ""), (9002, " .,\n"), (3, text(30)), (9003, text(40_000)), (9004, "Élan élan ÉLAN W1")]
    items = [(k, text(60)) for k in range(12)] + [(20, None), (21, "?!"), (22, "unheard"), (23, "w1 W1 élan"), (None, text(20)),
                                                  (1, text(9)), (24, docs[7][1]), (25, text(30_000))]
    return docs, items


def ranked(spark, docs, items, most):
    found = rank_documents(spark.createDataFrame([(*r, "x") for r in docs], DOCS).repartition(3),
                           spark.createDataFrame([(*r, "x") for r in items], ITEMS), most)
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("most", [1, 50])
def test_all_best_documents_are_found(spark, rows, most):
    assert ranked(spark, *rows, most) == ranked_by_hand(*rows, most)


def test_queries_in_turns_and_small_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE_TERMS", 2000)
    monkeypatch.setattr(lexical_search, "BITMAP_CELLS", 1 << 17)
    assert ranked(spark, *rows, 10) == ranked_by_hand(*rows, 10)


def test_empty_tables(spark, rows):
    assert ranked(spark, [], rows[1], 5) == []
    assert ranked(spark, rows[0][:9], [], 5) == []
    assert ranked(spark, rows[0][:9], [(1, None)], 5) == []
