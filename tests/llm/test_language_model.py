"""Scores by the difference of two models, against counting by hand. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from twinseek.llm import exact_counts, language_model
from twinseek.llm.exact_counts import count_keys, packed, unpacked
from twinseek.llm.language_model import BACKOFF, LEAST, score_by_difference


def by_hand(rows, halves, targets):
    """(text, target loss, background loss) of every row, from plain dictionaries."""
    texts = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").lower()) for _, t in rows]
    words = {(h, k): Counter() for h in (0, 1) for k in (0, 1)}
    pairs = {(h, k): Counter() for h in (0, 1) for k in (0, 1)}
    for (doc_id, _), own, half in zip(rows, texts, halves):
        words[half, int(doc_id in targets)].update(own)
        pairs[half, int(doc_id in targets)].update(zip(own, own[1:]))
    out = []
    for (_, text), own, half in zip(rows, texts, halves):
        h, losses = 1 - half, []
        known = {w for w, n in (words[h, 0] + words[h, 1]).items() if n >= LEAST}
        for k in (1, 0):
            n = {c: sum(words[h, c].values()) for c in (0, 1)}
            scale = n[1] / max(n[0], 1) if k == 0 and n[1] else 1
            count = {w: words[h, k][w] * scale for w in known}
            unknown = n[k] * scale - sum(count.values())
            loss = 0
            for before, word in zip([None, *own], own):
                alone = (count.get(word, unknown) + 1) / (n[k] * scale + len(known) + 1)
                context = count.get(before, 0)
                together = min(pairs[h, k][before, word] * scale, context) if word in known else 0
                loss -= math.log((together + BACKOFF * alone) / (context + BACKOFF))
            losses.append(loss / max(len(own), 1))
        out.append((text or "", *losses))
    return sorted(out)


@pytest.mark.parametrize("frequent", [1.0, 1e-2, 0.0])
def test_losses_are_those_of_exact_counts(spark, monkeypatch, frequent):
    """The same, whether few or many pairs are looked up in the stored table."""
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "PART_BYTES", 1000)
    pick = random.Random(5)
    rows = [(k, " ".join(f"w{int(pick.paretovariate(0.7)) % 300}" for _ in range(pick.randrange(1, 60)))) for k in range(120)]
    rows += [(5, "W1 w2, w1 w2"), (None, "w1 w1 w1 unseen"), (200, None), (201, ""), (202, "w1 " * 3000), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    halves = [int(r[0]) for r in docs.select((F.xxhash64(F.coalesce("text", F.lit(""))) % 2 == 0)).collect()]
    targets = set(range(0, 120, 3))
    got = score_by_difference(docs, spark.createDataFrame([(k,) for k in targets], "doc_id bigint"))
    texts = Counter((k, len(re.findall(r"\w+", t or ""))) for k, t in rows)
    found = got.collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == texts
    expected = sorted((t, b) for _, t, b in by_hand(rows, halves, targets))
    assert np.allclose(sorted((r.target_loss, r.background_loss) for r in found), expected, atol=2e-5)


def test_without_targets(spark):
    docs = spark.createDataFrame([(1, "a b a b"), (2, "b a"), (3, None)], "doc_id bigint, text string")
    assert score_by_difference(docs, docs.limit(0)).count() == 3


def test_counted_keys(spark, monkeypatch):
    monkeypatch.setattr(exact_counts, "HELD", 100)
    keys = [random.Random(k).choice([4, 5, k << 2, (1 << 62) + k]) for k in range(3000)]
    rows = spark.createDataFrame([(k,) for k in keys], "key bigint")
    found = count_keys(rows, lambda batch: iter([batch.column("key").to_numpy()]), 5, 2).collect()
    assert len({r.part for r in found}) == len(found) == 5
    assert {k: n for r in found for k, n in zip(unpacked(r["keys"]).tolist(), unpacked(r.counts).tolist())} == Counter(keys)


def test_packing_keeps_any_order():
    values = np.array([5, 0, 2**62, 7, 7, -3, 2**63 - 1])
    assert unpacked(packed(values)).tolist() == values.tolist()
    assert not len(unpacked(packed(values[:0])))
