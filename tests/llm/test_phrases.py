"""Collocations against counts of every phrase. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from twinseek.llm import phrases
from twinseek.llm.phrases import collocations

DOCS = "lang string, text string, n string"  # a column whose name the operator uses itself


def by_hand(rows, least, most):
    counts, totals = {}, Counter()
    for lang, text, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, f in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * f >= 80 * own[p[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, _, l, r = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k + 1, p.decode(), -a, l, r, totals[lang], -score) for k, (score, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    fixed = ["New York City", "once upon a time", "Ça va bien", "a b a b a", "de facto", "\x00odd\x7f one"]

    def text(n):
        return "".join(pick.choice(fixed) if pick.random() < 0.2 else f"w{int(pick.paretovariate(0.8)) % 300}"
                       for _ in range(1)) + "".join(
            pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"])
            + (pick.choice(fixed) if pick.random() < 0.15 else f"w{int(pick.paretovariate(0.8)) % 300}") for _ in range(n))

    docs = [(pick.choice(["en", "en", "en", "fr", None, "und"]), text(pick.choice([0, 3, 40, 200])), "x") for _ in range(900)]
    docs += [("en", text(20_000), "x"), ("de", None, "x"), ("de", "", "x"), ("es", "only once", "x"), (None, " ., ", "x")]
    return docs + [("fr", "the same row again", "x")] * 40


@pytest.mark.parametrize("most", [25, 2000])
def test_best_phrases(spark, rows, most):
    got = collocations(spark.createDataFrame(rows, DOCS).repartition(3), most=most)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 30, most)


def test_shared_cells_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "MOST_CELLS", 16)
    monkeypatch.setattr(phrases, "NAMED_BYTES", 0)
    got = collocations(spark.createDataFrame(rows, DOCS), least=5)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 5, 2000)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
