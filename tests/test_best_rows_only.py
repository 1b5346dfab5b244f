"""Jobs that keep only the best rows of a request score no others to the end."""

import numpy as np
import pyarrow as pa
import pytest

from twinseek.functions import block_scores
from twinseek.functions.block_scores import RequestBatch, scored_blocks
from twinseek.jobs import  search
from twinseek.operators import scoring


@pytest.mark.parametrize("job, k", [
    
    (search.new_question_duplicates, 1), (search.score_format, 5), (search.title_lookup, 5),
    (search.topk_per_request, 5)])
def test_only_the_best_rows_leave_a_task(spark, tiny, monkeypatch, job, k):
    asked = []

    def spy(requests, vectors, mode="any", k=None, by_tag=False, real=scoring.block_scores):
        asked.append(k)
        return real(requests, vectors, mode, k, by_tag)

    monkeypatch.setattr(scoring, "block_scores", spy)
    job(spark, tiny).count()
    assert asked and set(asked) == {k}


def test_pairs_below_the_best_are_dropped_early():
    numbers = np.random.default_rng(5)
    docs = 3000
    weights = numbers.random((docs, 3)) + 0.1
    block = pa.RecordBatch.from_pydict({
        "id": np.arange(docs), "tags": [["a"]] * docs, "indices": [[1, 2, 3]] * docs,
        "values": weights.tolist(), "norm": np.sqrt((weights ** 2).sum(1))})
    batch = RequestBatch(pa.array(["x"]), [["a"]], [[1, 2]], [[1.0, 2.0]], np.sqrt(np.asarray([5.0])))
    columns = [block.column(c) for c in ("tags", "indices", "values")]
    found = list(batch.scores(*columns, block.column("norm").to_numpy(), False, 5, np.zeros(1)))
    assert sum(len(f[0]) for f in found) < 50
    cosines = weights @ [1.0, 2.0, 0.0] / np.sqrt((weights ** 2).sum(1) * 5)
    best = pa.Table.from_batches(scored_blocks(iter([block]), batch, False, 5))
    assert sorted(best["id"].to_pylist()) == sorted(np.argsort(-cosines)[:5].tolist())


@pytest.mark.parametrize("every_tag", [False, True])
def test_few_pairs_are_multiplied_to_find_the_best(every_tag, monkeypatch):
    numbers = np.random.default_rng(8)

    def vectors(n):
        # Common words weigh little, as in stored vectors.
        words = [np.unique(np.append(np.arange(20), 20 + (4000 * numbers.random(30) ** 2).astype(int))) for _ in range(n)]
        values = [np.where(w < 20, 0.1, 1.0) * (1 + numbers.random(len(w))) for w in words]
        tags = [numbers.choice(["a", "b", "c", "d"], 1 + k % 2, replace=False).tolist() for k in range(n)]
        return tags, words, values, np.asarray([np.sqrt(v @ v) for v in values])

    def dense(words, values, norms):
        out = np.zeros((len(norms), 4020))
        for row, w, v, norm in zip(out, words, values, norms):
            row[w] = v / norm
        return out

    asked, stored = vectors(50), vectors(6000)
    batch = RequestBatch(pa.array(np.arange(50)), *asked)
    block = pa.RecordBatch.from_pydict({"id": np.arange(6000), **dict(zip(("tags", "indices", "values", "norm"), stored))})
    multiplied, real = [], block_scores.RequestBounds._scores
    monkeypatch.setattr(block_scores.RequestBounds, "_scores",
                        lambda self, request, at, docs: multiplied.append(len(at)) or real(self, request, at, docs))
    best = pa.Table.from_batches(scored_blocks(iter([block]), batch, every_tag, 5)).to_pylist()

    shared = np.asarray([[len(set(a) & set(b)) for b in stored[0]] for a in asked[0]])
    fits = shared == np.asarray([len(a) for a in asked[0]])[:, None] if every_tag else shared > 0
    cosines = dense(*asked[1:]) @ dense(*stored[1:]).T * fits
    expected = {(r, d) for r in range(50) for d in np.argsort(-cosines[r], kind="stable")[:5]}
    assert {(r["job"], r["id"]) for r in best} == expected
    assert all(abs(r["score"] - cosines[r["job"], r["id"]]) < 1e-9 for r in best)
    assert 0 < sum(multiplied) < (fits.sum() if every_tag else fits.sum() / 5)


def test_no_requests_have_no_best_rows():
    none = RequestBatch(pa.array([], pa.string()), [], [], [], np.empty(0))
    block = pa.RecordBatch.from_pydict({"id": [1], "tags": [["a"]], "indices": [[3]], "values": [[1.0]], "norm": [1.0]})
    assert sum(b.num_rows for b in scored_blocks(iter([block]), none, False, 5)) == 0
