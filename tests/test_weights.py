"""Weighing documents, on counts made up here."""

import numpy as np
import pyarrow as pa

from twinseek.functions.weights import MOST_DOCS, weighed


def test_few_documents_are_held_at_a_time():
    n = 3 * MOST_DOCS + 5
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(n)), pa.array([[1, 3], [], [2]] * (n // 3) + [[0]] * (n % 3), pa.list_(pa.int32())),
         pa.array([[2.0, 1.0], [], [5.0]] * (n // 3) + [[1.0]] * (n % 3))], ["id", "indices", "tfs"])
    out = list(weighed(iter([batch]), np.asarray([0.0, 1.5, 2.0, 4.0])))
    assert max(map(len, out)) <= MOST_DOCS
    rows = pa.Table.from_batches(out).to_pylist()
    assert [r["id"] for r in rows] == list(range(n))
    assert [r["values"] for r in rows[:3]] == [[3.0, 4.0], [], [10.0]]
    assert [r["norm"] for r in rows[:3]] == [5.0, 0.0, 10.0]
    assert rows[-1]["norm"] == 0.0
