"""Counts come from every row, and the driver gets no more of them than it needs."""

import numpy as np

from twinseek.llm import near_dedup
from twinseek.llm.sketches import BLOCK, summed_cells


def test_bits_of_cells_that_reach_a_count(spark):
    rows = spark.range(0, 3 * BLOCK, 7, 3).selectExpr("id", "id % 3 AS n")
    n_cells = 3 * BLOCK

    def cells(batch):
        ids, n = (batch.column(c).to_numpy() for c in ("id", "n"))
        yield np.repeat(ids, n)

    counts = summed_cells(rows, cells, n_cells, cap=2)
    bits = summed_cells(rows, cells, n_cells, cap=2, reached=2)
    assert bits.nbytes == n_cells // 8 and counts.max() == 2
    assert (bits == np.packbits(counts > 1)).all()


def test_near_duplicates_count_the_runs_of_all_texts(spark, monkeypatch):
    # Made-up texts of distinct words.
    texts = spark.range(50_100).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 12), i -> concat('w', id, 'x', i))) AS text")
    counted = []

    def spy(rows, *args, **kwargs):
        counted.append(rows.count())
        return summed_cells(rows, *args, **kwargs)

    monkeypatch.setattr(near_dedup, "summed_cells", spy)
    near_dedup.near_duplicate_classes(texts).count()
    assert counted == [50_100]
