"""Two-byte weights: every value survives, and the stored table holds what was rounded."""

import os

import numpy as np
from twinseek.jobs import search
from twinseek.jobs.common import corpus_index
from twinseek.jobs.storage import weights_quantize
from twinseek.operators.quantize import quantize_vectors


def test_stored_weights_are_the_rounded_ones(spark, tiny, scratch):
    stored = {r.id: (r.values_q, r.norm_q) for r in weights_quantize(spark, tiny, os.path.join(scratch, "half")).collect()}
    rounded = {r.id: (r.values_q, r.norm_q) for r in quantize_vectors(corpus_index(spark, tiny).vectors).collect()}
    assert stored == rounded and stored
    assert dict(spark.read.parquet(os.path.join(scratch, "half")).dtypes)["values"] == "array<smallint>"


def test_weights_are_rounded_once_for_all_requests(spark, tiny, monkeypatch):
    monkeypatch.setattr(search, "search", lambda requests, index: index.vectors)
    vectors = search.quantized_search(spark, tiny)
    assert vectors.count() and "log2" not in vectors._jdf.queryExecution().toString().lower()
