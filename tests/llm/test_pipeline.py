"""The whole preparation of a small corpus. All texts and credentials are made up for the test."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from twinseek.llm.bpe import encoder, tokenizer_definition

DOCS = "doc_id bigint, text string, n_chars int, toxicity string, row string"  # the last two clash with names in use


def words(seed, n):
    pick = random.Random(seed)
    return [f"w{pick.randrange(5000)}" for _ in range(n)]


def write(spark, folder, rows, item):
    tables = {
        "documents": spark.createDataFrame([(k, t, None if t is None else len(t), "x", None) for k, t in rows], DOCS),
        "labels": spark.createDataFrame([(k, int("nastyword" in (t or ""))) for k, t in rows if k and k < 300],
                                        "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame([("q1", item)] if item else [], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_run(spark, scratch):
    rows = [(k, " ".join(words(k, 40) + ["nastyword"] * (k % 3 == 0))) for k in range(1, 300)]
    base, item = words(1000, 100), " ".join(words(1001, 20))
    rows += [(400, " ".join(base)), (401, " ".join(base[:50] + ["new"] + base[51:])),  # near copies
             (402, "one id"), (402, "one id"), (402, "another text"),  # copies under one id
             (None, "no id here"), (None, "no id here"),  # copies without an id
             (403, " ".join(words(1002, 30)) + " " + item), (None, "x " + item),  # contaminated
             (404, "password = hunter2hunter2 stays secret"), (405, None), (406, "")]
    write(spark, scratch, rows, item)
    got = corpus_pipeline.run(spark, scratch).collect()

    enc = encoder(tokenizer_definition())
    texts = [(r.doc_id, enc.full.decode(np.frombuffer(r.ids, "<u4").tolist())) for r in got]
    late = sorted((t for t in texts if t[0] is None or t[0] >= 300), key=str)
    one_copy = [t for t in late if t[0] in (400, 401)]
    assert len(one_copy) == 1
    assert [t for t in late if t not in one_copy] == sorted([
        (402, "one id"), (402, "another text"), (None, "no id here"), (404, "[secret] stays secret"), (405, ""), (406, "")], key=str)
    early = {k for k, _ in texts if k and k < 300}
    assert len(early ^ {k for k in range(1, 300) if k % 3}) <= 6


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_on_an_empty_table(spark, scratch, name, stage):
    write(spark, scratch, [], None)
    docs = spark.createDataFrame([], DOCS)
    out = stage(spark, docs, scratch)
    assert out.count() == 0
    assert name == "encoding" or out.columns == docs.columns
