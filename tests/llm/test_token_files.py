"""Token files read back, against the tokenizers library on whole texts. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from twinseek.llm.token_files import END_ID, read_token_files, word_tokenizer_definition, write_token_files
from twinseek.session import scratch_path

DOCS = "doc_id bigint, text string, ids string"  # a column whose name the operator uses itself

TEXTS = ["Plain words, and more; don't they're", None, "", " \n\t ", "ÉCOLE école Σίσυφος 한국어 ﬁ １２３",
         "<|endoftext|>middle<|startoftext|> x<|endoftext|>", "École, écoutÉ! ÀÿøØ", "a.b,.c!?'s'' 's ,'s", "x" * 5000,
         "\x00\x0b\x85 　 ́accent", " ".join(f"w{k % 700}." for k in range(30_000))]


@pytest.fixture(scope="module")
def definition():
    return word_tokenizer_definition()


def written(docs, definition, **settings):
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, definition, **settings)
    return path


def expected(rows, definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    return {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID] for k, text in rows}


def test_files_hold_the_ids_of_whole_texts(spark, definition):
    pick = random.Random(3)
    letters = [*map(chr, range(0x250)), "́", "Σ", "ς", "İ", "​", *" " * 60, *".,;'" * 8, "<|endoftext|>"]
    texts = TEXTS + ["".join(pick.choices(letters, k=pick.randrange(60))) for _ in range(2000)]
    rows = [(3 * k - 50, text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in pick.sample(rows, len(rows))], DOCS).repartition(5)
    path = written(docs, definition, shards=9)
    got = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    want, start = expected(rows, definition), 0
    assert len(got) == len(rows)
    for doc_id in sorted(want):
        ids = np.frombuffer(got[doc_id].ids, "<u4")
        assert ids.tolist() == want[doc_id]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        start += len(ids)


def test_files_are_flat_and_in_order(spark, definition):
    path = written(spark.createDataFrame([(k, f"text {k}", "x") for k in range(500)], DOCS), definition, shards=4)
    flat = []
    for shard in spark.read.parquet(os.path.join(path, "shards")).orderBy("shard").collect():
        ids = np.memmap(os.path.join(path, f"{shard.name}.ids"), "<u2", "r")
        offsets = np.memmap(os.path.join(path, f"{shard.name}.offsets"), "<i8", "r")
        assert shard.first_token == sum(map(len, flat)) and offsets[-1] == len(ids) == shard.n_tokens
        flat += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    want = expected([(k, f"text {k}") for k in range(500)], definition)
    assert flat == [want[k] for k in range(500)]


def test_missing_and_repeated_ids_keep_their_rows(spark, definition):
    rows = [(None, "first of no id"), (None, None), (7, "twice"), (7, "twice"), (7, "another text"), (-1, "least")]
    got = read_token_files(spark, written(spark.createDataFrame([(*r, "x") for r in rows], DOCS), definition)).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, -1, 7, 7, 7]
    assert np.array_equal(np.cumsum([0, *(r.n_tokens for r in got)])[:-1], [r.start for r in got])
    want = sorted(zlib.crc32(np.asarray(expected([(0, text)], definition)[0], "<u4").tobytes()) for _, text in rows)
    assert sorted(zlib.crc32(r.ids) for r in got) == want


def test_empty_table(spark, definition):
    assert read_token_files(spark, written(spark.createDataFrame([], DOCS), definition)).count() == 0
