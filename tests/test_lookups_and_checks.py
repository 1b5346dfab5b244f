"""Lookups by tag and id, and checks of the export, on rows made up here."""

import pytest

from twinseek.operators.diagnostics import bucket_collisions, corpus_validate, empty_documents
from twinseek.operators.features import document_counts, fit_idf, question_tokens
from twinseek.operators.topk import attach_titles
from twinseek.sources.questions import question_project

QUESTIONS = [
    (1, "First ", "Some, words", "python|list"),
    (1, "First ", "Some, words", "python|list"),
    (2, None, None, None),
    (3, "t", "\t", " python |list"),
    (4, "t", "x", "|python"),
    (5, "t", "x words", "python|sql| python"),
]


@pytest.fixture(scope="module")
def questions(spark):
    return spark.createDataFrame(QUESTIONS, "id bigint, title string, body string, tags string")


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame([("a", ["list", "sql"]), ("b", ["SQL"]), ("c", [])], "job string, tags array<string>")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_projection_keeps_titles_and_cleans_the_rest(questions):
    got = {r.id: (r.title, list(r.tags), r.cleaned_body) for r in question_project(questions).collect()}
    assert len(got) == 5
    assert got[1] == ("First ", ["python", "list"], "some words")
    assert got[5] == ("t", ["python", "sql"], "x words")
    assert got[2][:2] == (None, [])


def test_null_titles_stay(spark, questions):
    ranked = spark.createDataFrame([("a", 0, 2), ("a", 1, 4)], "job string, rank bigint, id bigint")
    got = attach_titles(ranked, questions.dropDuplicates(["id"])).select("job", "rank", "id", "title")
    assert {tuple(r) for r in got.collect()} == {("a", 0, 2, None), ("a", 1, 4, "t")}


def test_export_checks(questions):
    assert dict(_rows(corpus_validate(questions))) == {
        "repeated_row": 1, "null_title": 1, "null_body": 1, "blank_body": 1, "no_tags": 1,
        "untrimmed_tag": 2, "empty_tag_piece": 1, "repeated_tag": 1, "no_tokens": 2}
    assert set(dict(_rows(corpus_validate(questions.limit(0)))).values()) == {0}


def test_words_that_share_a_bucket(questions):
    counts = document_counts(questions, 1)
    got = bucket_collisions(question_tokens(questions), fit_idf(counts, 5), 1)
    # some, words and x all fall into the only bucket, which three questions have.
    assert _rows(got) == [(0, 3, 3)]
