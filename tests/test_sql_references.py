import os

import duckdb
import pytest

from twinseek.jobs import corpus, requests, search


def _duckdb(sf_dir, sql):
    con = duckdb.connect()
    for name in ("questions", "question_changes"):
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_result_link_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = sorted((r.id, r.url) for r in search.result_link(spark, d).collect())
    assert got == sorted(_duckdb(d, search.RESULT_LINK_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_frequency_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = sorted((r.tag, r.questions, round(r.share, 12)) for r in corpus.tag_frequency(spark, d).collect())
    exp = sorted((t, n, round(s, 12)) for t, n, s in _duckdb(d, corpus.TAG_FREQUENCY_SQL))
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpus_tags_split_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = sorted((r.id, tuple(r.tags)) for r in corpus.corpus_tags_split(spark, d).collect())
    assert got == sorted((i, tuple(t)) for i, t in _duckdb(d, corpus.CORPUS_TAGS_SPLIT_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_latest_version_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = sorted((r.question_id, r.change_id, r.op, r.edited_at.timestamp(), r.title, r.body,
                  tuple(r.tags), r.changes)
                 for r in requests.update_latest_version(spark, d).collect())
    exp = sorted((q, c, o, e.timestamp(), t, b, tuple(g), n)
                 for q, c, o, e, t, b, g, n in _duckdb(d, requests.UPDATE_LATEST_VERSION_SQL))
    assert got == exp
