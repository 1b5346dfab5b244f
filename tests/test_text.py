from twinseek.functions.hashing import with_term_bucket
from twinseek.functions.text import clean_text, split_corpus_tags, split_query_tags, tokenize


def test_clean_and_tokenize(spark):
    rows = [("<p>Hello, World</p>\r\nA|B", " <p> hello world </p>  a b",
             ["", "<p>", "hello", "world", "</p>", "", "a", "b"]),
            ("1,000  x ", "1000  x ", ["1000", "", "x"]),
            ("a,b", "ab", ["ab"]),
            ("List. list", "list. list", ["list.", "list"]),
            ("a\tb", "a\tb", ["a", "b"]),
            ("a b\u000bc\u000c", "a b\u000bc\u000c", ["a b", "c"]),
            ("ΟΔΟΣ İ", "οδος i̇", ["οδος", "i̇"]),
            ("", "", []), ("   ", "   ", []), (None, None, [])]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    out = df.select(clean_text("t").alias("c"), tokenize(clean_text("t")).alias("k")).collect()
    for (raw, cleaned, toks), got in zip(rows, out):
        assert got.c == cleaned
        assert got.k == toks


def test_tag_splitting(spark):
    df = spark.createDataFrame([("python| list",), ("|python|python",), (None,), ("",),
                                ("Python|python",), (" \tsql\u000b| |x ",)], "t string")
    got = [r.x for r in df.select(split_corpus_tags("t").alias("x")).collect()]
    assert got == [["python", "list"], ["python"], [], [], ["Python", "python"], ["sql", "x"]]
    q = spark.createDataFrame([(["python, set, list"],), (["list", " set"],), ([""],), ([],),
                               (None,), (["a", "a, b"],)], "t array<string>")
    got = [r.x for r in q.select(split_query_tags("t").alias("x")).collect()]
    assert got == [["python", "set", "list"], ["list", "set"], [], [], [], ["a", "b"]]


def test_hash_buckets(spark):
    terms = {"": 1035612, "a": 369251, "list": 538664, "python": 312445, "<p>": 39606, "é": 557727}
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r.term: r.bucket for r in with_term_bucket(df, "term").collect()}
    assert got == terms


def test_line_separators_are_no_white_space(spark):
    df = spark.createDataFrame([("abc \u2028",), ("\u2028",)], "t string")
    assert [r.x for r in df.select(tokenize("t").alias("x")).collect()] == [["abc", "\u2028"], ["\u2028"]]
