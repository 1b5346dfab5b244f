"""Secrets in texts, found once per content and reported for every path.

A ledger keeps one row for each distinct content and version of the rules
that was ever scanned, named by the content's SHA-256, with the spans found
in it (often none). A run scans only contents that the ledger lacks under the
present rules, adds them, and joins the spans to all paths that hold them.

Everything is built from column expressions, joins and aggregations.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.session import scratch_path
from twinseek.sources.tables import read_table

# Kind, pattern, the group whose length counts, and the least such length.
# Matches are taken from left to right without overlap, then short ones fall.
RULES = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    # Private key blocks, tokens that well-known services issue, signed web
    # tokens, and logins inside addresses.
    ("issued", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----|\bgh[pousr]_[A-Za-z0-9]{36,}|\bxox[abprs]-[A-Za-z0-9-]{10,}"
               r"|\bAIza[A-Za-z0-9_-]{35}|\b[rs]k_live_[A-Za-z0-9]{16,}"
               r"|\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}|://[^\s/:@]{1,64}:[^\s/:@]{1,64}@", 0, 1),
]
BASE_KINDS = ("assign", "access", "hex")

SPAN = "struct<start:int,kind_no:int,end:int,kind:string>"
LEDGER = f"blob binary, rules string, spans array<{SPAN}>"


def rules_version(rules: list[tuple[str, str, int, int]] = RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def rule_spans(text: Column, number: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one rule, in code points, the end exclusive.

    The text between matches tells where each match begins: after all that
    stands before it.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, m: Column) -> Column:
        begin = done["at"] + F.char_length(m["before"])
        end = begin + F.coalesce(F.char_length(m["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"))
        own = F.when(F.char_length(m["part"]) >= least, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct(end.alias("at"), F.concat(done["spans"], own).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda done: done["spans"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def secret_spans(text: Column, rules: list[tuple[str, str, int, int]] = RULES) -> Column:
    """All rules' spans by start, then in the order of the rules."""
    return F.array_sort(F.concat(*(rule_spans(text, k, *rule) for k, rule in enumerate(rules))))


def scan_versions(versions: DataFrame, ledger: str, rules: list[tuple[str, str, int, int]] = RULES) -> DataFrame:
    """Add a ``spans`` column to ``versions``, which has a ``text`` column.

    ``ledger`` is the path of the ledger table, made if it isn't there.
    Contents are written to it in one append after they were scanned, so a
    run that breaks off leaves no content marked that it didn't scan. A null
    text counts as an empty one. Repeated rows stay; a column already named
    ``spans`` is replaced.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    scanned = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    # Both steps are dealt out by content, so texts move once.
    unseen = (versions.select(blob.alias("blob"), text.alias("text")).dropDuplicates(["blob"])
              .join(scanned.select("blob"), "blob", "left_anti"))
    (unseen.select("blob", F.lit(version).alias("rules"), secret_spans(F.col("text"), rules).alias("spans"))
     .write.mode("append").parquet(ledger))

    # Two runs at once may both have scanned a content; their spans are equal.
    found = (spark.read.schema(LEDGER).parquet(ledger).where((F.col("rules") == version) & (F.size("spans") > 0))
             .groupBy("blob").agg(F.first("spans").alias("spans")))
    return (versions.drop("spans").withColumn("_blob", blob)
            .join(found.withColumnRenamed("blob", "_blob"), "_blob", "left").drop("_blob")
            .withColumn("spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of every span; spans that overlap get one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        more = F.when(s["start"] >= done["at"], F.concat(done["out"], between, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), more.alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))))


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, scanned with a ledger that begins empty."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_versions(docs, scratch_path(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.size(F.expr(f"filter(spans, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))
