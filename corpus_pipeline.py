"""From raw documents to token ids: filter, deduplicate, clean and encode.

Each stage takes (spark, docs, data_dir) and works on all that the stage
before it kept. All but the last return the columns of ``docs``; ``run``
writes each result as a Parquet table in the shared folder and reads it back
for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.llm.bpe import encode_texts, tokenizer_definition
from twinseek.llm.contamination import contamination
from twinseek.llm.near_dedup import near_duplicate_classes
from twinseek.llm.secrets import redacted, scan_versions
from twinseek.llm.toxicity import held_out, train_toxicity, with_toxicity
from twinseek.session import broadcast_if_small, materialize, scratch_path
from twinseek.sources.tables import read_table


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the rows that ``rejected`` names by doc_id. It gets the
    texts with a number of each row as doc_id, so that rows with the same id or
    none are judged one by one."""
    row = _free_name(docs, "row")
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    gone = rejected(numbered.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row))
    return numbered.join(broadcast_if_small(gone), row, "left_anti").drop(row)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is more likely clean than toxic."""
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    score = _free_name(docs, "toxicity")
    return with_toxicity(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate class, the first in the table."""
    return _without(docs, lambda texts: near_duplicate_classes(texts).where("doc_id <> class_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return _without(docs, lambda texts: contamination(texts, benchmark).where("contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and n_chars, if there, brought up to date."""
    found = scan_versions(docs, scratch_path(spark, "secret-ledger"))
    clean = found.withColumn("text", redacted(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.size("spans") > 0, F.char_length("text").cast(kind)).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit) of all documents."""
    return encode_texts(docs, tokenizer_definition()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
