"""Toxicity scores from hashed word n-grams and skip-grams.

A logistic regression is fitted by FTRL-proximal: each weight has its own
learning rate, which falls as its feature's gradients add up, and an L1
penalty keeps weights of uninformative features at exactly zero. Labelled
documents are dealt to parts, which tasks fit side by side, and the weights of
the parts are averaged. The few weights left are sent to all tasks, which score
every document in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from twinseek.llm.words import Words, mixed, slices, words_of
from twinseek.session import broadcast_if_small
from twinseek.sources.tables import read_table

CELLS = 1 << 20

# Labelled documents that one part is fitted on, about. They are dealt by a hash
# of their id, so that no part has a bias towards any source.
PART_ROWS = 12_000

# Most labels that are sent to all tasks, about 50 bytes each.
MAX_SENT_LABELS = 5_000_000


@dataclass
class Ftrl:
    """Settings of the FTRL-proximal learner. ``toxic_weight`` is how many
    clean documents a toxic one counts for, as they are rare."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 16.0
    l2: float = 0.0
    epochs: int = 4
    toxic_weight: float = 6.0


@dataclass
class ToxicityModel:
    """Non-zero weights by ascending cell, and the bias."""

    cells: np.ndarray
    weights: np.ndarray
    bias: float


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Cell and text index of every word, word pair and pair with a word between."""
    h, text = words.hashes, words.text_of_word()
    cells, texts = [mixed(h, 21)], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        cells.append(mixed(h[:-gap] * np.uint64(0x9E3779B97F4A7C15) + h[gap:], 21 + gap)[same])
        texts.append(text[gap:][same])
    return (np.concatenate(cells) & np.uint64(CELLS - 1)).astype(np.int64), np.concatenate(texts)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, settings: Ftrl = Ftrl()) -> ToxicityModel:
    """Fit weights on documents given as arrays of distinct cells."""
    z, n = np.zeros(CELLS + 1), np.zeros(CELLS + 1)
    order = np.random.default_rng(1)
    penalty = np.full(CELLS + 1, settings.l1)
    penalty[CELLS] = 0.0  # the bias

    def weights(at: np.ndarray) -> np.ndarray:
        zi = z[at]
        over = np.abs(zi) - penalty[at]
        return np.where(over > 0, -np.sign(zi) * over / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2), 0.0)

    for _ in range(settings.epochs):
        for k in order.permutation(len(rows)):
            at = np.append(rows[k], CELLS)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            g *= settings.toxic_weight if labels[k] else 1.0
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / settings.alpha
            z[at] += g - step * w
            n[at] += g * g
    w = weights(np.arange(CELLS + 1))
    cells = np.flatnonzero(w[:CELLS])
    return ToxicityModel(cells, w[cells], float(w[CELLS]))


def train_toxicity(docs: DataFrame, labels: DataFrame, part_rows: int = PART_ROWS,
                   settings: Ftrl = Ftrl()) -> ToxicityModel:
    """Fit a model on all labelled documents, in parts of about ``part_rows``.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are
    left out, and of several labels of a document the highest counts. Without
    any labelled document every score is one half.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic")))
    labelled = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                .join(broadcast_if_small(chosen, MAX_SENT_LABELS), "doc_id"))
    parts = max(1, -(-labelled.count() // part_rows))

    def fitted(rows: list[np.ndarray], toxic: list[int]) -> pa.RecordBatch:
        model = fit_ftrl(rows, np.asarray(toxic, float), settings)
        return pa.RecordBatch.from_pydict({"cell": np.append(model.cells, CELLS), "weight": np.append(model.weights, model.bias)})

    def fitted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, toxic, current = [], [], None
        for batch in batches:
            part = batch.column("part").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                if rows and part[first] != current:
                    yield fitted(rows, toxic)
                    rows, toxic = [], []
                current = part[first]
                texts = batch.column("text").slice(first, last - first)
                toxic += batch.column("toxic").slice(first, last - first).to_pylist()
                for begin, end in slices(texts):
                    cells, text = features(words_of(texts.slice(begin, end - begin)))
                    own = np.unique(text * CELLS + cells)
                    rows += np.split((own % CELLS).astype(np.int32), np.searchsorted(own // CELLS, np.arange(1, end - begin)))
        if rows:
            yield fitted(rows, toxic)

    # A cell has at most one weight from each part. They are added in order of
    # size, so that the sum doesn't depend on which task ends first.
    total = F.aggregate(F.array_sort(F.collect_list("weight")), F.lit(0.0), lambda a, x: a + x)
    found = (labelled.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
             .repartition("part").sortWithinPartitions("part", "doc_id", "text")
             .mapInArrow(fitted_parts, "cell long, weight double")
             .groupBy("cell").agg(total.alias("weight"), F.count(F.lit(1)).alias("n")).orderBy("cell").toPandas())
    if found.empty:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    # The last cell is the bias, which every part has.
    weights = found["weight"].to_numpy() / found["n"].iat[-1]
    return ToxicityModel(found["cell"].to_numpy()[:-1], weights[:-1], float(weights[-1]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add each text's probability of being toxic, in ``column``.

    Only the text counts, all of it; a feature counts once however often it
    occurs. Null and empty texts get the model's bias alone. All other
    columns stay as they are; one already named ``column`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(column)
    place = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m, texts = sent.value, batch.column(place).cast(pa.string())
            scores = []
            for begin, end in slices(texts):
                total = np.full(end - begin, m.bias)
                if len(m.cells):
                    cells, text = features(words_of(texts.slice(begin, end - begin)))
                    at = np.minimum(np.searchsorted(m.cells, cells), len(m.cells) - 1)
                    known = m.cells[at] == cells
                    own = np.unique(text[known] * len(m.cells) + at[known])
                    total += np.bincount(own // len(m.cells), m.weights[own % len(m.cells)], end - begin)
                scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores) if scores else np.empty(0))], [*batch.schema.names, column])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def held_out() -> F.Column:
    """True for the documents, a fifth by CRC-32 of the id, that never train."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model fitted on labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return with_toxicity(docs, model, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
