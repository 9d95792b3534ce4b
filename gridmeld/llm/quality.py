"""Document quality: random-indexing word vectors, pooled and scored by a two-layer network.

Every hashed word gets a sparse random index vector. A word's vector is the sum of the index
vectors around it in the training texts. A document is described by the mean of its word vectors
and by the mean product of neighbouring ones, which shows repetition.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeld.llm.folds import in_fold
from gridmeld.session import staged
from gridmeld.sources.tables import read_table

WORD_BUCKETS = 1 << 15
DIMENSIONS = 32
MAX_TRAINING_ROWS = 20_000
TOKENS_AT_ONCE = 1 << 17
PARTS_TO_DRIVER, PARTS_AT_ONCE = 8, 16
WORD = re.compile(r"[^\W_]+|[^\w\s]+|_+")


class _Buckets(dict):
    """Buckets of the words and symbol runs between spaces, for a bounded number of them."""

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        if len(self) > 200_000:
            self.clear()
        words = (x.encode("utf-8", "replace") for x in WORD.findall(chunk.lower()))
        self[chunk] = found = tuple(zlib.crc32(x) % WORD_BUCKETS for x in words)
        return found


_buckets = _Buckets()


def word_buckets(text: str | None) -> np.ndarray:
    return np.fromiter(chain.from_iterable(map(_buckets.__getitem__, (text or "").split())), np.int64)


def index_vectors() -> np.ndarray:
    """A sparse ternary vector for each bucket, the same on every machine."""
    rng = np.random.default_rng(7)
    return rng.choice([-1.0, 0.0, 1.0], (WORD_BUCKETS, DIMENSIONS), p=[0.1, 0.8, 0.1]).astype(np.float32)


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index, total = index_vectors(), np.zeros((WORD_BUCKETS, DIMENSIONS))
    for batch in batches:
        for text in batch["text"]:
            words = word_buckets(text)
            for at in range(0, len(words), TOKENS_AT_ONCE):
                part = words[max(0, at - 1) : at + TOKENS_AT_ONCE]
                if len(part) > 1:
                    around = np.zeros((len(part), DIMENSIONS), np.float32)
                    around[1:] += index[part[:-1]]
                    around[:-1] += index[part[1:]]
                    order = np.argsort(part, kind="stable")
                    found, first = np.unique(part[order], return_index=True)
                    total[found] += np.add.reduceat(around[order], first)
    yield pd.DataFrame({"sums": [total.astype("<f4").tobytes()]})


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(WORD_BUCKETS * DIMENSIONS)
    for batch in batches:
        for sums in batch["sums"]:
            total += np.frombuffer(sums, "<f4")
    yield pd.DataFrame({"sums": [total.astype("<f4").tobytes()]})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """A vector of length one for every bucket of words, from the contexts in all ``texts``.

    Every task adds up its own texts. The partial sums (4 MB each) are added in rounds, so the driver
    gets a few of them at any number of tasks.
    """
    sums = staged(texts.select("text").mapInPandas(_contexts, "sums binary"), "word-contexts")
    while (parts := sums.count()) > PARTS_TO_DRIVER:
        sums = staged(sums.repartition(-(-parts // PARTS_AT_ONCE)).mapInPandas(_added, "sums binary"), "word-contexts")
    words = np.zeros((WORD_BUCKETS, DIMENSIONS), np.float32)
    for row in sums.toLocalIterator():
        words += np.frombuffer(row["sums"], "<f4").reshape(words.shape)
    return words / np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    words: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def features(self, text: str | None) -> np.ndarray:
        words = word_buckets(text)
        mean, pairs = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
        for at in range(0, len(words), TOKENS_AT_ONCE):
            found = self.words[words[at : at + TOKENS_AT_ONCE + 1]]
            mean += found[:TOKENS_AT_ONCE].sum(axis=0)
            pairs += (found[1:] * found[:-1]).sum(axis=0)
        return np.concatenate((mean, pairs, [np.log1p(len(words))])) / np.append(np.full(2 * DIMENSIONS, max(len(words), 1)), 1)

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.spread @ w1 + b1) @ w2 + b2

    def scores(self, texts: pd.Series) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        logits = self.logits(np.stack([self.features(x) for x in texts])) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def _train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 30, rate: float = 3e-3) -> list[np.ndarray]:
    """Fit the two layers by Adam on the log loss, in minibatches."""
    rng = np.random.default_rng(11)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at : at + 256]
            inner = np.tanh(x[rows] @ layers[0] + layers[1])
            error = 1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3], -50, 50))) - y[rows]
            back = np.outer(error, layers[2]) * (1 - inner**2)
            slopes = [x[rows].T @ back, back.sum(axis=0), inner.T @ error, np.array([error.sum()])]
            step += 1
            for w, g, m, v in zip(layers, slopes, first, second):
                g = g / len(rows) + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn ``quality`` (0 or 1) of ``labels`` from the texts of ``docs`` with the same ``doc_id``.

    Word vectors come from all texts of ``docs``. The network is fitted on at most ``max_rows``
    labelled documents, chosen by a hash of the id; a fifth of them only sets the temperature. Without any labelled text, every score is 0.5.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "quality-sample")  # max_rows ids
    words = word_vectors(docs)
    model = QualityModel(words, np.zeros(1), np.ones(1), [])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    describe = F.pandas_udf(lambda texts: pd.Series([shared.value.features(x) for x in texts]), "array<double>")
    rows = sample.select("doc_id", "quality", describe("text").alias("x")).toPandas().sort_values("doc_id")
    if rows.empty:
        model.layers = [np.zeros((2 * DIMENSIONS + 1, 1)), np.zeros(1), np.zeros(1), np.zeros(1)]
        return model
    x, y = np.stack(rows["x"]), rows["quality"].to_numpy(float)
    model.centre, model.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    kept = np.arange(len(x)) % 5 == 4
    x = (x - model.centre) / model.spread
    model.layers = _train(x[~kept], y[~kept])
    if kept.any():
        logits = np.tanh(x[kept] @ model.layers[0] + model.layers[1]) @ model.layers[2] + model.layers[3]
        loss = lambda t: np.logaddexp(0, np.where(y[kept] > 0, -logits, logits) / t).mean()
        model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1 (replaced if present); null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn("quality_score", F.pandas_udf(lambda texts: pd.Series(shared.value.scores(texts)), "double")("text"))


def fit_on_open_folds(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model learned from the labelled documents outside the held-out third."""
    return fit_quality_model(docs, labels.where(~in_fold("doc_id", 3)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document and the decision at one half."""
    docs = read_table(spark, root, "documents")
    model = fit_on_open_folds(docs, read_table(spark, root, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        in_fold("doc_id", 3).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
