"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities. With very many languages it is cut into blocks of
languages, each small enough to broadcast: texts are scored against one block after another, keeping
the likeliest language so far and the sum over all languages, which gives its probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeld.llm.folds import in_fold
from gridmeld.session import staged
from gridmeld.sources.tables import read_table

ORDERS = (1, 2, 3)
BUCKET_BITS = 15
CHARS_AT_ONCE = 1 << 20
BLOCK_LANGUAGES = 250  # expected in a block: a matrix of 250 x 2^15 floats
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Every code point, with a space in place of those that are not letters."""
    return np.array([k if chr(k).isalpha() else 32 for k in range(0x110000)], np.uint32)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's lower-case letter n-grams by bucket; None without any letter."""
    counts, lettered = np.zeros(1 << BUCKET_BITS, np.int64), False
    text = (text or "").lower()
    for at in range(0, len(text), CHARS_AT_ONCE):
        piece = text[at : at + CHARS_AT_ONCE + max(ORDERS) - 1]
        codes = _letters()[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4")]
        lettered = lettered or bool((codes != 32).any())
        mixed = np.zeros(len(codes), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            starts = min(CHARS_AT_ONCE, len(codes) - order + 1)
            if starts <= 0:
                break
            mixed = mixed[:starts] * np.uint32(0x01000193) + codes[order - 1 : order - 1 + starts] + np.uint32(order)
            if order in ORDERS:
                bucket = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
                counts += np.bincount(bucket, minlength=1 << BUCKET_BITS)
    return counts if lettered else None


@dataclass
class LanguageBlock:
    """Some languages with their log prior and log-probability of every n-gram bucket."""

    languages: list[str]
    prior: np.ndarray
    by_bucket: np.ndarray  # buckets x languages

    def judge(self, text: str | None) -> tuple[str | None, float, float]:
        """The likeliest language (ties: the first by name), its log score, and the log of all scores' sum."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return None, -np.inf, -np.inf
        seen = np.flatnonzero(counts)
        logs = self.prior + counts[seen] @ self.by_bucket[seen]
        best = int(np.argmax(logs))
        return self.languages[best], float(logs[best]), float(logs[best] + np.log(np.exp(logs - logs[best]).sum()))


@dataclass
class LanguageModel:
    """Counts of n-grams by language, and the number of blocks that the languages are dealt into."""

    counts: DataFrame
    blocks: int
    documents: int
    smoothing: float

    def block(self, k: int) -> LanguageBlock:
        """Collect one block of languages."""
        found = self.counts.where(F.pmod(F.xxhash64("lang"), F.lit(self.blocks)) == k).toPandas()
        names = sorted(found["lang"].unique())
        table = np.zeros((len(names), (1 << BUCKET_BITS) + 1))
        table[found["lang"].map({x: k for k, x in enumerate(names)}).to_numpy(int), found["bucket"].to_numpy(int)] = found["n"]
        grams, docs = table[:, :-1] + self.smoothing, table[:, -1]
        logs = np.log(grams / grams.sum(axis=1, keepdims=True))
        return LanguageBlock(names, np.log(docs / max(self.documents, 1)), np.ascontiguousarray(logs.T))


def _count_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[str, np.ndarray] = {}
    docs: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            counts = ngram_counts(text)
            if counts is not None:
                total[lang] = total[lang] + counts if lang in total else counts
                docs[lang] = docs.get(lang, 0) + 1
    for lang, counts in total.items():
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": np.append(seen, -1), "n": np.append(counts[seen], docs[lang])})


def fit_language_model(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of ``labelled`` (text, lang); rows without language or letter are skipped."""
    labelled = labelled.select("text", F.col("lang").cast("string")).where("lang is not null and text is not null")
    counts = staged(
        labelled.mapInPandas(_count_by_language, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n")),
        "language-counts",
    )
    languages, documents = counts.where("bucket = -1").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    return LanguageModel(counts, max(1, -(-languages // BLOCK_LANGUAGES)), documents, smoothing)


def _judge(docs: DataFrame, block: LanguageBlock) -> DataFrame:
    """``docs`` with the verdict ``said`` updated by one more block of languages."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def judge(texts: pd.Series, lang: pd.Series, best: pd.Series, total: pd.Series) -> pd.DataFrame:
        out = []
        for text, *known in zip(texts, lang, best, total):
            new = shared.value.judge(text)
            if new[0] is None or known[0] is None:
                out.append(known if new[0] is None else new)
            else:
                first = min(known, new, key=lambda x: (-x[1], x[0]))
                out.append((first[0], first[1], float(np.logaddexp(known[2], new[2]))))
        return pd.DataFrame(out, columns=["lang", "best", "total"])

    said = F.pandas_udf(judge, "lang string, best double, total double")
    return docs.withColumn("said", said("text", "said.lang", "said.best", "said.total"))


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, ``lang_pred`` and ``score`` (the posterior probability).

    A null text, or one without a letter, is ``und`` with score 0. Other columns are ignored.
    """
    least = F.lit(float("-inf"))
    nothing = F.struct(F.lit(None).cast("string").alias("lang"), least.alias("best"), least.alias("total"))
    judged = docs.select(F.col(id_column), F.col("text"), nothing.alias("said"))
    for k in range(model.blocks):
        judged = _judge(judged if k == 0 else staged(judged, "languages"), model.block(k))
    score = F.when(F.col("said.lang").isNull(), 0.0).otherwise(F.exp(F.col("said.best") - F.col("said.total")))
    return judged.select(id_column, F.coalesce("said.lang", F.lit(UNDETERMINED)).alias("lang_pred"), score.alias("score"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = fit_language_model(docs.where(~in_fold("doc_id", 3)))
    return identify_languages(docs, model).select("doc_id", in_fold("doc_id", 3).alias("held_out"), "lang_pred", "score")
