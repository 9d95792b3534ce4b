"""Cleaning of a text corpus for training: five stages from raw documents to piece ids.

Every stage takes the documents that the stage before it has kept and returns the same columns; the
last one adds the encoding. ``run`` writes each stage's result to the shared scratch folder, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeld.llm.decontamination import leaked_items
from gridmeld.llm.line_dedup import drop_repeated_lines
from gridmeld.llm.pieces import encode_documents
from gridmeld.llm.quality import fit_on_open_folds, score_quality
from gridmeld.llm.simhash import simhash_groups
from gridmeld.session import staged
from gridmeld.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the ``labels`` table, scores at one half or more."""
    model = fit_on_open_folds(docs, read_table(spark, sf_dir, "labels"))
    scored = score_quality(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where("quality_score >= 0.5").select("doc.*")


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that an earlier document, or an earlier line, already has."""
    return drop_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    Rows with the same id and text are one document, of which one row stays; different texts with one
    id are judged apart. A document without an id stays only where its group has none with an id.
    """
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = simhash_groups(docs.select(document.alias("doc_id"), "text"))
    found = groups.groupBy(F.col("doc_id").alias("document")).agg(
        (F.count("*") > 1).alias("repeated"), F.max(F.col("doc_id") != F.col("component_id")).alias("goes")
    )
    marked = staged(found.where("goes or repeated"), "copies")
    is_marked = document == marked["document"]
    repeated = docs.join(marked.where("not goes"), is_marked, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marked, is_marked, "left_anti").union(repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table; different texts with one id are judged apart."""
    document = F.xxhash64("doc_id", "text")
    leaks = leaked_items(docs.select(document.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaks = staged(leaks.select(F.col("doc_id").alias("leak")).distinct(), "leaks")
    return docs.join(leaks, document == leaks["leak"], "left_anti")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their piece ids, and whether these decode to the text."""
    return encode_documents(docs, "piece_bpe_32k.model")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_lines_seen_before),
    ("simhash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
