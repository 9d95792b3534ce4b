"""Every stage of the corpus pipeline on odd rows: nulls, empty and long texts, repeats, clashing names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridmeld.llm import decontamination, line_dedup
from gridmeld.sources.tables import read_table
from tests.conftest import data_dir

CLASHING = ("stays", "changed", "row", "doc", "quality_score", "component_id", "print", "line_id", "item_id", "hash")


@pytest.fixture(scope="module")
def odd_documents(spark):
    real = read_table(spark, data_dir("sf0.001"), "documents")
    docs = real.where("doc_id % 5 = 0")
    some = docs.limit(1)
    docs = docs.union(some).union(some.withColumn("doc_id", F.lit(None).cast("long")))
    for k, text in enumerate((None, "", " \n ", "x" * 50_000, "a few words " * 6_000)):
        made = some.withColumn("doc_id", F.lit(10**9 + k)).withColumn("text", F.lit(text).cast("string"))
        docs = docs.union(made.withColumn("lang", F.lit(None).cast("string")))
    return docs.withColumns({x: F.lit(f"own {x}") for x in CLASHING})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_keeps_rows_and_columns_whole(spark, odd_documents, name, stage):
    docs, root = odd_documents, data_dir("sf0.001")
    given = [r.asDict() for r in docs.collect()]
    out = stage(spark, docs, root)
    assert out.columns[: len(docs.columns)] == docs.columns
    got = [r.asDict() for r in out.collect()]
    assert 0 < len(got) <= len(given)
    assert all(r[x] == f"own {x}" for r in got for x in CLASHING)
    if name != "line dedup":  # the one stage that changes texts
        assert all({x: r[x] for x in docs.columns} in given for r in got)
    assert stage(spark, docs.limit(0), root).count() == 0


def test_repeated_ids_keep_their_own_lines(spark):
    line = "A made-up line of more than twenty characters."
    rows = [(1, f"{line}\none\ntwo"), (2, f"three\n{line}\nfour"), (2, f"three\n{line}\nfour"), (2, f"{line}\nfive"), (None, "six")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    got = sorted((r["doc_id"] or 0, r["text"]) for r in line_dedup.drop_repeated_lines(docs).collect())
    assert got == [(0, "six"), (1, f"{line}\none\ntwo"), (2, "five"), (2, "three\nfour"), (2, "three\nfour")]


def test_no_document_with_a_benchmark_item_is_left(spark):
    root = data_dir("sf0.001")
    items = read_table(spark, root, "benchmark").where("text is not null")
    item = max((r["text"] for r in items.collect()), key=len)
    docs = spark.createDataFrame([(1, f"Before it. {item} After it."), (2, "Nothing of the kind is in here.")], "doc_id LONG, text STRING")
    assert [r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, root).collect()] == [2]
    assert decontamination.leaked_items(docs, items).where("doc_id = 2").count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    root = data_dir("sf0.001")
    copied, own, other = ("made up words for " + " ".join(f"{x}{k}" for k in range(60)) for x in ("copy", "own", "other"))
    rows = [(1, copied), (2, copied), (2, own), (2, own), (None, copied), (None, other), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, root).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == [(0, other), (1, copied), (2, own)]

    item = max((r["text"] for r in read_table(spark, root, "benchmark").where("text is not null").collect()), key=len)
    docs = spark.createDataFrame([(1, item), (1, own), (None, item), (None, own)], "doc_id LONG, text STRING")
    got = corpus_pipeline.drop_benchmark_leaks(spark, docs, root).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == [(0, own), (1, own)]
