"""Ranked lexical search: the best documents for each item of a query set.

Documents are scored by the terms they share with an item, rare terms counting more and long
documents less. Within a shard of documents, bitmap operations give each document the mask of the
item's terms that it holds. Documents with one mask form a group, whose highest possible score
follows from the mask alone. Groups are evaluated from the highest down, until none of the rest can
reach the best documents found; ties are still evaluated, since the smaller id wins them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmeld.session import staged
from gridmeld.sources.tables import read_table

LENGTH_SHARE = 75  # percent of a term's damping that grows with the document's length
ITEM_BYTES = 8 << 20  # text of the items that one pass over the documents serves
DOCS_PER_SHARD = 1 << 16
TEXT_AT_ONCE = 1 << 20
NO_ID = np.iinfo(np.int64).max
PARTS = 64
#: Letters and digits of ASCII and all bytes of other characters belong to terms; A-Z are lowered.
TERM_BYTES = bytes(
    k if k >= 128 or chr(k).isdigit() or chr(k).islower() else k + 32 if chr(k).isupper() else 32 for k in range(256)
)


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The text's terms in order, in lists of bounded size."""
    plain = (text or "").encode("utf-8", "replace").translate(TERM_BYTES)
    start = 0
    while start < len(plain):
        stop = plain.find(b" ", start + TEXT_AT_ONCE)
        stop = len(plain) if stop < 0 else stop
        yield plain[start:stop].split()
        start = stop


def term_weight(docs: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``docs`` documents have."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * holding + 1)))


class Shard:
    """Documents with, for each term of the query set, who holds it and what it adds there."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, found: np.ndarray, times: np.ndarray, docs: int, words: int):
        self.ids = ids
        damping = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * docs // words
        doc = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(found, kind="stable")
        self.doc, times = doc[order], times[order]
        self.part = 1_000_000_000 * times // (1000 * times + 8 * damping[self.doc])
        names, starts = np.unique(found[order], return_index=True)
        ends = np.append(starts[1:], len(found))
        self.span = {t: (i, j, int(self.part[i:j].max())) for t, i, j in zip(names.tolist(), starts.tolist(), ends.tolist())}

    def masks(self, held: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents that hold a term, the distinct masks as rows of booleans, and each document's mask."""
        words = np.zeros((-(-len(held) // 63), len(self.ids)), np.int64)
        for k, (i, j) in enumerate(held):
            words[k // 63, self.doc[i:j]] |= 1 << (k % 63)
        docs = np.flatnonzero(words.any(axis=0))
        group = np.zeros(len(docs), np.int64)
        for word in words[:, docs]:
            values, code = np.unique(word, return_inverse=True)
            _, group = np.unique(group * len(values) + code, return_inverse=True)
        _, first = np.unique(group, return_index=True)
        bits = words[:, docs[first]]
        return docs, np.array([bits[k // 63] >> (k % 63) & 1 for k in range(len(held))], bool).T, group

    def best(self, query: list[tuple[int, int]], top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` documents for (term, weight) pairs, with ``least`` or more."""
        held = [(*self.span[t], w) for t, w in query if t in self.span]
        none = np.zeros(0, np.int64)
        if not held:
            return none, none
        docs, masks, group = self.masks([(i, j) for i, j, _, _ in held])
        limit = masks @ np.array([most * w for _, _, most, w in held])
        by_limit = np.argsort(-limit[group], kind="stable")
        docs, limit = docs[by_limit], limit[group][by_limit]
        ids, scores, at, step = none, none, 0, 4 * top
        while at < len(docs) and limit[at] >= max(least, 1):
            stop = int(np.searchsorted(-limit, -limit[min(at + step, len(docs)) - 1], "right"))  # whole groups
            some = np.sort(docs[at:stop])
            score = np.zeros(len(some), np.int64)
            for i, j, _, w in held:
                place = i + np.searchsorted(self.doc[i:j], some)
                place[place == j] = i
                score += np.where(self.doc[place] == some, self.part[place] * w, 0)
            ids, scores = np.concatenate((ids, self.ids[some])), np.concatenate((scores, score))
            order = np.lexsort((ids, -scores))[:top]
            order = order[scores[order] >= max(least, 1)]
            ids, scores = ids[order], scores[order]
            if len(ids) == top:
                least = int(scores[-1])
            at, step = stop, 2 * step
        return ids, scores


def _search(docs: DataFrame, items: list, top: int) -> DataFrame:
    """(item_id, doc_id, score) of candidates that include every item's best documents."""
    spark = docs.sparkSession
    queries = [(r["item_id"], Counter(t for text in r["texts"] for part in terms(text) for t in part)) for r in items]
    number = {t: k for k, t in enumerate(sorted({t for _, q in queries for t in q}))}
    known = spark.sparkContext.broadcast(number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = known.value.get
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                words, found = [], []
                for text in part.column(1):
                    n, held = 0, Counter()
                    for some in terms(text.as_py()):
                        n += len(some)
                        held.update(map(get, some))
                    held.pop(None, None)
                    words.append(n)
                    found.append(held)
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0),
                    "words": pa.array(words, pa.int64()),
                    "terms": pa.ListArray.from_arrays(ends, pa.array([t for x in found for t in x], pa.int32())),
                    "times": pa.ListArray.from_arrays(ends, pa.array([n for x in found for n in x.values()], pa.int32())),
                })

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = staged(
        rows.mapInArrow(count, "doc_id long, words long, terms array<int>, times array<int>").where("words > 0"),
        "term-counts",
    )
    n_docs, n_words = counted.agg(F.count("*"), F.sum("words")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weight = {r["term"]: term_weight(n_docs, r["count"]) for r in holding}
    weighted = spark.sparkContext.broadcast([
        (k, [(number[t], n * weight[number[t]]) for t, n in q.items() if weight.get(number[t], 0)])
        for k, (_, q) in enumerate(queries)
    ])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= DOCS_PER_SHARD:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting, size = [], 0
        if size:
            yield pa.Table.from_batches(waiting).combine_chunks()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = {k: (none, none) for k, _ in weighted.value}
        for table in shards(batches):
            lists = table["terms"].combine_chunks()
            shard = Shard(
                table["doc_id"].fill_null(NO_ID).to_numpy(), table["words"].to_numpy(), lists.value_lengths().to_numpy(),
                lists.flatten().to_numpy(), table["times"].combine_chunks().flatten().to_numpy().astype(np.int64), n_docs, n_words,
            )
            for k, query in weighted.value:
                ids, scores = best[k]
                more = shard.best(query, top, int(scores[-1]) if len(ids) == top else 1)
                ids, scores = np.concatenate((ids, more[0])), np.concatenate((scores, more[1]))
                order = np.lexsort((ids, -scores))[:top]
                best[k] = ids[order], scores[order]
        for k, (ids, scores) in best.items():
            yield pa.RecordBatch.from_pydict({
                "item": pa.array(np.full(len(ids), k, np.int32)),
                "doc_id": pa.array(ids, mask=ids == NO_ID),
                "score": pa.array(scores),
            })

    found = counted.mapInArrow(score, "item int, doc_id long, score long")
    names = spark.createDataFrame([(k, i) for k, (i, _) in enumerate(queries)], "item int, item_id long")
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with a score above 0 for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Terms are runs of letters, digits and non-ASCII characters, with A-Z lowered. The
    higher score comes first, then the smaller ``doc_id``, null last. Every row of ``docs`` counts
    as a document. Equal rows of ``items`` count once; different texts of one ``item_id`` are one
    item. Null, empty and termless texts match nothing.

    All documents are read once for every eight million bytes of items.
    """
    queries = items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    queries = queries.groupBy("item_id").agg(F.sort_array(F.collect_list("text")).alias("texts"))
    size = F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda n, x: n + F.octet_length(x)))
    passes = -(-(queries.agg(size).first()[0] or 0) // ITEM_BYTES)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for k in range(passes):
        found = found.union(_search(docs, queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect(), top))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    of_part = F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*order))
    best = found.withColumn("part", part).withColumn("rank", of_part).where(F.col("rank") <= top)
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
