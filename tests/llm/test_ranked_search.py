"""Ranked search against scores computed for every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from gridmeld.llm import ranked_search
from gridmeld.llm.ranked_search import rank_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def _scores_of_all(docs, items, top):
    bags = [(k, Counter(TERM.findall((x or "").translate(LOWER)))) for k, x in docs]
    bags = [x for x in bags if x[1]]
    n, words = len(bags), sum(x.total() for _, x in bags)
    holding = Counter(t for _, x in bags for t in x)
    for item, text in items:
        query, found = Counter(TERM.findall((text or "").translate(LOWER))), []
        for k, bag in bags:
            damping = 25 + 75 * bag.total() * n // words
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * damping))
                for t, times in query.items() if t in bag
            )
            found.append((-score, k))
        yield from ((item, r, k, -s) for r, (s, k) in enumerate(sorted(x for x in found if x[0] < 0)[:top], 1))


def test_best_documents_equal_those_by_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "DOCS_PER_SHARD", 50)
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 400)
    monkeypatch.setattr(ranked_search, "TEXT_AT_ONCE", 40)
    rng = random.Random(3)
    words = [f"W{int(rng.paretovariate(0.6)) % 90}" for _ in range(4000)]
    docs = [(k, rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(1, 60)))) for k in range(400)]
    docs += [(400 + k, docs[5][1]) for k in range(40)]  # ties, which the smaller id wins
    docs += [(500, None), (501, ""), (502, " ... "), (503, "Größe É w1"), (504, "w7 " * 20_000)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(1, 90)))) for k in range(12)]
    items += [(20, docs[5][1]), (21, None), (22, ""), (23, "größe É"), (24, "unseen"), (25, " ".join(f"w{k}" for k in range(90)))]
    df = spark.createDataFrame([(k, x, 0) for k, x in docs], "doc_id LONG, text STRING, score INT").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id LONG, text STRING")
    got = sorted(tuple(r) for r in rank_documents(df, asked, 7).collect())
    assert got == sorted(_scores_of_all(docs, items, 7))


def test_without_documents_or_items_nothing_is_found(spark):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words")], "doc_id LONG, text STRING")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert [r["rank"] for r in rank_documents(docs.union(docs.selectExpr("9L", "'other'")), items).collect()] == [1, 2]
