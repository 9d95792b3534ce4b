"""Benchmark search, nearest neighbours and url rules, on small made-up tables."""

from __future__ import annotations

import numpy as np

from gridmeld.llm import decontamination, nearest, url_rules


def test_changed_numbers_and_names_are_found_only_if_consistent(spark):
    item = "Yesterday our neighbour Tom bought 12 apples, gave 5 apples to Ann, and then Tom ate 12 of the others."
    same = item.replace("Tom", "Max").replace("12", "30").replace("Ann", "Eve")
    docs = spark.createDataFrame(
        [(1, f"Some words before. {same} And after."), (2, same.replace("Max ate", "Eve ate").replace("30 apples", "31 apples")), (3, "Nothing of it."), (4, None), (5, "")],
        "doc_id LONG, text STRING",
    )
    items = spark.createDataFrame([(9, item), (10, None), (11, "7 8 9")], "item_id LONG, text STRING")
    got = {(r["doc_id"], r["item_id"]): r["coverage"] for r in decontamination.leaked_items(docs, items, min_coverage=0.0).collect()}
    assert got[1, 9] == 1.0 and got.get((2, 9), 0) < 1.0 and {doc for doc, _ in got} <= {1, 2}
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.leaked_items(docs, items).collect()] == [(1, 9)]
    assert decontamination.leaked_items(docs, items.limit(0)).count() == 0


def test_names_at_sentence_starts_may_change(spark):
    item = "Tom has 5 apples. Anna has 3 apples. Tom gives Anna 2 apples. How many apples does Tom have?"
    only_starts = "Ben owns 7 red boats. Ben sells 3 of the boats to a friend. How many are left?"
    changed = item.replace("Tom", "Max").replace("Anna", "Eve")
    texts = [changed, item, only_starts.replace("Ben", "Zoe"), changed.replace("Max gives Eve", "Eve gives Max"), item.lower().replace("tom", "Tom").replace("anna", "Anna")]
    docs = spark.createDataFrame([(k, f"Some words before. {x} And after.") for k, x in enumerate(texts)], "doc_id LONG, text STRING")
    items = spark.createDataFrame([(8, item), (9, only_starts)], "item_id LONG, text STRING")
    got = {(r["doc_id"], r["item_id"]): r["coverage"] for r in decontamination.leaked_items(docs, items).collect()}
    assert got == {(0, 8): 1.0, (1, 8): 1.0, (2, 9): 1.0, (4, 8): 1.0}


def test_two_people_of_an_item_stay_two_in_a_changed_copy(spark):
    item = (
        "In the morning our friend Tom carried all of the heavy wooden boxes up to the attic of the old house, and "
        "later that day our neighbour Anna carried every one of them back down again."
    )
    changed = [("Max", "Eve"), ("Max", "Max"), ("Tom", "Anna"), ("Anna", "Tom")]
    docs = spark.createDataFrame([(k, item.replace("Tom", "#").replace("Anna", b).replace("#", a)) for k, (a, b) in enumerate(changed)], "doc_id LONG, text STRING")
    found = decontamination.leaked_items(docs, spark.createDataFrame([(1, item)], "item_id LONG, text STRING"), min_coverage=0.8)
    assert {r["doc_id"]: r["coverage"] for r in found.collect()} == {0: 1.0, 2: 1.0, 3: 1.0}


def test_neighbours_of_odd_and_copied_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(k, rng.normal(size=8).astype("f4").tolist()) for k in range(600)]
    rows += [(600 + k, rows[0][1]) for k in range(30)] + [(700, None), (701, [0.0] * 8), (702, [float("nan")] * 8), (703, [None] * 8), (5, rows[5][1])]
    df = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>")
    found = nearest.nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=10).collect()
    valid = dict(rows[:630])
    ids, points = np.array(sorted(valid)), np.array([valid[k] for k in sorted(valid)], float)
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        scores = points @ np.array(valid[query])
        want = [i for i in ids[np.lexsort((ids, -scores.round(12)))] if i != query][:10]
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert np.allclose([s for _, _, s in got], [scores[ids == i][0] for _, i, _ in got])
        hits, total = hits + len({i for _, i, _ in got} & set(want)), total + 10
    assert hits >= 0.9 * total and {r["query_id"] for r in found} == set(ids[ids % 20 == 0])
    assert nearest.nearest_neighbours(df.limit(0), df).count() == 0


def test_longest_rule_wins_across_partitions(spark):
    urls = ["https://A.Example.net/en/1?x", "http://example.net/fr", "http://x.y.example.com/de/a#b", "https://notexample.com/de/", "ftp://q.org/fr/", "no url", None, "http://net", "http://net/"]
    pages = spark.createDataFrame([(k, urls[k % len(urls)]) for k in range(900)], "page_id LONG, url STRING")
    rules = spark.createDataFrame(url_rules.RULES, url_rules.RULE_SCHEMA)
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    want = [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/fr", "net/", "block"), ("x.y.example.com", "/de/a", "example.com/de/", "block"),
        ("notexample.com", "/de/", None, "allow"), ("q.org", "/fr/", "org/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("net", "", None, "allow"), ("net", "/", "net/", "block"),
    ]
    assert got == {k: want[k % len(urls)] for k in range(900)}
