"""Line and document deduplication against brute force, on made-up texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gridmeld.llm import line_dedup, simhash
from gridmeld.llm.components import connected_components


def _variants(rng, text: str, edits: int) -> str:
    for _ in range(edits):
        k = int(rng.integers(len(text)))
        text = text[:k] + rng.choice(["", "x", text[k] + "y"]) + text[k + 1 :]
    return text


def test_similar_lines_equal_all_pairs_by_levenshtein(spark):
    rng = np.random.default_rng(1)
    bases = ["".join(rng.choice(list("abcdé "), 24)) for _ in range(30)]
    lines = sorted({_variants(rng, x, n) for x in bases for n in (0, 1, 1, 2, 3)})
    df = spark.createDataFrame(list(enumerate(lines)), "line_id LONG, line STRING").withColumn("size", F.char_length("line"))
    got = {tuple(r) for r in line_dedup.similar_lines(df, 2, 10).collect()}
    a, b = df.select(F.col("line_id").alias("a"), F.col("line").alias("x")), df.select(F.col("line_id").alias("b"), F.col("line").alias("y"))
    want = {tuple(r) for r in a.join(b, F.col("a") < F.col("b")).where(F.levenshtein("x", "y") <= 2).select("a", "b").collect()}
    assert got == want and got


def test_short_lines_are_linked_by_fewer_edits(spark):
    lines = ["All rights reserved", "All rights reserved.", "All rights reserved..", "With, to to.", "With to to.", "With to too", "Home page", "Home pages", "Home"]
    lines += ["x" * 20 + "a", "x" * 19 + "bc", "Read more >", "Read  more >>"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id LONG, line STRING").withColumn("size", F.char_length("line"))
    got = sorted(tuple(r) for r in line_dedup.linked_lines(df).collect())
    assert got == [(0, 1), (1, 2), (3, 4), (4, 5), (9, 10)]
    docs = spark.createDataFrame([(1, "All rights reserved"), (2, "All rights reserved.\nown")], "doc_id LONG, text STRING")
    assert {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()} == {1: "All rights reserved", 2: "own"}


def test_repeated_lines_go_and_the_rest_stays(spark):
    line = "A line of more than twenty characters."
    docs = spark.createDataFrame(
        [(1, f"{line}\nown\n\nown", "a"), (2, line.replace("more", "mere"), "b"), (3, f" {line}\nother", "c"), (4, None, "d"), (5, "", None)],
        "doc_id LONG, text STRING, line STRING",
    )
    got = {r["doc_id"]: (r["text"], r["line"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: (f"{line}\nown\n", "a"), 3: ("other", "c"), 4: (None, "d"), 5: ("", None)}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    rng = np.random.default_rng(2)
    one = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    two = one.copy()
    for k in range(len(two)):
        for bit in rng.choice(64, k % 5, replace=False):
            two[k] ^= np.uint64(1) << np.uint64(bit)
    keys = [set(zip(*(x.tolist() for x in simhash.match_keys(prints)))) for prints in (one, two)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(one)))


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(rng.choice(words, 300)) for _ in range(25)]
    texts += [x.replace(" ", "\n", 3) for x in texts[:5]] + [x + " end" for x in texts[5:12]] + [None, "", "one word", "ONE  word"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    prints = [simhash.fingerprint(x) for x in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    assert got == {k: (f"{p:016x}", g) for k, (p, g) in enumerate(zip(prints, group))}
    assert len(set(group)) < len(texts) - 8
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(3, 3), (None, 5), (7, 8)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a LONG, b LONG")).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 40)}
