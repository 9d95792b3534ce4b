"""Removal of repeated strings against a count of every string, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from gridmeld.llm.repeated_text import LENGTH, cut_repeated_text, documents_without_repeats


def _counted(texts):
    """(kept bytes, removed ranges) of every text, by counting all strings."""
    texts = [(x or "").encode() for x in texts]
    times = Counter(hash(x[i : i + LENGTH]) for x in texts for i in range(len(x) - LENGTH + 1))
    for text in texts:
        runs = []
        for i in range(len(text) - LENGTH + 1):
            if times[hash(text[i : i + LENGTH])] > 1:
                if runs and i <= runs[-1][1]:
                    runs[-1][1] = i + LENGTH
                else:
                    runs.append([i, i + LENGTH])
        ends = [0, *(stop for _, stop in runs)]
        yield b"".join(text[i:j] for i, j in zip(ends, [*(start for start, _ in runs), len(text)])), [tuple(x) for x in runs]


def _texts():
    rng = random.Random(5)
    fresh = lambda n: "".join(rng.choices("abcdefgh é中", k=n))
    passages = [fresh(n) for n in (330, 399, 400, 401, 700, 2500)]
    long = fresh(1_500_000)
    texts = [None, "", "short", "short", fresh(400), "=" * 5000, "=" * 400, "=" * 399, "ab" * 900, "-" * 390 + fresh(600)]
    texts += [long[:1_370_000] + passages[4] + long[1_370_000:], long[1_365_000:1_372_000]]
    for _ in range(60):
        texts.append("".join(rng.choice(passages)[rng.choice([0, 0, 7]) :] + fresh(rng.choice([0, 3, 900])) for _ in range(rng.randint(1, 4))))
    return texts + texts[12:16] + [passages[5], passages[5][1:], passages[5][:-1] + "!"]


def test_removed_ranges_equal_those_by_counting_all_strings(spark):
    texts = _texts()
    rows = [(k, x, "clash") for k, x in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[14], rows[14]], "doc_id LONG, text STRING, size STRING").repartition(5)
    want = dict(enumerate(_counted([*texts, texts[14], texts[14]])))
    got = cut_repeated_text(docs).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        kept, runs = want[row["id"]]
        assert ([tuple(x) for x in row["removed"]], bytes(row["kept"])) == (runs, kept), row["id"]


def test_report_of_equal_rows_and_of_no_rows(spark, tmp_path):
    text = "".join(random.Random(1).choices("abcdef ", k=900))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[1:]), (2, None)], "doc_id LONG, text STRING")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    none = hashlib.sha256(b"").hexdigest()
    got = sorted((tuple(r) for r in documents_without_repeats(spark, str(tmp_path)).collect()), key=str)
    assert got == [(1, 900, 900, 1, none)] * 2 + [(2, 0, 0, 0, none), (None, 899, 899, 1, none)]
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert documents_without_repeats(spark, str(tmp_path / "none")).count() == 0
