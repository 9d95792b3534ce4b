"""Near-duplicate documents by SimHash fingerprints, matched through Golay-code keys.

Two documents are linked when their 64-bit fingerprints differ in at most four bits. Candidates
come from an equi-join: a fingerprint is cut into three segments, each segment is decoded with the
perfect binary Golay code, and two segments at most two bits apart always share a codeword near
both. Four differing bits over three segments leave enough untouched bits to add to that codeword,
so every key holds one codeword (12 bits) and 21 or 22 fingerprint bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import permutations, product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmeld.llm.components import connected_components
from gridmeld.session import staged
from gridmeld.sources.tables import read_table

MAX_BITS = 4
SHINGLE_WORDS = 4
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GOLAY_POLYNOMIAL = 0b101011100011
VOTES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as an unsigned integer; zero where it has no word."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(found) - words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in spans), np.uint64, n).astype("<u8")
    votes = np.zeros(64, np.int64)
    for k in range(0, n, VOTES_AT_ONCE):
        part = hashes[k : k + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


@cache
def golay_codewords(width: int) -> np.ndarray:
    """For every word of ``width`` bits, the number (12 bits) of its nearest Golay codeword."""

    def remainder(word: int) -> int:
        for k in range(22, 10, -1):
            if word >> k & 1:
                word ^= GOLAY_POLYNOMIAL << (k - 11)
        return word

    of_bit = [remainder(1 << k) for k in range(23)]
    error = np.zeros(2048, np.uint32)  # the one error of up to three bits with each remainder
    for i, j, k in product(range(-1, 23), repeat=3):
        bits = {x for x in (i, j, k) if x >= 0}
        left = 0
        for x in bits:
            left ^= of_bit[x]
        error[left] = sum(1 << x for x in bits)
    left = np.zeros(1, np.uint16)
    for k in range(width):
        left = np.concatenate((left, left ^ np.uint16(of_bit[k])))
    return ((np.arange(1 << width, dtype=np.uint32) ^ error[left]) >> 11).astype(np.uint16)


def near_codewords(segment: np.ndarray, width: int) -> np.ndarray:
    """Codewords of each word and of its one-bit neighbours: up to six a row, the rest -1."""
    flips = np.concatenate(([0], 1 << np.arange(width))).astype(np.int64)
    found = np.sort(golay_codewords(width)[segment[:, None] ^ flips].astype(np.int64), axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    out = np.full((len(segment), 6), -1, np.int64)
    row, _ = np.nonzero(new)
    out[row, (np.cumsum(new, axis=1) - 1)[new]] = found[new]
    return out


def match_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs such that fingerprints at most four bits apart share a key.

    Either a segment is untouched, and another one differs in two bits at most: the key is the
    one's bits and the other's codeword. Or all three differ, so that two of them keep a half
    untouched beside a third with at most two differing bits.
    """
    prints = prints.astype(np.uint64)
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << w) - 1)).astype(np.int64) for at, w in SEGMENTS]
    near = [near_codewords(x, w) for x, (_, w) in zip(parts, SEGMENTS)]
    halves = [(x & 1023, x >> 10) for x in parts]
    exact = [(parts[a], near[b]) for a, b in permutations(range(3), 2)]
    for third in range(3):
        a, b = (x for x in range(3) if x != third)
        exact += [(halves[a][i] << 12 | halves[b][j], near[third]) for i, j in product((0, 1), repeat=2)]
    rows, keys = [], []
    for family, (bits, codes) in enumerate(exact):
        row, k = np.nonzero(codes >= 0)
        rows.append(row)
        keys.append(family << 40 | bits[row] << 12 | codes[row, k])
    return np.concatenate(rows), np.concatenate(keys)


def _add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for k in range(0, len(prints), 5000):
            part = prints[k : k + 5000]
            row, key = match_keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(part[row]), pa.array(key)], ["print", "key"])


def fingerprint_classes(prints: DataFrame) -> DataFrame:
    """(print, class) for fingerprints that are linked to others; one BIGINT column goes in.

    Within a key, all members are first compared with the smallest, which joins nearly every
    group without forming its pairs. Only members of classes that are still apart then meet.
    """
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("other")))
    key = Window.partitionBy("key")
    shared = staged(
        prints.distinct()
        .mapInArrow(_add_keys, "print long, key long")
        .withColumns({"other": F.min("print").over(key), "last": F.max("print").over(key)})
        .where("other < last")
        .drop("last"),
        "fingerprint-keys",
    )
    first = staged(connected_components(shared.where(apart <= MAX_BITS).select("print", "other")), "classes")
    known = shared.join(first.withColumnRenamed("node", "print"), "print", "left").select(
        "key", "print", F.coalesce("component", "print").alias("class")
    )
    several = known.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b")
    left = known.join(several.select("key"), "key", "left_semi")
    right = left.select("key", F.col("print").alias("other"), F.col("class").alias("other_class"))
    more = left.join(right, (left["key"] == right["key"]) & (F.col("class") < F.col("other_class")) & (apart <= MAX_BITS))
    merged = connected_components(more.select("class", "other_class"))
    joined = first.select(F.col("node").alias("print"), F.col("component").alias("class")).union(
        merged.join(first, merged["node"] == first["node"], "left_anti").select("node", "node")
    )
    merged = merged.select(F.col("node").alias("class"), "component")
    return joined.join(merged, "class", "left").select("print", F.coalesce("component", "class").alias("class"))


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own included.
    Null and wordless texts have fingerprint zero and are linked with each other. Repeated ids
    keep one row each; other columns are ignored.
    """
    of_text = F.pandas_udf(
        lambda texts: pd.Series([fingerprint(x) for x in texts], dtype="uint64").astype("int64"), "long"
    )
    prints = staged(docs.select(F.col(id_column), of_text(text_column).alias("print")), "fingerprints")
    classes = fingerprint_classes(prints.select("print"))
    least = prints.groupBy("print").agg(F.min(id_column).alias("least"))
    group = F.coalesce("class", "print")
    least = staged(least.join(classes, "print", "left").select("print", "least", group.alias("class")), "classes")
    # Staged, so that Spark can split a class with very many fingerprints over several tasks.
    groups = staged(least.groupBy("class").agg(F.min("least").alias("component_id")), "class-ids")
    found = least.join(groups, "class").select("print", "component_id")
    return prints.join(found, "print").select(
        id_column, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and duplicate group of every document."""
    return simhash_groups(read_table(spark, root, "documents"))
