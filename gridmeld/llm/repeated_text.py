"""Removal of long byte strings that occur more than once in a corpus.

A suffix array brings equal strings together by sorting. Bucket-pointer refinement builds one without
comparing characters twice: positions start in buckets by their first few bytes, and a bucket is
refined by the buckets of its members' later offsets, whose own refinement is used again. Here
buckets have content-derived numbers, equal in all tasks, and only buckets with several members are
refined.

* Tasks number the bucket of every 8 bytes, then of 16 and 32, from the buckets 8 and 16 bytes on.
* Every string has an anchor: among the 32-byte buckets of its first positions, the one with the
  lowest number. The strings of one anchor are a block. All of them contain the block's core, and
  together they cover the block's reach. Numbers of both come from the buckets of later offsets.
* A core that occurs once has no repeated string. A reach that occurs again has nothing else. Only
  the other blocks are split, each part with a longer core, down to single strings.

So a passage costs a few rows at its borders, however often it occurs, and all grouping is by
partial counts that need no group in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeld.session import staged
from gridmeld.sources.tables import read_table

LENGTH = 400
GRAM = 32
STEPS = (320, 40, 5, 1)  # strings of a block, and of its parts in each refinement
POSITION_BITS = 22
BYTES_AT_ONCE = 1 << 21
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
BLOCKS = "row long, size int, at int, more int, part int, core long, reach long"


def joined(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Numbers of the buckets that hold both: a bucket refined by the one at a later offset."""
    out = bucket ^ (bucket >> np.uint64(32))
    out *= MIX[0]
    out += later
    out ^= out >> np.uint64(29)
    out *= MIX[1]
    return out


def gram_buckets(text: np.ndarray) -> np.ndarray:
    """The bucket of the ``GRAM`` bytes from every position on."""
    buckets, depth = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).astype(np.uint64), 8
    while depth < GRAM:
        buckets, depth = joined(buckets[:-depth], buckets[depth:]), 2 * depth
    return buckets


def range_buckets(grams: np.ndarray, start: np.ndarray, length: int, low: np.ndarray, high: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """The bucket of ``length`` bytes from each start, as far as they lie in [low, high)."""
    out = (np.maximum(low - start, 0) << 20 | np.maximum(start + length - high, 0)).astype(np.uint64)
    out = joined(out, salt.astype(np.uint64))
    for offset in [*range(0, length - GRAM, GRAM), length - GRAM]:
        out = joined(out, grams[np.clip(start + offset, low, high - GRAM)])
    return out.view(np.int64)


def anchors(grams: np.ndarray) -> np.ndarray:
    """For every position, the first of the lowest bucket numbers among the next ``STEPS[0]`` positions."""
    mask = np.uint64((1 << POSITION_BITS) - 1)
    least, width = grams & ~mask | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * width <= STEPS[0]:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = STEPS[0] - width
    return (np.minimum(least[: len(least) - rest], least[rest:]) & mask).astype(np.int64)


def stretches(texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
    """(text, from, to, first string) of stretches that hold a string; long texts have several,
    which overlap so far that each block lies whole in one of them."""
    for k, text in enumerate(texts):
        for first in range(0, len(text) - LENGTH + 1, BYTES_AT_ONCE):
            yield k, max(0, first - STEPS[0]), min(len(text), first + BYTES_AT_ONCE + STEPS[0] + LENGTH), first


def buffers(texts: list[bytes]) -> Iterator[list[tuple[int, int, int, int]]]:
    """Stretches in lists of bounded size."""
    some, size = [], 0
    for x in stretches(texts):
        some.append(x)
        size += x[2] - x[1]
        if size >= BYTES_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


def blocks_of(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, anchor, distance to the last anchor, core, reach) of all blocks. Neighbours with the
    same content, as in a run of one character, are merged."""
    span = STEPS[0]
    for some in buffers(texts):
        grams = gram_buckets(np.frombuffer(b"".join(texts[k][i:j] for k, i, j, _ in some), np.uint8))
        owner = anchors(grams)
        size = np.array([j - i for _, i, j, _ in some])
        low = np.cumsum(size) - size
        found, of = [], []
        for n, (k, i, j, first) in enumerate(some):
            start = low[n] + first - i
            stop = min(low[n] + size[n] - LENGTH + 1, start + BYTES_AT_ONCE)
            own = owner[max(start - 1, low[n]) : stop]  # the string before belongs to the last stretch
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            found.append(own[1:] if first else own)
            of.append(np.full(len(found[-1]), n))
        at, of = np.concatenate(found), np.concatenate(of)
        begin, end, zero = low[of], (low + size)[of], np.zeros(len(at), np.int64)
        core = range_buckets(grams, at, LENGTH - span + 1, begin, end, zero)
        reach = range_buckets(grams, at - span + 1, LENGTH + span - 1, begin, end, zero + 1)
        new = np.ones(len(at), bool)
        new[1:] = (core[1:] != core[:-1]) | (reach[1:] != reach[:-1]) | (of[1:] != of[:-1])
        head = np.flatnonzero(new)
        more = at[np.append(head[1:], len(at)) - 1] - at[head]
        text, shift = np.array([k for k, *_ in some]), np.array([i for _, i, _, _ in some]) - low
        yield text[of[head]], at[head] + shift[of[head]], more, core[head], reach[head]


def parts_of(contexts: list[bytes], at: np.ndarray, parts: list[list[int]], step: int, split: int) -> tuple[np.ndarray, ...]:
    """(context, part, core, reach) of the parts of blocks. ``contexts`` are the blocks' reaches,
    ``at`` their anchors, ``parts`` the larger parts to split into ``split`` of ``step`` strings."""
    size = np.array(list(map(len, contexts)))
    high = np.cumsum(size)
    low = high - size
    grams = gram_buckets(np.frombuffer(b"".join(contexts), np.uint8))
    anchor = low + np.minimum(at, STEPS[0] - 1)
    owner = anchors(grams)
    of = np.repeat(np.arange(len(size)), size)[: len(owner)]
    position = np.arange(len(owner))
    own = np.concatenate(([0], np.cumsum((owner == anchor[of]) & (position + LENGTH <= high[of]))))
    of = np.repeat(np.arange(len(size)), [split * len(x) for x in parts])
    part = (np.array([p for x in parts for p in x])[:, None] * split + np.arange(split)).ravel()
    start = anchor[of] - STEPS[0] + 1 + part * step
    last = len(own) - 1
    first, stop = (np.clip(x, low[of], np.minimum(high[of], last)) for x in (start, start + step))
    kept = own[stop] > own[first]
    of, part, start = of[kept], part[kept], start[kept]
    core = range_buckets(grams, start + step - 1, LENGTH - step + 1, low[of], high[of], 2 * part)
    reach = range_buckets(grams, start, LENGTH + step - 1, low[of], high[of], 2 * part + 1)
    return of, part, core, reach


def _judged(blocks: DataFrame) -> DataFrame:
    """The blocks whose core occurs again. ``whole``: so does their reach. ``open``: they are to be
    split. With blocks of several reaches, one of each reach is split, to be found by the others."""
    blocks = blocks.withColumn("block", F.xxhash64("row", "size", "at", "part"))
    times = F.sum(F.when(F.col("more") > 0, 2).otherwise(1)).alias("n")
    cores = staged(blocks.groupBy("core").agg(times).where("n > 1").select("core"), "shared-cores")
    shared = staged(blocks.join(cores, "core"), "shared-blocks")
    reaches = staged(shared.groupBy("core", "reach").agg(times, F.min("block").alias("first")), "shared-reaches")
    mixed = staged(reaches.groupBy("core").count().where("count > 1").select("core", F.lit(True).alias("mixed")), "mixed-cores")
    judged = shared.join(reaches, ["core", "reach"]).join(mixed, "core", "left")
    is_open = F.coalesce("mixed", F.lit(False)) & ((F.col("n") == 1) | (F.col("block") == F.col("first")))
    return judged.select("row", "size", "at", "more", "part", (F.col("n") > 1).alias("whole"), is_open.alias("open"))


def _batch(row: pa.Array, size: pa.Array, of: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    kinds = [x.split() for x in BLOCKS.split(", ")]
    taken = [row.take(pa.array(of)), size.take(pa.array(of))]
    rest = [pa.array(x, pa.int32() if kind == "int" else pa.int64()) for x, (_, kind) in zip(columns, kinds[2:])]
    return pa.RecordBatch.from_arrays([*taken, *rest], [name for name, _ in kinds])


def _find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(2).to_pylist()
        for of, at, more, core, reach in blocks_of(texts):
            yield _batch(batch.column(0), batch.column(1), of, at, more, np.zeros(len(at)), core, reach)


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, (text, places) in enumerate(zip(batch.column(2), batch.column(3).to_pylist())):
            text, places = text.as_py(), sorted(set(places))
            yield pa.RecordBatch.from_pydict({
                "row": pa.repeat(batch.column(0)[k], len(places)),
                "size": pa.repeat(batch.column(1)[k], len(places)),
                "at": pa.array(places, pa.int32()),
                "context": pa.array([text[max(0, x - STEPS[0] + 1) : x + LENGTH] for x in places], pa.binary()),
            })


def _refine(step: int, split: int):
    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 2000):
                some = batch.slice(k, 2000)
                at = some.column(2).to_numpy().astype(np.int64)
                of, part, core, reach = parts_of(some.column(3).to_pylist(), at, some.column(4).to_pylist(), step, split)
                yield _batch(some.column(0), some.column(1), of, at[of], np.zeros(len(of)), part, core, reach)

    return refine


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            text, runs = text.as_py(), []
            for start, stop in sorted((max(x["start"], 0), min(x["stop"], len(text))) for x in spans.as_py()):
                if runs and start <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(stop, runs[-1]["stop"])
                else:
                    runs.append({"start": start, "stop": stop})
            ends = [0, *(x["stop"] for x in runs)]
            kept.append(b"".join(text[i:j] for i, j in zip(ends, [*(x["start"] for x in runs), len(text)])))
            removed.append(runs)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, kind)], ["id", "kept", "removed"])


def _spans(judged: DataFrame, step: int) -> DataFrame:
    start: Column = F.col("at") - STEPS[0] + 1 + F.col("part") * step
    span = F.struct(start.alias("start"), (start + F.col("more") + step - 1 + LENGTH).alias("stop"))
    return judged.where("whole").select("row", "size", span.alias("span"))


def cut_repeated_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document: ``id``, ``kept`` (BINARY) and ``removed``, the byte ranges that went.

    Every byte is removed that lies in a string of ``LENGTH`` bytes which also starts anywhere else
    in the table, the same text included. Strings are judged on the given texts, all copies go, and
    matches never cross documents. What is kept may end inside a character. Null texts are empty.
    Equal rows are copies of each other; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    rows = rows.select(F.xxhash64("id", "text").alias("row"), F.octet_length("text").alias("size"), "id", "text")
    kind = rows.schema["id"].dataType.simpleString()

    found = rows.where(F.col("size") >= LENGTH).select("row", "size", "text").mapInArrow(_find_blocks, BLOCKS)
    judged = staged(_judged(staged(found, "blocks")), "judged-blocks")
    spans = [_spans(judged, STEPS[0])]

    marks = judged.groupBy("row", "size").agg(F.collect_list(F.when(F.col("open"), F.col("at"))).alias("open"))
    texts = staged(rows.join(marks, ["row", "size"], "left"), "texts")
    some = texts.where(F.size("open") > 0).select("row", "size", "text", "open")
    contexts = staged(some.mapInArrow(_cut_contexts, "row long, size int, at int, context binary"), "contexts")
    still_open = contexts.withColumn("parts", F.array(F.lit(0)))
    for before, step in zip(STEPS, STEPS[1:]):
        parts = staged(still_open.mapInArrow(_refine(step, before // step), BLOCKS), "parts")
        judged = staged(_judged(parts), "judged-parts")
        spans.append(_spans(judged, step))
        left = judged.where("open").groupBy("row", "size", "at").agg(F.collect_set("part").alias("parts"))
        still_open = contexts.join(left, ["row", "size", "at"])

    removed = spans[0]
    for more in spans[1:]:
        removed = removed.union(more)
    removed = removed.groupBy("row", "size").agg(F.collect_set("span").alias("spans"))
    marked = texts.where("open IS NOT NULL").select("row", "size", "id", "text").join(removed, ["row", "size"], "left")
    spans_or_none = F.coalesce("spans", F.array().cast(removed.schema["spans"].dataType))
    cut = marked.select("id", "text", spans_or_none.alias("spans")).mapInArrow(
        _remove, f"id {kind}, kept binary, removed array<struct<start int, stop int>>"
    )
    none = F.array().cast("array<struct<start int, stop int>>").alias("removed")
    return texts.where("open IS NULL").select("id", F.col("text").alias("kept"), none).union(cut)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once repeated strings of 400 bytes are gone."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    return cut_repeated_text(read_table(spark, root, "documents")).select(
        F.col("id").cast("long").alias("doc_id"),
        (F.octet_length("kept") + length).alias("n_bytes"),
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
