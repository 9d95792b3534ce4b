"""Benchmark passages in documents, also where their numbers, names or units were changed.

Words become a template: numbers, names and units turn into typed placeholders. Windows of template
words are joined by hash. A match counts if the placeholders agree: where the benchmark repeats a
value, the document must repeat its own, and where it changes, the document's must change. Over all
windows of a passage, each value of the benchmark must stand for one value of the document, and the
other way round.

Most words of most documents occur in no item, so only stretches of words that all do are looked at.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeld.session import staged
from gridmeld.sources.tables import read_table

WINDOW_WORDS = 8
MIN_COVERAGE = 0.5
MIN_ORDINARY = 3  # words in a window whose sentence starts are read as names
FILTER_BITS = 24
WORDS_AT_ONCE = 1 << 15
TEXT_START = "\n."  # ends a sentence, and no text has such a word
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec min h hr hours minutes seconds days weeks months years "
    "metres meters kilometres kilometers miles feet inches grams kilograms pounds litres liters "
    "percent dollars euros cents usd eur w kw mw kwh mwh v a hz mph km/h".split()
)
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:st|nd|rd|th|%|[a-zA-Z]{1,3})?")
EDGES = ".,;:!?\"'()[]{}«»“”‘’…¿¡"
PLAIN, NUMERIC, UNIT, CAPITAL = range(4)


class _Words(dict):
    """(template code, value code, kind, ends a sentence) of a bounded number of words."""

    def __missing__(self, word: str) -> tuple[int, int, int, int]:
        if len(self) > 200_000:
            self.clear()
        bare = word.strip(EDGES)
        kind = PLAIN
        if NUMBER.fullmatch(bare):
            kind = NUMERIC
        elif bare.lower() in UNITS and len(bare) > 1:
            kind = UNIT
        elif bare[:1].isupper():
            kind = CAPITAL
        value = word_value(bare)
        code = value if kind in (PLAIN, CAPITAL) else kind
        self[word] = found = (code, value, kind, int(word.rstrip("\"')]»”’")[-1:] in {".", "!", "?", ":"}))
        return found


_words = _Words()


def word_value(bare: str) -> int:
    return xxhash.xxh3_64_intdigest(bare.lower().encode("utf-8", "replace")) >> 1


class PossibleWords(dict):
    """Whether a word may stand in a benchmark item: it marks a word there, or can be a placeholder."""

    def __init__(self, marked: np.ndarray):
        self.marked = marked

    def __missing__(self, word: str) -> bool:
        if len(self) > 400_000:
            self.clear()
        bare = word if word.isalpha() else word.strip(EDGES)
        if bare.isalpha() and bare.islower() and bare not in UNITS:
            at = word_value(bare) & ((1 << FILTER_BITS) - 1)
            found = bool(self.marked[at >> 5] >> (at & 31) & 1)
        else:
            found = True
        self[word] = found
        return found

    def stretches(self, texts: pd.Series, least: int) -> Iterator[tuple[list[tuple[int, int, int]], list[str]]]:
        """Stretches of at least ``least`` words that may stand in an item; windows lie in one of them.

        They come together, in lists of bounded size: (text, place there, place in the list) of each,
        and the words. Each begins with the word before it, which tells whether a sentence starts and
        is in no item itself, or with ``TEXT_START``.
        """
        runs, said = [], []
        for k, text in enumerate(texts):
            words = text.split()
            possible = np.zeros(len(words) + 2, np.int8)
            possible[1:-1] = np.fromiter(map(self.__getitem__, words), np.int8, len(words))
            turns = np.flatnonzero(np.diff(possible)).reshape(-1, 2)
            for first, stop in turns[turns[:, 1] - turns[:, 0] >= least].tolist():
                runs.append((k, first - 1, len(said)))
                said.append(words[first - 1] if first else TEXT_START)
                said += words[first:stop]
            if len(said) >= WORDS_AT_ONCE:
                yield runs, said
                runs, said = [], []
        if runs:
            yield runs, said


def template(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The template codes and values of words, whether each is a placeholder, and whether it may be one.

    A capitalised word inside a sentence is a name. At its start it may be a name or an ordinary word.
    """
    code, value, kind, ends = np.array([_words[x] for x in words], np.int64).reshape(-1, 4).T
    inside = np.zeros(len(code), bool)
    inside[1:] = ends[:-1] == 0
    name = (kind == CAPITAL) & inside
    return np.where(name, CAPITAL, code), value, name | (kind == NUMERIC) | (kind == UNIT), (kind == CAPITAL) & ~inside


def window_hashes(code: np.ndarray, words: int) -> np.ndarray:
    """A 64-bit hash of every run of ``words`` template codes."""
    n = max(0, len(code) - words + 1)
    mixed = np.full(n, words, np.uint64)
    for k in range(words):
        mixed = (mixed ^ code[k : k + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def readings(code: np.ndarray, slot: np.ndarray, start: np.ndarray, size: int, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(window hashes, placeholders, windows to use) with sentence starts as ordinary words, then as names.

    The second reading has only windows of full length with a sentence start and enough ordinary
    words: others would match too many texts.
    """
    hashes = window_hashes(code, size)
    yield hashes, slot, np.ones(len(hashes), bool)
    if size == words and len(hashes) and start.any():
        both = slot | start
        starts, ordinary = (np.concatenate(([0], np.cumsum(x))) for x in (start, ~both))
        use = (starts[size:] > starts[:-size]) & (ordinary[size:] - ordinary[:-size] >= min(MIN_ORDINARY, size))
        yield window_hashes(np.where(start, CAPITAL, code), size), both, use


def slot_pattern(value: np.ndarray, slot: np.ndarray) -> str:
    """For each placeholder of a window, which earlier one has the same value."""
    seen: dict[int, int] = {}
    return ",".join(str(seen.setdefault(v, len(seen))) for v in value[slot].tolist())


def matching_windows(hits: list) -> int:
    """How many windows of an item a document holds with one mapping of the item's values to its own.

    A hit has the window's place in the item (``at``) and in the text (``place``), and the values of
    its placeholders in both. Hits equally far apart belong to one passage: if it gives a value two
    meanings, or two values one, it is a different text, and only its verbatim windows count. Passages add up as long
    as they agree, the longest first. A word at a sentence start may be no name, so where it
    disagrees, only its window is left out.
    """
    verbatim, passages = set(), defaultdict(list)
    for hit in hits:
        if list(hit["item_values"]) == list(hit["values"]):
            verbatim.add(hit["at"])
        passages[hit["place"] - hit["at"]].append(hit)
    meaning: dict[int, int] = {}
    source: dict[int, int] = {}

    def agree(pairs) -> bool:
        return all(meaning.get(x, y) == y and source.get(y, x) == x for x, y in pairs)

    def learn(pairs) -> None:
        meaning.update(pairs)
        source.update((y, x) for x, y in pairs)

    found = set()
    for passage in sorted(passages.values(), key=len, reverse=True):
        pairs, maybe = set(), []
        for hit in passage:
            slots = list(zip(hit["item_values"], hit["values"], hit["starts"]))
            pairs.update((x, y) for x, y, start in slots if not start)
            maybe.append((hit["at"], {(x, y) for x, y, start in slots if start}))
        if len(dict(pairs)) == len(pairs) == len({y for _, y in pairs}) and agree(pairs):
            learn(pairs)
            for at, starts in maybe:
                if agree(starts):
                    learn(starts)
                    found.add(at)
    return max(len(verbatim), len(found))


def _item_windows(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for item, text in zip(batch["item_id"], batch["text"]):
            code, value, slot, start = template((text or "").split())
            size = min(words, len(code))
            if size < 3 or slot.all():
                continue
            out = []
            for hashes, slots, use in readings(code, slot, start, size, words):
                for k in np.flatnonzero(use).tolist():
                    values, chosen = value[k : k + size], slots[k : k + size]
                    out.append((item, size, k, int(hashes[k]), slot_pattern(values, chosen), values[chosen], start[k : k + size][chosen]))
            yield pd.DataFrame(out, columns=["item_id", "size", "at", "hash", "pattern", "item_values", "starts"])


def _item_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = {word_value(x.strip(EDGES)) for text in batch["text"] for x in text.split()}
        yield pd.DataFrame({"hash": np.array(sorted(words), np.int64)})


def _marked(hashes: DataFrame) -> np.ndarray:
    """A table of 2^``FILTER_BITS`` bits with those of ``hash`` set."""
    place = F.pmod("hash", F.lit(1 << FILTER_BITS))
    found = hashes.groupBy((place / 32).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))).alias("bits")
    ).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    table[found["word"].to_numpy(int)] = found["bits"].to_numpy(np.int64).astype(np.uint32)
    return table


def item_windows(benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """Template windows of every benchmark item; one shorter than a window is a window of its own.

    Items of fewer than three words, or of placeholders alone, say too little to be found.
    """
    return benchmark.select(F.col("item_id").cast("long"), "text").mapInPandas(
        lambda batches: _item_windows(batches, words), "item_id long, size int, at int, hash long, pattern string, item_values array<long>, starts array<boolean>"
    )


def leaked_items(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage) for every document that holds a benchmark item.

    ``coverage`` is the share of the item's windows found in the document with consistent
    placeholders, at least ``min_coverage``. Null texts, null ids and empty tables match nothing;
    repeated rows count once, and of different texts with one id the best counts; other columns are
    ignored.
    """
    spark = docs.sparkSession
    items = staged(item_windows(benchmark.where("item_id is not null"), words).distinct(), "benchmark-windows")
    # Filters of fixed size (2 MB each) in front of the join: most words and windows end here.
    said = benchmark.where("text is not null").select("text").mapInPandas(_item_words, "hash long")
    sizes = [r["size"] for r in items.select("size").distinct().collect()]
    shared = spark.sparkContext.broadcast((_marked(items), _marked(said), sizes))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked, marked_words, sizes = shared.value
        possible = PossibleWords(marked_words)
        for batch in batches:
            out = []
            for runs, said in possible.stretches(batch["text"], min(sizes, default=words)):
                code, value, slot, start = template(said)
                text, first, begin = np.array(runs).T
                for size in sizes:
                    for hashes, slots, use in readings(code, slot, start, size, words):
                        at = hashes & ((1 << FILTER_BITS) - 1)
                        for k in np.flatnonzero((marked[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool) & use).tolist():
                            run = int(np.searchsorted(begin, k, "right")) - 1
                            values, chosen = value[k : k + size], slots[k : k + size]
                            place = int(first[run] + k - begin[run])
                            out.append((int(text[run]), place, size, int(hashes[k]), slot_pattern(values, chosen), values[chosen]))
            found = pd.DataFrame(out, columns=["row", "place", "size", "hash", "pattern", "values"])
            texts = {k: xxhash.xxh3_64_intdigest(batch["text"].iat[k].encode("utf-8", "replace")) >> 1 for k in set(found["row"])}
            found["doc_id"], found["text_id"] = batch["doc_id"].to_numpy()[found["row"].to_numpy(int)], found["row"].map(texts)
            yield found[["doc_id", "text_id", "place", "size", "hash", "pattern", "values"]]

    hits = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(
        candidates, "doc_id long, text_id long, place int, size int, hash long, pattern string, values array<long>"
    )
    windows = items.groupBy("item_id").agg(F.count_distinct("at").alias("windows"))
    matching = F.pandas_udf(lambda hits: hits.map(matching_windows), "long")
    return (
        hits.join(items, ["size", "hash", "pattern"])
        .groupBy("doc_id", "text_id", "item_id")
        .agg(F.count_distinct("at").alias("found"), F.collect_set(F.struct("at", "place", "item_values", "starts", "values")).alias("hits"))
        .join(windows, "item_id")
        .where(F.col("found") / F.col("windows") >= min_coverage)
        .select("doc_id", "item_id", (matching("hits") / F.col("windows")).alias("coverage"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("coverage"))
        .where((F.col("coverage") >= min_coverage) & (F.col("coverage") > 0))
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that they hold."""
    return leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
