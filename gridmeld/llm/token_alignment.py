"""Alignment of two tokenizers over the same texts, and how common each aligned pair of tokens is.

All tokens of both sides are intervals of bytes. They are sorted by start, with the running maximum
of their ends; where a start reaches that maximum, both sides end a token and a new group begins.
Within a group, every token is linked to those of the other side that overlap it.

Texts are aligned word by word, since neither tokenizer joins characters across the start of a
word: words that occur again take their groups and links from memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer, pre_tokenizers

from gridmeld.session import staged
from gridmeld.sources.tables import read_table

SPACE = "▁"
BYTE_PIECE = 6  # the model format's type of pieces that stand for one byte
REMEMBERED = 200_000
CHARS_AT_ONCE = 1 << 20
LINKS_PER_BLOCK = 2_000_000
UNIT = re.compile(r"[ \t\n]*[^ \t\n]+|[ \t\n]+")
OTHER_SPACE = re.compile(r"[^\S \t\n]")
WORD_START = re.compile(r"(?<=\S)(?=[ \t\n])")
ALIGNED = (
    "id {}, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<long>, times array<int>, block long"
)


def byte_level_alphabet() -> dict[str, int]:
    """The byte of each character in the entries of byte-level vocabularies: visible Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [x for x in range(256) if x not in visible]
    return {chr(x): x for x in visible} | {chr(256 + k): x for k, x in enumerate(hidden)}


def coalesce_intervals(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of each interval: groups break where a start reaches the largest end before it."""
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    breaks = np.zeros(len(start), np.int64)
    breaks[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(start), np.int64)
    group[order] = np.cumsum(breaks)
    return group


def expand(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each range, ``count`` of them, one after another."""
    before = np.cumsum(count) - count
    return np.repeat(first - before, count) + np.arange(int(count.sum()))


class TokenAligner:
    """Aligns a byte-level tokenizer (A, ``tokenizers`` JSON) with a piece model (B, SentencePiece).

    Both encode one space followed by the text. Strings of special tokens are ordinary text.
    """

    def __init__(self, a_path: str, b_path: str):
        self.a = Tokenizer.from_file(a_path)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        model = sentencepiece_model_pb2.ModelProto()
        with open(b_path, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("only piece models that keep the text unchanged can be aligned")
        spec.add_dummy_prefix = False  # the space before the text is already there
        self.b = SentencePieceProcessor(model_proto=model.SerializeToString())

        alphabet = byte_level_alphabet()
        entries = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, k in entries.items():
            known = all(c in alphabet for c in entry)
            self.a_bytes[k] = bytes(alphabet[c] for c in entry) if known else entry.encode()
        self.b_bytes = [
            bytes([int(x.piece[1:-1], 16)]) if x.type == BYTE_PIECE else x.piece.replace(SPACE, " ").encode()
            for x in model.pieces
        ]
        self.a_size = np.array(list(map(len, self.a_bytes)))
        self.b_size = np.array(list(map(len, self.b_bytes)))
        self.names = list(map(str, range(max(len(self.a_bytes), len(self.b_bytes)))))
        self.divisible = (
            isinstance(self.a.pre_tokenizer, pre_tokenizers.ByteLevel)
            and self.a.normalizer is None
            and model.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
            and not any(re.search(rf"[^{SPACE}]{SPACE}|[\t\n]", x.piece) for x in model.pieces)
        )
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.text: list[str | None] = []
        self.counts = np.zeros((0, 4), np.int64)  # tokens of A, of B, groups, links
        self.links = np.zeros(0, np.int64)
        self.link_at = np.zeros(0, np.int64)

    def units(self, text: str) -> list[str]:
        """The text in stretches that both tokenizers encode independently."""
        if not self.divisible:
            return [text]
        return WORD_START.split(text) if OTHER_SPACE.search(text) else UNIT.findall(text)

    def learn(self, units: list[str]) -> None:
        """Align new stretches, all of them on one axis of bytes."""
        a_lists = [x.ids for x in self.a.encode_batch_fast(units, add_special_tokens=False)]
        b_lists = self.b.encode(units, num_threads=1)
        kept = []
        for unit, a, b in zip(units, a_lists, b_lists):
            raw = unit.encode()
            kept.append(b"".join(map(self.a_bytes.__getitem__, a)) == raw == b"".join(map(self.b_bytes.__getitem__, b)))
        a_lists = [x if ok else [] for x, ok in zip(a_lists, kept)]
        b_lists = [x if ok else [] for x, ok in zip(b_lists, kept)]
        a = np.array([i for x in a_lists for i in x], np.int64)
        b = np.array([i for x in b_lists for i in x], np.int64)
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_start, b_start = a_end - self.a_size[a], b_end - self.b_size[b]

        group = coalesce_intervals(np.concatenate((a_start, b_start)), np.concatenate((a_end, b_end)))
        n_groups = int(group.max(initial=-1)) + 1
        a_stop = np.searchsorted(group[: len(a)], np.arange(n_groups), "right").tolist()
        b_stop = np.searchsorted(group[len(a) :], np.arange(n_groups), "right").tolist()
        a_names = list(map(self.names.__getitem__, a.tolist()))
        b_names = list(map(self.names.__getitem__, b.tolist()))
        written = [
            f"{','.join(a_names[i:j])}|{','.join(b_names[k:m])}"
            for i, j, k, m in zip([0, *a_stop], a_stop, [0, *b_stop], b_stop)
        ]
        first = np.searchsorted(b_end, a_start, "right")
        overlaps = np.searchsorted(b_start, a_end, "left") - first
        links = np.repeat(a, overlaps) * len(self.b_bytes) + b[expand(first, overlaps)]

        n_a, n_b = (np.array(list(map(len, x)), np.int64) for x in (a_lists, b_lists))
        last_a = np.cumsum(n_a)
        link_ends = np.concatenate(([0], np.cumsum(overlaps)))[last_a]
        group_ends = np.concatenate(([0], group[: len(a)] + 1))[last_a]
        n_links, n_unit_groups = np.diff(link_ends, prepend=0), np.diff(group_ends, prepend=0)
        for ok, start, stop in zip(kept, (group_ends - n_unit_groups).tolist(), group_ends.tolist()):
            self.text.append(";".join(written[start:stop]) if ok else None)
        self.link_at = np.concatenate((self.link_at, len(self.links) + link_ends - n_links))
        self.links = np.concatenate((self.links, links))
        self.counts = np.concatenate((self.counts, np.stack((n_a, n_b, n_unit_groups, n_links), axis=1)))
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units))))

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Counts, written groups and distinct links, with their times, of each text."""
        parts = [self.units(" " + x) if x else [] for x in texts]
        new = list({u for x in parts for u in x if u not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.forget()
            new = list({u for x in parts for u in x})
        self.learn(new)
        at = [list(map(self.known.__getitem__, x)) for x in parts]
        written = []
        for k, units in enumerate(at):
            groups = list(map(self.text.__getitem__, units))
            if None in groups:  # a stretch that comes back changed: the text has no tokens
                at[k], groups = [], []
            written.append(";".join(groups))
        sizes = np.array(list(map(len, at)), np.int64)
        units = np.array([u for x in at for u in x], np.int64)
        sums = np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(self.counts[units], axis=0)))
        counts = np.diff(sums[np.concatenate(([0], np.cumsum(sizes)))], axis=0)
        links = self.links[expand(self.link_at[units], self.counts[units, 3])]
        span = len(self.a_bytes) * len(self.b_bytes)
        found, times = np.unique(np.repeat(np.arange(len(texts)), counts[:, 3]) * span + links, return_counts=True)
        ends = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * span), pa.int32())
        a, b = np.divmod(found % span, len(self.b_bytes))
        return {
            **{name: pa.array(counts[:, k]) for k, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
            "groups": pa.array(written, pa.string()),
            "links": pa.ListArray.from_arrays(ends, pa.array(a << 32 | b)),
            "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())),
        }


@cache
def token_aligner(a: str, b: str, folder: str | None) -> TokenAligner:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    folder = folder or os.environ["TOKENIZER_DIR"]
    return TokenAligner(os.path.join(folder, a), os.path.join(folder, b))


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``CHARS_AT_ONCE`` bytes of text each."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHARS_AT_ONCE, "right")))
        yield start, stop
        start = stop


def align_tokens(docs: DataFrame, a: str, b: str, folder: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """One row per document with the alignment of tokenizers ``a`` and ``b`` over its whole text.

    * ``id``: the document's id; other columns are ignored, and repeated rows give a row each;
    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of each side, groups, overlapping pairs;
    * ``groups``: the groups in order, as ``a1,a2|b1;a3|b2,b3``;
    * ``links``, ``times``: distinct linked pairs as ``a * 2^32 + b``, and their number in the text;
    * ``block``: a number shared by neighbouring documents of about two million such pairs.

    Null and empty texts, and texts that a tokenizer doesn't give back unchanged, have no tokens.
    ``a`` and ``b`` are files in ``folder`` (by default the one that TOKENIZER_DIR names).
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = token_aligner(a, b, folder)
        block, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for start, stop in _slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                found = aligner.align(part.column(1).to_pylist())
                found["block"] = pa.array(np.full(len(part), block))
                yield pa.RecordBatch.from_pydict({"id": part.column(0), **found})
                filled += len(found["links"].values)
                if filled > LINKS_PER_BLOCK:
                    block, filled = block + 1, 0

    rows = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(align, ALIGNED.format(rows.schema["id"].dataType.simpleString()))


def link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` (stored rows of ``align_tokens``) with two sums over each document's links.

    A pair's count is the number of documents that hold it linked. ``count_sum`` adds the counts of
    all links; ``n_best`` is how many of them have the highest count of their token of ``a``.

    Counts are summed within each block first, and sent back once for each block and pair, so
    that a pair which every document holds costs one row for each block.
    """
    held = staged(
        aligned.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count("*").alias("n")),
        "held-links",
    )
    totals = staged(held.groupBy("link").agg(F.sum("n").alias("total")), "link-totals")
    token = F.shiftright("link", 32).alias("a")
    highest = totals.groupBy(token).agg(F.max("total").alias("highest"))
    judged = totals.withColumn("a", token).join(highest, "a")
    answers = held.select("block", "link").join(judged, "link").select(
        "block", "link", "total", (F.col("total") == F.col("highest")).alias("best")
    )
    kept = [x for x in aligned.columns if x not in ("links", "times", "block")]
    kind = ", ".join(f"{x} {aligned.schema[x].dataType.simpleString()}" for x in kept)

    def look_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        answers = answers.sort_by("link")
        links = docs["links"].combine_chunks()
        times = docs["times"].combine_chunks().flatten().to_numpy()
        at = np.searchsorted(answers["link"].to_numpy(), links.flatten().to_numpy())
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(links).to_numpy())))
        out = docs.select(kept)
        for name, value in (("n_best", answers["best"].to_numpy().astype(np.int64)), ("count_sum", answers["total"].to_numpy())):
            sums = np.concatenate(([0], np.cumsum(value[at] * times)))
            out = out.append_column(name, pa.array(np.diff(sums[ends]).astype(np.int64)))
        return out

    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        look_up, f"{kind}, n_best long, count_sum long"
    )


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the 50k byte-level vocabulary and the 32k piece vocabulary align over every document."""
    aligned = align_tokens(read_table(spark, root, "documents"), "byte_bpe_50k.json", "piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    digested = staged(
        aligned.select("id", "n_a", "n_b", "n_groups", "n_links", digest, "links", "times", "block"), "alignments"
    )
    return link_support(digested).select(
        F.col("id").cast("long").alias("doc_id"),
        "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
    )
