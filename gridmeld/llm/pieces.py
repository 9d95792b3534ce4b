"""SentencePiece encoding and decoding, by the rule that the model was trained for.

Models trained by merges are encoded by their merges. No piece crosses into the next word, so a
long document is cut where words begin, and its parts are encoded independently.

Unigram models take the segmentation with the best sum of piece scores. Scores add up, so the best
path over a text is a product of matrices in the max-plus semiring. A long document is cut into chunks of fixed length. Each chunk yields a matrix: for every
number of characters that a piece from the chunk before reaches into it, and every number by which
its own last piece reaches into the next, the best score. The matrices combine associatively into
the best state at every cut, after which all chunks are traced back independently.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from gridmeld.session import staged
from gridmeld.sources.tables import read_table

SPACE = "▁"
CHUNK_CHARS = 1 << 15
REMEMBERED = 200_000
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6  # piece types of the model format
UNKNOWN_PENALTY = 10.0
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a unigram model."""

    def __init__(self, model: sentencepiece_model_pb2.ModelProto):
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("only models that keep the text unchanged can be decoded exactly")
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.scores: dict[str, tuple[float, int] | None] = {}
        self.bytes: dict[int, int] = {}
        self.unknown = 0
        self.text: list[bytes] = []
        for k, piece in enumerate(model.pieces):
            self.text.append(piece.piece.replace(SPACE, " ").encode() if piece.type in (NORMAL, USER_DEFINED) else b"")
            if piece.type in (NORMAL, USER_DEFINED):
                if SPACE in piece.piece.lstrip(SPACE):
                    raise ValueError("pieces may not span words")
                for n in range(1, len(piece.piece)):
                    self.scores.setdefault(piece.piece[:n], None)
                self.scores[piece.piece] = (piece.score, k)
            elif piece.type == BYTE:
                self.bytes[int(piece.piece[1:-1], 16)] = k
                self.text[k] = bytes([int(piece.piece[1:-1], 16)])
            elif piece.type == UNKNOWN:
                self.unknown = k
        known = [x for x in self.scores.values() if x]
        self.unknown_score = min(x[0] for x in known) - UNKNOWN_PENALTY
        self.reach = max(map(len, self.scores))
        self.known: dict[str, tuple[float, tuple[int, ...]]] = {}

    def spaced(self, text: str | None) -> str:
        return self.prefix + text.replace(" ", SPACE) if text else ""

    def paths(self, text: str, start: int, stop: int) -> tuple[list[float], list[tuple[int, int]]]:
        """From ``start``, the best score of reaching each position by pieces that begin before
        ``stop``, and each position's last piece as (its start, its id). Ties keep the longer piece."""
        best = [-np.inf] * (len(text) + 1)
        last = [(-1, -1)] * (len(text) + 1)
        best[start] = 0.0
        for i in range(start, stop):
            score = best[i]
            if score == -np.inf:
                continue
            for j in range(i + 1, min(i + self.reach, len(text)) + 1):
                piece = text[i:j]
                found = self.scores.get(piece, self)
                if found is self:
                    if j == i + 1 and score + self.unknown_score > best[j]:
                        best[j], last[j] = score + self.unknown_score, (i, -1)
                    break
                if found is None:
                    if j == i + 1 and score + self.unknown_score > best[j]:
                        best[j], last[j] = score + self.unknown_score, (i, -1)
                elif score + found[0] > best[j]:
                    best[j], last[j] = score + found[0], (i, found[1])
        return best, last

    def trace(self, text: str, start: int, stop: int, end: int) -> tuple[float, tuple[int, ...]]:
        """Score and ids of the best path from ``start`` to ``end`` by pieces beginning before ``stop``."""
        best, last = self.paths(text, start, stop)
        ids, at = [], end
        while at > start:
            before, piece = last[at]
            if piece >= 0:
                ids.append(piece)
            elif self.bytes:
                ids += [self.bytes[x] for x in reversed(text[before:at].encode("utf-8", "replace"))]
            else:
                ids.append(self.unknown)
            at = before
        return best[end], tuple(reversed(ids))

    def unit(self, text: str) -> tuple[float, tuple[int, ...]]:
        """Best path over one word with its leading spaces; no piece crosses into the next word."""
        found = self.known.get(text)
        if found is None:
            found = self.trace(text, 0, len(text), len(text))
            if len(text) <= 64:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[text] = found
        return found

    def encode(self, spaced: str) -> np.ndarray:
        return np.fromiter(chain.from_iterable(self.unit(x)[1] for x in UNIT.findall(spaced)), np.int32)

    def chunks(self, text: str, size: int) -> Iterator[tuple[str, int]]:
        """The text in chunks of ``size`` characters, each with what its last piece may reach, and its own length."""
        for at in range(0, len(text), size):
            yield text[at : at + size + self.reach - 1], min(size, len(text) - at)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[len(self.prefix) :]

    def _words(self, text: str, size: int) -> tuple[int, int]:
        """The first and last place inside the chunk where a word begins; 0, 0 without any."""
        first = WORD_START.search(text[:size])
        if not first:
            return 0, 0
        last = size
        while not (text[last - 1] == SPACE and text[last - 2] != SPACE):
            last -= 1
        return first.start(), last - 1

    def transfer(self, text: str, size: int) -> np.ndarray:
        """The chunk's matrix: entry [i, j] is the best score from i characters into the chunk to
        j characters past its end. ``text`` is the chunk of ``size`` characters and what follows."""
        out = np.full((self.reach, self.reach), -np.inf)
        first, last = self._words(text, size)
        if not first:
            for i in range(min(self.reach, size)):
                ends = self.paths(text, i, size)[0][size : size + self.reach]
                out[i, : len(ends)] = ends
            for i in range(size, self.reach):
                out[i, i - size] = 0.0
            return out
        middle = sum(self.unit(x)[0] for x in UNIT.findall(text[first:last]))
        ends = self.paths(text[last:], 0, size - last)[0][size - last : size - last + self.reach]
        for i in range(min(self.reach, first + 1)):
            out[i, : len(ends)] = self.paths(text[:first], i, first)[0][first] + middle + np.array(ends)
        return out

    def encode_chunk(self, text: str, size: int, enter: int, leave: int) -> np.ndarray:
        """Ids of the pieces that begin in the chunk, between two known states."""
        if enter >= size:
            return np.zeros(0, np.int32)
        first, last = self._words(text, size)
        if not first:
            return np.array(self.trace(text, enter, size, size + leave)[1], np.int32)
        tail = text[last:]
        return np.concatenate((
            np.array(self.trace(text[:first], enter, first, first)[1], np.int32),
            self.encode(text[first:last]),
            np.array(self.trace(tail, 0, size - last, size - last + leave)[1], np.int32),
        ))


class MergeCodec(PieceCodec):
    """Encodes with the merges of the model. Its chunks end where a word begins, so that no piece
    reaches into the next one and a cut has only one state."""

    def __init__(self, model: sentencepiece_model_pb2.ModelProto):
        super().__init__(model)
        self.reach = 1
        bare = sentencepiece_model_pb2.ModelProto()
        bare.CopyFrom(model)
        bare.normalizer_spec.add_dummy_prefix = False  # ``spaced`` adds it, once for a text of many chunks
        self.merges = SentencePieceProcessor(model_proto=bare.SerializeToString())

    def encode(self, spaced: str) -> np.ndarray:
        return np.array(self.merges.encode(spaced), np.int32)

    def chunks(self, text: str, size: int) -> Iterator[tuple[str, int]]:
        at = 0
        while at < len(text):
            found = WORD_START.search(text, at + size)
            end = found.start() if found else len(text)
            yield text[at:end], end - at
            at = end

    def transfer(self, text: str, size: int) -> np.ndarray:
        return np.zeros((1, 1))

    def encode_chunk(self, text: str, size: int, enter: int, leave: int) -> np.ndarray:
        return self.encode(text)


@cache
def piece_codec(name: str, folder: str | None) -> PieceCodec:
    """The codec for a SentencePiece model file."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        model.ParseFromString(file.read())
    unigram = model.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    return PieceCodec(model) if unigram else MergeCodec(model)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two matrices where addition is the maximum and multiplication the sum."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def states_at_cuts(matrices: list[np.ndarray]) -> list[int]:
    """The best state before each chunk and after the last, from state 0 to state 0."""
    before = [np.where(np.arange(len(matrices[0])) == 0, 0.0, -np.inf)[None, :]]
    for m in matrices:
        before.append(max_plus(before[-1], m))
    states = [0]
    for m, reached in zip(reversed(matrices), reversed(before[:-1])):
        states.append(int(np.argmax(reached[0] + m[:, states[-1]])))
    return states[::-1]


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*values, np.zeros(0, np.int32)]).astype(np.int32))


def encode_documents(docs: DataFrame, model: str, folder: str | None = None, chunk: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with ``piece_ids`` (ARRAY<INT>) and ``decodes`` (whether they decode to the text).

    ``model`` is a file in ``folder`` (by default the one that TOKENIZER_DIR names on each
    executor). Null and empty texts have no pieces. A text that itself holds the space mark U+2581
    decodes to spaces there, so ``decodes`` is false. Columns of the two names are replaced.
    """
    docs = docs.drop("piece_ids", "decodes")
    kind = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model, folder)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = part.column("text").to_pylist()
                ids = [codec.encode(codec.spaced(x)) for x in texts]
                same = pa.array([codec.decode(x) == (t or "") for x, t in zip(ids, texts)])
                yield pa.RecordBatch.from_arrays([*part.columns, _lists(ids), same], [*part.schema.names, "piece_ids", "decodes"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(model, folder)
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                for k, (part, size) in enumerate(codec.chunks(codec.spaced(text), chunk)):
                    yield pd.DataFrame({"row": [row], "k": [k], "size": [size], "part": [part]})

    def transfer(part: pd.Series, size: pd.Series) -> pd.Series:
        codec = piece_codec(model, folder)
        return pd.Series([codec.transfer(x, n).astype("<f8").tobytes() for x, n in zip(part, size)])

    def scan(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("k")
        reach = piece_codec(model, folder).reach
        states = states_at_cuts([np.frombuffer(x, "<f8").reshape(reach, reach) for x in chunks["matrix"]])
        return pd.DataFrame({"row": chunks["row"], "k": chunks["k"], "enter": states[:-1], "leave": states[1:]})

    def trace(part: pd.Series, size: pd.Series, enter: pd.Series, leave: pd.Series) -> pd.Series:
        codec = piece_codec(model, folder)
        return pd.Series([codec.encode_chunk(*x) for x in zip(part, size, enter, leave)])

    def decoded(ids: pd.Series) -> pd.Series:
        return pd.Series([piece_codec(model, folder).decode(x) for x in ids])

    length = F.char_length(F.coalesce("text", F.lit("")))
    short = docs.where(length <= chunk).mapInArrow(whole, f"{kind}, piece_ids array<int>, decodes boolean")
    long = staged(docs.where(length > chunk).select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "long-texts")
    chunks = staged(long.select("row", "doc.text").mapInPandas(cut, "row long, k int, size int, part string").repartition("row", "k"), "text-chunks")
    matrices = chunks.select("row", "k", F.pandas_udf(transfer, "binary")("part", "size").alias("matrix"))
    states = matrices.groupBy("row").applyInPandas(scan, "row long, k int, enter int, leave int")
    traced = chunks.join(states, ["row", "k"]).select(
        "row", F.struct("k", F.pandas_udf(trace, "array<int>")("part", "size", "enter", "leave").alias("ids")).alias("part")
    )
    ids = traced.groupBy("row").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    ids = ids.select("row", F.flatten("parts.ids").alias("piece_ids"))
    same = F.pandas_udf(decoded, "string")("piece_ids") == F.col("doc.text")
    return short.union(long.join(ids, "row").select("doc.*", "piece_ids", same.alias("decodes")))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's piece ids under the 32k piece vocabulary, decoded again as a check."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs, "piece_bpe_32k.model").select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "decodes", "piece_ids"
    )
