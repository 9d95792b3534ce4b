"""Language-model scores of documents by deleted interpolation of word and word-pair frequencies.

P(word | previous) = w * c(previous, word) / c(previous) + (1 - w) * P(word). The weight ``w`` depends
on how frequent the previous word is, and is learned by expectation-maximisation on deleted counts:
every training word is predicted from all the others, as if it had been held out.

Documents are dealt to blocks of bounded size. A block sends each of its distinct words and pairs
once, packed into arrays, to the task that adds up that part of the vocabulary, and gets back what
other blocks have counted. So the vocabulary may outgrow any machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeld.llm.folds import in_fold
from gridmeld.session import staged
from gridmeld.sources.tables import read_table

BLOCK_CHARS = 1 << 23
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))  # no word holds a line end
CONTEXTS = 24  # classes of the previous word's count, by powers of two
BIN_WIDTH = 0.05  # of the natural logarithm of the ratio between the two estimates


def pack(counts: np.ndarray) -> bytes:
    """Compressed counts: most are 0 or 1."""
    return zstandard.compress(counts.astype("<i8").tobytes(), 1)


def unpack(counts: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(counts), "<i8")


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


_hashes = _Hashes()


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the text's words, A-Z in lower case, and of the end token."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    out = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    return np.append(out, END)


class Block:
    """The distinct words and word pairs of some documents, with their counts in the training ones."""

    def __init__(self, docs: pd.DataFrame, parts: int):
        texts = [tokens(x) for x in docs["text"]]
        self.lengths = np.array([len(x) for x in texts], np.int64)
        words = np.concatenate(texts)
        before = np.concatenate(([END], words[:-1]))
        pairs = before * np.uint64(0x9E3779B97F4A7C15) + words
        pairs = (pairs ^ pairs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        pairs ^= pairs >> np.uint64(32)
        self.training = np.repeat(docs["training"].to_numpy(bool), self.lengths)
        self.grams = []
        for hashes in (words, pairs):
            distinct, place = np.unique(hashes, return_inverse=True)
            counts = np.bincount(place, self.training, len(distinct)).astype(np.int64)
            part = (distinct % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            self.grams.append((distinct, place, counts, order, ends))

    def sent(self, part: int) -> list[bytes]:
        """Words and pairs of one part of the vocabulary: the upper six bytes of each hash, and the counts."""
        out = []
        for distinct, _, counts, order, ends in self.grams:
            at = order[ends[part] : ends[part + 1]]
            upper = (distinct[at] >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
            out += [upper.tobytes(), pack(counts[at])]
        return out

    def totals(self, received: pd.DataFrame) -> list[np.ndarray]:
        """Counts of all blocks for every token's word and pair."""
        out = []
        for (_, place, counts, order, ends), column in zip(self.grams, ("words", "pairs")):
            total = counts.copy()
            for part, more in zip(received["part"], received[column]):
                total[order[ends[part] : ends[part + 1]]] += unpack(more)
            out.append(total[place])
        return out


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up one part of the vocabulary and tell each block what the others have counted."""
    out = {"block": rows["block"], "part": rows["part"]}
    n_words = n_distinct = 0
    for name in ("words", "pairs"):
        keys = [np.frombuffer(x, np.uint8).reshape(-1, 6) for x in rows[name]]
        sizes = np.cumsum([0, *map(len, keys)])
        wide = np.zeros((sizes[-1], 8), np.uint8)
        wide[:, :6] = np.concatenate(keys)
        counts = np.concatenate([unpack(x) for x in rows[f"{name}_n"]])
        distinct, place = np.unique(wide.view("<u8").ravel(), return_inverse=True)
        total = np.bincount(place, counts, len(distinct)).astype(np.int64)
        others = total[place] - counts
        out[name] = [pack(others[a:b]) for a, b in zip(sizes[:-1], sizes[1:])]
        if name == "words":
            n_words, n_distinct = int(total.sum()), int((total > 0).sum())
    totals = pd.DataFrame({"block": [-1], "part": [0], "words": [b""], "pairs": [b""], "n": n_words, "v": n_distinct})
    return pd.concat([pd.DataFrame(out).assign(n=0, v=0), totals])


def context_class(count: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else 1 more than the binary logarithm of its count, up to a last class."""
    return np.minimum(np.frexp(np.maximum(count, 0).astype(float))[1], CONTEXTS - 1).astype(np.uint8)


def _ratio(pair: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The pair estimate over the word estimate, but for the factor that is the same for all."""
    return np.where(before > 0, pair / np.maximum(before, 1), 0.0) / (word + 0.5)


BLOCK_SCHEMA = (
    "n long, v long, doc_id array<long>, held_out array<boolean>, n_tokens array<long>, n_known array<long>, "
    "base array<double>, contexts binary, ratios binary, deleted array<struct<context:int,bin:int,n:long,ratio:double>>"
)


def _measure(docs: pd.DataFrame, received: pd.DataFrame, parts: int) -> pd.DataFrame:
    """What scoring needs of a block's tokens, and a histogram of the deleted estimates."""
    row = dict.fromkeys(("doc_id", "held_out", "n_tokens", "n_known", "base", "deleted"), [])
    row |= {"n": int(received["n"].sum()), "v": int(received["v"].sum()), "contexts": b"", "ratios": b""}
    if len(docs):
        block = Block(docs, parts)
        word, pair = block.totals(received)
        starts = np.cumsum(block.lengths) - block.lengths
        before = np.concatenate((word[block.lengths[0] - 1 : block.lengths[0]], word[:-1]))  # the end token opens a text
        kept = block.training
        less = _ratio(pair[kept] - 1, before[kept] - 1, word[kept] - 1)
        logs = np.floor(np.log(np.maximum(less, 1e-300)) / BIN_WIDTH).astype(np.int64)
        cells, place = np.unique(context_class(before[kept] - 1).astype(np.int64) << 32 | logs + (1 << 20), return_inverse=True)
        n, ratio = np.bincount(place, minlength=len(cells)), np.bincount(place, less, len(cells))
        row |= {
            "doc_id": docs["doc_id"].tolist(),
            "held_out": (~docs["training"].astype(bool)).tolist(),
            "n_tokens": block.lengths.tolist(),
            "n_known": np.add.reduceat((word > 0).astype(np.int64), starts).tolist(),
            "base": np.add.reduceat(np.log10(word + 0.5), starts).tolist(),
            "contexts": context_class(before).tobytes(),
            "ratios": _ratio(pair, before, word).astype("<f4").tobytes(),
            "deleted": [
                {"context": int(c >> 32), "bin": int(c & 0xFFFFFFFF), "n": int(k), "ratio": float(r)} for c, k, r in zip(cells, n, ratio)
            ],
        }
    return pd.DataFrame([row])


def learn_weights(deleted: pd.DataFrame, scale: float, rounds: int = 200) -> np.ndarray:
    """Each context class's weight of the pair estimate, by expectation-maximisation."""
    weights = np.zeros(CONTEXTS)
    for context, cells in deleted.groupby("context"):
        if context:
            n, ratio, w = cells["n"].to_numpy(float), (cells["ratio"] / cells["n"]).to_numpy(float) * scale, 0.5
            for _ in range(rounds):
                w = float((n * w * ratio / (1 - w + w * ratio)).sum() / n.sum())
                w = min(max(w, 1e-9), 1 - 1e-9)
            weights[int(context)] = w
    return weights


def score_documents(docs: DataFrame, training: str = "training") -> DataFrame:
    """Log10 probabilities of whole texts under a model learned from the rows where ``training`` is true.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end token), ``n_known`` (of those,
    seen in training), ``train_tokens``, ``base_score`` (single words only) and ``score``. Null texts
    count as empty. Repeated rows are scored, and learned from, each on its own.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    chars = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n_blocks = math.ceil((chars + 1) / BLOCK_CHARS)
    parts = max(8, n_blocks)
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int"))

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows, parts)
        sent = [[rows["block"].iloc[0], k, *block.sent(k)] for k in range(parts)]
        return pd.DataFrame(sent, columns=["block", "part", "words", "words_n", "pairs", "pairs_n"])

    sent = blocks.groupBy("block").applyInPandas(
        send, "block int, part int, words binary, words_n binary, pairs binary, pairs_n binary"
    )
    merged = sent.groupBy("part").applyInPandas(_merge, "block int, part int, words binary, pairs binary, n long, v long")
    measured = staged(
        blocks.groupBy("block")
        .cogroup(merged.groupBy("block"))
        .applyInPandas(lambda rows, received: _measure(rows, received, parts), BLOCK_SCHEMA),
        "lm-blocks",
    )
    n, v = measured.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()
    scale = n + 0.5 * (v + 1)
    deleted = (
        measured.select(F.explode("deleted").alias("x"))
        .groupBy("x.context", "x.bin")
        .agg(F.sum("x.n").alias("n"), F.sum("x.ratio").alias("ratio"))
    )
    weights = learn_weights(deleted.toPandas(), scale)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                if len(row.doc_id):
                    w = weights[np.frombuffer(row.contexts, np.uint8)]
                    gain = np.log10(1 - w + w * np.frombuffer(row.ratios, "<f4").astype(float) * scale)
                    n_tokens = np.asarray(row.n_tokens)
                    base = np.asarray(row.base) - n_tokens * math.log10(scale)
                    yield pd.DataFrame({
                        "doc_id": row.doc_id, "held_out": row.held_out, "n_tokens": n_tokens, "n_known": row.n_known,
                        "train_tokens": n, "base_score": base,
                        "score": base + np.add.reduceat(gain, np.cumsum(n_tokens) - n_tokens),
                    })

    return measured.select("doc_id", "held_out", "n_tokens", "n_known", "base", "contexts", "ratios").mapInPandas(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of them."""
    return score_documents(read_table(spark, root, "documents").withColumn("training", ~in_fold("doc_id", 5)))
