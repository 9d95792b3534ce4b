"""Token counts of whole texts, exactly as a byte-level BPE tokenizer gives them.

Long texts are encoded in parts. At each planned cut, two overlapping stretches are encoded with
offsets; the cut moves to a token boundary that both share and that no context can undo: a place
where white space follows another character. Where the overlap has none, it is widened.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from gridmeld.sources.tables import read_table

PART_CHARS = 1 << 15
OVERLAP_CHARS = 256
REMEMBERED = 300_000
UNIT = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
OTHER_SPACE = re.compile(r"[^\S \t\r\n]")
STABLE = re.compile(r"(?<=\S)(?=[ \t\r\n])")


class TokenCounter:
    """Counts tokens with the tokenizer of a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.divisible = (
            isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
            and self.tokenizer.normalizer is None
            and not any(x.lstrip or x.rstrip or x.single_word or re.search(r"\s", x.content) for x in added)
        )

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(x.ids) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Words are encoded once and remembered, since a byte-level
        tokenizer never joins characters across a stable boundary."""
        if not self.divisible:
            return self._encode(texts)
        units = [[x] if OTHER_SPACE.search(x) else UNIT.findall(x) for x in texts]
        out = []
        for parts in units:
            new = list({x for x in parts if x not in self.known})
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = list(set(parts))
            self.known.update(zip(new, self._encode(new)))
            out.append(sum(map(self.known.__getitem__, parts)))
        return out

    def _boundaries(self, text: str, start: int, stop: int) -> set[int]:
        spans = self.tokenizer.encode(text[start:stop], add_special_tokens=False).offsets
        return {start + a for a, _ in spans}

    def cut_near(self, text: str, at: int) -> int:
        """The first stable token boundary from ``at`` on that both overlapping encodings share."""
        overlap = OVERLAP_CHARS
        while at + overlap < len(text):
            stop = at + overlap
            both = self._boundaries(text, max(0, at - overlap), stop) & self._boundaries(text, at, stop)
            stable = (m.start() for m in STABLE.finditer(text, at + 1, stop))
            found = next((x for x in stable if x in both), None)
            if found is not None:
                return found
            overlap *= 2
        return len(text)

    def parts(self, text: str, size: int = PART_CHARS) -> Iterator[str]:
        """Consecutive parts of the text whose token counts add up to the whole text's."""
        start = 0
        while start < len(text):
            far = start + size
            stop = self.cut_near(text, far) if self.divisible and far < len(text) else len(text)
            yield text[start:stop]
            start = stop


@cache
def token_counter(name: str, folder: str | None) -> TokenCounter:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenCounter(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def count_tokens(docs: DataFrame, tokenizer: str, folder: str | None = None, limit: int = 1024) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is a file in ``folder`` (by default the one that TOKENIZER_DIR names on each
    executor). Null texts count as empty. Texts above ``PART_CHARS`` characters are cut into parts
    that are spread over the cluster. Other columns are ignored.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                for k, part in enumerate(token_counter(tokenizer, folder).parts(text)):
                    yield pd.DataFrame({"row": [row], "part": [k], "text": [part]})

    count = F.pandas_udf(
        lambda texts: pd.Series(token_counter(tokenizer, folder).count(texts.tolist()), dtype="int64"), "long"
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = rows.where(F.char_length("text") <= PART_CHARS).select("doc_id", n_bytes, count("text").alias("n_tokens"))
    row = F.struct(F.monotonically_increasing_id().alias("row"), "doc_id", n_bytes)
    long = rows.where(F.char_length("text") > PART_CHARS).select(row.alias("row"), "text")
    kind = long.schema["row"].dataType.simpleString()
    counted = (
        long.withColumn("row", F.to_json("row", {"ignoreNullFields": "false"}))
        .mapInPandas(cut, "row string, part int, text string")
        .repartition("row", "part")
        .select("row", count("text").alias("n"))
        .groupBy("row")
        .agg(F.sum("n").alias("n_tokens"))
        .select(F.from_json("row", kind).alias("row"), "n_tokens")
        .select("row.doc_id", "row.n_bytes", "n_tokens")
    )
    return short.union(counted).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document under the 50k byte-level BPE vocabulary."""
    return count_tokens(read_table(spark, root, "documents"), "byte_bpe_50k.json")
