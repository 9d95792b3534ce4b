"""Token alignment against a plain version that cuts whole texts, on made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridmeld.llm import token_alignment
from gridmeld.llm.token_alignment import align_tokens, document_alignments, link_support, token_aligner

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def plain():
    """(n_a, n_b, groups, links) of a text, encoded whole by the unchanged libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, FILES[0]))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, FILES[1]))
    entries = token_aligner(*FILES, None)

    def spans(ids, entry):
        ends = [0]
        for i in ids:
            ends.append(ends[-1] + len(entry[i]))
        return list(zip(ids, ends, ends[1:]))

    def align(text):
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        raw = f" {text}".encode()
        if b"".join(entries.a_bytes[i] for i in a) != raw or b"".join(entries.b_bytes[i] for i in b) != raw:
            return 0, 0, "", Counter()
        a, b = spans(a, entries.a_bytes), spans(b, entries.b_bytes)
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        side = lambda tokens, i, j: ",".join(str(t) for t, _, end in tokens if i < end <= j)
        groups = ";".join(f"{side(a, i, j)}|{side(b, i, j)}" for i, j in zip([0, *cuts], cuts))
        return len(a), len(b), groups, Counter((s, t) for s, i, j in a for t, k, m in b if i < m and k < j)

    return align


def _texts():
    rng = random.Random(7)
    odd = "ab  \t\n\r 　▁é中😀's.1;}\x00\x1c\x85"
    made = ["".join(rng.choice(odd) for _ in range(rng.randint(1, 25))) for _ in range(300)]
    return [None, "", " ", "word", "word", "a longer unbelievable text " * 400, "<|endoftext|> <s> <0x0A>", "x" * 3000, *made]


def test_alignment_and_pair_counts_equal_the_plain_version(spark, plain, monkeypatch):
    monkeypatch.setattr(token_alignment, "LINKS_PER_BLOCK", 500)
    texts = _texts()
    docs = spark.createDataFrame([(k, x, "clash") for k, x in enumerate(texts)], "doc_id LONG, text STRING, links STRING")
    aligned = align_tokens(docs, *FILES)
    want = [plain(x) for x in texts]
    got = {r["id"]: r for r in aligned.collect()}
    assert len(got) == len(texts)
    for k, (n_a, n_b, groups, links) in enumerate(want):
        row = got[k]
        assert (row["n_a"], row["n_b"], row["groups"], row["n_links"]) == (n_a, n_b, groups, links.total()), texts[k]
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert {(x >> 32, x & 0xFFFFFFFF): n for x, n in zip(row["links"], row["times"])} == links

    held = Counter(pair for x in want for pair in x[3])
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    support = {r["id"]: (r["n_best"], r["count_sum"]) for r in link_support(aligned).collect()}
    assert support == {
        k: (sum(n for p, n in x[3].items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in x[3].items()))
        for k, x in enumerate(want)
    }


def test_no_documents_and_repeated_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "same words"), (1, "same words"), (None, "same words")], "doc_id LONG, text STRING")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_alignments(spark, str(tmp_path)).collect()
    assert len(rows) == 3 and len({tuple(r)[1:] for r in rows}) == 1 and rows[0]["count_sum"] == 3 * rows[0]["n_links"]
    empty = tmp_path / "none"
    docs.limit(0).write.parquet(str(empty / "documents.parquet"))
    assert document_alignments(spark, str(empty)).count() == 0
