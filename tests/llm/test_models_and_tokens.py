"""Models judged on held-out documents, and tokenizers against their libraries."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from gridmeld.llm import language_id, lm_score, pieces, quality, token_counts
from gridmeld.sources.tables import read_table
from tests.conftest import data_dir


def test_languages_of_held_out_documents(spark):
    root = data_dir("sf0.01")
    known = read_table(spark, root, "documents").select("doc_id", "lang")
    rows = language_id.document_languages(spark, root).join(known, "doc_id").where("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id LONG, text STRING")
    empty = language_id.fit_language_model(spark.createDataFrame([], "text STRING, lang STRING"))
    assert {tuple(r) for r in language_id.identify_languages(odd, empty).collect()} == {(k, "und", 0.0) for k in (1, 2, 3)}


def test_more_languages_than_a_block_holds(spark, monkeypatch):
    def scores(size):
        monkeypatch.setattr(language_id, "BLOCK_LANGUAGES", size)
        model = language_id.fit_language_model(labelled)
        found = language_id.identify_languages(docs, model).collect()
        return model.blocks, {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found}

    rng = np.random.default_rng(3)
    words = ["".join(chr(0x61 + c) for c in rng.integers(0, 26, 9)) for _ in range(600)]
    labelled = spark.createDataFrame([(f"{x} " * 5, f"l{k:03}") for k, x in enumerate(words)] + [("tie " * 9, "a"), ("tie " * 9, "b")], "text STRING, lang STRING")
    texts = [*words[::97], "tie " * 9, "", None, "long " * 300_000]
    docs = spark.createDataFrame([(k, x, 1) for k, x in enumerate([*texts, texts[0]])], "doc_id LONG, text STRING, score INT")
    blocks, many = scores(250)
    one, plain = scores(10_000)
    assert (blocks, one) == (3, 1) and many[0] == many[len(texts)]
    assert [many[k][0] for k in range(len(texts) - 1)] == [*[f"l{k:03}" for k in range(0, 600, 97)], "a", "und", "und"]
    assert {k: x for k, (x, _) in many.items()} == {k: x for k, (x, _) in plain.items()}
    assert np.allclose([x for _, x in many.values()], [plain[k][1] for k in many])


def test_words_outside_the_labelled_sample_have_vectors(spark, monkeypatch):
    monkeypatch.setattr(quality, "PARTS_TO_DRIVER", 1)
    docs = spark.createDataFrame([(k, x) for k, x in enumerate(["some good text", "some bad text", "unlabelled zebra words", None, ""])], "doc_id LONG, text STRING")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id LONG, quality INT")
    model = quality.fit_quality_model(docs.repartition(4), labels)
    index, (left, zebra, right) = quality.index_vectors(), quality.word_buckets("unlabelled zebra words")
    around = index[left] + index[right]
    assert np.allclose(model.words[zebra], around / max(np.linalg.norm(around), 1e-9), atol=1e-6)


def test_quality_of_held_out_documents(spark):
    root = data_dir("sf0.01")
    rows = quality.document_quality(spark, root).join(read_table(spark, root, "labels"), "doc_id").where("held_out").collect()
    assert np.mean([r["quality"] == r["predicted"] for r in rows]) > 0.9
    docs = read_table(spark, root, "documents").limit(3)
    model = quality.fit_quality_model(docs, read_table(spark, root, "labels").limit(0))
    assert {r["quality_score"] for r in quality.score_quality(docs, model).collect()} == {0.5}


def test_probabilities_equal_the_formula(spark):
    texts = ["The cat sat", "the cat ran", "a dog", None, "", "the unseen cat", "the cat"]
    rows = [(k, x, k not in (5, 6)) for k, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, training BOOLEAN")
    split = [(x or "").lower().split() + ["\n"] for x in texts]
    words = Counter(w for x in split[:5] for w in x)
    pairs = Counter(p for x in split[:5] for p in zip(["\n", *x], x))
    n, v = sum(words.values()), len(words)
    weights = {}
    for r in sorted(lm_score.score_documents(docs).collect(), key=lambda r: r["doc_id"]):
        x = split[r["doc_id"]]
        single = [(words[w] + 0.5) / (n + 0.5 * (v + 1)) for w in x]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(x), sum(w in words for w in x), n)
        assert math.isclose(r["base_score"], sum(map(math.log10, single)))
        # An end token alone tells the weight of its context class, which longer texts then share.
        if len(x) == 1:
            ratio = pairs["\n", "\n"] / words["\n"] / single[0]
            weights[3] = (10 ** r["score"] / single[0] - 1) / (ratio - 1)
        assert r["score"] <= 0
    assert 0 <= weights[3] <= 1
    assert lm_score.score_documents(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def unigram_folder(tmp_path_factory):
    """The piece vocabulary as a unigram model."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    folder = tmp_path_factory.mktemp("pieces")
    (folder / "unigram.model").write_bytes(model.SerializeToString())
    return str(folder)


@pytest.fixture(scope="module")
def codec(unigram_folder):
    return pieces.piece_codec("unigram.model", unigram_folder)


def _score(codec, ids) -> float:
    by_id = {k: score for score, k in filter(None, codec.scores.values())}
    return sum(by_id.get(int(k), 0.0) for k in ids)


@pytest.mark.parametrize("chunk", [300, pieces.CHUNK_CHARS])
def test_merged_pieces_equal_the_library(spark, chunk):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir("sf0.001"), "documents").select("text").limit(20)
    odd = ["The weather", "  two  spaces  ", " ", "a" * 100 + " ", "漢字é\n\n 😀\t" * 20, "", None]
    docs = docs.union(spark.createDataFrame([(x,) for x in odd], "text STRING"))
    rows = pieces.encode_documents(docs, "piece_bpe_32k.model", chunk=chunk).collect()
    assert len(rows) == docs.count() and all(r["decodes"] for r in rows)
    assert all(r["piece_ids"] == library.encode(r["text"] or "") for r in rows)


def test_pieces_score_at_least_as_high_as_the_library(codec, unigram_folder):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(unigram_folder, "unigram.model"))
    for text in ("the heated station", "Où est la gare ?", "in an onion", "a  b\nc"):
        ids = codec.encode(codec.spaced(text))
        assert codec.decode(ids) == text and _score(codec, ids) >= _score(codec, library.encode(text))


def test_chunks_encode_like_the_whole(codec):
    rng = random.Random(5)
    for n in range(150):
        text = "".join(rng.choice(["a", "the", "in", "ation", " ", "  ", "é", "漢", "\n"]) for _ in range(rng.randint(1, 90)))
        spaced, size = codec.spaced(text.replace(" ", "") if n % 3 else text), rng.choice([3, 7, 20])
        parts = [(spaced[k : k + min(size, len(spaced) - k) + codec.reach - 1], min(size, len(spaced) - k)) for k in range(0, len(spaced), size)]
        states = pieces.states_at_cuts([codec.transfer(*x) for x in parts])
        ids = np.concatenate([codec.encode_chunk(*x, a, b) for x, a, b in zip(parts, states, states[1:])] + [np.zeros(0, int)])
        assert _score(codec, ids) == _score(codec, codec.encode(spaced))


def test_long_texts_decode_and_count_exactly(spark, unigram_folder):
    texts = ["word and other words. " * 60, "x" * 700, "a b \n\n c<|endoftext|>d " * 30, "", None, "漢字" * 300, "short"]
    docs = spark.createDataFrame([(k, x, "a") for k, x in enumerate(texts)], "doc_id LONG, text STRING, piece_ids STRING")
    for model, folder in (("piece_bpe_32k.model", None), ("unigram.model", unigram_folder)):
        rows = pieces.encode_documents(docs, model, folder, chunk=64).collect()
        assert len(rows) == len(texts) and all(r["decodes"] for r in rows)
    counter = token_counts.token_counter("byte_bpe_50k.json", None)
    want = {k: counter._encode([x or ""])[0] for k, x in enumerate(texts)}
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, "byte_bpe_50k.json").collect()} == want
    for k, text in enumerate(texts):
        parts = list(counter.parts(text or "", 50))
        assert "".join(parts) == (text or "") and sum(counter.count(parts)) == want[k]
