"""SentencePiece encoding against the library.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from fraywatch.llm import sentencepieces
from fraywatch.llm.piece_cache import PieceCache

DOCS = "doc_id long, text string, _text string, ids string"


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = [None, "", " ", "  ", "a ", " a", "▁", "▁ ▁ x", " ▁", "\n\n", "a\0b", "<s></s><0x0A>", "é" * 500, "漢字かな交じり文" * 60,
           "🎉 x‍🎉", " " * 400 + "x", "the " * 400_000, "ab" * 300_000]
    return odd + ["".join(rng.choice("ab ▁\n中é🎉then") for _ in range(rng.randrange(80))) for _ in range(1500)]


def test_ids_and_texts_are_the_library_s(spark, model, texts):
    library = SentencePieceProcessor(model_proto=model)
    df = spark.createDataFrame([(i, t, "x", "clash") for i, t in enumerate(texts)], DOCS).repartition(3)
    encoded = sentencepieces.encode(df, model, decoded="back")
    assert encoded.columns == ["doc_id", "_text", "ids", "n_tokens", "n_differ", "back"]
    rows = encoded.collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        assert (r["n_tokens"], r["n_differ"], r["back"]) == (len(want), 0, library.decode(want))
    back = sentencepieces.decode(encoded.select("doc_id", "ids"), model)
    assert {r["doc_id"]: r["text"] for r in back.collect()} == {r["doc_id"]: r["back"] for r in rows}
    assert sentencepieces.encode(df.limit(0), model).count() == 0


def test_ids_in_any_order_decode_like_the_library(spark, model):
    library, rng = SentencePieceProcessor(model_proto=model), random.Random(5)
    lists = [[rng.randrange(3, 300) for _ in range(rng.randrange(12))] for _ in range(400)]
    df = spark.createDataFrame([(i, np.array(x, "<u4").tobytes()) for i, x in enumerate(lists)], "doc_id long, ids binary")
    for r in sentencepieces.decode(df, model).collect():
        assert r["text"] == library.decode(lists[r["doc_id"]])


def test_a_full_cache_starts_anew():
    cache = PieceCache(max_bytes=400)
    asked = []

    def encode(at):
        asked.append(len(at))
        return np.full(len(at), 2), np.repeat(at, 2)

    for _ in range(5):
        pieces = np.arange(30, dtype=np.uint64)[::-1].repeat(2)
        ids, offsets = cache.take(pieces, encode)
        assert ids.tolist() == np.repeat(np.arange(0, 60, 2), 4).tolist() and offsets.tolist() == list(range(0, 121, 2))
        assert cache.nbytes < 2000
    assert asked == [30] * 5
