"""Each pipeline stage on stored documents, with a few more that are made up for the tests."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = " ".join(f"question{i}" for i in range(14))  # a benchmark item that no stored document holds
ADDED = 10_000_000


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(out + "/benchmark.parquet")
    return out


@pytest.fixture(scope="module")
def stored_docs(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))


def _with(spark, docs, texts):
    """``docs`` and made-up texts, with ids from ADDED on and a column that no stage may trip over."""
    rows = [(ADDED + i, t, None, "made up", len(t or "")) for i, t in enumerate(texts)]
    return docs.unionByName(spark.createDataFrame(rows, SCHEMA)).withColumn("rows", F.lit(1))


def _run(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == pipeline.COLUMNS
    return out.collect()


def test_language_stage_drops_only_texts_without_a_language(spark, stored_docs, folder):
    rows = _run(pipeline.keep_known_languages, spark, _with(spark, stored_docs, [None, "", "12 34 !?"]), folder)
    readable = {r.doc_id for r in stored_docs.collect() if r.text and re.search(r"[^\W\d_]", r.text)}
    assert {r.doc_id for r in rows} == readable


def test_duplicate_stage_keeps_the_first_of_each_group(spark, stored_docs, folder):
    long = max((r for r in stored_docs.collect() if r.text), key=lambda r: len(r.text.split()))
    copies = [long.text, long.text + " end", "words that no other text has at all", None]
    before = {r.doc_id for r in _run(pipeline.drop_near_duplicates, spark, stored_docs, folder)}
    after = {r.doc_id for r in _run(pipeline.drop_near_duplicates, spark, _with(spark, stored_docs, copies), folder)}
    assert after == before | {ADDED + 2, ADDED + 3}


def test_benchmark_stage_cuts_phrases_and_leaves_clean_texts(spark, stored_docs, folder):
    texts = ["Before it. " + ITEM.upper() + " After it.", ITEM, " ".join(ITEM.split()[:9]), None, "clean"]
    rows = {r.doc_id: r for r in _run(pipeline.remove_benchmark_text, spark, _with(spark, stored_docs, texts), folder)}
    clean = {r.doc_id: r for r in stored_docs.collect()}
    assert all(rows[i] == r for i, r in clean.items())
    assert set(rows) - set(clean) == {ADDED + i for i in (0, 2, 3, 4)}
    cut = rows[ADDED]
    assert "question" not in cut.text.lower() and cut.text.startswith("Before it.") and cut.text.endswith("After it.")
    assert cut.n_chars == len(cut.text) and rows[ADDED + 2].text == texts[2] and rows[ADDED + 3].text is None


def test_mix_stage_repeats_whole_documents(spark, stored_docs, folder):
    rows = _run(pipeline.mix_sources, spark, stored_docs, folder)
    given = {r.doc_id: r for r in stored_docs.collect()}
    taken = [r.doc_id for r in rows]
    assert all(r == given[r.doc_id] for r in rows) and max(map(taken.count, set(taken))) <= 3
    words = lambda docs: sum(len(re.findall(r"[^ \t-\r]+", r.text or "")) for r in docs)
    assert words(rows) == pytest.approx(words(given.values()), rel=0.02)


def test_token_stage_lists_every_document(spark, stored_docs, folder):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = _with(spark, stored_docs.limit(50), [None, "", "twice"]).select(pipeline.COLUMNS)
    docs = docs.unionByName(docs.filter("text = 'twice'"))  # the mix repeats documents
    got = sorted(pipeline.write_token_files(spark, docs, folder).collect(), key=lambda r: (r.start, r.doc_id))
    start, want = 0, []
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want
