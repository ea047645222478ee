"""Named jobs over the text tables.  Each takes ``(spark, folder)`` with the tables stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraywatch.llm import (
    filters, language, leaks, mixing, near_duplicates, neighbours, quality, repeats, scoring, sentencepieces, tokens, warc,
)
from fraywatch.session import read_table, work_dir

END_OF_TEXT = 2


def vocabulary_file(name: str) -> bytes:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def tokenizer_json() -> str:
    """The byte-level vocabulary."""
    return vocabulary_file("byte_bpe_50k.json").decode()


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    manifest = warc.write_warc(read_table(spark, root, "pages"), work_dir(spark, "warc"))
    records = warc.read_warc(spark, manifest, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    docs = read_table(spark, root, "documents")
    manifest = tokens.write_tokens(docs, work_dir(spark, "tokens"), tokenizer_json(), END_OF_TEXT)
    return tokens.read_tokens(spark, manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = mixing.with_sizes(read_table(spark, root, "documents").select("doc_id", "source", "text")).drop("text")
    return mixing.mix(docs).select("doc_id", "source", "size", "source_size", "target",
                                   (F.col("size") * F.col("copies")).alias("taken"))


def _held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept out of training: a fixed class of the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents by a classifier that learns from four fifths of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels")
    model = quality.fit_quality(docs, labels.filter(~_held_out(5, 0)))
    scored = quality.score_quality(docs, model).withColumn("held_out", _held_out(5, 0))
    return scored.select("doc_id", "held_out", "score", "predicted")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by a model that learns from two thirds of the marked ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.filter(~_held_out(3, 1)))
    found = language.identify(docs.drop("lang"), model).withColumn("held_out", _held_out(3, 1))
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in 10-word phrases of benchmark items, and the items they come from."""
    phrases = leaks.store_phrases(read_table(spark, root, "benchmark"))
    found = leaks.find_leaks(read_table(spark, root, "documents").select("doc_id", "text"), phrases).drop("text")
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    table = read_table(spark, root, "embeddings")
    return neighbours.nearest(table, table.filter("vec_id % 50 = 0"), k=5)


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents hold."""
    return repeats.without_repeats(read_table(spark, root, "documents"))


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scores = scoring.score_texts(docs, ~_held_out(10, 0)).withColumn("held_out", _held_out(10, 0))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as digests."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = sentencepieces.encode(docs, vocabulary_file("piece_bpe_32k.model"), decoded="decoded")
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "n_differ")


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filters.audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
