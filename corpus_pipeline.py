"""Corpus pipeline: from raw documents to token files for training.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the stage before kept.  Between
stages the documents are written as Parquet, so a failure repeats one stage at most.  All stages but the last
return the columns of ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraywatch.llm import language, leaks, mixing, near_duplicates, queries, tokens
from fraywatch.session import read_table, ship_package, stored, work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _prepare(spark: SparkSession) -> None:
    """Ship the package, and pass documents to Python in smaller batches than the default: whole texts are wide rows."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4000")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those in no language that the marked documents teach."""
    _prepare(spark)
    docs = docs.select(COLUMNS)
    return language.identify(docs, language.fit_languages(docs), "text").filter("NOT rejected").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; those without an id all stay."""
    _prepare(spark)
    docs = docs.select(COLUMNS)
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = groups.filter("doc_id = component_id").select("doc_id").distinct()
    named = docs.filter("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(COLUMNS).unionByName(docs.filter("doc_id IS NULL"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark phrases out of the texts; a document with no other word goes."""
    _prepare(spark)
    phrases = leaks.store_phrases(read_table(spark, folder, "benchmark"))
    found = leaks.find_leaks(docs.select(COLUMNS), phrases, "text", cleaned="cleaned")
    hit = F.col("n_hit") > 0
    found = found.filter("n_hit = 0 OR n_hit < n_words")
    return found.withColumns({"text": F.when(hit, F.col("cleaned")).otherwise(F.col("text")),
                              "n_chars": F.when(hit, F.length("cleaned")).otherwise(F.col("n_chars"))}).select(
        [F.col(c).cast(docs.schema[c].dataType).alias(c) for c in COLUMNS])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, from not at all to three times."""
    _prepare(spark)
    mixed = mixing.mix(mixing.with_sizes(docs.select(COLUMNS)))
    return mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write all texts as token files and list the documents in them."""
    _prepare(spark)
    manifest = tokens.write_tokens(docs, work_dir(spark, "tokens"), queries.tokenizer_json(), queries.END_OF_TEXT)
    return tokens.read_tokens(spark, manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", remove_benchmark_text),
    ("mix", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
