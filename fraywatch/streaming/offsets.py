"""Which messages earlier micro-batches had, kept as ranges of offsets per topic partition.

Kafka and topic logs deliver each message once, but a topic landed as files may hold copies of a message in several
files.  Offsets of a partition have few gaps, so a few ranges stand for any number of messages.  Each batch writes its
ranges under its own id and reads those of the batch before, so a batch that runs again finds what its first attempt found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraywatch.operators.records import MESSAGE_ID

PART = ["topic", "partition"]
RANGES = "topic string, partition int, first long, last long"
_BLOCK = 1 << 20  # offsets numbered together, so that a busy partition is spread over tasks


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or touch become one."""
    before = Window.partitionBy(*PART).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True)).cast("long")
    marked = ranges.select(*PART, "first", "last", apart.alias("_new"))
    upto = Window.partitionBy(*PART).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumn("_range", F.sum("_new").over(upto)).groupBy(*PART, "_range").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The offsets of ``messages`` as ranges; repeats change nothing."""
    block = F.floor(F.col("offset") / _BLOCK)
    rank = F.dense_rank().over(Window.partitionBy(*PART, block).orderBy("offset"))
    return merge_ranges(messages.select(*PART, "offset", block.alias("_block"), (F.col("offset") - rank).alias("_run"))
                        .groupBy(*PART, "_block", "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
                        .drop("_block", "_run"))


def _before(batch: DataFrame, memory: str, batch_id: int) -> DataFrame | None:
    return batch.sparkSession.read.schema(RANGES).parquet(f"{memory}/batch_id={batch_id - 1}") if batch_id else None


def new_messages(batch: DataFrame, memory: str, batch_id: int) -> DataFrame:
    """The messages of a micro-batch that no earlier one had, each once."""
    once, seen = batch.dropDuplicates(MESSAGE_ID), _before(batch, memory, batch_id)
    if seen is None:
        return once
    seen = seen.select(*[F.col(c).alias(f"_seen_{c}") for c in seen.columns])
    known = (F.col("topic") == F.col("_seen_topic")) & (F.col("partition") == F.col("_seen_partition")) & F.col(
        "offset").between(F.col("_seen_first"), F.col("_seen_last"))
    return once.join(seen, known, "left_anti")


def remember(batch: DataFrame, memory: str, batch_id: int) -> None:
    """Store the ranges of all messages up to this micro-batch."""
    ranges, seen = offset_ranges(batch), _before(batch, memory, batch_id)
    if seen is not None:
        ranges = merge_ranges(ranges.unionByName(seen))
    ranges.coalesce(1).write.mode("overwrite").parquet(f"{memory}/batch_id={batch_id}")
