"""Readers for the frame and alert topics, as tables or as streams.

A live deployment reads Kafka (``format='kafka'``, headers included); landed topics and tests read
Parquet files with the same columns, and ``log:<folder>`` names a :mod:`fraywatch.sources.topic_log`.  Either way the result has the Kafka source's schema, so the
operators downstream do not know which one they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fraywatch import schemas
from fraywatch.sources import topic_log


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not os.path.isdir(path):
        # one landed file: stream the folder, restricted to that file name
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_topic(spark: SparkSession, source: str, schema, *, stream: bool = False, kafka_options: dict | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic from Kafka (``kafka_options`` given), from a log (``log:<folder>``) or from landed Parquet at ``source``."""
    if kafka_options is not None:
        opts = {"subscribe": source, "includeHeaders": "true", **kafka_options}
        reader = spark.readStream if stream else spark.read
        return reader.format("kafka").options(**opts).load().select(*[f.name for f in schema.fields])
    if source.startswith(topic_log.PREFIX):
        return topic_log.read(spark, source.removeprefix(topic_log.PREFIX), schema, stream, max_files_per_trigger)
    if stream:
        return _file_stream(spark, source, schema, max_files_per_trigger)
    return spark.read.schema(schema).parquet(source)


def _kafka(kw: dict, start: str | None, max_per_batch: int | None) -> dict:
    opts = kw.get("kafka_options")
    if opts is not None and kw.get("stream"):
        opts = dict(opts)
        if start is not None:
            opts.setdefault("startingOffsets", start)
        if max_per_batch is not None:
            opts.setdefault("maxOffsetsPerTrigger", str(max_per_batch))
        kw = {**kw, "kafka_options": opts}
    return kw


def read_frames(spark: SparkSession, source: str, start: str | None = "latest", max_per_batch: int | None = None,
                **kw) -> DataFrame:
    """The frame topic: key = camera id, value = encoded image, headers ``ts`` and ``frame_id``.

    On Kafka, ``start`` sets the starting offsets (the detector starts at the latest) and
    ``max_per_batch`` caps the records per micro-batch.
    """
    return read_topic(spark, source, schemas.FRAME_TOPIC, **_kafka(kw, start, max_per_batch))


def read_alerts(spark: SparkSession, source: str, start: str | None = "earliest", max_per_batch: int | None = 500,
                **kw) -> DataFrame:
    """The alert topic: key = camera id, value = JSON alert.

    On Kafka the consumer starts at the earliest offset and takes at most ``max_per_batch`` records
    per micro-batch; the monitor passes ``start='latest'``.
    """
    return read_topic(spark, source, schemas.ALERT_TOPIC, **_kafka(kw, start, max_per_batch))
