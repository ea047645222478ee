"""Named jobs over the landed topics: each takes a session and the folder holding the tables.

The folder holds ``frame_records``, ``alert_records``, ``video_files`` and ``model_tensors`` as
Parquet.  Each job returns a lazily planned DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraywatch.operators import highlights, records
from fraywatch.session import read_table


def frame_topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "frame_records")


def alert_topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_records")


def parse_frame_records(spark: SparkSession, root: str) -> DataFrame:
    """Validated frames keyed by camera and frame id, capture time from the headers."""
    return records.parse_frame_records(frame_topic(spark, root))


def frame_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Frame messages that are not kept, each with the first reason that applies."""
    return records.frame_rejects(frame_topic(spark, root))


def late_frames(spark: SparkSession, root: str) -> DataFrame:
    """Valid frames that reached the topic more than 5 s after capture."""
    return records.late_frames(records.parse_frame_records(frame_topic(spark, root)).drop("payload"))


def parse_alert_records(spark: SparkSession, root: str) -> DataFrame:
    """Alert messages parsed into camera, event time, label and confidence."""
    return records.parse_alert_records(alert_topic(spark, root))


def alert_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Alert messages that cannot be processed, with the original value and a reason."""
    return records.alert_dead_letters(alert_topic(spark, root))


def filter_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed alerts labelled Fight with confidence at least 0.6 (single precision)."""
    alerts = records.parse_alert_records(alert_topic(spark, root))
    return (records.filter_alerts(alerts, "Fight", 0.6)
            .select("partition", "offset", "camera_id", "event_time", "confidence"))


def plan_highlights(spark: SparkSession, root: str) -> DataFrame:
    """A 4-second highlight plan per parsed alert: start, duration and clip path."""
    return highlights.plan_highlights(records.parse_alert_records(alert_topic(spark, root)))
