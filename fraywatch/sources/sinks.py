"""Writers for the topics, the alert table, the highlight store and the dead-letter output.

A target is ``{"format": ..., "options": {...}}`` for a real connector (``kafka``, ``jdbc``, a
document store) or a plain folder path, where Parquet stands in with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraywatch.operators import records


def _write(df: DataFrame, target, mode: str = "append") -> None:
    if isinstance(target, dict):
        df.write.format(target["format"]).options(**target.get("options", {})).mode(mode).save()
    else:
        df.write.mode(mode).parquet(target)


def write_frames(frames: DataFrame, target, topic: str = "raw-frames") -> None:
    """Publish frames (``camera_id, ts, frame_id, value``) keyed by camera, each camera's records in
    capture order within its partition.  Kafka producer settings (acks, idempotence, compression,
    in-flight requests) travel as ``kafka.*`` options of the target."""
    ordered = frames.repartition("camera_id").sortWithinPartitions("camera_id", "ts")
    _write(records.to_frame_records(ordered, topic=topic), target)


def write_alert_topic(alerts: DataFrame, target) -> None:
    """Publish alerts: key = camera id, value = JSON of camera, ISO event time, label, confidence."""
    _write(records.to_alert_records(alerts), target)


def write_alert_table(alerts: DataFrame, url: str | None = None, table: str = "fight_events",
                      properties: dict | None = None, path: str | None = None) -> None:
    """Append ``camera_id, event_time, probability`` (the confidence) to the alert table, over JDBC
    when ``url`` is given (the caller supplies credentials in ``properties``), else to ``path``."""
    rows = alerts.select("camera_id", "event_time", F.col("confidence").alias("probability"))
    if url:
        rows.write.jdbc(url, table, mode="append", properties=properties or {})
    else:
        rows.write.mode("append").parquet(path)


def write_highlights(docs: DataFrame, target) -> None:
    """Insert one highlight document per alert into the highlight store (or a folder)."""
    _write(docs, target)


def route_dead_letters(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split alert messages into (usable alerts, dead letters with the original value and a reason)."""
    parsed = records.classify_alert_messages(records.distinct_messages(messages))
    ok = parsed.filter(F.col("reason").isNull()).drop("reason", "value")
    dead = parsed.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
    return ok, dead
