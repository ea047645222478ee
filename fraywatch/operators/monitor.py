"""Monitoring tables: recent alerts, running counters, per-camera status and delivery statistics.

Everything is an aggregate keyed by camera or a global top-k, so the data is reduced map-side
before any shuffle; the top-k keeps only the k best rows per partition.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraywatch.operators import images, records
from fraywatch.session import stored


@F.pandas_udf(T.StringType())
def two_decimals(x: pd.Series) -> pd.Series:
    """Text with two decimals, rounded from the exact binary value, halves to even (0.625 → '0.62')."""
    return pd.Series([None if pd.isna(v) else f"{v:.2f}" for v in x], dtype=object)


def recent_alerts(alerts: DataFrame, n: int = 50, threshold: float = 0.6) -> DataFrame:
    """The newest ``n`` alerts at or above ``threshold`` (any label), newest first.

    ``alerts`` are parsed alerts with the message ``timestamp``.  Newest means latest arrival,
    then latest event time, then highest partition and offset.
    """
    order = [F.col("timestamp").desc(), F.col("event_time").desc(), F.col("partition").desc(), F.col("offset").desc()]
    top = alerts.filter(F.col("confidence") >= F.lit(threshold)).orderBy(*order).limit(n)
    return top_rank(top, order).select(
        "rank", F.col("event_time").alias("Time"), F.col("camera_id").alias("Cam"),
        two_decimals("confidence").alias("Conf"))


def top_rank(top: DataFrame, order) -> DataFrame:
    """Number an already limited (small) result in ``order`` from 1."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def stream_counts(frame_records: DataFrame, alerts: DataFrame, threshold: float = 0.6) -> DataFrame:
    """One row: ``frames`` (distinct frame messages whose value decodes) and ``alerts`` at or above ``threshold``."""
    # images become a flag before copies meet, so none is shuffled
    flags = frame_records.select(*records.MESSAGE_ID, images.is_image("value").cast("long").alias("f"))
    frames = records.distinct_messages(flags).select("f", F.lit(0).cast("long").alias("a"))
    hits = alerts.select(F.lit(0).cast("long").alias("f"),
                         (F.col("confidence") >= F.lit(threshold)).cast("long").alias("a"))
    both = frames.unionByName(hits)
    return both.agg(F.coalesce(F.sum("f"), F.lit(0)).alias("frames"), F.coalesce(F.sum("a"), F.lit(0)).alias("alerts"))


def camera_status(frames: DataFrame, alerts: DataFrame, hold_ms: int = 5000, threshold: float = 0.6) -> DataFrame:
    """Per camera with frames: latest frame, latest alert time and ``FIGHT`` or ``Normal``.

    ``frames``: decodable frames (``camera_id, frame_id, ts``); ``alerts``: parsed alerts.  The
    status is ``FIGHT`` when the latest alert at or above ``threshold`` is no older than
    ``hold_ms`` before the latest frame; its confidence is the highest among alerts at that time.
    """
    last = frames.groupBy("camera_id").agg(F.max(F.struct("ts", "frame_id")).alias("_last"))
    hot = (alerts.filter(F.col("confidence") >= F.lit(threshold))
           .groupBy("camera_id").agg(F.max(F.struct("event_time", "confidence")).alias("_alert")))
    j = last.join(hot, "camera_id", "left")
    fight = F.col("_alert.event_time") >= F.col("_last.ts") - F.expr(f"INTERVAL {hold_ms} MILLISECONDS")
    return j.select(
        "camera_id", F.col("_last.frame_id").alias("last_frame_id"), F.col("_last.ts").alias("last_ts"),
        F.col("_alert.event_time").alias("alert_time"),
        F.when(fight, "FIGHT").otherwise("Normal").alias("status"),
        F.when(fight, F.col("_alert.confidence")).alias("confidence"))


def alert_confidence_quantiles(alerts: DataFrame, label: str = "Fight", accuracy: int = 10_000) -> DataFrame:
    """Per camera (null cameras as one group): alert count and approximate p50, p90, p99 of confidence.

    ``percentile_approx`` keeps a bounded sketch per camera and merges sketches map-side, so a busy
    camera costs no more memory than a quiet one; with ``accuracy`` 10,000 the rank error is
    within 1/10,000 of the count.
    """
    fights = alerts.filter(F.col("label") == F.lit(label))
    return fights.groupBy("camera_id").agg(
        F.count("*").alias("n"),
        *[F.percentile_approx("confidence", q, accuracy).alias(name)
          for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))])


def camera_frame_stats(frame_records: DataFrame, lateness_ms: int = 5000) -> DataFrame:
    """Per camera: messages, valid, rejected, repeats, undecodable and late frames, capture range.

    Distinct messages are counted on narrow columns; only the kept copy of each frame is decoded.
    """
    classified = records.classify_frame_messages(frame_records)
    msgs = classified.select(*records.MESSAGE_ID, "camera_id", "reason").dropDuplicates(records.MESSAGE_ID)
    kept = records.parse_frame_records(frame_records)
    late_us = F.unix_micros("record_ts") - F.unix_micros("ts")
    kept_stats = kept.select(
        "camera_id", F.lit(0).alias("messages"), F.lit(1).alias("valid"), F.lit(0).alias("rejected"),
        F.lit(0).alias("valid_messages"), (~images.is_image("payload")).cast("int").alias("undecodable"),
        (late_us > F.lit(lateness_ms * 1000)).cast("int").alias("late"), F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"))
    msg_stats = msgs.select(
        "camera_id", F.lit(1).alias("messages"), F.lit(0).alias("valid"),
        F.col("reason").isNotNull().cast("int").alias("rejected"),
        F.col("reason").isNull().cast("int").alias("valid_messages"),
        F.lit(0).alias("undecodable"), F.lit(0).alias("late"),
        F.lit(None).cast("timestamp").alias("first_ts"), F.lit(None).cast("timestamp").alias("last_ts"))
    both = msg_stats.unionByName(kept_stats)
    out = both.groupBy("camera_id").agg(
        F.sum("messages").cast("long").alias("messages"), F.sum("valid").cast("long").alias("valid"),
        F.sum("rejected").cast("long").alias("rejected"),
        # a valid message that is not the kept copy of its frame is a repeat
        (F.sum("valid_messages") - F.sum("valid")).cast("long").alias("repeats"),
        F.sum("undecodable").cast("long").alias("undecodable"), F.sum("late").cast("long").alias("late"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return out


def alert_delivery_delay(alerts: DataFrame) -> DataFrame:
    """Per camera (null cameras as one group): alerts and the delay from event to arrival on the
    topic, in milliseconds, as minimum, mean and maximum.

    ``alerts`` are parsed alerts with the message ``timestamp``; the delay is the message time less
    the event time.  Alerts with the default event time 0 (none given) are left out.
    """
    delay = (F.unix_micros("timestamp") - F.col("event_time_ms") * 1000) / 1000.0
    timed = alerts.filter(F.col("event_time_ms") != 0).select("camera_id", delay.alias("d"))
    return timed.groupBy("camera_id").agg(F.count("*").alias("alerts"), F.min("d").alias("min_ms"),
                                          F.avg("d").alias("avg_ms"), F.max("d").alias("max_ms"))


def camera_outages(frames: DataFrame, limit_ms: int = 5000) -> DataFrame:
    """When each camera stopped sending frames for more than ``limit_ms``, and when it resumed.

    ``frames`` needs ``camera_id`` and ``ts``; order of arrival and equal times change nothing.  A camera that is silent
    at the end (its last frame is more than ``limit_ms`` older than the newest of all) has no ``resumed`` and ``silent_ms``.

    Frames within one slot of ``limit_ms`` have no outage between them, so each slot is reduced to its first and last
    frame before the slots of a camera are put in order.
    """
    limit = limit_ms * 1000
    us = F.unix_micros("ts")
    slots = stored(frames.groupBy("camera_id", F.floor(us / limit).alias("slot")).agg(
        F.min(us).alias("first"), F.max(us).alias("last")), "camera-slots")
    newest = slots.agg(F.max("last")).first()[0]
    after = F.lead("first").over(Window.partitionBy("camera_id").orderBy("slot"))
    gaps = slots.select("camera_id", "last", after.alias("next")).filter(
        F.coalesce("next", F.lit(newest)) - F.col("last") > limit)
    return gaps.select("camera_id", F.timestamp_micros("last").alias("stopped"), F.timestamp_micros("next").alias("resumed"),
                       F.floor((F.col("next") - F.col("last")) / 1000).alias("silent_ms"))
