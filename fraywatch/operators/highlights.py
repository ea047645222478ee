"""Highlights: plan a clip around every alert, cut it out of the frames table, build its document.

The cut is a range join: each alert needs the frames of its camera in ``[t - before, t + after)``.
Frames and alerts are both bucketed by camera and by a fixed time slot, an alert is replicated
into the slots its range touches (at most a handful), and the join is an equi-join on
``(camera, slot)`` followed by the exact range filter.  No alert is ever paired with the whole
history of its camera, so a camera holding a large share of all frames does not become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def plan_highlights(alerts: DataFrame, before_s: int = 2, after_s: int = 2, origin_ms=None) -> DataFrame:
    """Start offset (text, 3 decimals), duration and output path of each alert's clip.

    ``start = max(0, t/1000 - before)`` where ``t`` is the event time in epoch ms, less
    ``origin_ms`` (a column or number: where the camera's recording starts) when given.  The
    duration is ``before + after`` even when the start is clamped at 0.  The path is
    ``highlights/<camera>_<t>.mp4``; a null camera is written ``None``.
    """
    t = F.col("event_time_ms")
    offset_ms = t if origin_ms is None else t - (origin_ms if not isinstance(origin_ms, (int, float)) else F.lit(origin_ms))
    start_ms = F.greatest(F.lit(0).cast("bigint"), offset_ms - F.lit(before_s * 1000))
    start_s = (start_ms.cast("decimal(23,0)") / F.lit(1000)).cast("decimal(23,3)").cast("string")
    path = F.concat(F.lit("highlights/"), F.coalesce(F.col("camera_id"), F.lit("None")), F.lit("_"),
                    t.cast("string"), F.lit(".mp4"))
    return alerts.select("partition", "offset", "camera_id", start_s.alias("start_s"),
                         F.lit(before_s + after_s).alias("duration_s"), path.alias("clip_path"))


def cut_clips(alerts: DataFrame, frames: DataFrame, before_ms: int = 2000, after_ms: int = 2000,
              slot_ms: int = 60_000) -> DataFrame:
    """Each alert's clip: the ids of its camera's frames with ts in ``[t - before, t + after)``.

    ``alerts`` needs ``partition, offset, camera_id, event_time``; ``frames`` needs
    ``camera_id, frame_id, ts``.  Returns ``partition, offset, camera_id, n_frames, frame_ids``
    with ids ordered by ``(ts, frame_id)``; alerts without frames get 0 and an empty list.
    Alerts are identified by ``(partition, offset)``.
    """
    a = alerts.select("partition", "offset", "camera_id", F.unix_micros("event_time").alias("t_us"))
    cuttable = a.filter(F.col("camera_id").isNotNull() & (F.col("camera_id") != "") & F.col("t_us").isNotNull())
    # an event at the very end of the accepted times has a clip that ends there
    lo = F.coalesce(F.try_subtract("t_us", F.lit(before_ms * 1000).cast("bigint")), F.lit(-(1 << 63)))
    hi = F.coalesce(F.try_add("t_us", F.lit(after_ms * 1000).cast("bigint")), F.lit((1 << 63) - 1))
    slot_us = slot_ms * 1000
    a_slots = cuttable.withColumn("slot", F.explode(F.sequence(F.floor(lo / slot_us), F.floor((hi - 1) / slot_us))))
    f = frames.select(F.col("camera_id").alias("f_camera"), "frame_id", F.unix_micros("ts").alias("f_us"))
    f = f.withColumn("f_slot", F.floor(F.col("f_us") / slot_us))
    hits = (a_slots.join(f, (a_slots.camera_id == f.f_camera) & (a_slots.slot == f.f_slot))
            .filter((F.col("f_us") >= lo) & (F.col("f_us") < hi))
            .groupBy("partition", "offset")
            .agg(F.sort_array(F.collect_list(F.struct("f_us", "frame_id"))).alias("hits")))
    out = a.join(hits, ["partition", "offset"], "left")
    ids = F.coalesce(F.transform("hits", lambda h: h["frame_id"]), F.array().cast("array<string>"))
    return out.select("partition", "offset", "camera_id", F.size(ids).cast("int").alias("n_frames"),
                      ids.alias("frame_ids"))


def highlight_docs(alerts: DataFrame, clips: DataFrame, plans: DataFrame) -> DataFrame:
    """One document per alert; ``clip_path`` is null when the cut found no frame."""
    c = clips.select("partition", "offset", "n_frames")
    p = plans.select("partition", "offset", "clip_path")
    return (alerts.join(c, ["partition", "offset"], "left").join(p, ["partition", "offset"], "left")
            .select("partition", "offset", "camera_id", "event_time",
                    F.col("event_time_ms").alias("timestamp"), "label", "confidence",
                    F.when(F.col("n_frames") > 0, F.col("clip_path")).alias("clip_path")))


def fight_incidents(alerts: DataFrame, join_ms: int = 4000) -> DataFrame:
    """Merge each camera's alerts into incidents: consecutive alerts at most ``join_ms`` apart belong together.

    One row per incident: ``camera_id, started, ended, alerts`` (distinct event times) and ``confidence`` (the highest).  Alerts
    without a camera (null or empty) are left out.  Alerts within a slot of ``join_ms`` always belong together, so each
    slot is reduced to one row before a camera's slots are put in order.
    """
    us, join = F.unix_micros("event_time"), join_ms * 1000
    times = alerts.filter("camera_id <> '' AND event_time IS NOT NULL").groupBy("camera_id", us.alias("us")).agg(
        F.max("confidence").alias("confidence"))
    slots = times.groupBy("camera_id", F.floor(F.col("us") / join).alias("slot")).agg(
        F.min("us").alias("first"), F.max("us").alias("last"), F.count("*").alias("n"), F.max("confidence").alias("confidence"))
    by_camera = Window.partitionBy("camera_id").orderBy("slot")
    before = F.lag("last").over(by_camera)
    apart = F.coalesce(F.try_subtract("first", before) > join, before.isNotNull())  # no number holds the longest gaps
    runs = slots.withColumn("new", apart.cast("int")).withColumn("incident", F.sum("new").over(by_camera))
    merged = runs.groupBy("camera_id", "incident").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("alerts"), F.max("confidence").alias("confidence"))
    return merged.select("camera_id", F.timestamp_micros("first").alias("started"), F.timestamp_micros("last").alias("ended"),
                         "alerts", "confidence")


def incident_frames(incidents: DataFrame, frames: DataFrame, margin_ms: int = 2000, slot_ms: int = 60_000) -> DataFrame:
    """``clip_path, camera_id, started, frame_id, ts`` of every frame from ``margin_ms`` before an incident to as long after it.

    Frames and incidents meet by camera and minute, so neither a busy camera nor a long incident becomes one task.
    """
    margin, slot = F.lit(margin_ms * 1000).cast("long"), lambda us: F.floor(F.col(us) / (slot_ms * 1000))
    path = F.concat(F.lit("highlights/"), "camera_id", F.lit("_"), F.unix_millis("started").cast("string"), F.lit(".mp4"))
    wanted = incidents.select(
        "camera_id", "started", path.alias("clip_path"),
        F.coalesce(F.try_subtract(F.unix_micros("started"), margin), F.lit(-(1 << 63))).alias("from"),
        F.coalesce(F.try_add(F.unix_micros("ended"), margin), F.lit((1 << 63) - 1)).alias("to"))
    wanted = wanted.withColumn("slot", F.explode(F.sequence(slot("from"), slot("to"))))
    found = frames.select("camera_id", "frame_id", "ts", F.unix_micros("ts").alias("us")).withColumn("slot", slot("us"))
    return found.join(wanted, ["camera_id", "slot"]).filter("us >= `from` AND us < `to`").select("clip_path", "camera_id", "started", "frame_id", "ts")
