"""Jobs that chain the detector and the alert consumer over topics of their own.

Each takes a session and the folder with the landed tables.  Topics between the parts are logs (see
:mod:`fraywatch.sources.topic_log`) in a new folder under ``spark.checkpoint.dir``; with Kafka, the same jobs run on its topics.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraywatch.operators import highlights, images, records, sequences
from fraywatch.plans import frames as frame_plans
from fraywatch.plans import videos
from fraywatch.plans.streams import INTENSITY_HEAD, decodable_frames_index
from fraywatch.session import read_table, ship_package, stored, work_dir
from fraywatch.sources import sinks, topic_log, topics
from fraywatch.sources.models import load_head
from fraywatch.streaming import jobs


def _part(source: str, work: str, name: str, **extra) -> jobs.Run:
    return jobs.Run(source=source, out=f"{work}/{name}", checkpoint=f"{work}/{name}-checkpoint", available_now=True, extra=extra)


def _rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a job wrote to ``path``; no rows if it wrote nothing."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def replay_detect_roundtrip(spark: SparkSession, root: str, fps: float = 10.0) -> DataFrame:
    """Replay the labelled clips as cameras, let the detector read them from the topic, and compare its alerts with the labels.

    One row per readable clip: ``sequences``, the highest P(Fight) among them as ``peak``, ``predicted`` (1 if the clip raised
    an alert) and ``accuracy`` (1 if that is the label).  A last row without path has the mean accuracy.
    """
    work = work_dir(spark, "replay_detect_roundtrip")
    timed = sequences.retime_frames(videos.explode_frames(spark, root), fps, videos.REPLAY_START)
    images_out = timed.select(F.col("path").alias("camera_id"), "ts", F.expr("uuid()").alias("frame_id"), images.encode_rgb(
        F.col("pixels"), F.col("height"), F.col("width")).alias("value"))
    # a clip's frames leave one task in order, so the topic keeps them in capture order
    topic_log.publish(records.to_frame_records(images_out, record_time="ts"), f"{work}/frames", "replay", "raw-frames")
    detector = _part(f"log:{work}/frames", work, "detector", scores=True)
    head = load_head(read_table(spark, root, "model_tensors"), INTENSITY_HEAD)
    jobs.detect_fights_stream(spark, detector, head, flush=True)

    peaks = _rows(spark, detector.path("scores"), "camera_id string, p_fight double").groupBy("camera_id").agg(
        F.max("p_fight").alias("peak"))
    alerts = topics.read_alerts(spark, f"log:{detector.path('alert_topic')}")
    raised = records.parse_alert_records(alerts).select("camera_id").distinct().withColumn("raised", F.lit(1))
    clips = videos.readable_with_content(spark, root).select(F.col("path").alias("camera_id"), "label", "n_frames")
    rows = clips.join(peaks, "camera_id", "left").join(raised, "camera_id", "left")
    rows = stored(rows.select(
        F.col("camera_id").alias("path"), F.col("label").cast("int").alias("label"),
        F.greatest(F.col("n_frames") - 15, F.lit(0)).cast("long").alias("sequences"), "peak",
        F.coalesce("raised", F.lit(0)).alias("predicted")).withColumn(
        "accuracy", (F.col("label") == F.col("predicted")).cast("double")), "replay-scores")
    return rows.unionByName(rows.agg(F.avg("accuracy").alias("accuracy")), allowMissingColumns=True)


def frames_to_highlights(spark: SparkSession, root: str) -> DataFrame:
    """The whole system on the landed frames: the detector publishes alerts, the consumer stores a highlight for each."""
    ship_package(spark)
    work = work_dir(spark, "frames_to_highlights")
    detector = _part(f"{root}/frame_records.parquet", work, "detector")
    jobs.detect_fights_stream(spark, detector, load_head(read_table(spark, root, "model_tensors"), INTENSITY_HEAD), flush=True)
    consumer = _part(f"log:{detector.path('alert_topic')}", work, "consumer")
    jobs.handle_alerts_stream(spark, consumer, decodable_frames_index(spark, root, f"{work}/frames_index"))
    return highlights_with_frames(spark, consumer)


def highlights_with_frames(spark: SparkSession, consumer: jobs.Run) -> DataFrame:
    """The documents that an alert consumer stored, each with the number of frames of its clip."""
    docs = _rows(spark, consumer.path("highlights"), "partition int, offset long, camera_id string, event_time timestamp, "
                                                     "timestamp long, label string, confidence double, clip_path string")
    clips = _rows(spark, consumer.path("clips"), "partition int, offset long, frame_ids array<string>")
    counts = clips.select("partition", "offset", F.size("frame_ids").alias("n"))
    return docs.join(counts, ["partition", "offset"], "left").select(
        "camera_id", "event_time", "timestamp", "label", "confidence", "clip_path", F.coalesce("n", F.lit(0)).alias("n_frames"))


def publish_missed(spark: SparkSession, expected: DataFrame, published: DataFrame, topic: str, table: str) -> DataFrame:
    """Publish the alerts of ``expected`` that ``published`` lacks to the log ``topic``, append them to ``table``, and return them.

    The topic decides what is missing and is written last, so a run that failed can be repeated: rows that are in the
    table already aren't appended again.
    """
    missed = stored(records.missed_alerts(expected, published), "missed-alerts")
    known = _rows(spark, table, "camera_id string, event_time timestamp, probability float").select("camera_id", "event_time").distinct()
    new = stored(missed.join(known, ["camera_id", "event_time"], "left_anti"), "missed-alerts")
    sinks.write_alert_table(new, path=table)
    if not missed.isEmpty():
        topic_log.publish(records.to_alert_records(missed), topic, f"missed-{uuid.uuid4().hex}", "fight-events")
    return missed


def backfill_missed_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that the detector raises over all landed frames but the alert topic lacks; they are published."""
    work = work_dir(spark, "backfill_missed_alerts")
    expected = frame_plans.detect_fights_batch(spark, root)
    return publish_missed(spark, expected, read_table(spark, root, "alert_records"), f"{work}/alert_topic", f"{work}/alert_table")


def fight_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each camera's Fight alerts merged into incidents, with one highlight per incident.

    The frames of each highlight are stored under its path, and the documents in the highlight store.
    """
    work = work_dir(spark, "fight_incidents")
    alerts = records.filter_alerts(records.parse_alert_records(read_table(spark, root, "alert_records")))
    incidents = stored(highlights.fight_incidents(alerts), "incidents")
    ok = frame_plans.probed_frames(spark, root).filter("error IS NULL").select("camera_id", "frame_id", "ts")
    highlights.incident_frames(incidents, ok).write.parquet(f"{work}/clips")
    clips = spark.read.parquet(f"{work}/clips").groupBy("camera_id", "started").agg(
        F.count("*").alias("n_frames"), F.first("clip_path").alias("clip_path"))
    docs = incidents.join(clips, ["camera_id", "started"], "left").select(
        "camera_id", "started", "ended", "alerts", "confidence", F.coalesce("n_frames", F.lit(0)).alias("n_frames"), "clip_path")
    sinks.write_highlights(docs, f"{work}/highlights")
    return spark.read.parquet(f"{work}/highlights")
