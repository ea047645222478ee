"""Named streaming jobs run as bounded replays of the landed topics.

Each function starts the streaming job over ``<root>/frame_records.parquet`` (and
``alert_records.parquet``) read as a stream, runs it until the available input is consumed
(``availableNow``), closes the input where the job needs an end-of-input flush, and returns the
job's output table.  The job's checkpoint and outputs live in a new folder under
``spark.checkpoint.dir``.  Live deployments call :mod:`fraywatch.streaming.jobs` directly with a
Kafka source and a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraywatch.operators import images, records
from fraywatch.session import read_table, ship_package, work_dir
from fraywatch.sources.models import DenseHead, load_head
from fraywatch.streaming import jobs

INTENSITY_HEAD = "intensity_head"
ALERTS = "camera_id string, frame_id string, event_time timestamp, label string, confidence float"


def _run(spark: SparkSession, root: str, job: str, table: str = "frame_records") -> jobs.Run:
    ship_package(spark)
    work = work_dir(spark, job)
    return jobs.Run(source=os.path.join(root, f"{table}.parquet"), out=f"{work}/out", checkpoint=f"{work}/checkpoint",
                    available_now=True)


def sliding_sequences_stream(spark: SparkSession, root: str) -> DataFrame:
    """16-frame sequences formed from the frame topic read as a stream, late frames dropped."""
    run = _run(spark, root, "sliding_sequences_stream")
    jobs.sliding_sequences_stream(spark, run, flush=True)
    return spark.read.parquet(run.path("sequences")).select("camera_id", "frame_id", "event_time", "frame_ids")


def detect_with_head(spark: SparkSession, root: str, job: str, head: DenseHead, features: str = "intensity") -> DataFrame:
    """Run the streaming detector with ``head`` over the landed frames; returns the alerts it published."""
    run = _run(spark, root, job)
    jobs.detect_fights_stream(spark, run, head, flush=True, features=features)
    return _batches(spark, run.path("alerts"), ALERTS)


def detect_fights_intensity(spark: SparkSession, root: str) -> DataFrame:
    """The streaming detector with the stored intensity head; returns the alerts it published."""
    head = load_head(read_table(spark, root, "model_tensors"), INTENSITY_HEAD)
    return detect_with_head(spark, root, "detect_fights_intensity", head)


def detect_fights(spark: SparkSession, root: str) -> DataFrame:
    """The detector as deployed: gray 64 × 64 frames → gradient histograms → 16-frame sequences →
    the stored ``hog_head`` on the sequence mean → Fight alerts to the alert topic and table."""
    head = load_head(read_table(spark, root, "model_tensors"), "hog_head")
    return detect_with_head(spark, root, "detect_fights", head, features="hog")


def ingest_frame_stream(spark: SparkSession, root: str) -> DataFrame:
    """The validated frames table landed from the frame topic stream, one row per frame."""
    run = _run(spark, root, "ingest_frame_stream")
    jobs.ingest_frames_stream(spark, run)
    return jobs.landed_frames(spark, run.out)


def decodable_frames_index(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write and return ``camera_id, frame_id, ts`` of every decodable frame (the clip cutter's index),
    partitioned by capture hour so that alert batches read only the hours they need."""
    frames = records.parse_frame_records(read_table(spark, root, "frame_records"))
    ok = frames.filter(images.is_image(F.col("payload"))).select("camera_id", "frame_id", "ts")
    ok.withColumn("ts_hour", F.date_trunc("hour", "ts")).write.mode("overwrite").partitionBy("ts_hour").parquet(path)
    return spark.read.parquet(path)


def handle_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert consumer run over the alert topic from the earliest message; returns the documents."""
    run = _run(spark, root, "handle_alerts", "alert_records")
    index = decodable_frames_index(spark, root, run.path("frames_index"))
    jobs.handle_alerts_stream(spark, run, index)
    return _batches(spark, run.path("highlights"),
                    "partition int, offset bigint, camera_id string, event_time timestamp, timestamp bigint, "
                    "label string, confidence double, clip_path string")


def stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of decodable frames and of alerts at or above 0.6, from both topics as streams."""
    run = _run(spark, root, "stream_counts")
    jobs.stream_counts_stream(spark, run, os.path.join(root, "alert_records.parquet"))
    return jobs.latest_batch(spark, run.path("counts")).select("frames", "alerts")


def _monitor(spark: SparkSession, root: str, job: str) -> jobs.Run:
    run = _run(spark, root, job)
    jobs.monitor_stream(spark, run, os.path.join(root, "alert_records.parquet"))
    return run


def recent_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The newest 50 alerts at or above 0.6, kept on the stream by merging each batch with the last list."""
    run = _monitor(spark, root, "recent_alerts")
    return jobs.recent_view(jobs.latest_batch(spark, run.path("recent")))


def camera_status(spark: SparkSession, root: str) -> DataFrame:
    """Per-camera latest frame and FIGHT/Normal status, kept on the stream and updated each trigger."""
    run = _monitor(spark, root, "camera_status")
    return jobs.status_view(jobs.latest_batch(spark, run.path("status")))


def monitor_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The live monitor as one table: totals, the newest 50 alerts and every camera's status.

    ``panel`` is ``totals`` (``frames`` and ``alerts`` set), ``recent`` (``rank``, ``time``,
    ``camera_id``, ``confidence``) or ``status`` (``camera_id``, ``time`` of the latest frame,
    ``status``, ``confidence``).
    """
    run = _run(spark, root, "monitor_dashboard")
    jobs.monitor_stream(spark, run, os.path.join(root, "alert_records.parquet"))
    jobs.stream_counts_stream(spark, run, os.path.join(root, "alert_records.parquet"))
    counts = jobs.latest_batch(spark, run.path("counts"))
    recent = jobs.recent_view(jobs.latest_batch(spark, run.path("recent")))
    status = jobs.status_view(jobs.latest_batch(spark, run.path("status")))
    cols = ["panel", "rank", "camera_id", "time", "status", "confidence", "frames", "alerts"]
    t = counts.select(F.lit("totals").alias("panel"), F.lit(None).cast("int").alias("rank"),
                      F.lit(None).cast("string").alias("camera_id"), F.lit(None).cast("timestamp").alias("time"),
                      F.lit(None).cast("string").alias("status"), F.lit(None).cast("double").alias("confidence"),
                      F.col("frames").cast("long").alias("frames"), F.col("alerts").cast("long").alias("alerts"))
    r = recent.select(F.lit("recent").alias("panel"), "rank", F.col("Cam").alias("camera_id"),
                      F.col("Time").alias("time"), F.lit(None).cast("string").alias("status"),
                      F.col("Conf").cast("double").alias("confidence"), F.lit(None).cast("long").alias("frames"),
                      F.lit(None).cast("long").alias("alerts"))
    s = status.select(F.lit("status").alias("panel"), F.lit(None).cast("int").alias("rank"), "camera_id",
                      F.col("last_ts").alias("time"), "status", "confidence",
                      F.lit(None).cast("long").alias("frames"), F.lit(None).cast("long").alias("alerts"))
    return t.select(*cols).unionByName(r.select(*cols)).unionByName(s.select(*cols))


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by a job's per-batch sink (empty with ``schema`` when nothing was written)."""
    try:
        t = spark.read.parquet(path)
    except AnalysisException:  # no batch wrote output
        return spark.createDataFrame([], schema)
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    return t.select(*names)
