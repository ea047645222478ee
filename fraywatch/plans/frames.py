"""Named jobs over the frame topic (and the alert topic where they meet).

Each job takes a session and the folder holding the landed tables and returns a DataFrame.  The
shared first steps, validation and decoding, are the same functions every job calls, so a
frame is validated and decoded the same way everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraywatch.operators import highlights, images, monitor, records, scoring, sequences
from fraywatch.plans.records import alert_topic, frame_topic
from fraywatch.session import materialize, read_table
from fraywatch.sources.models import load_head

INTENSITY_HEAD = "intensity_head"


def valid_frames(spark: SparkSession, root: str) -> DataFrame:
    return records.parse_frame_records(frame_topic(spark, root))


def decoded_frames(spark: SparkSession, root: str) -> DataFrame:
    """Validated frames with their decoded image (payload dropped)."""
    frames = valid_frames(spark, root).select("camera_id", "frame_id", "ts", "payload")
    return images.decode_frames(frames)


def probed_frames(spark: SparkSession, root: str) -> DataFrame:
    """Validated frames with image dimensions and the decode error flag, without the pixels."""
    frames = valid_frames(spark, root).select("camera_id", "frame_id", "ts", "payload")
    return images.probe_frames(frames)


def decode_frames(spark: SparkSession, root: str) -> DataFrame:
    """Each valid frame's pixels and dimensions, or ``error = 'undecodable'``."""
    return decoded_frames(spark, root).select("camera_id", "frame_id", "ts", "height", "width", "channels",
                                              "pixels", "error")


def frame_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Mean brightness (0–100) of every decodable frame: the detector's stand-in feature."""
    return images.frame_intensity(valid_frames(spark, root).select("camera_id", "frame_id", "ts", "payload"))


def convert_color(spark: SparkSession, root: str) -> DataFrame:
    """Decodable frames as gray (luma of RGB; gray frames unchanged)."""
    return images.convert_color(decoded_frames(spark, root)).drop("ts")


def resize_frames(spark: SparkSession, root: str) -> DataFrame:
    """Gray frames resized to the detector's 64 × 64 window."""
    return images.resize_frames(images.convert_color(decoded_frames(spark, root))).drop("ts")


def hog_features(spark: SparkSession, root: str) -> DataFrame:
    """1,764-value gradient histogram of every decodable frame's 64 × 64 gray window."""
    frames = valid_frames(spark, root).select("camera_id", "frame_id", "payload")
    return (frames.select("camera_id", "frame_id", images.payload_hog(F.col("payload")).alias("hog"))
            .filter(F.col("hog").isNotNull()))


def encode_frames(spark: SparkSession, root: str) -> DataFrame:
    """Decodable frames re-encoded for publishing (JPEG q80 with OpenCV, else lossless PNG)."""
    return images.encode_frames(decoded_frames(spark, root))


def fill_missing_frames(spark: SparkSession, root: str) -> DataFrame:
    """For every frame, the frame whose pixels stand in for it (itself, or the last decodable one)."""
    flags = materialize(probed_frames(spark, root).select("camera_id", "frame_id", "ts", "error"))
    return sequences.fill_missing_frames(flags)


def camera_frame_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per camera: what the frame topic delivered and what survived validation and decoding."""
    return monitor.camera_frame_stats(frame_topic(spark, root))


def sliding_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every 16-frame window per camera over decodable frames in capture order."""
    ok = probed_frames(spark, root).filter(F.col("error").isNull()).select("camera_id", "frame_id", "ts")
    return sequences.sliding_sequences(materialize(ok), length=16)


def filter_valid_sequences(spark: SparkSession, root: str) -> DataFrame:
    """16-frame windows whose frames share one vector width (no resolution change inside)."""
    ok = (probed_frames(spark, root).filter(F.col("error").isNull())
          .select("camera_id", "frame_id", "ts",
                  (F.col("height") * F.col("width") * F.col("channels")).alias("width")))
    seqs = sequences.sliding_sequences(materialize(ok), length=16, values=("width",))
    return sequences.filter_valid_sequences(seqs).select("camera_id", "frame_id", "event_time", "width")


def intensity_sequences(spark: SparkSession, root: str, frames: DataFrame | None = None) -> DataFrame:
    feats = frames if frames is not None else images.frame_intensity(
        valid_frames(spark, root).select("camera_id", "frame_id", "ts", "payload"))
    seqs = sequences.sliding_sequences(materialize(feats), length=16, values=("intensity",))
    total = F.aggregate("intensity_seq", F.lit(0.0), lambda a, x: a + x)
    return seqs.withColumn("features", F.array(F.try_divide(total, F.size("intensity_seq"))))


def score_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Score every 16-frame window with the stored intensity head: P(Fight), top class, confidence."""
    head = load_head(read_table(spark, root, "model_tensors"), INTENSITY_HEAD)
    scored = scoring.score_features(spark, intensity_sequences(spark, root), F.col("features"), head)
    return scored.select("camera_id", "frame_id", "event_time", "p_fight", "label", "confidence")


def live_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every 16-frame window that the live detector scores, late frames left out, with label and confidence."""
    frames = records.on_time(valid_frames(spark, root)).select("camera_id", "frame_id", "ts", "payload")
    feats = images.frame_intensity(frames)
    head = load_head(read_table(spark, root, "model_tensors"), INTENSITY_HEAD)
    return scoring.score_features(spark, intensity_sequences(spark, root, feats), F.col("features"), head)


def detect_fights_batch(spark: SparkSession, root: str) -> DataFrame:
    """The detector over the landed frame table: on-time frames → windows → scores → Fight alerts."""
    alerts = records.filter_alerts(live_sequences(spark, root), "Fight", 0.6)
    return alerts.select("camera_id", "frame_id", "event_time", "label", "confidence")


def late_frames(spark: SparkSession, root: str) -> DataFrame:
    return records.late_frames(valid_frames(spark, root).drop("payload"))


def cut_clips(spark: SparkSession, root: str) -> DataFrame:
    """Each alert's 4-second highlight: its camera's decodable frames from 2 s before to 2 s after."""
    alerts = records.parse_alert_records(alert_topic(spark, root))
    frames = probed_frames(spark, root).filter(F.col("error").isNull()).select("camera_id", "frame_id", "ts")
    return highlights.cut_clips(alerts, frames)


def highlight_documents(spark: SparkSession, root: str) -> DataFrame:
    """One highlight document per parsed alert, with the clip path when frames were found."""
    alerts = records.parse_alert_records(alert_topic(spark, root))
    frames = probed_frames(spark, root).filter(F.col("error").isNull()).select("camera_id", "frame_id", "ts")
    return highlights.highlight_docs(alerts, highlights.cut_clips(alerts, frames), highlights.plan_highlights(alerts))


def recent_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The newest 50 alerts at or above 0.6 for the monitor, as time, camera and two-decimal confidence."""
    return monitor.recent_alerts(records.parse_alert_records(alert_topic(spark, root), keep_record_time=True))


def stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Totals for the monitor: decodable frame messages and alerts at or above 0.6."""
    return monitor.stream_counts(frame_topic(spark, root), records.parse_alert_records(alert_topic(spark, root)))


def camera_status(spark: SparkSession, root: str) -> DataFrame:
    """Per camera: the latest frame and FIGHT (with confidence) or Normal."""
    frames = probed_frames(spark, root).filter(F.col("error").isNull()).select("camera_id", "frame_id", "ts")
    return monitor.camera_status(frames, records.parse_alert_records(alert_topic(spark, root)))


def alert_confidence_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per camera: approximate median, 90th and 99th percentile of Fight alert confidence."""
    return monitor.alert_confidence_quantiles(records.parse_alert_records(alert_topic(spark, root)))


def alert_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per camera: how long alerts took from the event to the alert topic (min, mean, max in ms)."""
    return monitor.alert_delivery_delay(records.parse_alert_records(alert_topic(spark, root), keep_record_time=True))


def camera_outages(spark: SparkSession, root: str) -> DataFrame:
    """When each camera stopped sending frames for more than 5 s, and when it resumed."""
    return monitor.camera_outages(valid_frames(spark, root).select("camera_id", "ts"))
