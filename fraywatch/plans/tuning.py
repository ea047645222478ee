"""Jobs that fit or tune the detector on the labelled clips and apply it to the landed camera frames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraywatch.operators import clips, metrics, scoring
from fraywatch.operators.logistic import fit_logistic
from fraywatch.operators.thresholds import alarm_rates
from fraywatch.plans import frames, streams, videos
from fraywatch.session import read_table, stored, work_dir
from fraywatch.sources import models as model_store

WINDOW = 16
HEAD = "fitted_intensity_head"


def tune_alert_threshold(spark: SparkSession, root: str) -> DataFrame:
    """For each alert threshold: the shares of Fight and NonFight clips that alarm, and the alerts of the live cameras.

    A clip alarms if any 16 consecutive frames of it do; shorter clips never alarm, but count.
    """
    head = model_store.load_head(read_table(spark, root, "model_tensors"), frames.INTENSITY_HEAD)
    read = stored(clips.frame_intensities(videos.readable_with_content(spark, root)).select("path", "label", "intensities"),
                  "clip-intensities")
    windows = read.filter(F.size("intensities") >= WINDOW).select("path", "intensities", F.explode(
        F.sequence(F.lit(1), F.size("intensities") - WINDOW + 1)).alias("start"))
    total = F.aggregate(F.slice("intensities", F.col("start"), WINDOW), F.lit(0.0), lambda a, x: a + x)
    scored = scoring.score_features(spark, windows.select("path", F.array(total / WINDOW).alias("features")),
                                    F.col("features"), head, label_col="top_class")
    peaks = scored.filter("top_class = 'Fight'").groupBy("path").agg(F.max("confidence").alias("peak"))
    live = frames.live_sequences(spark, root).filter("label = 'Fight'").select("camera_id", "confidence")
    return alarm_rates(read.select("path", "label").join(peaks, "path", "left"), live)


def train_and_detect(spark: SparkSession, root: str) -> DataFrame:
    """Fit P(Fight) on the brightness of the training clips, save the head, and run the detector on the landed frames with it.

    Returns the alerts.  The job's folder keeps the head under ``model`` and its results on the validation clips under
    ``evaluation`` (loss and accuracy), ``report`` (F1 per class) and ``confusion``.  If the training clips lack a class,
    nothing is saved and there are no alerts.
    """
    return train_and_detect_in(spark, root, work_dir(spark, "train_and_detect"))


def train_and_detect_in(spark: SparkSession, root: str, work: str) -> DataFrame:
    """:func:`train_and_detect` with its files under ``work``."""
    ok = videos.readable_with_content(spark, root).filter(F.col("n_frames") >= WINDOW)
    shades = clips.frame_intensities(ok).withColumn("picked", clips.uniform_indices(F.col("n_frames"), WINDOW))
    total = F.aggregate("picked", F.lit(0.0), lambda a, i: a + F.col("intensities")[i])
    marked = stored(shades.select("path", "split", "label", (total / WINDOW).alias("x")), "clip-brightness")
    fitted = fit_logistic(marked.filter("split = 'train'"))
    if fitted is None:
        return spark.createDataFrame([], streams.ALERTS)
    a, b = fitted
    head = model_store.DenseHead(HEAD, np.array([[0.0, a]]), np.array([0.0, b]), metrics.CLASSES, (WINDOW, 1))
    model_store.save_model(model_store.head_tensors(spark, head), f"{work}/model")
    head = model_store.load_head(model_store.load_model(spark, f"{work}/model", HEAD), HEAD)

    held_out = marked.filter("split = 'val'").withColumn("features", F.array("x"))
    scored = scoring.score_features(spark, held_out, F.col("features"), head, label_col="top_class").select(
        "label", "p_fight", (F.col("top_class") == "Fight").cast("int").alias("predicted"))
    metrics.evaluate(scored).write.parquet(f"{work}/evaluation")
    metrics.classification_report(scored).write.parquet(f"{work}/report")
    metrics.confusion_matrix(scored).write.parquet(f"{work}/confusion")
    return streams.detect_with_head(spark, root, "train_and_detect", head)
