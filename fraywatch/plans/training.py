"""Named offline jobs: training sets, model fitting and stored heads."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraywatch.operators import clips, datasets, images, metrics, scoring, sequences
from fraywatch.operators.augmented_training import fit_augmented_head
from fraywatch.operators.training import FitConfig, fit_dense_head
from fraywatch.plans import videos as vplans
from fraywatch.session import materialize, read_table, stored, work_dir
from fraywatch.sources import models as model_store
from fraywatch.sources import sinks

CLASSES = ("NonFight", "Fight")
CLIP_FRAMES = 10
CLIP_SIZE = 112


def save_load_model(spark: SparkSession, root: str) -> DataFrame:
    """Store every model head in its own folder and load them all back unchanged."""
    tensors = read_table(spark, root, "model_tensors").dropDuplicates(["model", "tensor"])
    path = work_dir(spark, "models")
    model_store.save_model(tensors, path)
    names = [r["model"] for r in tensors.select("model").distinct().collect()]
    loaded = [model_store.load_model(spark, path, m) for m in names]
    out = loaded[0]
    for df in loaded[1:]:
        out = out.unionByName(df)
    return out.select("model", "tensor", "shape", "data", "classes", "input_shape")


def build_hog_dataset(spark: SparkSession, root: str) -> DataFrame:
    """One row per clip with 16 evenly spaced frames, gray 64 × 64, as stacked gradient histograms."""
    r = vplans.readable_with_content(spark, root)
    seqs = clips.hog_sequences(r, clips.uniform_indices(F.col("n_frames")))
    return seqs.select("path", "split", "label", "seq")


def build_clip_dataset(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """10 consecutive frames per clip from a seeded start, RGB 112 × 112, normalised, channel-first;
    frames of training clips are mirrored and colour-jittered at random, the same way on every run."""
    r = vplans.readable_with_content(spark, root)
    draw = F.when(F.col("split") == "train", F.xxhash64(F.lit(seed), "path").bitwiseAND(F.lit((1 << 31) - 1)))
    built = clips.rgb_clips(r, clips.contiguous_indices(F.col("n_frames"), F.col("path"), CLIP_FRAMES, seed),
                            CLIP_SIZE, draw=draw)
    return built.select("path", "split", "label", "frames", F.lit(CLIP_SIZE).alias("size"), "clip",
                        draw.isNotNull().alias("augmented"))


def attention_pool_sequences(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Every 16-frame sequence of 8 × 8 gray thumbnails pooled over time by softmax(tanh(w·h + b))."""
    from fraywatch.plans import frames as fplans
    dec = fplans.decoded_frames(spark, root).filter(F.col("error").isNull())
    thumbs = images.convert_color(dec).select(
        "camera_id", "frame_id", "ts",
        images.thumbnail(F.col("gray"), F.col("height"), F.col("width"), 8).alias("thumb"))
    seqs = sequences.sliding_sequences(materialize(thumbs), values=("thumb",))
    w = np.random.default_rng(seed).normal(0, 1 / 8, 64)
    return seqs.select("camera_id", "frame_id", "event_time",
                       clips.attention_pool(F.col("thumb_seq"), w, 0.0).alias("pooled"))


def _pooled_16x16(spark: SparkSession, root: str) -> DataFrame:
    pooled = vplans.pool_sequences(spark, root).join(
        vplans.assemble_clips(spark, root).select("path", "height", "width"), "path")
    return pooled.filter((F.col("height") == 16) & (F.col("width") == 16))


def fit_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit a dense softmax head on mean-pooled 16 × 16 clips with early stopping; per-epoch history.

    The kept head is stored as named tensors under the job's folder (``<work>/model/pooled_head``).
    """
    split = vplans.validation_split(spark, root)
    data = (_pooled_16x16(spark, root).join(split, "path")
            .select(F.col("pooled").alias("x"), "label", (F.col("subset") == "train").alias("is_train")))
    data = data.checkpoint()
    n_features = 3 * 16 * 16
    head, history = fit_dense_head(spark, data, n_features, CLASSES, FitConfig(), "pooled_head", (16, n_features))
    out = work_dir(spark, "fit_classifier")
    model_store.save_model(model_store.head_tensors(spark, head), f"{out}/model")
    return history


def train_hog_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Offline HOG training: dataset → stratified 80/20 split → dense head on mean-pooled histograms
    (validation: last 20 % of the training part) → held-out test metrics; the head is stored."""
    ds = build_hog_dataset(spark, root).filter(F.col("split") == "train")
    pooled = ds.select("path", "label", scoring.mean_vector(F.col("seq")).alias("x"))
    split = datasets.stratified_split(pooled.select("path", "label"), 0.2, 42)
    fit_part = split.filter(F.col("subset") == "train").select("path")
    val = datasets.validation_split(fit_part, 0.2)
    data = pooled.join(val, "path").select("x", "label", (F.col("subset") == "train").alias("is_train")).checkpoint()
    head, _ = fit_dense_head(spark, data, 1764, CLASSES, FitConfig(scale=1.0), "hog_pooled_head", (16, 1764))
    out = work_dir(spark, "train_hog_classifier")
    model_store.save_model(model_store.head_tensors(spark, head), f"{out}/model")
    test = pooled.join(split.filter(F.col("subset") == "test").select("path"), "path")
    scored = scoring.score_features(spark, test, F.col("x"), head, label_col="top_class")
    preds = scored.select("label", "p_fight", (F.col("p_fight") >= 0.5).cast("int").alias("predicted"))
    return metrics.evaluate(preds)


def train_augmented_head(spark: SparkSession, root: str) -> DataFrame:
    """Fit a head on 10-frame clips that are mirrored and colour-jittered anew each epoch; one row per epoch.

    The most accurate epoch is kept.  The job's folder has its head under ``model``, and its results on the
    validation clips under ``report`` (precision, recall and F1 per class) and ``confusion``.
    """
    return train_augmented_head_in(spark, root, work_dir(spark, "train_augmented_head"))


def train_augmented_head_in(spark: SparkSession, root: str, work: str) -> DataFrame:
    """:func:`train_augmented_head` with its files under ``work``."""
    small = clips.small_clips(vplans.readable_with_content(spark, root).filter("label IS NOT NULL"),
                              clips.contiguous_indices(F.col("n_frames"), F.col("path"), CLIP_FRAMES), CLIP_SIZE)
    data = stored(small.select("path", "split", "label", "clip"), "augmented-clips")
    if data.filter("split = 'val'").isEmpty():  # hold out a part of the training clips instead
        test = vplans.stratified_split(spark, root).filter("subset = 'test'").select("path", F.lit(False).alias("is_train"))
        data = data.filter("split = 'train'").join(test, "path", "left").withColumn(
            "is_train", F.coalesce("is_train", F.lit(True)))
        data = stored(data.select("path", "label", "is_train", "clip"), "augmented-clips")
    else:
        data = data.filter("split IN ('train', 'val')").withColumn("is_train", F.col("split") == "train")
    head, history = fit_augmented_head(spark, data.select("path", "label", "is_train", "clip"), CLIP_SIZE, CLASSES,
                                       "augmented_head", (CLIP_FRAMES, 3, CLIP_SIZE, CLIP_SIZE))
    if head is not None:
        model_store.save_model(model_store.head_tensors(spark, head), f"{work}/model")
        held_out = data.filter("NOT is_train").select("label", clips.clip_vectors("clip", CLIP_SIZE).alias("x"))
        scored = scoring.score_features(spark, held_out, F.col("x"), head, label_col="top_class").select(
            "label", "p_fight", (F.col("top_class") == "Fight").cast("int").alias("predicted"))
        scored = stored(scored, "augmented-scores")
        metrics.classification_report(scored).write.parquet(f"{work}/report")
        metrics.confusion_matrix(scored).write.parquet(f"{work}/confusion")
    return history


def replay_videos_to_topic(spark: SparkSession, root: str, fps: float = 10.0,
                           start: str = vplans.REPLAY_START, target: dict | None = None) -> DataFrame:
    """Replay each readable clip as a camera (its path) at ``fps`` into frame-topic records.

    The records are published keyed by camera with ``ts`` and ``frame_id`` headers, each camera's
    records in ts order within its partition: to ``target`` (``{"format": "kafka", "options":
    {...}}``) when given, else as Parquet under the job's folder.  The published frames are returned.
    """
    frames = vplans.explode_frames(spark, root)
    timed = sequences.retime_frames(frames, fps, start)
    encoded = timed.select(F.col("path").alias("camera_id"), "frame_idx", "ts", F.expr("uuid()").alias("frame_id"),
                           images.encode_rgb(F.col("pixels"), F.col("height"), F.col("width")).alias("value"))
    out = work_dir(spark, "replay_videos_to_topic")
    # frame ids are drawn once: the frames are stored, then read back for the topic and the result
    encoded.write.mode("overwrite").parquet(os.path.join(out, "frames"))
    stored = spark.read.parquet(os.path.join(out, "frames"))
    sinks.write_frames(stored, target or os.path.join(out, "topic"))
    return stored.select("camera_id", "frame_idx", "ts", "frame_id", "value")
