"""Named jobs over the labelled clip corpus and the model heads: listing, sampling, clip tensors,
scoring and evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraywatch.operators import clips, datasets, metrics, scoring, sequences
from fraywatch.session import read_table
from fraywatch.sources import videos
from fraywatch.sources.models import load_head

# Replay start of the corpus clips as cameras.
REPLAY_START = "2026-03-02 18:00:00"
INTENSITY_HEAD = "intensity_head"


def files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "video_files")


def scan_videos(spark: SparkSession, root: str) -> DataFrame:
    """Clip files with split and class from their directories and the class index."""
    return videos.scan_videos(files(spark, root))


def listed_probed(spark: SparkSession, root: str) -> DataFrame:
    """Listed clips with split, class, label, content and probe results; map-only, no join."""
    return videos.probe_videos(videos.scan_videos(files(spark, root), keep_content=True))


def probe_videos(spark: SparkSession, root: str) -> DataFrame:
    """Frame count and size of every listed clip; unreadable clips flagged."""
    return listed_probed(spark, root).select("path", "readable", "n_frames", "height", "width")


def probed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    p = listed_probed(spark, root)
    return p.select("path", "split", "class_name", "label"), p.drop("content")


def readable_with_content(spark: SparkSession, root: str) -> DataFrame:
    """Readable listed clips with label, probe results and content."""
    return listed_probed(spark, root).filter("readable")


def explode_frames(spark: SparkSession, root: str) -> DataFrame:
    """One row per frame of every readable clip, with its RGB pixels."""
    return videos.explode_frames(listed_probed(spark, root))


def sample_uniform(spark: SparkSession, root: str) -> DataFrame:
    """16 evenly spaced frame positions of every readable clip with at least 16 frames."""
    _, p = probed(spark, root)
    return sequences.sample_uniform(p.filter("readable"))


def sample_contiguous(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """10 consecutive frame positions from a seeded start for every readable clip."""
    _, p = probed(spark, root)
    return sequences.sample_contiguous(p.filter("readable"), seed=seed)


def retime_frames(spark: SparkSession, root: str) -> DataFrame:
    """Capture time of every clip frame when played at 10 fps from the replay start."""
    return sequences.retime_frames(explode_frames(spark, root).select("path", "frame_idx"), 10.0, REPLAY_START) \
        .select("path", "frame_idx", "ts")


def normalize_frames(spark: SparkSession, root: str) -> DataFrame:
    """Clip frames scaled per channel with the ImageNet statistics, channel-first."""
    return clips.normalize_frames(explode_frames(spark, root))


def random_flip(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Clip frames mirrored left to right with probability one half (seeded, per frame)."""
    return clips.random_flip(explode_frames(spark, root), 0.5, seed, "frame")


def color_jitter(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Clip frames with random brightness, contrast, saturation and hue (±0.1) with probability 0.6."""
    return clips.color_jitter(explode_frames(spark, root), 0.1, 0.6, seed)


def assemble_clips(spark: SparkSession, root: str) -> DataFrame:
    """16 evenly spaced frames of every clip stacked into a channel-first uint8 tensor."""
    r = readable_with_content(spark, root)
    return clips.assemble_clips(r, clips.uniform_indices(F.col("n_frames")))


def temporal_shift(spark: SparkSession, root: str, n_div: int = 4) -> DataFrame:
    """Assembled clips with part of their channels shifted one frame back and forward."""
    return clips.temporal_shift(assemble_clips(spark, root), n_div=n_div)


def pool_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Assembled clips reduced to the mean over their 16 frames, position by position."""
    return clips.pool_sequences(assemble_clips(spark, root))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Class index and one-hot vector of every listed clip (NonFight 0, Fight 1)."""
    return datasets.encode_labels(scan_videos(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Listed clips per split and class, with split totals and the grand total."""
    return datasets.class_distribution(scan_videos(spark, root))


def training_clips(spark: SparkSession, root: str, min_frames: int = 16) -> DataFrame:
    """Listed training clips that open and have at least ``min_frames`` frames."""
    p = listed_probed(spark, root)
    return (p.filter((F.col("split") == "train") & F.col("readable") & (F.col("n_frames") >= min_frames))
            .select("path", "split", "class_name", "label"))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Usable training clips split 80/20 into train and test, class proportions kept, seed 42."""
    return datasets.stratified_split(training_clips(spark, root), 0.2, 42)


def validation_split(spark: SparkSession, root: str) -> DataFrame:
    """The last 20 % of usable training clips in path order held out for validation."""
    return datasets.validation_split(training_clips(spark, root), 0.2)


def shuffled_batches(spark: SparkSession, root: str) -> DataFrame:
    """Readable training clips in mini-batches of 8, reshuffled for each of 3 epochs."""
    p = listed_probed(spark, root)
    train = p.filter((F.col("split") == "train") & F.col("readable")).select("path")
    return datasets.shuffled_batches(train, 8, 42, 3)


def score_videos(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    """P(Fight) and predicted class of every readable labelled clip (of ``split`` when given), from
    its mean brightness."""
    r = readable_with_content(spark, root)
    if split is not None:
        r = r.filter(F.col("split") == split)
    head = load_head(read_table(spark, root, "model_tensors"), INTENSITY_HEAD)
    m = clips.clip_intensity("content", "data_offset")
    scored = scoring.score_features(spark, r.withColumn("features", F.array(m)), F.col("features"), head,
                                    label_col="top_class")
    return scored.select("path", "label", "p_fight", (F.col("p_fight") >= 0.5).cast("int").alias("predicted"))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.accuracy(score_videos(spark, root))


def cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.cross_entropy(score_videos(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(score_videos(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(score_videos(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_curve(score_videos(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(score_videos(spark, root))


def evaluate_video_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out evaluation on the validation split: size, accuracy, loss, ROC area, macro F1."""
    return metrics.evaluate(score_videos(spark, root, split="val"))
