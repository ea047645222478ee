"""Clip tensors for the training jobs: stack sampled frames, shift channels in time, pool, normalise
and augment.

A clip is one row.  Frame positions are chosen with native expressions (see
:mod:`fraywatch.operators.sequences`), and the tensors are cut straight out of the clip's NPY
payload inside an Arrow-batched pandas UDF, so building a clip needs no shuffle and no per-frame
rows.  Tensors travel as ``binary`` (uint8) or ``array<float>`` in ``(time, channel, row, column)``
order.  Augmentation draws come from an MD5 of the seed and the row key, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraywatch.functions.memory import in_slices
from fraywatch.operators.sequences import seeded_unit

# ImageNet channel statistics for R, G, B.
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)
# Clips whose tensors a task holds at once: one takes megabytes.
CLIPS = 8


def uniform_indices(n: Column, length: int = 16) -> Column:
    """``array<int>`` of evenly spaced frame indices (``step = max(n // length, 1)``); null below ``length``."""
    step = F.greatest(F.floor(n / length), F.lit(1)).cast("int")
    return F.when(n >= length, F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda p: p * step))


def contiguous_indices(n: Column, path: Column, length: int = 10, seed: int = 42) -> Column:
    """``array<int>`` of ``length`` consecutive indices from a seeded start; short clips repeat the last."""
    span = F.greatest(n - length + 1, F.lit(1))
    start = F.when(n >= length, F.floor(seeded_unit(seed, path) * span)).otherwise(F.lit(0)).cast("int")
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda p: F.least(start + p, n - 1)))


def _frames(content: bytes, off: int, n: int, h: int, w: int) -> np.ndarray:
    return np.frombuffer(content, dtype=np.uint8, offset=off, count=n * h * w * 3).reshape(n, h, w, 3)


@F.pandas_udf(T.BinaryType())
def _stack_udf(content: pd.Series, off: pd.Series, n: pd.Series, h: pd.Series, w: pd.Series,
               idx: pd.Series) -> pd.Series:
    out = []
    for i in range(len(content)):
        if idx.iloc[i] is None or content.iloc[i] is None:
            out.append(None)
            continue
        frames = _frames(content.iloc[i], int(off.iloc[i]), int(n.iloc[i]), int(h.iloc[i]), int(w.iloc[i]))
        picked = frames[np.asarray(idx.iloc[i], dtype=np.int64)]
        out.append(np.ascontiguousarray(picked.transpose(0, 3, 1, 2)).tobytes())
    return pd.Series(out, dtype=object)


def assemble_clips(probed_files: DataFrame, indices: Column, label: str = "label") -> DataFrame:
    """One row per clip with indices: ``path, label, frames, height, width, clip`` (uint8 TCHW bytes).

    ``probed_files`` carries ``path, label, content, data_offset, n_frames, height, width`` of
    readable clips; ``indices`` is an ``array<int>`` column (null skips the clip).
    """
    with_idx = probed_files.withColumn("_idx", indices).filter(F.col("_idx").isNotNull())
    clip = _stack_udf("content", "data_offset", "n_frames", "height", "width", "_idx")
    return with_idx.select("path", label, F.size("_idx").cast("int").alias("frames"), "height", "width",
                           clip.alias("clip"))


def _shift_bytes(clip: bytes, t: int, c: int, h: int, w: int, n_div: int) -> bytes:
    x = np.frombuffer(clip, dtype=np.uint8).reshape(t, c, h, w)
    f = c // n_div
    out = x.copy()
    if f > 0:
        out[:, :f] = 0
        out[1:, :f] = x[:-1, :f]
        out[:, f:2 * f] = 0
        out[:-1, f:2 * f] = x[1:, f:2 * f]
    return out.tobytes()


def temporal_shift(clips: DataFrame, n_div: int = 4, channels: int = 3) -> DataFrame:
    """Channels ``[0, f)`` from the previous frame, ``[f, 2f)`` from the next (zeros at the ends), ``f = C // n_div``."""
    @F.pandas_udf(T.BinaryType())
    def _shift(clip: pd.Series, t: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
        return pd.Series([None if clip.iloc[i] is None else
                          _shift_bytes(clip.iloc[i], int(t.iloc[i]), channels, int(h.iloc[i]), int(w.iloc[i]), n_div)
                          for i in range(len(clip))], dtype=object)

    return clips.select("path", _shift("clip", "frames", "height", "width").alias("clip"))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _pool_udf(clip: pd.Series, t: pd.Series) -> pd.Series:
    out = []
    for i in range(len(clip)):
        x = np.frombuffer(clip.iloc[i], dtype=np.uint8).reshape(int(t.iloc[i]), -1)
        out.append(x.astype(np.float64).mean(axis=0))
    return pd.Series(out, dtype=object)


def pool_sequences(clips: DataFrame, label: str = "label") -> DataFrame:
    """``path, label, pooled``: the mean over a clip's frames of each ``(channel, row, column)`` byte."""
    return clips.select("path", label, _pool_udf("clip", "frames").alias("pooled"))


def normalize_frames(frames: DataFrame, mean=IMAGENET_MEAN, std=IMAGENET_STD) -> DataFrame:
    """``path, frame_idx, values``: ``(v / 255 - mean_c) / std_c`` as float32 in ``(channel, row, column)`` order."""
    m = np.asarray(mean, dtype=np.float64)
    s = np.asarray(std, dtype=np.float64)

    @in_slices(T.ArrayType(T.FloatType()))
    def _norm(pixels: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
        out = []
        for i in range(len(pixels)):
            x = np.frombuffer(pixels.iloc[i], dtype=np.uint8).reshape(int(h.iloc[i]), int(w.iloc[i]), 3)
            v = (x.astype(np.float64) / 255.0 - m) / s
            out.append(v.transpose(2, 0, 1).astype(np.float32).ravel())
        return pd.Series(out, dtype=object)

    return frames.select("path", "frame_idx", _norm("pixels", "height", "width").alias("values"))


@F.pandas_udf(T.BinaryType())
def _mirror_udf(pixels: pd.Series, h: pd.Series, w: pd.Series, flip: pd.Series) -> pd.Series:
    out = []
    for i in range(len(pixels)):
        p = pixels.iloc[i]
        if p is None or not flip.iloc[i]:
            out.append(p)
            continue
        x = np.frombuffer(p, dtype=np.uint8).reshape(int(h.iloc[i]), int(w.iloc[i]), -1)
        out.append(np.ascontiguousarray(x[:, ::-1, :]).tobytes())
    return pd.Series(out, dtype=object)


def random_flip(frames: DataFrame, p: float = 0.5, seed: int = 42, per: str = "frame") -> DataFrame:
    """``path, frame_idx, flipped, pixels``: mirror left to right with probability ``p``.

    Draws depend on the seed, the path and (``per='frame'``) the frame index; with ``per='clip'``
    every frame of a clip shares one draw.
    """
    keys = ["path", "frame_idx"] if per == "frame" else ["path"]
    flipped = seeded_unit(seed, *keys) < F.lit(p)
    with_draw = frames.withColumn("flipped", flipped)
    return with_draw.select("path", "frame_idx", "flipped",
                            _mirror_udf("pixels", "height", "width", "flipped").alias("pixels"))


def _jitter_one(x: np.ndarray, b: float, c: float, s: float, hue: float) -> np.ndarray:
    f = x.astype(np.float64) / 255.0
    f = f * b
    gray = f @ np.array([0.299, 0.587, 0.114])
    f = (f - gray.mean()) * c + gray.mean()
    g = (f @ np.array([0.299, 0.587, 0.114]))[..., None]
    f = (f - g) * s + g
    # hue: rotate the chroma plane of YIQ by hue × 360 degrees
    to_yiq = np.array([[0.299, 0.587, 0.114], [0.596, -0.274, -0.322], [0.211, -0.523, 0.312]])
    yiq = f @ to_yiq.T
    a = hue * 2 * np.pi
    rot = np.array([[1, 0, 0], [0, np.cos(a), -np.sin(a)], [0, np.sin(a), np.cos(a)]])
    f = yiq @ rot.T @ np.linalg.inv(to_yiq).T
    return np.clip(np.rint(f * 255.0), 0, 255).astype(np.uint8)


def color_jitter(frames: DataFrame, strength: float = 0.1, p: float = 0.6, seed: int = 42) -> DataFrame:
    """``path, frame_idx, jittered, pixels``: random brightness, contrast, saturation (×[1−s, 1+s]) and
    hue (±s turn) with probability ``p`` per frame, drawn from the seed, path and frame index."""
    def draw(tag: str) -> Column:
        return seeded_unit(seed, "path", "frame_idx", F.lit(tag))

    df = frames.select("path", "frame_idx", "height", "width", "pixels",
                       (draw("apply") < F.lit(p)).alias("jittered"),
                       (1 - strength + 2 * strength * draw("b")).alias("_b"),
                       (1 - strength + 2 * strength * draw("c")).alias("_c"),
                       (1 - strength + 2 * strength * draw("s")).alias("_s"),
                       ((2 * draw("h") - 1) * strength).alias("_h"))

    @F.pandas_udf(T.BinaryType())
    def _jitter(pixels: pd.Series, h: pd.Series, w: pd.Series, on: pd.Series, b: pd.Series, c: pd.Series,
                s: pd.Series, hue: pd.Series) -> pd.Series:
        out = []
        for i in range(len(pixels)):
            px = pixels.iloc[i]
            if px is None or not on.iloc[i]:
                out.append(px)
                continue
            x = np.frombuffer(px, dtype=np.uint8).reshape(int(h.iloc[i]), int(w.iloc[i]), 3)
            out.append(_jitter_one(x, b.iloc[i], c.iloc[i], s.iloc[i], hue.iloc[i]).tobytes())
        return pd.Series(out, dtype=object)

    return df.select("path", "frame_idx", "jittered",
                     _jitter("pixels", "height", "width", "jittered", "_b", "_c", "_s", "_h").alias("pixels"))


def augment_frames(frames: np.ndarray, rng: np.random.Generator, flip: float = 0.5, jitter: float = 0.6,
                   strength: float = 0.1) -> np.ndarray:
    """Frames ``(time, row, column, RGB)``, each mirrored with probability ``flip`` and its brightness, contrast,
    saturation and hue varied by up to ``strength`` with probability ``jitter``."""
    out = frames.copy()
    for i in range(len(out)):
        mirrored, varied = rng.random(2) < (flip, jitter)
        b, c, s, hue = rng.uniform(-strength, strength, 4)
        if mirrored:
            out[i] = out[i][:, ::-1]
        if varied:
            out[i] = _jitter_one(out[i], 1 + b, 1 + c, 1 + s, hue)
    return out


@in_slices(T.DoubleType())
def _clip_mean_udf(content: pd.Series, off: pd.Series) -> pd.Series:
    out = []
    for i in range(len(content)):
        c = content.iloc[i]
        data = np.frombuffer(c, dtype=np.uint8, offset=int(off.iloc[i])) if c is not None else None
        out.append(None if data is None or data.size == 0 else
                   int(data.sum(dtype=np.int64)) * 100.0 / (255.0 * data.size))
    return pd.Series(out, dtype=object).astype("float64")


def clip_intensity(content: str, data_offset: str) -> Column:
    """Mean of every byte of every frame of an NPY clip × 100 / 255 (0–100 brightness)."""
    return _clip_mean_udf(content, data_offset)


@in_slices(T.ArrayType(T.DoubleType()))
def _frame_means_udf(content: pd.Series, off: pd.Series, n: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
    out = []
    for i in range(len(content)):
        frames = _frames(content.iloc[i], int(off.iloc[i]), int(n.iloc[i]), int(h.iloc[i]), int(w.iloc[i]))
        flat = frames.reshape(len(frames), -1)
        out.append(flat.sum(axis=1, dtype=np.int64) * 100.0 / (255.0 * max(flat.shape[1], 1)))
    return pd.Series(out, dtype=object)


def frame_intensities(probed_files: DataFrame) -> DataFrame:
    """Readable clips with ``intensities``: each frame's mean brightness (0 to 100), in place of the content."""
    means = _frame_means_udf("content", "data_offset", "n_frames", "height", "width")
    return probed_files.withColumn("intensities", means).drop("content", "data_offset")


@in_slices(T.ArrayType(T.ArrayType(T.FloatType())), CLIPS)
def _hog_clip_udf(content: pd.Series, off: pd.Series, n: pd.Series, h: pd.Series, w: pd.Series,
                  idx: pd.Series) -> pd.Series:
    from fraywatch.functions import hog
    from fraywatch.operators.images import LUMA, resize_batch
    out = []
    for i in range(len(content)):
        if idx.iloc[i] is None or content.iloc[i] is None:
            out.append(None)
            continue
        frames = _frames(content.iloc[i], int(off.iloc[i]), int(n.iloc[i]), int(h.iloc[i]), int(w.iloc[i]))
        picked = frames[np.asarray(idx.iloc[i], dtype=np.int64)].astype(np.float64)
        gray = np.clip(np.rint(picked @ np.asarray(LUMA)), 0, 255).astype(np.uint8)
        small = resize_batch(gray, hog.WINDOW, hog.WINDOW)
        out.append(list(hog.hog_batch(small)))
    return pd.Series(out, dtype=object)


def hog_sequences(probed_files: DataFrame, indices: Column) -> DataFrame:
    """``seq``: for each clip, the gradient histograms of its indexed frames (gray, 64 × 64), stacked."""
    with_idx = probed_files.withColumn("_idx", indices).filter(F.col("_idx").isNotNull())
    return with_idx.withColumn("seq", _hog_clip_udf("content", "data_offset", "n_frames", "height", "width", "_idx")) \
        .drop("_idx")


def rgb_clips(probed_files: DataFrame, indices: Column, size: int = 112, mean=IMAGENET_MEAN, std=IMAGENET_STD,
              draw: Column | None = None) -> DataFrame:
    """``clip``: indexed frames resized to ``size × size`` RGB, normalised, (time, channel, row, column)
    float32.  Where ``draw`` holds a number, frames are augmented (:func:`augment_frames`) with draws seeded by it."""
    m = np.asarray(mean).reshape(1, 1, 1, 3)
    s = np.asarray(std).reshape(1, 1, 1, 3)

    @in_slices(T.ArrayType(T.FloatType()), CLIPS)
    def _clip(content: pd.Series, off: pd.Series, n: pd.Series, h: pd.Series, w: pd.Series, idx: pd.Series,
              seed: pd.Series) -> pd.Series:
        from fraywatch.operators.images import resize_batch
        out = []
        for i in range(len(content)):
            if idx.iloc[i] is None or content.iloc[i] is None:
                out.append(None)
                continue
            frames = _frames(content.iloc[i], int(off.iloc[i]), int(n.iloc[i]), int(h.iloc[i]), int(w.iloc[i]))
            picked = resize_batch(frames[np.asarray(idx.iloc[i], dtype=np.int64)], size, size)
            if not pd.isna(seed.iloc[i]):
                picked = augment_frames(picked, np.random.default_rng(int(seed.iloc[i])))
            v = (picked.astype(np.float64) / 255.0 - m) / s
            out.append(v.transpose(0, 3, 1, 2).astype(np.float32).ravel())
        return pd.Series(out, dtype=object)

    with_idx = probed_files.withColumn("_idx", indices).filter(F.col("_idx").isNotNull())
    seed = (draw if draw is not None else F.lit(None)).cast("long")
    return with_idx.withColumn("clip", _clip("content", "data_offset", "n_frames", "height", "width", "_idx", seed)) \
        .withColumn("frames", F.size("_idx")).drop("_idx")


def small_clips(probed_files: DataFrame, indices: Column, size: int) -> DataFrame:
    """``clip``: the indexed frames resized to ``size × size``, as uint8 bytes (time, row, column, RGB), in place of the content."""
    @in_slices(T.BinaryType(), CLIPS)
    def _small(content: pd.Series, off: pd.Series, n: pd.Series, h: pd.Series, w: pd.Series, idx: pd.Series) -> pd.Series:
        from fraywatch.operators.images import resize_batch
        out = []
        for i in range(len(content)):
            frames = _frames(content.iloc[i], int(off.iloc[i]), int(n.iloc[i]), int(h.iloc[i]), int(w.iloc[i]))
            out.append(resize_batch(frames[np.asarray(idx.iloc[i], dtype=np.int64)], size, size).tobytes())
        return pd.Series(out, dtype=object)

    with_idx = probed_files.withColumn("_idx", indices).filter("_idx IS NOT NULL AND height > 0 AND width > 0")
    clip = _small("content", "data_offset", "n_frames", "height", "width", "_idx")
    return with_idx.withColumn("clip", clip).drop("_idx", "content", "data_offset")


def clip_vector(frames: np.ndarray) -> np.ndarray:
    """The mean over time of frames (time, row, column, RGB), normalised per channel, in (channel, row, column) order."""
    mean = frames.mean(axis=0, dtype=np.float64) / 255.0
    return ((mean - np.array(IMAGENET_MEAN)) / np.array(IMAGENET_STD)).transpose(2, 0, 1).ravel()


def clip_vectors(clip: str, size: int) -> Column:
    """:func:`clip_vector` of each clip of :func:`small_clips`, as ``array<double>``."""
    @in_slices(T.ArrayType(T.DoubleType()), CLIPS)
    def _vectors(c: pd.Series) -> pd.Series:
        return pd.Series([clip_vector(np.frombuffer(v, dtype=np.uint8).reshape(-1, size, size, 3)) for v in c], dtype=object)

    return _vectors(clip)


def attention_pool(seq: Column, w, b: float = 0.0) -> Column:
    """Pool an ``array<array<double>>`` sequence over time with weights ``softmax_t(tanh(w · h_t + b))``.

    A null or empty sequence gives null.
    """
    weights = np.asarray(w, dtype=np.float64)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _pool(s: pd.Series) -> pd.Series:
        out = []
        for v in s:
            if v is None or len(v) == 0:
                out.append(None)
                continue
            x = np.stack([np.asarray(e, dtype=np.float64) for e in v])
            share = np.exp(np.tanh(x @ weights + b))
            out.append(share @ x / share.sum())
        return pd.Series(out, dtype=object)

    return _pool(seq)
