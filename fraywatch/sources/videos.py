"""The labelled clip corpus: list, probe and explode clip files.

Files sit under ``<root>/<split>/<class>/<name>.<ext>``; the directory names are the labels.  On
storage the corpus is read with Spark's ``binaryFile`` source (:func:`read_corpus`); landed as a
table it has the same columns.  Clip payloads are NPY arrays of uint8 RGB frames, shape
``(frames, height, width, 3)``.  Probing reads only the header; exploding slices frames out of
the payload without copying the clip through Python more than once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraywatch.functions import npy

# Video extensions listed by the corpus scan (case-sensitive).
VIDEO_EXTENSIONS = ("mp4", "avi", "mkv", "flv", "webm")
# Class names and their indices.
CLASSES = ("NonFight", "Fight")


def read_corpus(spark: SparkSession, root: str, extensions=VIDEO_EXTENSIONS) -> DataFrame:
    """Clip files under ``root`` via the ``binaryFile`` source, filtered by extension."""
    glob = "*.{" + ",".join(extensions) + "}"
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(root))


def scan_videos(files: DataFrame, extensions=VIDEO_EXTENSIONS, classes=CLASSES, keep_content: bool = False) -> DataFrame:
    """``path, split, class_name, label`` for clip files whose parent directory names a class.

    The split is the directory above the class directory.  Content is not opened; with
    ``keep_content`` it is carried along, so that probing and frame extraction need no join back
    to the file table (a filter and a projection, no shuffle of the clip bytes).
    """
    ext = F.regexp_extract("path", r"\.([^./]*)$", 1)
    parts = F.split("path", "/")
    n = F.size(parts)
    class_name = F.when(n >= 3, F.element_at(parts, -2))
    split = F.when(n >= 3, F.element_at(parts, -3))
    label = F.array_position(F.array(*[F.lit(c) for c in classes]), class_name).cast("int") - 1
    extra = ["content"] if keep_content else []
    return (files.select("path", split.alias("split"), class_name.alias("class_name"), label.alias("label"),
                         *extra, ext.alias("_ext"))
            .filter(F.col("_ext").isin(*extensions) & (F.col("label") >= 0))
            .drop("_ext"))


_PROBE = T.StructType([
    T.StructField("readable", T.BooleanType()),
    T.StructField("n_frames", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("data_offset", T.IntegerType()),
])


@F.pandas_udf(_PROBE)
def _probe_udf(start: pd.Series, length: pd.Series) -> pd.DataFrame:
    shapes = [npy.clip_shape(None if c is None else bytes(c), None if c is None else int(n)) for c, n in zip(start, length)]
    return pd.DataFrame({
        "readable": [s is not None for s in shapes],
        "n_frames": [s[1] if s else 0 for s in shapes],
        "height": [s[2] if s else None for s in shapes],
        "width": [s[3] if s else None for s in shapes],
        "data_offset": [s[0] if s else None for s in shapes],
    }).astype({"height": "Int32", "width": "Int32", "data_offset": "Int32", "n_frames": "int32"})


def _header(content: str) -> Column:
    """The start of NPY payloads as far as their header goes, so that the frames stay out of Python."""
    def size(*places: int) -> Column:  # the header's length, written with its lowest byte first
        return F.conv(F.hex(F.concat(*[F.substring(content, p, 1) for p in places])), 16, 10).cast("long")

    length = F.when(F.hex(F.substring(content, 7, 1)) == "01", size(10, 9)).otherwise(size(12, 11, 10, 9))
    return F.substring(content, F.lit(1), F.least(F.coalesce(length, F.lit(0)) + 12, F.lit(2 ** 31 - 1)).cast("int"))


def probe_videos(listed: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Add ``readable, n_frames, height, width, data_offset`` to every listed clip.

    ``listed`` carries ``content`` (see ``scan_videos(keep_content=True)``); a separate ``files``
    table is joined on ``path`` only when it does not.
    """
    if "content" not in listed.columns:
        listed = listed.join(files.select("path", "content"), "path")
    return listed.withColumn("_p", _probe_udf(_header("content"), F.length("content"))).select(
        *listed.columns, "_p.readable", "_p.n_frames", "_p.height", "_p.width", "_p.data_offset")


def explode_frames(probed: DataFrame, files: DataFrame | None = None, indices: DataFrame | None = None) -> DataFrame:
    """One row per frame of each readable clip: ``path, frame_idx, height, width, pixels`` (RGB bytes).

    With ``indices`` (``path, frame_idx`` rows) only the listed frames are returned, once each.
    Frames are sliced from the payload with native ``substring`` on binary, so no Python runs.
    """
    ok = probed.filter("readable")
    if "content" not in ok.columns:
        ok = ok.join(files.select("path", "content"), "path")
    if indices is None:
        idx = ok.select("*", F.explode(F.sequence(F.lit(0), F.col("n_frames") - 1)).alias("frame_idx"))
        idx = idx.filter(F.col("n_frames") > 0)
    else:
        want = indices.select("path", "frame_idx").distinct()
        idx = ok.join(want, "path").filter((F.col("frame_idx") >= 0) & (F.col("frame_idx") < F.col("n_frames")))
    size = F.col("height") * F.col("width") * F.lit(3)
    start = F.col("data_offset") + F.col("frame_idx") * size + F.lit(1)
    return idx.select("path", F.col("frame_idx").cast("int").alias("frame_idx"), "height", "width",
                      F.substring("content", start, size).alias("pixels"))


def clip_array(content: bytes, shape) -> np.ndarray:
    """Frames of an NPY clip payload as (frames, height, width, 3) uint8."""
    off, n, h, w = shape
    return np.frombuffer(content, dtype=np.uint8, offset=off, count=n * h * w * 3).reshape(n, h, w, 3)
