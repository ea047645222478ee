"""Window and sequence operators: count windows per camera, clip sampling, clip tensors.

Per-camera windows are the heart of the detector, and a camera may carry a large share of all
frames.  A window partitioned by camera alone would put that camera in one task, so the frames
are cut into ``(camera, time chunk)`` partitions instead.  Windows that reach back over a chunk's start are
formed apart, from the frames next to the borders: these are numbered within their camera and cut into blocks
of fixed size, each with the last frames of the block before.  The result is exactly the per-camera window,
with parallelism set by time rather than by the number of cameras.  Only one count per chunk meets by camera.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_MS = 60_000


def _chunked(frames: DataFrame, key: str, id_col: str, ts_col: str, cols: list[str], chunk_ms: int) -> DataFrame:
    return frames.select(key, *cols, F.floor(F.unix_micros(ts_col) / F.lit(chunk_ms * 1000)).alias("_chunk"))


def sliding_sequences(frames: DataFrame, length: int = 16, key: str = "camera_id", id_col: str = "frame_id",
                      ts_col: str = "ts", values: tuple[str, ...] = (), chunk_ms: int = DEFAULT_CHUNK_MS,
                      block: int = 1 << 14) -> DataFrame:
    """Every window of ``length`` consecutive frames per ``key`` in ``(ts, id)`` order.

    One row per frame at position ``length`` or later of its key: ``key, id_col`` (the newest
    frame), ``event_time`` (its ts), ``frame_ids`` (the window's ids, oldest first) and, for each
    column ``v`` in ``values``, ``v + '_seq'`` holding that column over the window.  A key with
    ``n`` frames gives ``max(n - length + 1, 0)`` rows; gaps in time do not break a window.
    ``chunk_ms`` and ``block`` (at least ``length``) set how the work is cut and change no result.
    """
    carry_n = length - 1
    cols = [id_col, ts_col, *values]
    base = _chunked(frames, key, id_col, ts_col, cols, chunk_ms)
    part = Window.partitionBy(key, "_chunk")
    ordered = part.orderBy(ts_col, id_col)
    elem = F.struct(F.col(id_col).alias("id"), *[F.col(v).alias(v) for v in values])
    win = base.select(
        key, "_chunk", id_col, ts_col,
        F.row_number().over(ordered).alias("_p"),
        F.count(F.lit(1)).over(part).alias("_n"),
        F.collect_list(elem).over(ordered.rowsBetween(-carry_n, 0)).alias("_seq"),
    )
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = base.groupBy(key, "_chunk").agg(F.count("*").alias("_c")).select(
        key, "_chunk", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_start"))
    # a window over a chunk's start holds only first and last frames of chunks
    edges = win.filter((F.col("_p") < length) | (F.col("_p") > F.col("_n") - carry_n)).select(
        key, "_chunk", id_col, ts_col, "_p", F.element_at("_seq", -1).alias("_e"))
    placed = edges.join(starts, [key, "_chunk"]).withColumn("_at", F.col("_start") + F.col("_p") - 1)
    own = F.floor(F.col("_at") / block)
    shared = F.when(F.col("_at") % block >= block - carry_n, F.array(own, own + 1)).otherwise(F.array(own))
    around = Window.partitionBy(key, "_block").orderBy("_at").rowsBetween(-carry_n, 0)
    body = win.filter(F.col("_p") >= length).select(key, id_col, ts_col, "_seq")
    head = (placed.withColumn("_block", F.explode(shared)).withColumn("_seq", F.collect_list("_e").over(around))
            .filter((F.col("_p") < length) & (F.col("_block") == own) & (F.size("_seq") == length))
            .select(key, id_col, ts_col, "_seq"))
    seqs = body.unionByName(head)
    return seqs.select(
        key, id_col, F.col(ts_col).alias("event_time"),
        F.transform("_seq", lambda e: e["id"]).alias("frame_ids"),
        *[F.transform("_seq", _field(v)).alias(f"{v}_seq") for v in values],
    )


def _field(name: str):
    return lambda e: e[name]


def filter_valid_sequences(sequences: DataFrame, widths_col: str = "width_seq", length: int = 16) -> DataFrame:
    """Sequences of exactly ``length`` vectors that all have the same width (``width`` column)."""
    w = F.col(widths_col)
    ok = (F.size(w) == length) & (F.array_min(w) == F.array_max(w)) & F.forall(w, lambda x: x.isNotNull())
    return sequences.filter(ok).withColumn("width", F.element_at(w, 1))


def fill_missing_frames(decoded: DataFrame, key: str = "camera_id", id_col: str = "frame_id", ts_col: str = "ts",
                        chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Source frame for every frame: itself when it decoded, else the latest earlier decodable frame.

    Frames before a camera's first decodable frame get no row.  Chunked like
    :func:`sliding_sequences`: the last decodable frame of each chunk is carried forward through a
    per-camera table with one row per chunk.
    """
    base = _chunked(decoded.withColumn("_ok", F.col("error").isNull()), key, id_col, ts_col, [id_col, ts_col, "_ok"],
                    chunk_ms)
    src = F.when(F.col("_ok"), F.struct(ts_col, id_col))
    ordered = Window.partitionBy(key, "_chunk").orderBy(ts_col, id_col).rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumn("_src", F.last(src, ignorenulls=True).over(ordered))
    # one row per chunk: its last decodable frame; the aggregate reuses the window's partitioning
    summary = local.groupBy(key, "_chunk").agg(F.max("_src").alias("_last"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_chunk", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    out = local.join(carry, [key, "_chunk"], "left").withColumn("_src", F.coalesce("_src", "_carry"))
    return out.filter(F.col("_src").isNotNull()).select(key, id_col, ts_col,
                                                         F.col(f"_src.{id_col}").alias("source_frame_id"))


def sample_uniform(clips: DataFrame, length: int = 16, n_col: str = "n_frames") -> DataFrame:
    """``length`` evenly spaced frame positions per clip: ``step = max(n // length, 1)``, idx = pos × step.

    Clips with fewer than ``length`` frames give no rows.
    """
    step = F.greatest(F.floor(F.col(n_col) / length), F.lit(1))
    return (clips.filter(F.col(n_col) >= length)
            .select("path", F.posexplode(F.sequence(F.lit(0), F.lit(length - 1))).alias("pos", "_p"), step.alias("_step"))
            .select("path", F.col("pos").cast("int").alias("pos"), (F.col("pos") * F.col("_step")).cast("int").alias("frame_idx")))


def seeded_unit(seed: int, *parts: Column | str) -> Column:
    """A reproducible draw in [0, 1) from a seed and key columns (first 52 bits of an MD5)."""
    text = F.concat_ws("\u0001", F.lit(str(seed)), *[F.coalesce(F.col(p) if isinstance(p, str) else p,
                                                                  F.lit("")).cast("string") for p in parts])
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return bits / F.lit(float(1 << 52))


def sample_contiguous(clips: DataFrame, length: int = 10, seed: int = 42, n_col: str = "n_frames") -> DataFrame:
    """``length`` consecutive frames from a seeded start in ``[0, n - length]``; short clips repeat their last frame."""
    n = F.col(n_col)
    span = F.greatest(n - length + 1, F.lit(1))
    start = F.when(n >= length, F.floor(seeded_unit(seed, "path") * span)).otherwise(F.lit(0))
    return (clips.filter(n > 0)
            .select("path", n.alias("_n"), start.alias("_s"),
                    F.posexplode(F.sequence(F.lit(0), F.lit(length - 1))).alias("pos", "_p"))
            .select("path", F.col("pos").cast("int").alias("pos"),
                    F.least(F.col("_s") + F.col("pos"), F.col("_n") - 1).cast("int").alias("frame_idx")))


def retime_frames(frames: DataFrame, fps: float = 10.0, start=None, idx_col: str = "frame_idx") -> DataFrame:
    """Capture time of frame ``i`` played at ``fps`` from ``start``: start + floor(i × 1000 / fps) ms."""
    start_col = F.lit(start).cast("timestamp") if start is not None else F.current_timestamp()
    offset_ms = F.floor(F.col(idx_col) * F.lit(1000.0) / F.lit(float(fps))).cast("bigint")
    return frames.withColumn("ts", F.timestamp_millis(F.unix_millis(start_col) + offset_ms))
