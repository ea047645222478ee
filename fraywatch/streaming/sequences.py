"""Count windows on a stream: every 16-frame sequence per camera, across micro-batches.

Spark has no row-count window on streams, so each camera keeps state (``applyInPandasWithState``):

- the last ``length - 1`` released frames (ids and feature vectors), and
- the frames still waiting, because an earlier frame of the camera might still arrive.

A frame may arrive up to ``lateness`` after its capture time; later ones are dropped before any
state sees them (:func:`fraywatch.operators.records.on_time`).  A waiting frame is released once its
own camera has delivered a frame recorded more than ``lateness`` after it, as no earlier on-time frame
can still come then.  A topic keeps the messages of one key in order, so neither other cameras, their clocks
nor partitions that lag behind matter.  Released frames extend the history in ``(ts, frame_id)``
order, and every release at position ``length`` or later emits one sequence.

Of several messages with one frame, the one with the lowest ``(partition, offset)`` counts.  A frame
without features (an undecodable one) waits like any other, so a good resend does not take its
place; it is reported when released and enters no sequence.  The emitted rows therefore equal
:func:`fraywatch.operators.sequences.sliding_sequences` over the on-time frames, however the input
is cut into micro-batches and across restarts from the checkpoint.

End of input: :func:`flush` writes one marker per camera, which releases all its waiting frames.
A live job releases them with a timer too, once the camera has been silent for ``silence_ms``, so the last alert of a
camera that stops needs no next frame.  Frames older than those released then count as seen.  In bounded replays, whose
pace says nothing about the cameras, the timer is off and the newest frames wait for the marker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE = T.StructType([
    T.StructField("hist_ids", T.ArrayType(T.StringType())),
    T.StructField("hist_vals", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("last_us", T.LongType()),
    T.StructField("last_id", T.StringType()),
    T.StructField("pend_ids", T.ArrayType(T.StringType())),
    T.StructField("pend_us", T.ArrayType(T.LongType())),
    T.StructField("pend_partitions", T.ArrayType(T.LongType())),
    T.StructField("pend_offsets", T.ArrayType(T.LongType())),
    T.StructField("pend_vals", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("max_record_us", T.LongType()),
])

OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("camera_id", T.StringType()),
    T.StructField("frame_id", T.StringType()),
    T.StructField("event_us", T.LongType()),
    T.StructField("frame_ids", T.ArrayType(T.StringType())),
    T.StructField("values_seq", T.ArrayType(T.ArrayType(T.DoubleType()))),
])

ROWS_OUT = 1000  # sequences handed over at once: each repeats the ids and features of its frames

CONTROL = T.StructType([T.StructField("camera_id", T.StringType())])


def _window_function(length: int, lateness_ms: int, silence_ms: int | None = None):
    keep = length - 1
    lateness_us = lateness_ms * 1000

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        camera = key[0]
        hist_ids, hist_vals, last, max_rec, pending, ended = [], [], None, None, {}, state.hasTimedOut
        if state.exists:
            ids, vals, last_us, last_id, *waiting, max_rec = state.get
            hist_ids, hist_vals = list(ids), [list(v) for v in vals]
            last = None if last_us is None else (last_us, last_id)
            pending = {i: (int(t), (int(p), int(o)), v) for i, t, p, o, v in zip(*waiting)}
        for pdf in batches:
            for fid, t, r, part, off, vals in zip(pdf["frame_id"], pdf["ts_us"], pdf["record_us"], pdf["partition"],
                                                  pdf["offset"], pdf["values"]):
                if fid is None:
                    ended = True
                    continue
                t, at = int(t), (int(part), int(off))
                max_rec = int(r) if max_rec is None else max(max_rec, int(r))
                if last is not None and (t, fid) <= last:
                    continue  # a resend or copy of a frame already released
                if fid not in pending or at < pending[fid][1]:
                    pending[fid] = (t, at, vals)
        rejected, out_rows = [], []
        for fid, (t, _, vals) in sorted(pending.items(), key=lambda kv: (kv[1][0], kv[0])):
            if not ended and t + lateness_us >= max_rec:
                break
            del pending[fid]
            last = (t, fid)
            if vals is None:
                rejected.append((fid, t))
                continue
            hist_ids.append(fid)
            hist_vals.append([float(x) for x in vals])
            if len(hist_ids) >= length:
                out_rows.append((camera, fid, t, hist_ids[-length:], hist_vals[-length:]))
            hist_ids, hist_vals = hist_ids[-keep:], hist_vals[-keep:]
        rest = [(i, t, *at, None if v is None else [float(x) for x in v]) for i, (t, at, v) in pending.items()]
        state.update((hist_ids, hist_vals, *(last or (None, None)), *([r[c] for r in rest] for c in range(5)), max_rec))
        if pending and silence_ms is not None:
            state.setTimeoutDuration(silence_ms)
        if rejected:
            yield pd.DataFrame({
                "kind": ["undecodable"] * len(rejected), "camera_id": [camera] * len(rejected),
                "frame_id": [f for f, _ in rejected], "event_us": np.array([t for _, t in rejected], dtype="int64"),
                "frame_ids": [[] for _ in rejected], "values_seq": [[] for _ in rejected],
            })
        for start in range(0, len(out_rows), ROWS_OUT):
            part = out_rows[start:start + ROWS_OUT]
            yield pd.DataFrame({
                "kind": ["sequence"] * len(part),
                "camera_id": [r[0] for r in part],
                "frame_id": [r[1] for r in part],
                "event_us": np.array([r[2] for r in part], dtype="int64"),
                "frame_ids": [r[3] for r in part],
                "values_seq": [r[4] for r in part],
            })

    return step


def control_stream(spark: SparkSession, control_dir: str) -> DataFrame:
    """End-of-input markers written by :func:`flush`; creates the folder if needed."""
    spark.createDataFrame([], CONTROL).write.mode("append").parquet(control_dir)
    return spark.readStream.schema(CONTROL).parquet(control_dir)


def flush(cameras: DataFrame, control_dir: str) -> None:
    """Write the end-of-input marker of every ``camera_id`` in ``cameras``.

    The micro-batch that reads a camera's marker releases all its waiting frames, so no input may
    come after that batch.
    """
    cameras.select("camera_id").distinct().write.mode("append").parquet(control_dir)


def stream_sequences(frames: DataFrame, control: DataFrame | None = None, length: int = 16,
                     lateness_ms: int = 5000, silence_ms: int | None = None) -> DataFrame:
    """Per-camera count windows over a stream of on-time frames.

    ``frames``: ``camera_id, frame_id, ts, record_ts, partition, offset, values`` (``values`` an ``array<double>``
    feature vector, possibly empty; null for a frame without features, such as an undecodable one).
    Returns ``kind, camera_id, frame_id, event_time, frame_ids, values_seq`` in append mode, where
    ``kind`` is ``sequence`` for a window or ``undecodable`` for a frame without features, kept out
    of every window.
    """
    # times travel to Python as epoch microseconds: any year fits, and no time zone matters
    src = frames.select("camera_id", "frame_id", F.unix_micros("ts").alias("ts_us"),
                        F.unix_micros("record_ts").alias("record_us"), "partition", "offset", "values")
    if control is not None:
        # markers have no frame id; zeros keep the time columns whole numbers in pandas
        nothing = {"ts_us": 0, "record_us": 0, "partition": 0, "offset": 0, "frame_id": None, "values": None}
        src = src.unionByName(control.select("camera_id", *[F.lit(v).cast(src.schema[c].dataType).alias(c)
                                                            for c, v in nothing.items()]))
    out = src.groupBy("camera_id").applyInPandasWithState(
        _window_function(length, lateness_ms, silence_ms), OUTPUT, STATE, "append",
        GroupStateTimeout.NoTimeout if silence_ms is None else GroupStateTimeout.ProcessingTimeTimeout)
    return out.select("kind", "camera_id", "frame_id", F.timestamp_micros("event_us").alias("event_time"),
                      "frame_ids", "values_seq")
