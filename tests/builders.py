"""Small hand-built inputs with the topic schemas (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import numpy as np

from fraywatch import schemas
from fraywatch.functions import png

T0 = dt.datetime(2026, 3, 2, 18, 0, 0)


def ms(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def image(value: int, h: int = 4, w: int = 4, c: int = 1) -> bytes:
    return png.encode(np.full((h, w, c), value, dtype=np.uint8))


def frame_row(camera: str, frame_id: str | None, capture: dt.datetime, offset: int, partition: int = 0,
              value: bytes | None = b"", delay_ms: int = 20, headers=None):
    if value == b"":
        value = image(100)
    if headers is None:
        headers = [{"key": "ts", "value": str(ms(capture)).encode()}]
        if frame_id is not None:
            headers.append({"key": "frame_id", "value": frame_id.encode()})
    return {"key": camera.encode(), "value": value, "topic": "raw-frames", "partition": partition, "offset": offset,
            "timestamp": capture + dt.timedelta(milliseconds=delay_ms), "timestampType": 0, "headers": headers}


def frames_df(spark, rows):
    return spark.createDataFrame(rows, schemas.FRAME_TOPIC)


def alert_row(value: bytes | None, offset: int, key: bytes | None = b"cam", partition: int = 0,
              record: dt.datetime = T0):
    return {"key": key, "value": value, "topic": "fight-events", "partition": partition, "offset": offset,
            "timestamp": record, "timestampType": 0}


def alerts_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ALERT_TOPIC)


def camera_frames(spark, counts: dict, start: dt.datetime = T0, step_ms: int = 100, gap_every: int = 0):
    """``camera_id, frame_id, ts`` rows: ``counts[camera]`` frames each, ``step_ms`` apart."""
    out = []
    for cam, n in counts.items():
        t = start
        for i in range(n):
            out.append((cam, f"{cam}-f{i:04d}", t))
            t += dt.timedelta(milliseconds=step_ms)
            if gap_every and (i + 1) % gap_every == 0:
                t += dt.timedelta(minutes=7)
    return spark.createDataFrame(out, "camera_id string, frame_id string, ts timestamp")
