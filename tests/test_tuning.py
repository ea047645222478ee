"""Alert thresholds, the fitted intensity head, and the detector run with it."""

import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraywatch.operators.logistic import fit_logistic
from fraywatch.operators.thresholds import alarm_rates
from fraywatch.plans import frames, tuning
from fraywatch.session import read_table
from fraywatch.sources import models as model_store

THRESHOLDS = [i / 100 for i in range(50, 101)]


def _clips(root):
    """Path, split, label and frames of every readable clip, read without Spark's help."""
    import pyarrow.parquet as pq
    for row in pq.read_table(os.path.join(root, "video_files.parquet")).to_pylist():
        try:
            yield row["path"], row["path"].split("/")[-3], int(row["path"].split("/")[-2] == "Fight"), np.load(io.BytesIO(row["content"]))
        except ValueError:
            continue


def _rates(clips, live):
    share = lambda rows: sum(rows) / len(rows) if rows else None
    for t in map(np.float32, THRESHOLDS):
        alarms = lambda label: [p is not None and np.float32(p) >= t for k, p in clips if k == label]
        hits = [camera for camera, c in live if np.float32(c) >= t]
        yield share(alarms(1)), share(alarms(0)), len(hits), len(set(hits))


@pytest.mark.parametrize("clips, live", [
    ([(1, 0.6), (1, 0.6000001), (1, None), (1, 1.0), (0, 0.55), (0, None), (0, 0.5)],
     [("a", 0.6), ("a", 0.6), ("a", 0.99), ("b", 0.51), ("c", 1.0), (None, 0.7)]),
    ([(1, None)], []), ([], [("a", 0.8)]), ([], [])])
def test_alarm_rates(spark, clips, live):
    got = alarm_rates(spark.createDataFrame(clips, "label int, peak float"),
                      spark.createDataFrame(live, "camera_id string, confidence float")).orderBy("threshold").collect()
    assert [float(r.threshold) for r in got] == THRESHOLDS
    assert [tuple(r)[1:] for r in got] == list(_rates(clips, live))


def test_thresholds_on_stored_clips_and_frames(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    clips = []
    for _, _, label, x in _clips(root):
        means = x.reshape(len(x), -1).mean(axis=1) * 100 / 255
        p = [1 / (1 + np.exp(5 - means[i:i + 16].mean() / 10)) for i in range(len(x) - 15)]
        clips.append((label, max((v for v in p if v > 0.5), default=None)))
    live = [tuple(r) for r in frames.live_sequences(spark, root).filter("label = 'Fight'").select("camera_id", "confidence").collect()]
    got = tuning.tune_alert_threshold(spark, root).orderBy("threshold").collect()
    assert [tuple(r)[1:] for r in got] == list(_rates(clips, live))
    assert got[10].alerts == frames.detect_fights_batch(spark, root).count() > 0


@pytest.mark.parametrize("x, y", [
    ([10, 20, 30, 40, 50], [0, 1, 0, 1, 1]),
    ([10, 11, 60, 61], [0, 0, 1, 1]),          # separable: only the penalty bounds the slope
    ([60, 61, 10, 11], [0, 0, 1, 1]),
    ([35, 35, 35], [0, 1, 1])])                # a constant feature teaches the share alone
def test_logistic_fit_is_the_optimum(spark, x, y):
    rows = spark.createDataFrame([(float(a), b) for a, b in zip(x, y)] + [(None, 1), (5.0, None)], "x double, label int")
    a, b = fit_logistic(rows)
    x, y = np.array(x, float), np.array(y)

    def loss(a, b):
        z = a * x + b
        return np.mean(np.logaddexp(0, z) - z * y) + 1e-5 * a * a

    centre = x.mean()
    for da in (-1e-3, 0, 1e-3):
        for db in (-1e-2, 0, 1e-2):
            assert loss(a, b) <= loss(a + da, b - da * centre + db) + 1e-12
    assert fit_logistic(rows.filter("label = 1")) is None and fit_logistic(rows.limit(0)) is None


def test_detector_runs_with_the_fitted_head(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    got = {(r.camera_id, r.frame_id): r.confidence for r in tuning.train_and_detect_in(spark, root, scratch + "/job").collect()}
    head = model_store.load_head(model_store.load_model(spark, scratch + "/job/model", tuning.HEAD), tuning.HEAD)
    a, b = head.kernel[0, 1], head.bias[1]

    marked = []
    for _, split, label, x in _clips(root):
        if len(x) >= 16:
            marked.append((split, label, x[np.arange(16) * (len(x) // 16)].mean() * 100 / 255))
    train = np.array([(m, k) for s, k, m in marked if s == "train"])
    z = a * train[:, 0] + b
    miss = 1 / (1 + np.exp(-z)) - train[:, 1]
    assert abs(miss.mean()) < 1e-4 and abs((miss * train[:, 0]).mean() + 2e-5 * a) < 1e-3

    windows = frames.live_sequences(spark, root).select("camera_id", "frame_id", F.col("features")[0].alias("m")).collect()
    p = {(r.camera_id, r.frame_id): 1 / (1 + np.exp(-(a * r.m + b))) for r in windows}
    sure = {k for k, v in p.items() if v >= 0.606}
    assert sure <= set(got) <= {k for k, v in p.items() if v >= 0.594}
    assert all(abs(got[k] - p[k]) < 1e-5 for k in got)
    assert spark.read.parquet(scratch + "/job/confusion").agg(F.sum("count")).first()[0] == sum(s == "val" for s, _, _ in marked)
    assert spark.read.parquet(scratch + "/job/report").count() == 5


def test_no_head_without_both_classes(spark, data_dir, scratch):
    files = read_table(spark, os.path.join(data_dir, "odd"), "video_files")
    files.filter("path NOT LIKE '%/train/Fight/%'").write.parquet(scratch + "/video_files.parquet")
    assert tuning.train_and_detect_in(spark, scratch, scratch + "/job").count() == 0
    assert not os.path.exists(scratch + "/job/model")
