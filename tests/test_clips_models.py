import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraywatch.operators import clips, scoring
from fraywatch.operators.training import FitConfig, fit_dense_head
from fraywatch.sources import models as model_store
from fraywatch.sources import videos


def _clip_bytes(arr):
    buf = io.BytesIO()
    np.save(buf, arr)
    return buf.getvalue()


def _corpus(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 256, (20, 2, 3, 3), dtype=np.uint8)
    b = rng.integers(0, 256, (12, 2, 2, 3), dtype=np.uint8)
    rows = [("/r/train/Fight/a.avi", _clip_bytes(a)), ("/r/val/NonFight/b.AVI", _clip_bytes(b)),
            ("/r/train/NonFight/c.mp4", _clip_bytes(b)[:-3]), ("/r/train/Fight/notes.txt", b"x"),
            ("/r/train/NonFight/d.webm", _clip_bytes(b))]
    files = spark.createDataFrame([(p, None, len(c), c) for p, c in rows],
                                  "path string, modificationTime timestamp, length long, content binary")
    return files, a, b


def test_scan_probe_explode(spark):
    files, a, b = _corpus(spark)
    listed = videos.scan_videos(files)
    assert sorted(r.path for r in listed.collect()) == ["/r/train/Fight/a.avi", "/r/train/NonFight/c.mp4",
                                                         "/r/train/NonFight/d.webm"]
    probed = {r.path: r for r in videos.probe_videos(listed, files).collect()}
    assert probed["/r/train/NonFight/c.mp4"].readable is False and probed["/r/train/NonFight/c.mp4"].n_frames == 0
    assert (probed["/r/train/Fight/a.avi"].n_frames, probed["/r/train/Fight/a.avi"].height) == (20, 2)
    frames = videos.explode_frames(videos.probe_videos(listed, files), files).collect()
    got = {(r.path, r.frame_idx): r.pixels for r in frames}
    assert len([k for k in got if k[0].endswith("a.avi")]) == 20
    assert got[("/r/train/Fight/a.avi", 7)] == a[7].tobytes()


def test_assemble_shift_pool(spark):
    files, a, _ = _corpus(spark)
    listed = videos.scan_videos(files)
    r = videos.probe_videos(videos.scan_videos(files, keep_content=True)).filter("readable")
    asm = {x.path: x for x in clips.assemble_clips(r, clips.uniform_indices(F.col("n_frames"))).collect()}
    assert "/r/train/NonFight/d.webm" not in asm  # 12 frames: skipped
    clip = asm["/r/train/Fight/a.avi"]
    assert clip.clip == np.ascontiguousarray(a[:16].transpose(0, 3, 1, 2)).tobytes()
    shifted = clips.temporal_shift(clips.assemble_clips(r, clips.uniform_indices(F.col("n_frames"))), n_div=4)
    assert {x.path: x.clip for x in shifted.collect()}["/r/train/Fight/a.avi"] == clip.clip
    pooled = {x.path: x.pooled for x in clips.pool_sequences(
        clips.assemble_clips(r, clips.uniform_indices(F.col("n_frames")))).collect()}
    want = a[:16].transpose(0, 3, 1, 2).reshape(16, -1).mean(axis=0)
    assert np.allclose(pooled["/r/train/Fight/a.avi"], want)


def test_temporal_shift_four_channels():
    x = np.array([[1, 2, 3, 4], [5, 6, 7, 8]], np.uint8).reshape(2, 4, 1, 1)
    out = np.frombuffer(clips._shift_bytes(x.tobytes(), 2, 4, 1, 1, 4), np.uint8).reshape(2, 4)
    assert out.tolist() == [[0, 6, 3, 4], [1, 0, 7, 8]]
    one = np.frombuffer(clips._shift_bytes(x.tobytes(), 2, 4, 1, 1, 1), np.uint8).reshape(2, 4)
    assert one.tolist() == [[0, 0, 0, 0], [1, 2, 3, 4]]


def test_normalize_and_flip(spark):
    frames = spark.createDataFrame([("p", i, 1, 2, bytes([255, 0, 0, 10, 20, 30])) for i in range(400)],
                                   "path string, frame_idx int, height int, width int, pixels binary")
    v = clips.normalize_frames(frames).collect()[0]["values"]
    assert v[0] == pytest.approx((1 - 0.485) / 0.229, abs=1e-5)
    flips = clips.random_flip(frames, 0.5, 11).collect()
    share = sum(r.flipped for r in flips) / len(flips)
    assert abs(share - 0.5) <= 4 * math.sqrt(0.25 / len(flips))
    for r in flips:
        assert r.pixels == (bytes([10, 20, 30, 255, 0, 0]) if r.flipped else bytes([255, 0, 0, 10, 20, 30]))
    per_clip = {r.flipped for r in clips.random_flip(frames, 0.5, 11, per="clip").collect()}
    assert len(per_clip) == 1


def test_attention_pooling(spark):
    rng = np.random.default_rng(2)
    rows = [rng.normal(size=(n, 3)).tolist() for n in (1, 16, 16)] + [[], None]
    w, b = np.array([0.5, -1.0, 2.0]), 0.3
    df = spark.createDataFrame(list(enumerate(rows)), "i int, seq array<array<double>>")
    for r in df.select("i", clips.attention_pool(F.col("seq"), w, b).alias("pooled")).collect():
        if not rows[r.i]:
            assert r.pooled is None
            continue
        share = [math.exp(math.tanh(sum(a * c for a, c in zip(w, h)) + b)) for h in rows[r.i]]
        want = [sum(s * h[k] for s, h in zip(share, rows[r.i])) / sum(share) for k in range(3)]
        assert r.pooled == pytest.approx(want)


def test_fit_keeps_best_epoch_and_reproduces_its_loss(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(60):
        y = i % 2
        x = (rng.normal(120 + 30 * y, 40, 12)).clip(0, 255)
        rows.append(([float(v) for v in x], y, i < 45))
    data = spark.createDataFrame(rows, "x array<double>, label int, is_train boolean").checkpoint()
    head, hist = fit_dense_head(spark, data, 12, ("NonFight", "Fight"), FitConfig(epochs=40, learning_rate=0.05))
    h = sorted(hist.collect(), key=lambda r: r.epoch)
    best = min(h, key=lambda r: r.val_loss)
    losses = [r.val_loss for r in h]
    run, best_so_far = 0, float("inf")
    for loss in losses[:-1]:
        run = 0 if loss < best_so_far else run + 1
        best_so_far = min(best_so_far, loss)
        assert run < 10
    stored = model_store.head_tensors(spark, head)
    loaded = model_store.load_head(stored, head.name)
    val = data.filter(~F.col("is_train")).select("x", "label")
    scored = scoring.score_features(spark, val, F.col("x"), loaded, label_col="top")
    from fraywatch.operators import metrics
    loss = metrics.cross_entropy(scored).collect()[0].loss
    assert loss == pytest.approx(best.val_loss, abs=1e-6)


def test_model_tensors_round_trip(spark, scratch):
    from fraywatch import schemas
    rows = [("m1", "dense/kernel", [2, 2], [0.1, -0.2, 3.5e-8, 1.0], ["NonFight", "Fight"], [16, 2]),
            ("m1", "dense/bias", [2], [0.5, -0.5], ["NonFight", "Fight"], [16, 2]),
            ("m2", "dense/bias", [2], [1.0, 2.0], ["NonFight", "Fight"], [16, 1])]
    t = spark.createDataFrame(rows, schemas.MODEL_TENSORS)
    model_store.save_model(t, scratch)
    back = model_store.load_model(spark, scratch, "m1").unionByName(model_store.load_model(spark, scratch, "m2"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, t.collect()))


def test_replay_round_trip(spark, scratch):
    """Clip frames published as topic records parse and decode back to the same pixels."""
    import datetime as dt
    from fraywatch.operators import images, records, sequences
    files, a, b = _corpus(spark)
    probed = videos.probe_videos(videos.scan_videos(files, keep_content=True))
    frames = sequences.retime_frames(videos.explode_frames(probed), 10.0, "2026-03-02 18:00:00")
    encoded = frames.select(F.col("path").alias("camera_id"), "frame_idx", "ts", F.expr("uuid()").alias("frame_id"),
                            images.encode_rgb(F.col("pixels"), F.col("height"), F.col("width")).alias("value"))
    encoded.write.parquet(scratch + "/frames")
    stored = spark.read.parquet(scratch + "/frames")
    topic = records.to_frame_records(stored).select(
        "key", "value", "topic", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"), "headers")
    parsed = records.parse_frame_records(topic)
    back = images.decode_frames(parsed.select("camera_id", "frame_id", "ts", "payload")).join(
        stored.select("camera_id", "frame_id", "frame_idx"), ["camera_id", "frame_id"])
    got = {(r.camera_id, r.frame_idx): (r.pixels, r.ts) for r in back.collect()}
    assert len(got) == 20 + 12
    start = dt.datetime(2026, 3, 2, 18, 0, 0)
    for i in range(20):
        px, ts = got[("/r/train/Fight/a.avi", i)]
        assert px == a[i].tobytes() and ts == start + dt.timedelta(milliseconds=100 * i)


def test_corpus_read_from_files(spark, scratch):
    import os
    root = os.path.join(scratch, "corpus")
    for split, cls, name, n in (("train", "Fight", "a.avi", 18), ("val", "NonFight", "b.mp4", 5)):
        os.makedirs(os.path.join(root, split, cls), exist_ok=True)
        with open(os.path.join(root, split, cls, name), "wb") as fh:
            fh.write(_clip_bytes(np.full((n, 2, 2, 3), 7, np.uint8)))
    with open(os.path.join(root, "train", "Fight", "notes.txt"), "w") as fh:  # a stray file in a class folder
        fh.write("x")
    files = videos.read_corpus(spark, root)
    listed = {r.path.split("/")[-1]: r for r in videos.scan_videos(files, keep_content=True).collect()}
    assert set(listed) == {"a.avi", "b.mp4"} and listed["a.avi"].label == 1 and listed["b.mp4"].split == "val"
    probed = {r.path.split("/")[-1]: r.n_frames for r in videos.probe_videos(videos.scan_videos(files, keep_content=True)).collect()}
    assert probed == {"a.avi": 18, "b.mp4": 5}
