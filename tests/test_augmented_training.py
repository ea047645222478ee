"""Clips augmented anew each epoch: the rules of the course, the draws, and the kept head."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraywatch.operators import clips
from fraywatch.operators.augmented_training import Course, fit_augmented_head
from fraywatch.plans import training
from fraywatch.session import read_table
from fraywatch.sources import models as model_store


def test_course_of_made_up_results():
    course, rates = Course(), []
    losses = [1.0, 0.99995, 0.9, *[0.9] * 6, 0.95, 0.5]
    for epoch, loss in enumerate(losses, 1):
        rates.append(course.rate)
        assert course.note(epoch, loss, 0.5 if epoch > 1 else 0.0) == (epoch < 12)
    assert rates == [1e-3] * 9 + [5e-4] * 2 and course.kept == 2
    assert not course.note(12, 0.4, 0.5)  # the tenth epoch running without a higher accuracy
    never = Course()
    assert [never.note(e, None, None) for e in range(1, 11)] == [True] * 9 + [False]
    assert never.kept is None and never.rate == 5e-4
    assert [Course(epochs=3).note(e, 1.0, 1.0) for e in (1, 2, 3)] == [True, True, False]


def test_frames_are_mirrored_and_varied_by_their_shares():
    frames = np.random.default_rng(1).integers(60, 190, (4000, 2, 3, 3), dtype=np.uint8)
    out = clips.augment_frames(frames, np.random.default_rng(2))
    same, mirrored = (out == frames).all(axis=(1, 2, 3)), (out == frames[:, :, ::-1]).all(axis=(1, 2, 3))
    assert abs(same.mean() - 0.2) < 0.03 and abs(mirrored.mean() - 0.2) < 0.03
    assert (clips.augment_frames(frames, np.random.default_rng(3), 1, 0) == frames[:, :, ::-1]).all()
    assert (clips.augment_frames(frames, np.random.default_rng(3), 0, 0) == frames).all()


def _made_up_clips(spark, n=24, size=4):
    rng = np.random.default_rng(5)
    rows = [(f"clip-{i}", i % 2, i < n * 3 // 4, rng.integers(30 + 90 * (i % 2), 130 + 90 * (i % 2), (10, size, size, 3), dtype=np.uint8).tobytes())
            for i in range(n)]
    return spark.createDataFrame(rows, "path string, label int, is_train boolean, clip binary")


def test_result_does_not_depend_on_partitions(spark):
    data = _made_up_clips(spark)
    one, a = fit_augmented_head(spark, data.coalesce(1), 4, training.CLASSES, "h", course=Course(epochs=4))
    two, b = fit_augmented_head(spark, data.repartition(5), 4, training.CLASSES, "h", course=Course(epochs=4), most_rows=2)
    assert np.allclose(one.kernel, two.kernel, atol=1e-7) and a.count() == b.count() == 4
    for x, y in zip(a.orderBy("epoch").collect(), b.orderBy("epoch").collect()):
        assert np.allclose(x, y, atol=1e-6)


def test_training_learns_and_needs_training_clips(spark):
    data = _made_up_clips(spark)
    _, history = fit_augmented_head(spark, data, 4, training.CLASSES, "h", course=Course(rate=0.3))
    rows = history.orderBy("epoch").collect()
    assert rows[-1].train_loss < rows[0].train_loss and max(r.val_acc for r in rows) == 1.0
    for none in (data.filter("NOT is_train"), data.limit(0)):
        head, history = fit_augmented_head(spark, none, 4, training.CLASSES, "h")
        assert head is None and history.count() == 0


@pytest.mark.parametrize("held_out", [True, False])
def test_saved_head_reproduces_the_kept_epoch(spark, data_dir, scratch, held_out):
    files = read_table(spark, os.path.join(data_dir, "sf0.1"), "video_files")
    files.filter(F.lit(held_out) | ~F.col("path").contains("/val/")).write.parquet(scratch + "/video_files.parquet")
    rows = training.train_augmented_head_in(spark, scratch, scratch + "/job").orderBy("epoch").collect()
    assert [r.epoch for r in rows] == list(range(1, len(rows) + 1)) and len({r.train_loss for r in rows}) == len(rows)
    best = max(r.val_acc for r in rows)
    kept = [r for r in rows if r.kept]
    assert kept == [next(r for r in rows if r.val_acc == best)] and best > 0
    assert len(rows) == min(100, kept[0].epoch + 10)

    head = model_store.load_head(model_store.load_model(spark, scratch + "/job/model", "augmented_head"), "augmented_head")
    probed = training.vplans.readable_with_content(spark, scratch)
    if held_out:
        probed = probed.filter("split = 'val'")
    else:
        probed = probed.join(training.vplans.stratified_split(spark, scratch).filter("subset = 'test'").select("path"), "path")
    built = clips.rgb_clips(probed, clips.contiguous_indices(F.col("n_frames"), F.col("path")), 112).select("label", "clip").collect()
    x = np.array([np.reshape(r.clip, (10, -1)).mean(axis=0) for r in built])
    z = x @ head.kernel + head.bias
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    label = np.array([r.label for r in built])
    assert np.isclose(-np.log(np.clip(p[np.arange(len(p)), label], 1e-7, 1)).mean(), kept[0].val_loss, atol=1e-5)
    assert (p.argmax(axis=1) == label).mean() == kept[0].val_acc
    counts = {(r.true_label, r.predicted): r["count"] for r in spark.read.parquet(scratch + "/job/confusion").collect()}
    assert counts == {(a, b): int(((label == a) & (p.argmax(axis=1) == b)).sum()) for a in (0, 1) for b in (0, 1)}


def test_training_clips_are_varied_and_others_are_not(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    built = {r.path: r for r in training.build_clip_dataset(spark, root).collect()}
    again = {r.path: r.clip for r in training.build_clip_dataset(spark, root).collect()}
    plain = clips.rgb_clips(training.vplans.readable_with_content(spark, root),
                            clips.contiguous_indices(F.col("n_frames"), F.col("path")), 112).select("path", "clip").collect()
    assert len(plain) == len(built) > 0
    for r in plain:
        row = built[r.path]
        assert row.clip == again[r.path] and len(row.clip) == 10 * 3 * 112 * 112
        assert row.augmented == (row.split == "train") == (row.clip != r.clip)
