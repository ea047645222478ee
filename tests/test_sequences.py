import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import T0, camera_frames
from fraywatch.operators import sequences


def _brute(rows, length=16):
    out = {}
    by_cam = {}
    for cam, fid, ts in rows:
        by_cam.setdefault(cam, []).append((ts, fid))
    for cam, fr in by_cam.items():
        fr.sort()
        for i in range(length - 1, len(fr)):
            out[(cam, fr[i][1])] = [f for _, f in fr[i - length + 1:i + 1]]
    return out


def _got(df):
    return {(r.camera_id, r.frame_id): list(r.frame_ids) for r in df.collect()}


def test_window_counts_15_16_20(spark):
    frames = camera_frames(spark, {"a": 15, "b": 16, "c": 20})
    got = _got(sequences.sliding_sequences(frames))
    assert sum(1 for k in got if k[0] == "a") == 0
    assert sum(1 for k in got if k[0] == "b") == 1
    assert sum(1 for k in got if k[0] == "c") == 5


def test_equal_times_ordered_by_frame_id_and_chunks_bridged(spark):
    rows = [("a", f"x{i:02d}", T0 + dt.timedelta(seconds=i // 2)) for i in range(40)]
    rows += [("a", f"y{i:02d}", T0 + dt.timedelta(hours=2, seconds=i)) for i in range(3)]
    frames = spark.createDataFrame(rows, "camera_id string, frame_id string, ts timestamp")
    for chunk in (1_000, 60_000, 10_000_000):
        for block in (16, 19, 1 << 14):
            assert _got(sequences.sliding_sequences(frames, chunk_ms=chunk, block=block)) == _brute(rows)


def test_a_busy_camera_is_spread_over_tasks(spark):
    """No window but that over the counts of chunks gathers a camera."""
    frames = camera_frames(spark, {"busy": 6000, "b": 20}, step_ms=100)
    seqs = sequences.sliding_sequences(frames.repartition(4), chunk_ms=2_000, block=64)
    assert seqs.count() == 6000 - 15 + 5
    plan = seqs._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    by_camera = [line for line in windows if re.search(r"\], \[camera_id#\d+\], \[", line)]
    assert len(windows) > 3 and len(by_camera) == 1 and "Window [sum(_c#" in by_camera[0]  # one count per chunk


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "B"]), st.integers(0, 400)), min_size=0, max_size=120))
def test_windows_equal_brute_force_for_any_chunking(spark, draws):
    rows = [(cam, f"{cam}{i:03d}", T0 + dt.timedelta(milliseconds=137 * t)) for i, (cam, t) in enumerate(draws)]
    frames = spark.createDataFrame(rows, "camera_id string, frame_id string, ts timestamp")
    assert _got(sequences.sliding_sequences(frames, chunk_ms=3_000, block=20)) == _brute(rows)


def test_filter_valid_sequences_drops_resolution_change(spark):
    rows = [("a", f"f{i:02d}", T0 + dt.timedelta(milliseconds=100 * i), 1024 if i < 20 else 768) for i in range(30)]
    frames = spark.createDataFrame(rows, "camera_id string, frame_id string, ts timestamp, width int")
    seqs = sequences.filter_valid_sequences(sequences.sliding_sequences(frames, values=("width",)))
    got = sorted((r.frame_id, r.width) for r in seqs.collect())
    assert got == [(f"f{i:02d}", 1024) for i in range(15, 20)]


def test_fill_missing_frames(spark):
    rows = [("a", "0", T0, "undecodable"), ("a", "1", T0 + dt.timedelta(seconds=1), None),
            ("a", "2", T0 + dt.timedelta(seconds=2), "undecodable"),
            ("a", "3", T0 + dt.timedelta(minutes=9), "undecodable"), ("a", "4", T0 + dt.timedelta(minutes=9, seconds=1), None)]
    df = spark.createDataFrame(rows, "camera_id string, frame_id string, ts timestamp, error string")
    for chunk in (500, 60_000):
        got = {r.frame_id: r.source_frame_id for r in sequences.fill_missing_frames(df, chunk_ms=chunk).collect()}
        assert got == {"1": "1", "2": "1", "3": "1", "4": "4"}


def test_sample_uniform_examples(spark):
    clips = spark.createDataFrame([("p15", 15), ("p16", 16), ("p31", 31), ("p150", 150)], "path string, n_frames int")
    got = {}
    for r in sequences.sample_uniform(clips).collect():
        got.setdefault(r.path, []).append((r.pos, r.frame_idx))
    assert "p15" not in got
    assert [i for _, i in sorted(got["p16"])] == list(range(16))
    assert [i for _, i in sorted(got["p31"])] == list(range(16))
    assert [i for _, i in sorted(got["p150"])] == [9 * k for k in range(16)]


def test_sample_contiguous_examples(spark):
    clips = spark.createDataFrame([("p3", 3), ("p9", 9), ("p10", 10)] + [(f"q{i}", 50) for i in range(200)],
                                  "path string, n_frames int")
    got = {}
    for r in sequences.sample_contiguous(clips, seed=7).collect():
        got.setdefault(r.path, []).append((r.pos, r.frame_idx))
    seq = {k: [i for _, i in sorted(v)] for k, v in got.items()}
    assert seq["p3"] == [0, 1, 2] + [2] * 7
    assert seq["p9"] == list(range(9)) + [8]
    assert seq["p10"] == list(range(10))
    starts = [seq[f"q{i}"][0] for i in range(200)]
    assert all(0 <= s <= 40 for s in starts) and len(set(starts)) > 20
    again = {r.path: r.frame_idx for r in sequences.sample_contiguous(clips, seed=7).collect() if r.pos == 0}
    assert all(again[f"q{i}"] == starts[i] for i in range(200))
