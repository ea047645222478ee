"""Frame-topic jobs on the odd tables (nulls, repeats, copies), checked by brute force in Python."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fraywatch.plans import frames, records, streams


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_camera_frame_stats_agree_with_parts(spark, odd):
    stats = {r.camera_id: r for r in frames.camera_frame_stats(spark, odd).collect()}
    topic = spark.read.parquet(os.path.join(odd, "frame_records.parquet")).collect()
    messages = {}
    for r in topic:
        messages.setdefault((r.topic, r.partition, r.offset), r)
    parsed = records.parse_frame_records(spark, odd).collect()
    rejects = records.frame_rejects(spark, odd).collect()
    decoded = frames.decode_frames(spark, odd).collect()
    late = records.late_frames(spark, odd).collect()
    for cam, s in stats.items():
        assert s.messages == sum(1 for m in messages.values() if m.key.decode() == cam)
        assert s.valid == sum(1 for r in parsed if r.camera_id == cam)
        assert s.rejected == sum(1 for r in rejects if r.camera_id == cam and r.reason != "repeat")
        assert s.repeats == sum(1 for r in rejects if r.camera_id == cam and r.reason == "repeat")
        assert s.undecodable == sum(1 for r in decoded if r.camera_id == cam and r.error == "undecodable")
        assert s.late == sum(1 for r in late if r.camera_id == cam)
        assert s.valid + s.rejected + s.repeats == s.messages
        ts = [r.ts for r in parsed if r.camera_id == cam]
        assert (s.first_ts, s.last_ts) == ((min(ts), max(ts)) if ts else (None, None))


def test_cut_clips_brute_force(spark, odd):
    clips = {(r.partition, r.offset): r for r in frames.cut_clips(spark, odd).collect()}
    alerts = records.parse_alert_records(spark, odd).collect()
    ok = [r for r in frames.decode_frames(spark, odd).collect() if r.error is None]
    assert len(clips) == len(alerts)
    for a in alerts:
        want = sorted((f.ts, f.frame_id) for f in ok if a.camera_id and f.camera_id == a.camera_id
                      and a.event_time - dt.timedelta(seconds=2) <= f.ts < a.event_time + dt.timedelta(seconds=2))
        got = clips[(a.partition, a.offset)]
        assert got.frame_ids == [fid for _, fid in want] and got.n_frames == len(want)


def test_camera_status_brute_force(spark, odd):
    status = {r.camera_id: r for r in streams.camera_status(spark, odd).collect()}
    ok = [r for r in frames.decode_frames(spark, odd).collect() if r.error is None]
    alerts = [a for a in records.parse_alert_records(spark, odd).collect() if a.confidence >= 0.6]
    assert set(status) == {f.camera_id for f in ok}
    for cam, s in status.items():
        last = max((f.ts, f.frame_id) for f in ok if f.camera_id == cam)
        assert (s.last_ts, s.last_frame_id) == last
        mine = [a for a in alerts if a.camera_id == cam]
        alert_time = max((a.event_time for a in mine), default=None)
        assert s.alert_time == alert_time
        fight = alert_time is not None and alert_time >= last[0] - dt.timedelta(seconds=5)
        assert s.status == ("FIGHT" if fight else "Normal")
        if fight:
            assert s.confidence == max(a.confidence for a in mine if a.event_time == alert_time)
        else:
            assert s.confidence is None


def test_streaming_detector_equals_batch_detector(spark, odd):
    got = sorted((r.camera_id, r.frame_id, r.confidence) for r in streams.detect_fights_intensity(spark, odd).collect())
    want = sorted((r.camera_id, r.frame_id, r.confidence) for r in frames.detect_fights_batch(spark, odd).collect())
    assert got == want and got


def test_handle_alerts_documents(spark, odd):
    docs = {(r.partition, r.offset): r for r in streams.handle_alerts(spark, odd).collect()}
    clips = {(r.partition, r.offset): r.n_frames for r in frames.cut_clips(spark, odd).collect()}
    plans = {(r.partition, r.offset): r.clip_path for r in records.plan_highlights(spark, odd).collect()}
    assert set(docs) == set(plans)
    for k, d in docs.items():
        assert d.clip_path == (plans[k] if clips[k] > 0 else None)


def test_detector_quarantine(spark, odd, scratch):
    from fraywatch.sources.models import load_head
    from fraywatch.streaming import jobs
    run = jobs.Run(source=os.path.join(odd, "frame_records.parquet"), out=os.path.join(scratch, "out"),
                   checkpoint=os.path.join(scratch, "ck"), available_now=True)
    head = load_head(spark.read.parquet(os.path.join(odd, "model_tensors.parquet")), "intensity_head")
    jobs.detect_fights_stream(spark, run, head, flush=True)
    q = spark.read.parquet(run.path("quarantine")).collect()
    assert len(q) == len({(r.partition, r.offset) for r in q})
    q = q + spark.read.parquet(run.path("quarantine_undecodable")).select(
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), "camera_id", "frame_id",
        "reason").collect()
    invalid = {(r.partition, r.offset) for r in records.frame_rejects(spark, odd).collect() if r.reason != "repeat"}
    assert {(r.partition, r.offset) for r in q if r.reason not in ("late", "undecodable")} == invalid
    assert not any(r.reason == "undecodable" and r.frame_id in {x.frame_id for x in q if x.reason == "late"} for r in q)
    late = {r.frame_id for r in records.late_frames(spark, odd).collect()}
    assert late <= {r.frame_id for r in q if r.reason == "late"}
    undecodable = {r.frame_id for r in frames.decode_frames(spark, odd).collect() if r.error}
    assert undecodable - late <= {r.frame_id for r in q if r.reason == "undecodable"}


def test_fill_missing_frames_brute_force(spark, odd):
    got = {(r.camera_id, r.frame_id): r.source_frame_id for r in frames.fill_missing_frames(spark, odd).collect()}
    dec = frames.decode_frames(spark, odd).collect()
    want = {}
    by_cam = {}
    for r in dec:
        by_cam.setdefault(r.camera_id, []).append(r)
    for cam, rows in by_cam.items():
        last = None
        for r in sorted(rows, key=lambda r: (r.ts, r.frame_id)):
            if r.error is None:
                last = r.frame_id
            if last is not None:
                want[(cam, r.frame_id)] = last
    assert got == want


def test_score_sequences_formula(spark, odd):
    import math
    scored = {(r.camera_id, r.frame_id): r for r in frames.score_sequences(spark, odd).collect()}
    inten = {(r.camera_id, r.frame_id): (r.ts, r.intensity) for r in frames.frame_intensity(spark, odd).collect()}
    seqs = frames.sliding_sequences(spark, odd).collect()
    assert len(seqs) == len(scored)
    for s in seqs:
        m = sum(inten[(s.camera_id, f)][1] for f in s.frame_ids) / 16
        p = 1 / (1 + math.exp(5 - m / 10))
        r = scored[(s.camera_id, s.frame_id)]
        assert r.p_fight == pytest.approx(p, abs=1e-9)
        assert r.label == ("Fight" if p > 0.5 else "NonFight")
        assert r.confidence == pytest.approx(max(p, 1 - p), abs=1e-6)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_confidence_quantiles_within_rank_tolerance(spark, data_dir, folder):
    import math
    root = os.path.join(data_dir, folder)
    got = {r.camera_id: r for r in frames.alert_confidence_quantiles(spark, root).collect()}
    alerts = [a for a in records.parse_alert_records(spark, root).collect() if a.label == "Fight"]
    cams = {a.camera_id for a in alerts}
    assert set(got) == cams
    for cam in cams:
        vals = sorted(a.confidence for a in alerts if a.camera_id == cam)
        n = len(vals)
        assert got[cam].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= getattr(got[cam], name) <= vals[hi - 1]


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_stream_monitor_equals_batch(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert sorted(map(tuple, streams.recent_alerts(spark, root).collect())) == \
        sorted(map(tuple, frames.recent_alerts(spark, root).collect()))
    assert sorted(map(tuple, streams.camera_status(spark, root).collect())) == \
        sorted(map(tuple, frames.camera_status(spark, root).collect()))
