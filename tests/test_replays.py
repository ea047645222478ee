"""Jobs that chain parts over topic logs, gaps between frames, incidents, and where images may move."""

import datetime as dt
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import T0, alert_row, alerts_df, frame_row, frames_df
from fraywatch import schemas
from fraywatch.operators import highlights, images, monitor, records
from fraywatch.plans import frames, replays, streams, videos
from fraywatch.plans import records as record_plans
from fraywatch.sources import topic_log, topics
from fraywatch.sources.models import load_head
from fraywatch.streaming import jobs


def test_log_publishes_each_name_once_and_offsets_grow(spark, scratch):
    log = scratch + "/log"
    rows = lambda n: spark.range(n).select(F.concat(F.lit("k"), F.col("id") % 4).alias("key"), F.col("id").cast("string").alias("value"))
    assert topic_log.publish(rows(9).repartition(3), log, "a-1", "fight-events")
    assert not topic_log.publish(rows(50), log, "a-1", "fight-events")
    first = topics.read_alerts(spark, "log:" + log).agg(F.max("offset")).first()[0]
    out, check = scratch + "/out", scratch + "/check"

    def follow():
        stream = topics.read_alerts(spark, "log:" + log, stream=True)
        stream.writeStream.format("parquet").option("checkpointLocation", check).trigger(availableNow=True).start(out).awaitTermination()

    follow()
    assert topic_log.publish(rows(5), log, "a-2", "fight-events")
    follow()
    table = topics.read_alerts(spark, "log:" + log)
    assert table.schema.names == schemas.ALERT_TOPIC.names
    got = table.collect()
    assert len(got) == 14 == len({(r.partition, r.offset) for r in got})
    assert sum(r.offset > first for r in got) == 5
    assert len({(r.key, r.partition) for r in got}) == 4
    assert sorted(spark.read.parquet(out).collect()) == sorted(got)


def test_outages_of_made_up_cameras(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    times = {"a": [0, 5, 5, 10.001, 30], "A": [30], "quiet": [3, 24.999], "short": [25, 26]}
    df = spark.createDataFrame([(c, at(s)) for c, t in times.items() for s in t], "camera_id string, ts timestamp").repartition(3)
    got = {tuple(r) for r in monitor.camera_outages(df).collect()}
    assert got == {("a", at(5), at(10.001), 5001), ("a", at(10.001), at(30), 19999),
                   ("quiet", at(3), at(24.999), 21999), ("quiet", at(24.999), None, None)}
    assert monitor.camera_outages(df.limit(0)).count() == 0


def test_outages_of_landed_frames(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    by_camera = {}
    for r in record_plans.parse_frame_records(spark, root).select("camera_id", "ts").collect():
        by_camera.setdefault(r.camera_id, []).append(r.ts)
    newest, limit, want = max(map(max, by_camera.values())), dt.timedelta(seconds=5), set()
    for camera, times in by_camera.items():
        times.sort()
        want |= {(camera, a, b, (b - a) // dt.timedelta(milliseconds=1)) for a, b in zip(times, times[1:]) if b - a > limit}
        want |= {(camera, times[-1], None, None)} if newest - times[-1] > limit else set()
    assert {tuple(r) for r in frames.camera_outages(spark, root).collect()} == want and want


def test_incidents_of_landed_alerts(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    gap, margin = dt.timedelta(seconds=4), dt.timedelta(seconds=2)
    images_of, alerts, want = {}, {}, {}
    for r in frames.probed_frames(spark, root).filter("error IS NULL").select("camera_id", "ts").collect():
        images_of.setdefault(r.camera_id, []).append(r.ts)
    kept = records.filter_alerts(record_plans.parse_alert_records(spark, root)).collect()
    for r in kept:
        if r.camera_id:
            alerts.setdefault(r.camera_id, []).append((r.event_time, r.confidence))
    for camera, rows in alerts.items():
        rows.sort()
        runs = [[rows[0]]]
        for row in rows[1:]:
            runs[-1].append(row) if row[0] - runs[-1][-1][0] <= gap else runs.append([row])
        for run in runs:
            n = sum(run[0][0] - margin <= t < run[-1][0] + margin for t in images_of.get(camera, []))
            want[camera, run[0][0]] = (run[-1][0], len({t for t, _ in run}), max(c for _, c in run), n)
    got = replays.fight_incidents(spark, root).collect()
    assert {(r.camera_id, r.started): (r.ended, r.alerts, r.confidence, r.n_frames) for r in got} == want
    assert all((r.clip_path is None) == (r.n_frames == 0) for r in got)


def test_incidents_at_the_ends_of_time(spark):
    far = 9_223_372_036_854_775
    df = spark.createDataFrame([("c", far), ("c", -far)], "camera_id string, ms long").select(
        "camera_id", F.timestamp_millis("ms").alias("event_time"), F.lit(0.9).alias("confidence"))
    found = highlights.fight_incidents(df)
    none = spark.createDataFrame([], "camera_id string, frame_id string, ts timestamp")
    assert found.count() == 2 and highlights.incident_frames(found, none).count() == 0


def test_replayed_clips_score_as_their_pixels(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {r.path: r for r in replays.replay_detect_roundtrip(spark, root).collect()}
    right = []
    for r in videos.readable_with_content(spark, root).collect():
        size = r.height * r.width * 3
        pixels = np.frombuffer(r.content, np.uint8, r.n_frames * size, r.data_offset).reshape(r.n_frames, size)
        mean = pixels.mean(axis=1) * 100 / 255
        scores = [1 / (1 + np.exp(5 - mean[i:i + 16].mean() / 10)) for i in range(r.n_frames - 15)]
        row = got.pop(r.path)
        assert (row.label, row.sequences, row.predicted) == (r.label, len(scores), int(max(scores, default=0) >= 0.6))
        assert row.peak is None if not scores else abs(row.peak - max(scores)) < 1e-6
        right.append(row.predicted == r.label)
        assert row.accuracy == right[-1]
    assert list(got) == [None] and abs(got[None].accuracy - np.mean(right)) < 1e-12


def test_alerts_become_highlights_across_stops(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    topic = spark.read.parquet(f"{root}/frame_records.parquet").orderBy("timestamp", "partition", "offset").toPandas()
    head = load_head(spark.read.parquet(f"{root}/model_tensors.parquet"), "intensity_head")
    detector = jobs.Run(scratch + "/topic", scratch + "/detector", scratch + "/detector-check", max_files_per_trigger=1, available_now=True)
    consumer = jobs.Run(f"log:{detector.path('alert_topic')}", scratch + "/consumer", scratch + "/consumer-check", available_now=True)
    index = streams.decodable_frames_index(spark, root, scratch + "/index")
    for last, part in enumerate(np.array_split(np.arange(len(topic)), 2)):
        for half in np.array_split(part, 2):
            spark.createDataFrame(topic.iloc[half], schemas.FRAME_TOPIC).coalesce(1).write.mode("append").parquet(detector.source)
        jobs.detect_fights_stream(spark, detector, head, flush=bool(last))
        jobs.handle_alerts_stream(spark, consumer, index)
    got = replays.highlights_with_frames(spark, consumer).collect()
    ok = frames.probed_frames(spark, root).filter("error IS NULL").select("camera_id", "ts").toPandas()
    times = {c: g["ts"].to_numpy() for c, g in ok.groupby("camera_id")}
    want = []
    for r in frames.detect_fights_batch(spark, root).collect():
        t, near = pd.Timestamp(r.event_time), pd.Timedelta(seconds=2)
        ms = int(t.timestamp() * 1000 + 0.5)
        n = int(((times[r.camera_id] >= t - near) & (times[r.camera_id] < t + near)).sum())
        want.append((r.camera_id, r.event_time, ms, "Fight", f"highlights/{r.camera_id}_{ms}.mp4", n, r.confidence))
    got, want = sorted((*r[:4], r.clip_path, r.n_frames, r.confidence) for r in got), sorted(want)
    assert [r[:-1] for r in got] == [r[:-1] for r in want] and want
    assert [r[-1] for r in got] == pytest.approx([r[-1] for r in want])
    dead = spark.read.parquet(consumer.path("dead_letters")) if os.path.exists(consumer.path("dead_letters")) else None
    assert dead is None or dead.count() == 0


def test_missed_alerts_are_published_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    expected = frames.detect_fights_batch(spark, root)
    landed = spark.read.parquet(f"{root}/alert_records.parquet")
    topic, table = scratch + "/topic", scratch + "/table"
    first = replays.publish_missed(spark, expected, landed, topic, table).collect()
    seen = {(r.camera_id, r.event_time) for r in records.filter_alerts(records.parse_alert_records(landed)).collect()}
    assert sorted(first) == sorted(r for r in expected.collect() if (r.camera_id, r.event_time) not in seen) and first
    both = landed.unionByName(topics.read_alerts(spark, "log:" + topic))
    assert replays.publish_missed(spark, expected, both, topic, table).count() == 0
    # a run that stopped before it published: the table has its rows already
    again = replays.publish_missed(spark, expected, landed, scratch + "/other", table)
    assert again.count() == len(first) == spark.read.parquet(table).count()


def test_images_stay_where_they_are(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    run = jobs.Run(f"{root}/frame_records.parquet", scratch + "/out", scratch + "/check", available_now=True)
    jobs.ingest_frames_stream(spark, run)
    plans = [f(spark, root) for f in (record_plans.late_frames, record_plans.parse_frame_records, frames.frame_intensity,
                                      frames.camera_frame_stats)] + [jobs.landed_frames(spark, run.out)]
    for df in plans:
        text = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        moves = re.findall(r"\n\(\d+\) (?:Exchange|Sort)\b.*?\nInput \[\d+\]: \[(.*?)\]", text, re.S)
        assert not [m for m in moves if re.search(r"\b(payload|value)#", m)], text


def test_status_takes_no_resend_of_a_damaged_frame(spark, scratch):
    """Made-up messages: the newest frame arrives damaged, and a good copy of it in the next micro-batch."""
    at = lambda i: T0 + dt.timedelta(seconds=i)
    damaged = frame_row("c", "f2", at(2), 2, value=b"damaged")
    parts = [[frame_row("c", "f1", at(1), 1), damaged], [frame_row("c", "f2", at(2), 3)], [frame_row("d", "g", at(9), 4)]]
    topic, alerts = scratch + "/topic", scratch + "/alerts"
    for part in parts:
        frames_df(spark, part).coalesce(1).write.mode("append").parquet(topic)
    alerts_df(spark, [alert_row(b"{x", 0)]).coalesce(1).write.parquet(alerts)
    run = jobs.Run(topic, scratch + "/out", scratch + "/check", max_files_per_trigger=1, available_now=True)
    jobs.monitor_stream(spark, run, alerts)
    got = jobs.status_view(jobs.latest_batch(spark, run.path("status")))
    ok = images.probe_frames(records.parse_frame_records(spark.read.parquet(topic))).filter("error IS NULL")
    want = monitor.camera_status(ok, records.parse_alert_records(spark.read.parquet(alerts)))
    assert sorted(got.collect()) == sorted(want.collect())
    assert {(r.camera_id, r.last_frame_id) for r in got.collect()} == {("c", "f1"), ("d", "g")}
