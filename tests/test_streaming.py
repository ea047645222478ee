"""The streaming jobs give the batch result whatever the cut into micro-batches, across a restart."""

import os

import pandas as pd
from pyspark.sql import functions as F

from fraywatch import schemas
from fraywatch.operators import images, monitor, records, sequences
from fraywatch.streaming import jobs


def _land(spark, pdf, folder, parts):
    """Write the topic rows as ``parts`` files in record order (the arrival order of a topic)."""
    n = len(pdf)
    for i in range(parts):
        chunk = pdf.iloc[i * n // parts:(i + 1) * n // parts]
        spark.createDataFrame(chunk, schemas.FRAME_TOPIC).coalesce(1).write.mode("append").parquet(folder)


def _topic(spark, data_dir):
    t = spark.read.parquet(os.path.join(data_dir, "odd", "frame_records.parquet"))
    return t.orderBy("timestamp", "partition", "offset").toPandas()


def _batch_sequences(spark, data_dir):
    topic = spark.read.parquet(os.path.join(data_dir, "odd", "frame_records.parquet"))
    frames = records.on_time(records.parse_frame_records(topic))
    ok = images.decode_frames(frames.select("camera_id", "frame_id", "ts", "payload")).filter("error is null")
    return {(r.camera_id, r.frame_id, tuple(r.frame_ids))
            for r in sequences.sliding_sequences(ok.select("camera_id", "frame_id", "ts")).collect()}


def test_stream_sequences_equal_batch_across_cuts_and_restart(spark, data_dir, scratch):
    pdf = _topic(spark, data_dir)
    want = _batch_sequences(spark, data_dir)
    src = os.path.join(scratch, "topic")
    run = jobs.Run(source=src, out=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "ck"),
                   max_files_per_trigger=1, available_now=True)
    half = len(pdf) // 2
    _land(spark, pdf.iloc[:half], src, 4)
    jobs.sliding_sequences_stream(spark, run)           # stop after the first half
    _land(spark, pdf.iloc[half:], src, 3)
    jobs.sliding_sequences_stream(spark, run, flush=True)  # restart from the checkpoint, then end input
    got = [(r.camera_id, r.frame_id, tuple(r.frame_ids)) for r in spark.read.parquet(run.path("sequences")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_stream_sequences_with_one_partition_per_batch(spark, data_dir, scratch):
    pdf = _topic(spark, data_dir)
    src = os.path.join(scratch, "topic")
    for _, part in pdf.groupby("partition"):
        _land(spark, part, src, 1)
    run = jobs.Run(source=src, out=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "ck"),
                   max_files_per_trigger=1, available_now=True)
    jobs.sliding_sequences_stream(spark, run, flush=True)
    got = [(r.camera_id, r.frame_id, tuple(r.frame_ids)) for r in spark.read.parquet(run.path("sequences")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _batch_sequences(spark, data_dir)


def test_odd_clocks_and_broken_frames_leave_other_frames_alone(spark, scratch):
    """Made-up cameras: ``a`` is healthy, ``ahead`` runs in 2100, ``far`` has a frame of the year 5138, and ``broken``
    sends a damaged image and then a good one under the same frame id."""
    import datetime as dt
    from builders import T0, frame_row
    rows = []
    for i in range(80):
        now = T0 + dt.timedelta(milliseconds=100 * i)
        for part, cam in enumerate(["a", "ahead", "far", "broken"]):
            capture = now.replace(year=2100) if cam == "ahead" else now.replace(year=5138) if (cam, i) == ("far", 5) else now
            damaged = {"value": b"damaged"} if (cam, i) == ("broken", 20) else {}
            rows.append(frame_row(cam, f"f{i:02d}", capture, 2 * i, part, **damaged) | {"timestamp": now})
            if damaged:
                rows.append(frame_row(cam, f"f{i:02d}", capture, 2 * i + 1, part) | {"timestamp": now})
    src = os.path.join(scratch, "topic")
    _land(spark, pd.DataFrame(rows), src, 4)
    run = jobs.Run(source=src, out=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "ck"),
                   max_files_per_trigger=1, available_now=True)
    jobs.sliding_sequences_stream(spark, run, flush=True)
    got = spark.read.parquet(run.path("sequences")).select("camera_id", "frame_id", "frame_ids").collect()
    ids = {c: [f"f{i:02d}" for i in range(80)] for c in ("a", "ahead", "far", "broken")}
    ids["far"].append(ids["far"].pop(5))
    ids["broken"].remove("f20")
    want = {(c, f[i], tuple(f[i - 15:i + 1])) for c, f in ids.items() for i in range(15, len(f))}
    assert sorted((r.camera_id, r.frame_id, tuple(r.frame_ids)) for r in got) == sorted(want)


def test_late_frame_dropped_on_time_frame_reordered(spark, scratch):
    from builders import T0, frame_row
    import datetime as dt
    rows = [frame_row("c", f"f{i:02d}", T0 + dt.timedelta(milliseconds=100 * i), i) for i in range(20)]
    rows.append(frame_row("c", "late3s", T0 + dt.timedelta(milliseconds=50), 20, delay_ms=2000 + 3000))
    rows.append(frame_row("c", "late60s", T0 + dt.timedelta(milliseconds=60), 21, delay_ms=60000))
    rows[20]["timestamp"] = T0 + dt.timedelta(milliseconds=2050)
    pdf = pd.DataFrame(rows)
    src = os.path.join(scratch, "topic")
    spark.createDataFrame(pdf, schemas.FRAME_TOPIC).coalesce(1).write.parquet(src)
    run = jobs.Run(source=src, out=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "ck"),
                   available_now=True)
    jobs.sliding_sequences_stream(spark, run, flush=True)
    got = spark.read.parquet(run.path("sequences")).collect()
    ids = {fid for r in got for fid in r.frame_ids}
    assert "late3s" in ids and "late60s" not in ids
    assert len(got) == 21 - 15


def test_a_silent_camera_s_last_frames_are_released(spark, scratch):
    """A live run over made-up frames of one camera, which then sends nothing more and has no end marker."""
    import datetime as dt
    import time
    from builders import T0, frame_row, frames_df
    rows = [frame_row("c", f"f{i:02d}", T0 + dt.timedelta(milliseconds=100 * i), i) for i in range(20)]
    frames_df(spark, rows).coalesce(1).write.parquet(os.path.join(scratch, "topic"))
    run = jobs.Run(source=os.path.join(scratch, "topic"), out=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "ck"),
                   trigger="1 second", silence_ms=2000)
    query = jobs.sliding_sequences_stream(spark, run)
    try:
        seen, until = 0, time.time() + 90
        while seen < 5 and time.time() < until:
            time.sleep(1)
            if os.path.isdir(run.path("sequences")):
                seen = spark.read.schema("frame_id string").parquet(run.path("sequences")).count()
    finally:
        query.stop()
    assert seen == 5


def test_alert_copies_in_later_batches_change_nothing(spark, scratch):
    """Made-up alerts, the first of which is landed again in the next micro-batch."""
    from builders import T0, alert_row, alerts_df, frame_row, frames_df
    value = b'{"camera_id": "c", "event_time": 1772474400000, "label": "Fight", "confidence": 0.9}'
    alerts, frames = os.path.join(scratch, "alerts"), os.path.join(scratch, "frames")
    for offsets in ([0, 1], [0, 2]):
        alerts_df(spark, [alert_row(value, i) for i in offsets]).coalesce(1).write.mode("append").parquet(alerts)
    frames_df(spark, [frame_row("c", "f0", T0, 0)]).coalesce(1).write.parquet(frames)

    def run(source, name):
        return jobs.Run(source=source, out=os.path.join(scratch, name), checkpoint=os.path.join(scratch, name, "ck"),
                        max_files_per_trigger=1, available_now=True)

    consumer, dashboard = run(alerts, "consumer"), run(frames, "dashboard")
    jobs.handle_alerts_stream(spark, consumer, spark.createDataFrame([("c", "f0", T0)], "camera_id string, frame_id string, ts timestamp"))
    jobs.monitor_stream(spark, dashboard, alerts)
    for rows in (spark.read.parquet(consumer.path("highlights")), jobs.latest_batch(spark, dashboard.path("recent"))):
        assert sorted(r.offset for r in rows.select("offset").collect()) == [0, 1, 2]


def test_stream_counts_equal_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    run = jobs.Run(source=os.path.join(root, "frame_records.parquet"), out=os.path.join(scratch, "out"),
                   checkpoint=os.path.join(scratch, "ck"), available_now=True)
    jobs.stream_counts_stream(spark, run, os.path.join(root, "alert_records.parquet"))
    got = jobs.latest_batch(spark, run.path("counts")).collect()[0]
    alerts = records.parse_alert_records(spark.read.parquet(os.path.join(root, "alert_records.parquet")))
    want = monitor.stream_counts(spark.read.parquet(os.path.join(root, "frame_records.parquet")), alerts).collect()[0]
    assert (got.frames, got.alerts) == (want.frames, want.alerts)


def _ingested(spark, run, topic):
    """Frames and rejects of the ingest job, each beside those of the whole topic read at once."""
    jobs.ingest_frames_stream(spark, run)
    key = ["camera_id", "frame_id", "partition", "offset", "ts", "record_ts", F.md5("payload").alias("image")]
    rows = lambda df, *c: sorted(map(repr, df.select(*c).collect()))
    return [(rows(jobs.landed_frames(spark, run.out), *key), rows(records.parse_frame_records(topic), *key)),
            (rows(jobs.landed_rejects(spark, run.out), "*"), rows(records.frame_rejects(topic), "*"))]


def test_ingest_lands_each_frame_once_in_any_order(spark, data_dir, scratch):
    pdf = _topic(spark, data_dir)
    for name, order in (("arrival", pdf), ("reversed", pdf.iloc[::-1])):
        src = os.path.join(scratch, name, "topic")
        _land(spark, order, src, 5)
        run = jobs.Run(source=src, out=os.path.join(scratch, name, "out"), checkpoint=os.path.join(scratch, name, "ck"),
                       max_files_per_trigger=1, available_now=True)
        topic = spark.read.parquet(os.path.join(data_dir, "odd", "frame_records.parquet"))
        for got, want in _ingested(spark, run, topic):
            assert got == want and want


def test_ingest_takes_a_lower_offset_that_comes_later(spark, scratch):
    """Made-up messages: a resend stamped with another hour, its original a batch later, and copies after a restart."""
    import datetime as dt
    from builders import T0, frame_row, frames_df, image
    src = os.path.join(scratch, "topic")
    run = jobs.Run(source=src, out=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "ck"),
                   max_files_per_trigger=1, available_now=True)
    first = frame_row("a", "f1", T0, 1, value=image(10))
    resend = frame_row("a", "f1", T0 + dt.timedelta(hours=3), 7, value=image(20))
    broken = frame_row("a", None, T0, 8)
    for part in ([resend, broken], [first], [first, resend, broken]):
        frames_df(spark, part).coalesce(1).write.mode("append").parquet(src)
        found = _ingested(spark, run, spark.read.parquet(src))
        assert all(got == want for got, want in found)
    assert [len(got) for got, _ in found] == [1, 2]


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=3, deadline=None)
@given(st.randoms(use_true_random=False), st.integers(2, 5), st.integers(1, 2))
def test_stream_equals_batch_for_random_cuts(spark, rnd, parts, per_trigger):
    """Made-up frames with arrival disorder, resends and late frames, cut at random into batches."""
    import datetime as dt
    import tempfile
    from builders import T0, frame_row
    rows, offset = [], 0
    for cam in ("a", "b", "B"):
        for i in range(rnd.randint(10, 40)):
            capture = T0 + dt.timedelta(milliseconds=100 * i + rnd.randint(0, 50))
            delay = rnd.choice([20, 30, 1500, 4500, 4999]) if rnd.random() > 0.05 else rnd.choice([5001, 60000])
            rows.append(frame_row(cam, f"{cam}{i:03d}", capture, offset, delay_ms=delay))
            offset += 1
            if rnd.random() < 0.05:  # a resend of the same frame, later
                rows.append(frame_row(cam, f"{cam}{i:03d}", capture, offset, delay_ms=delay + 700))
                offset += 1
    pdf = pd.DataFrame(rows).sort_values(["timestamp", "offset"]).reset_index(drop=True)
    topic = spark.createDataFrame(pdf, schemas.FRAME_TOPIC)
    frames = records.on_time(records.parse_frame_records(topic))
    want = {(r.camera_id, r.frame_id, tuple(r.frame_ids))
            for r in sequences.sliding_sequences(frames.select("camera_id", "frame_id", "ts")).collect()}
    work = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(work, "topic")
    cuts = sorted(rnd.sample(range(1, len(pdf)), parts - 1))
    bounds = [0] + cuts + [len(pdf)]
    run = jobs.Run(source=src, out=os.path.join(work, "out"), checkpoint=os.path.join(work, "ck"),
                   max_files_per_trigger=per_trigger, available_now=True)
    for k, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        spark.createDataFrame(pdf.iloc[lo:hi], schemas.FRAME_TOPIC).coalesce(1).write.mode("append").parquet(src)
        if k == len(bounds) // 2 - 1:
            jobs.sliding_sequences_stream(spark, run)  # stop and restart midway
    jobs.sliding_sequences_stream(spark, run, flush=True)
    got = [(r.camera_id, r.frame_id, tuple(r.frame_ids)) for r in spark.read.parquet(run.path("sequences")).collect()]
    assert len(got) == len(set(got)) and set(got) == want
