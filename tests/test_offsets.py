"""Landing copies are told from new messages by ranges of offsets."""

import random

from pyspark.sql import functions as F

from fraywatch.streaming import jobs, offsets


def test_each_message_is_new_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(offsets, "_BLOCK", 16)
    rnd, seen, memory = random.Random(4), set(), scratch + "/memory"
    for batch_id in range(5):
        rows = [("t", 0, rnd.randrange(60)) for _ in range(25)] + [(rnd.choice("tu"), 1, 10 * batch_id + i) for i in range(-2, 10) if batch_id != 3]
        batch = spark.createDataFrame(rows, "topic string, partition int, offset long").withColumn("text", F.lit("x"))
        for _ in range(2 if batch_id == 2 else 1):  # one batch runs twice, as after a failure
            got = [tuple(r)[:3] for r in offsets.new_messages(batch, memory, batch_id).collect()]
            offsets.remember(batch, memory, batch_id)
            assert len(got) == len(set(got)) and set(got) == set(rows) - seen
        seen |= set(rows)
        ranges = spark.read.parquet(f"{memory}/batch_id={batch_id}").collect()
        assert {(r.topic, r.partition, o) for r in ranges for o in range(r.first, r.last + 1)} == seen
        starts = sum((t, p, o - 1) not in seen for t, p, o in seen)
        assert len(ranges) == starts  # no range could be joined with another


def test_no_messages(spark, scratch):
    none = spark.createDataFrame([], "topic string, partition int, offset long")
    for batch_id in range(2):
        assert offsets.new_messages(none, scratch + "/m", batch_id).count() == 0
        offsets.remember(none, scratch + "/m", batch_id)


def test_memory_stays_small_over_many_batches(spark, scratch):
    """Made-up alerts in order, each landed again one batch later."""
    from builders import T0, alert_row, alerts_df, frame_row, frames_df
    value = b'{"camera_id": "c", "event_time": 1772474400000, "label": "Fight", "confidence": 0.9}'
    alerts, frames = scratch + "/alerts", scratch + "/frames"
    for i in range(6):
        alerts_df(spark, [alert_row(value, o) for o in range(max(0, 10 * i - 10), 10 * i + 10)]).coalesce(1).write.mode("append").parquet(alerts)
    frames_df(spark, [frame_row("c", "f0", T0, 0)] * 2).coalesce(1).write.parquet(frames)
    run = jobs.Run(source=frames, out=scratch + "/out", checkpoint=scratch + "/ck", max_files_per_trigger=1, available_now=True)
    jobs.stream_counts_stream(spark, run, alerts)
    total = jobs.latest_batch(spark, run.path("counts")).first()
    assert (total.frames, total.alerts) == (1, 60)
    memory = spark.read.parquet(scratch + "/ck/counts-offsets")
    assert memory.select("batch_id").distinct().count() == 6
    assert memory.filter("batch_id = 5").count() == 2


def test_only_landed_topics_need_a_memory():
    run = lambda source, **kw: jobs.Run(source=source, out="o", checkpoint="c", **kw)
    assert run("/landed/frames").may_repeat
    assert not run("log:/topic").may_repeat and not run("raw-frames", kafka_options={}).may_repeat
