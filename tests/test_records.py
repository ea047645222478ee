import datetime as dt

from builders import T0, alert_row, alerts_df, frame_row, frames_df, image, ms
from fraywatch.operators import highlights, records


def test_frame_validation_reasons_and_repeats(spark):
    # made-up frame messages for the test, with broken headers, empty payloads and resends
    t = T0
    rows = [
        frame_row("cam-a", "f1", t, 1),
        frame_row("cam-a", "f1", t, 1),                                   # landing copy of offset 1
        frame_row("cam-a", "f1", t, 7, delay_ms=900),                     # resend: repeat
        frame_row("cam-a", "f2", t, 2, value=None),                       # no_payload
        frame_row("cam-a", "f3", t, 3, value=b""),
        frame_row("cam-a", "f4", t, 4, headers=[{"key": "ts", "value": b"1772476332.092"},
                                                {"key": "frame_id", "value": b"f4"}]),   # bad_ts
        frame_row("cam-a", None, t, 5),                                   # no_frame_id
        frame_row("cam-a", "f6", t, 6, headers=None),
        frame_row(" CAM-a ", "f1", t, 8),                                 # another camera, exactly
        frame_row("cam-a", "f9", t, 9, headers=[{"key": "frame_id", "value": b"f9"},
                                                {"key": "ts", "value": str(ms(t)).encode()},
                                                {"key": "ts", "value": b"oops"}]),      # first ts wins
    ]
    rows[4]["value"] = image(10)
    rows[4]["headers"] = [{"key": "ts", "value": str(ms(t)).encode()}, {"key": "frame_id", "value": b""}]
    rows[7]["headers"] = None
    df = frames_df(spark, rows)
    parsed = {(r.camera_id, r.frame_id): r for r in records.parse_frame_records(df).collect()}
    assert set(parsed) == {("cam-a", "f1"), (" CAM-a ", "f1"), ("cam-a", "f9")}
    assert parsed[("cam-a", "f1")].offset == 1
    assert parsed[("cam-a", "f1")].ts == t
    rejects = {(r.offset, r.reason) for r in records.frame_rejects(df).collect()}
    assert rejects == {(7, "repeat"), (2, "no_payload"), (3, "no_frame_id"), (4, "bad_ts"), (5, "no_frame_id"),
                       (6, "bad_ts")}


def test_late_frames_use_strict_limit(spark):
    t = T0
    df = frames_df(spark, [frame_row("c", "on", t, 1, delay_ms=5000), frame_row("c", "late", t, 2, delay_ms=5001)])
    late = records.late_frames(records.parse_frame_records(df)).collect()
    assert [(r.frame_id, r.late_ms) for r in late] == [("late", 5001)]


def test_alert_parsing_defaults_and_dead_letters(spark):
    # made-up alert messages for the test, including broken JSON and bytes that are not UTF-8
    vals = {
        0: b"{}",
        1: b'{"camera_id":"a","event_time":"2024-01-01T00:00:01.234Z","label":"Fight","confidence":0.7}',
        2: b'{"camera_id":"a","event_time":1704067201234,"label":"Fight","confidence":"0.7"}',
        3: b'{"camera_id":"a","event_time":"2024-01-01T07:00:01.234+07:00","confidence":1}',
        4: b"{x",
        5: b'{"confidence": "high"}',
        6: b'{"event_time": null}',
        7: b"[]",
        8: b"null",
        9: None,
        10: b"\xff\xfe{}",
        11: b'{"camera_id":null,"label":null,"event_time":"1704067201234","confidence":2.5}',
        12: b'{"event_time":1704067201234.9}',
        13: b'{"event_time":"2024-01-01"}',
    }
    df = alerts_df(spark, [alert_row(v, k) for k, v in vals.items()] + [alert_row(vals[1], 1)])
    parsed = {r.offset: r for r in records.parse_alert_records(df).collect()}
    assert sorted(parsed) == [0, 1, 2, 3, 11, 12]
    assert (parsed[0].camera_id, parsed[0].event_time_ms, parsed[0].label, parsed[0].confidence) == ("", 0, "", 0.0)
    assert parsed[1].event_time_ms == parsed[2].event_time_ms == parsed[3].event_time_ms == 1704067201234
    assert parsed[1].event_time == dt.datetime(2024, 1, 1, 0, 0, 1, 234000)
    assert parsed[2].confidence == 0.7 and parsed[3].confidence == 1.0
    assert parsed[11].camera_id is None and parsed[11].label is None and parsed[11].confidence == 2.5
    assert parsed[12].event_time_ms == 1704067201234
    dead = {r.offset: r.reason for r in records.alert_dead_letters(df).collect()}
    assert dead == {4: "not_object", 5: "bad_confidence", 6: "bad_event_time", 7: "not_object", 8: "not_object",
                    9: "not_object", 10: "not_object", 13: "bad_event_time"}


def test_filter_alerts_at_single_precision(spark):
    df = spark.createDataFrame(
        [(1, "Fight", 0.6), (2, "Fight", 0.59), (3, "NonFight", 0.99), (4, "fight", 0.9), (5, None, 0.9),
         (6, "Fight", 0.599999999), (7, "Fight", 0.59999999)],
        "offset int, label string, confidence double")
    kept = sorted(r.offset for r in records.filter_alerts(df).collect())
    assert kept == [1, 6]


def test_plan_highlights_examples(spark):
    df = spark.createDataFrame([(0, 1, "a", 1500), (0, 2, "a", 10000), (0, 3, None, 2500)],
                               "partition int, offset bigint, camera_id string, event_time_ms bigint")
    got = {r.offset: r for r in highlights.plan_highlights(df).collect()}
    assert (got[1].start_s, got[1].duration_s, got[1].clip_path) == ("0.000", 4, "highlights/a_1500.mp4")
    assert got[2].start_s == "8.000"
    assert got[3].clip_path == "highlights/None_2500.mp4"


def test_alert_records_round_trip(spark):
    alerts = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, 0, 0, 1, 234000), "Fight", 0.75)],
                                   "camera_id string, event_time timestamp, label string, confidence float")
    topic = records.to_alert_records(alerts).withColumn("value", records.F.col("value").cast("binary"))
    topic = topic.select(records.F.col("key").cast("binary").alias("key"), "value",
                         records.F.lit("fight-events").alias("topic"), records.F.lit(0).alias("partition"),
                         records.F.lit(0).cast("long").alias("offset"),
                         records.F.current_timestamp().alias("timestamp"), records.F.lit(0).alias("timestampType"))
    back = records.parse_alert_records(topic).collect()[0]
    assert (back.camera_id, back.event_time_ms, back.label, back.confidence) == ("a", 1704067201234, "Fight", 0.75)


def test_sinks_round_trip(spark, scratch):
    from fraywatch.sources import sinks
    frames = spark.createDataFrame([("cam", T0 + dt.timedelta(milliseconds=100 * i), f"f{i}", image(i)) for i in range(5)],
                                   "camera_id string, ts timestamp, frame_id string, value binary")
    sinks.write_frames(frames, scratch + "/topic")
    topic = spark.read.parquet(scratch + "/topic").select(
        "key", "value", "topic", records.F.lit(0).alias("partition"),
        records.F.monotonically_increasing_id().alias("offset"), records.F.current_timestamp().alias("timestamp"),
        records.F.lit(0).alias("timestampType"), "headers")
    back = sorted((r.frame_id, r.ts) for r in records.parse_frame_records(topic).collect())
    assert back == [(f"f{i}", T0 + dt.timedelta(milliseconds=100 * i)) for i in range(5)]
    msgs = alerts_df(spark, [alert_row(b'{"camera_id":"a","event_time":1,"label":"Fight","confidence":0.9}', 0),
                             alert_row(b"{x", 1)])
    ok, dead = sinks.route_dead_letters(msgs)
    assert [r.offset for r in ok.collect()] == [0] and [(r.offset, r.reason) for r in dead.collect()] == [(1, "not_object")]
    sinks.write_alert_table(ok, path=scratch + "/table")
    assert spark.read.parquet(scratch + "/table").columns == ["camera_id", "event_time", "probability"]


def test_parse_frames_with_record_time(spark):
    t = T0
    df = frames_df(spark, [frame_row("c", "f1", t, 1, delay_ms=250)])
    r = records.parse_frame_records(df, time="record").collect()[0]
    assert r.ts == r.record_ts == t + dt.timedelta(milliseconds=250)
