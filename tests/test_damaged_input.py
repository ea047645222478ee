"""One odd message or file never stops a job, and near misses of a format are not accepted.  All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraywatch.functions import npy
from fraywatch.operators import highlights, images, ordering, records


def _alerts(spark, values):
    now = dt.datetime(2026, 3, 2, 18)
    rows = [(b"cam", v.encode(), "fight-events", 0, i, now, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int")


@pytest.mark.parametrize("value, reason", [
    ('{"camera_id": "a"} trailing', "not_object"),
    ('{"camera_id": "a"}{"camera_id": "b"}', "not_object"),
    ('{"camera_id": "a"},{"camera_id": "b"}', "not_object"),
    ('{"event_time": "1700000000000\\n"}', "bad_event_time"),
    ('{"confidence": "0.9\\n"}', "bad_confidence"),
    ('{"camera_id": "a", "camera_id": "b"}', None),
])
def test_alert_text_must_be_one_whole_object(spark, value, reason):
    assert records.classify_alert_messages(_alerts(spark, [value])).first()["reason"] == reason


def test_event_time_is_truncated_toward_zero(spark):
    row = records.classify_alert_messages(_alerts(spark, ['{"event_time": 0.9999999}'])).first()
    assert row["event_time_ms"] == 0


def test_last_accepted_event_time_can_be_cut(spark):
    alerts = records.parse_alert_records(_alerts(spark, ['{"camera_id": "a", "event_time": 9223372036854775}']))
    frames = spark.createDataFrame([], "camera_id string, frame_id string, ts timestamp")
    assert highlights.cut_clips(alerts, frames).select("n_frames").first()[0] == 0


def test_damaged_headers_are_no_image_and_no_clip(spark):
    short_header = b"\x89PNG\r\n\x1a\n" + b"\x00\x00\x00\x02IHDR\x00\x01" + b"\x00" * 8
    assert spark.createDataFrame([(short_header,)], "v binary").select(images.is_image(F.col("v"))).first()[0] is False
    header = b"{[1]: 2}\n"
    assert npy.clip_shape(npy.MAGIC + b"\x01\x00" + len(header).to_bytes(2, "little") + header) is None


def test_global_index_is_a_numbering_with_further_columns(spark):
    rows = spark.range(0, 60_000, numPartitions=7).select((F.col("id") * 7919 % 60_000).alias("k"), F.rand(3).alias("x"))
    out = ordering.with_global_index(rows, [F.col("k")])
    assert out.agg(F.count_distinct("_index"), F.max("_index")).first() == (60_000, 59_999)
