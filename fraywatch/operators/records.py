"""Record shaping for the frame and alert topics: parse, validate, quarantine and publish.

Every function is a plain DataFrame transformation built from native expressions, so it runs the
same on a table and on a stream and stays inside whole-stage code generation.  Messages are
identified by ``(topic, partition, offset)``; a landing that read a batch twice produces exact
copies, which collapse here.  De-duplication uses aggregates (with map-side partial aggregation)
rather than per-key windows, so a key or group of copies holding a large share of all rows is
reduced in every map task before the shuffle.  Images stay where they are: copies are found on
narrow columns, by the file and row that hold them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraywatch.session import stored

MESSAGE_ID = ["topic", "partition", "offset"]

# Epoch milliseconds whose microsecond value still fits a 64-bit timestamp.
_MAX_EPOCH_MS = 9_223_372_036_854_775


def _first_header(name: str) -> Column:
    """Text of the first header called ``name`` (null when absent)."""
    hit = F.try_element_at(F.filter("headers", lambda h: h["key"] == F.lit(name)), F.lit(1))
    return hit["value"].cast("string")


def _epoch_ms_from_digits(text: Column) -> Column:
    """Epoch ms from text made of ASCII digits only; null otherwise or when out of range."""
    ms = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
    return F.when(ms <= F.lit(_MAX_EPOCH_MS), ms)


def classify_frame_messages(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``camera_id, frame_id, ts, record_ts, payload`` and ``reason`` (null when valid).

    Reasons, first that applies: ``no_payload`` (value null or empty), ``bad_ts`` (no ``ts`` header,
    or the first one is not ASCII digits alone), ``no_frame_id`` (missing or empty ``frame_id``).
    The camera id is the key decoded as UTF-8, kept exactly (no trimming or case folding).  ``keep`` names further
    columns to pass on.
    """
    ts_ms = _epoch_ms_from_digits(_first_header("ts"))
    frame_id = _first_header("frame_id")
    reason = (F.when(F.col("value").isNull() | (F.length("value") == 0), "no_payload")
              .when(ts_ms.isNull(), "bad_ts")
              .when(frame_id.isNull() | (frame_id == ""), "no_frame_id"))
    return records.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("camera_id"),
        frame_id.alias("frame_id"),
        F.timestamp_millis(ts_ms).alias("ts"),
        F.col("timestamp").alias("record_ts"),
        F.col("value").alias("payload"),
        reason.alias("reason"), *keep,
    )


def _with_places(records: DataFrame) -> DataFrame | None:
    """``records`` with the ``_file`` and ``_row`` that hold each message, or None if they don't come straight from files."""
    try:
        return records.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return None


def parse_frame_records(records: DataFrame, time: str = "header", landed: bool = True) -> DataFrame:
    """Validated frames, one row per ``(camera_id, frame_id)``.

    Among valid messages carrying the same camera and frame id (resends and landing copies) the
    one with the lowest ``(partition, offset)`` is kept.  ``ts`` is the capture time from the
    ``ts`` header, or with ``time='record'`` the time the message reached the topic;
    ``record_ts`` is always the latter.

    For a topic landed as files, frames that occur more than once are found first, without their images, and stored.
    Each message is then checked against that small table where it lies.  Otherwise an aggregate keeps the first message;
    its partial step runs in every map task.  ``landed=False`` says at once that ``records`` are no files, but a micro-batch.
    """
    placed = _with_places(records) if landed else None
    if placed is not None:
        valid = classify_frame_messages(placed, ("_file", "_row")).filter(F.col("reason").isNull())
        place = F.struct("partition", "offset", "topic", "_file", "_row")
        resent = (valid.groupBy(F.col("camera_id").alias("_camera"), F.col("frame_id").alias("_frame"))
                  .agg(F.min(place).alias("_first"), F.count("*").alias("_copies")).filter("_copies > 1")
                  .select("_camera", "_frame", F.col("_first._file").alias("_first_file"), F.col("_first._row").alias("_first_row")))
        same = F.col("camera_id").eqNullSafe(F.col("_camera")) & (F.col("frame_id") == F.col("_frame"))
        valid = valid.join(stored(resent, "resent-frames"), same, "left").filter(
            "_first_row IS NULL OR (_row = _first_row AND _file = _first_file)")
    else:
        valid = classify_frame_messages(records).filter(F.col("reason").isNull())
        first = F.min(F.struct("partition", "offset", "topic", "ts", "record_ts", "payload")).alias("m")
        valid = valid.groupBy("camera_id", "frame_id").agg(first).select("camera_id", "frame_id", "m.*")
    ts = F.col("record_ts") if time == "record" else F.col("ts")
    return valid.select("camera_id", "frame_id", ts.alias("ts"), "record_ts", "partition", "offset", "payload")


def frame_rejects(records: DataFrame) -> DataFrame:
    """Messages that :func:`parse_frame_records` does not keep, each with one reason.

    Besides the validation reasons, a valid message is a ``repeat`` when a lower
    ``(partition, offset)`` carries the same camera and frame id.
    """
    return message_rejects(classify_frame_messages(records))


def message_rejects(msgs: DataFrame) -> DataFrame:
    """:func:`frame_rejects` for messages that :func:`classify_frame_messages` has already judged."""
    msgs = msgs.select(*MESSAGE_ID, "camera_id", "frame_id", "reason").dropDuplicates(MESSAGE_ID)
    keep = (msgs.filter(F.col("reason").isNull())
            .groupBy("camera_id", "frame_id")
            .agg(F.min(F.struct("partition", "offset", "topic")).alias("kept")))
    tagged = msgs.join(keep, ["camera_id", "frame_id"], "left")
    is_repeat = F.col("reason").isNull() & (F.struct("partition", "offset", "topic") != F.col("kept"))
    return (tagged.withColumn("reason", F.when(is_repeat, "repeat").otherwise(F.col("reason")))
            .filter(F.col("reason").isNotNull())
            .select("partition", "offset", "camera_id", "reason"))


def late_frames(frames: DataFrame, lateness_ms: int = 5000) -> DataFrame:
    """Frames whose message reached the topic more than ``lateness_ms`` after capture."""
    late_us = F.unix_micros("record_ts") - F.unix_micros("ts")
    return (frames.filter(late_us > F.lit(lateness_ms * 1000))
            .select("camera_id", "frame_id", "ts", "record_ts",
                    F.floor(late_us / F.lit(1000)).cast("bigint").alias("late_ms")))


def on_time(frames: DataFrame, lateness_ms: int = 5000) -> DataFrame:
    """Frames within the allowed lateness; the streaming jobs see only these."""
    late_us = F.unix_micros("record_ts") - F.unix_micros("ts")
    return frames.filter(late_us <= F.lit(lateness_ms * 1000))


def to_frame_records(frames: DataFrame, topic: str = "raw-frames", camera_col: str = "camera_id",
                     ts_col: str = "ts", frame_id_col: str = "frame_id", value_col: str = "value",
                     record_time: str | None = None) -> DataFrame:
    """Shape frames as topic records: key = camera, value = image, headers ``ts`` (epoch ms) and ``frame_id``.

    A missing frame id is replaced by a random UUID.  ``record_time`` names the column to send as the record's own time;
    without it the topic sets that.
    """
    frame_id = F.coalesce(F.col(frame_id_col), F.expr("uuid()"))
    headers = F.array(
        F.struct(F.lit("ts").alias("key"), F.unix_millis(ts_col).cast("string").cast("binary").alias("value")),
        F.struct(F.lit("frame_id").alias("key"), frame_id.cast("binary").alias("value")),
    )
    return frames.select(F.col(camera_col).cast("binary").alias("key"), F.col(value_col).alias("value"),
                         F.lit(topic).alias("topic"), headers.alias("headers"),
                         *([F.col(record_time).alias("timestamp")] if record_time else []))


# ----------------------------------------------------------------------------------------------
# Alerts

_ISO_INSTANT = r"\\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\\z"
_DECIMAL_TEXT = r"\\A[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"
_NUMERIC = "regexp_extract({0}, '^([A-Z]+)', 1) IN ('BIGINT', 'DOUBLE', 'DECIMAL', 'FLOAT', 'INT', 'SMALLINT', 'TINYINT')"
_TEXT_FIELD = "CASE WHEN {0} IS NULL THEN '' WHEN schema_of_variant({0}) <> 'VOID' THEN try_variant_get({0}, '$', 'string') END"

# Each lambda names the result of the step before, so the text is parsed once.  The parser stops after the first value:
# as the first of two array elements, the value must be all there is.
_PARSE_ALERT = f"""inline(transform(transform(transform(transform(
    array(IF(is_valid_utf8(CAST(value AS STRING)), try_parse_json(concat('[', CAST(value AS STRING), ',"#end"]')), NULL)),
    pair -> IF(try_variant_get(pair, '$[1]', 'string') = '#end' AND variant_get(pair, '$[2]') IS NULL,
               variant_get(pair, '$[0]'), NULL)),
    doc -> named_struct(
        'is_object', coalesce(schema_of_variant(doc) LIKE 'OBJECT%', false),
        'camera', variant_get(doc, '$.camera_id'), 'label', variant_get(doc, '$.label'),
        'time', variant_get(doc, '$.event_time'), 'confidence', variant_get(doc, '$.confidence'))),
    d -> named_struct(
        'd', d, 'time_kind', schema_of_variant(d.time), 'time_text', try_variant_get(d.time, '$', 'string'),
        'confidence_kind', schema_of_variant(d.confidence),
        'confidence_text', try_variant_get(d.confidence, '$', 'string'))),
    x -> named_struct(
        'is_object', x.d.is_object,
        'camera_id', {_TEXT_FIELD.format("x.d.camera")}, 'label', {_TEXT_FIELD.format("x.d.label")},
        'event_time_ms', CASE
            WHEN x.d.time IS NULL THEN 0L
            WHEN {_NUMERIC.format("x.time_kind")} THEN try_cast(try_variant_get(x.d.time, '$', 'decimal(38,18)') AS BIGINT)
            WHEN x.time_kind <> 'STRING' THEN NULL
            WHEN x.time_text RLIKE '\\\\A[0-9]+\\\\z' THEN try_cast(x.time_text AS BIGINT)
            WHEN x.time_text RLIKE '{_ISO_INSTANT}' THEN unix_millis(try_cast(x.time_text AS TIMESTAMP)) END,
        'confidence', CASE
            WHEN x.d.confidence IS NULL THEN 0D
            WHEN {_NUMERIC.format("x.confidence_kind")} THEN try_variant_get(x.d.confidence, '$', 'double')
            WHEN x.confidence_kind = 'STRING' AND x.confidence_text RLIKE '{_DECIMAL_TEXT}'
            THEN try_cast(x.confidence_text AS DOUBLE) END)))"""


def classify_alert_messages(records: DataFrame) -> DataFrame:
    """Parse alert JSON into typed fields and a dead-letter ``reason`` (null when the alert is usable).

    Follows the consumer's coercions: a missing ``camera_id`` or ``label`` becomes ``''`` (JSON null
    stays null); a missing ``event_time`` becomes 0 and a missing ``confidence`` 0.0.  Event time may
    be a JSON number (truncated toward zero), a string of digits (epoch ms) or ISO-8601 text with
    ``Z`` or an offset.  Confidence may be a number or a string holding a decimal number.  Anything
    else in those two fields dead-letters the message, as does a value that is not one UTF-8 JSON
    object.  Parsing goes through Spark's VARIANT type so that a JSON number, a numeric string and
    a JSON null can be told apart.  Of a repeated key the last value counts.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = records.select("topic", "partition", "offset", "timestamp", "value", F.expr(_PARSE_ALERT))
    event_ms = F.when(F.abs("event_time_ms") <= F.lit(_MAX_EPOCH_MS), F.col("event_time_ms"))
    reason = (F.when(~F.col("is_object"), "not_object")
              .when(event_ms.isNull(), "bad_event_time")
              .when(F.col("confidence").isNull(), "bad_confidence"))
    return parsed.select(
        "topic", "partition", "offset", "timestamp", "value", "camera_id", event_ms.alias("event_time_ms"),
        F.timestamp_millis(event_ms).alias("event_time"), "label", "confidence", reason.alias("reason"))


def distinct_messages(records: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; landing copies are exact, so any copy will do."""
    return records.dropDuplicates(MESSAGE_ID)


def parse_alert_records(records: DataFrame, keep_record_time: bool = False) -> DataFrame:
    """Usable alerts: ``partition, offset, camera_id, event_time_ms, event_time, label, confidence``."""
    cols = ["partition", "offset", "camera_id", "event_time_ms", "event_time", "label", "confidence"]
    if keep_record_time:
        cols.append("timestamp")
    parsed = classify_alert_messages(distinct_messages(records))
    return parsed.filter(F.col("reason").isNull()).select(*cols)


def alert_dead_letters(records: DataFrame) -> DataFrame:
    """Alert messages that cannot be processed: ``partition, offset, value, reason``."""
    parsed = classify_alert_messages(distinct_messages(records))
    return parsed.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def filter_alerts(alerts: DataFrame, label: str | None = "Fight", threshold: float = 0.6) -> DataFrame:
    """Alerts with ``label`` (exact; None skips the check) and confidence at or above ``threshold``.

    The comparison is made at single precision, as the detector emits float confidences: the
    threshold is rounded to float too, so 0.6 passes at 0.6.
    """
    keep = F.col("confidence").cast("float") >= F.lit(threshold).cast("float")
    if label is not None:
        keep = keep & (F.col("label") == F.lit(label))
    return alerts.filter(keep)


def to_alert_records(alerts: DataFrame) -> DataFrame:
    """Alert topic records: key = camera id, value = JSON of camera, ISO event time, label, confidence."""
    body = F.struct(
        "camera_id",
        F.date_format(F.col("event_time"), "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("event_time"),
        "label",
        "confidence",
    )
    return alerts.select(F.col("camera_id").alias("key"), F.to_json(body).alias("value"))


def missed_alerts(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Alerts of ``expected`` that no usable Fight alert of the topic ``published`` covers.

    One published alert covers all expected ones of its camera (exactly) and time (to the millisecond).
    """
    seen = filter_alerts(parse_alert_records(published)).select(
        F.col("camera_id").alias("_camera"), F.col("event_time_ms").alias("_ms")).distinct()
    same = (F.col("camera_id") == F.col("_camera")) & (F.unix_millis("event_time") == F.col("_ms"))
    return expected.join(seen, same, "left_anti")
