"""Declared schemas of the inputs and of the tables the jobs hand to each other."""

from pyspark.sql import types as T

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])

# A message topic read as a table or stream (the Kafka source's columns).
FRAME_TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

ALERT_TOPIC = T.StructType([f for f in FRAME_TOPIC.fields if f.name != "headers"])

VIDEO_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

MODEL_TENSORS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("tensor", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("data", T.ArrayType(T.FloatType())),
    T.StructField("classes", T.ArrayType(T.StringType())),
    T.StructField("input_shape", T.ArrayType(T.IntegerType())),
])

# Frames after validation: one row per (camera_id, frame_id).
FRAMES = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("frame_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("payload", T.BinaryType()),
])

# A decoded image: samples row-major, channels interleaved (R, G, B when three).
IMAGE = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

ALERT = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("frame_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("label", T.StringType()),
    T.StructField("confidence", T.FloatType()),
])
