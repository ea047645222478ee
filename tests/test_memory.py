import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraywatch.functions import npy
from fraywatch.functions.memory import in_slices, slices
from fraywatch.operators import clips, images, scoring
from fraywatch.sources import videos
from fraywatch.sources.models import DenseHead
from fraywatch.streaming.sequences import ROWS_OUT, _window_function
from tests.builders import image
from tests.test_clips_models import _clip_bytes


def test_slices_are_bounded_by_rows_and_bytes():
    wide = pa.array([bytes(3 << 20)] * 5)
    assert [len(s[0]) for s in slices((wide,), 64)] == [1] * 5
    assert [len(s[0]) for s in slices((pa.array(range(150)), pa.array(range(150))), 64)] == [64, 64, 22]


def test_function_gets_slices_and_all_rows_come_back(spark):
    @in_slices(T.StructType.fromDDL("n int, v string"), 10)
    def sizes(x: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"n": [len(x)] * len(x), "v": [None if v % 7 == 0 else str(v) for v in x]})

    rows = spark.range(0, 95, 1, 1).select("id", sizes("id").alias("s")).select("id", "s.*").collect()
    assert [r.v for r in rows] == [None if i % 7 == 0 else str(i) for i in range(95)]
    assert max(r.n for r in rows) == 10


def _udf_slices(column_udf, *columns):
    """Rows of each piece that a column function hands over for one batch."""
    return [len(out) for out in column_udf.func(iter([columns if len(columns) > 1 else columns[0]]))]


def test_gradient_histograms_leave_in_small_pieces():
    payloads = pa.array([image(v % 256, 8, 8) for v in range(300)])
    assert max(_udf_slices(images._payload_hog_udf, payloads)) <= 64


def test_decoded_images_leave_in_small_pieces():
    assert max(_udf_slices(images._decode_udf, pa.array([image(v % 256, 8, 8) for v in range(300)]))) <= 64


def test_brightness_of_clips_is_taken_in_small_pieces():
    clip = _clip_bytes(np.full((4, 8, 8, 3), 51, np.uint8))
    assert max(_udf_slices(clips._clip_mean_udf, pa.array([clip] * 300), pa.array([128] * 300))) <= 64


def test_probe_reads_headers_only(spark):
    clip = _clip_bytes(np.zeros((9, 20, 30, 3), np.uint8))
    long_form = b"\x93NUMPY\x02\x00" + (300).to_bytes(4, "little") + clip[10:127].ljust(299) + b"\n" + clip[128:]
    table = [("1", clip), ("2", clip[:-1]), ("3", long_form), ("4", b"\x93NUMPY"), ("5", b""), ("6", None), ("7", clip[:40])]
    df = spark.createDataFrame(table, "path string, content binary")
    got = {r.path: r for r in videos.probe_videos(df).withColumn("sent", F.length(videos._header("content"))).collect()}
    for path, content in table:
        shape = npy.clip_shape(content)
        r = got[path]
        assert (r.readable, r.data_offset, r.height) == (shape is not None, shape and shape[0], shape and shape[2]), path
    assert got["1"].sent < 140 and got["3"].sent == 312


def test_head_on_narrowed_vectors_scores_means_alike(spark):
    rng = np.random.default_rng(5)
    head = DenseHead("h", rng.normal(size=(40, 2)), rng.normal(size=2), ("NonFight", "Fight"), (3, 40))
    seq = rng.random((3, 40))
    df = spark.createDataFrame([(seq.tolist(),)], "s array<array<double>>")
    short, rest = scoring.narrowed(F.col("v"), head)
    vectors = df.select(F.explode("s").alias("v")).select(F.col("v"), short.alias("short"))
    assert {len(r.short) for r in vectors.collect()} == {2}
    mean = vectors.agg(F.collect_list("short").alias("s")).select(scoring.mean_vector(F.col("s")).alias("x"))
    got = scoring.score_features(spark, mean, F.col("x"), rest).first().p_fight
    z = seq.mean(axis=0) @ head.kernel + head.bias
    assert abs(got - np.exp(z[1]) / np.exp(z).sum()) < 1e-12


def test_windows_of_a_busy_camera_leave_in_pieces():
    class State:
        exists, hasTimedOut = False, False

        def update(self, value):
            self.value = value

    n = 3 * ROWS_OUT
    frames = pd.DataFrame({"frame_id": [f"{i:06}" for i in range(n)] + [None], "ts_us": range(n + 1), "record_us": range(n + 1),
                           "partition": 0, "offset": range(n + 1), "values": [[float(i)] for i in range(n)] + [None]})
    out = list(_window_function(16, 5000)(("cam",), iter([frames]), State()))
    assert max(map(len, out)) == ROWS_OUT and sum(map(len, out)) == n - 15
    assert list(pd.concat(out)["frame_id"]) == [f"{i:06}" for i in range(15, n)]


_FILES = "path string, content binary, data_offset int, n_frames int, height int, width int"


def _made(monkeypatch, build):
    """The column function that ``build`` makes."""
    made, real = [], clips.in_slices
    monkeypatch.setattr(clips, "in_slices", lambda *a: lambda f: made.append(real(*a)(f)) or made[-1])
    build()
    return made[-1]


def _clip_columns(n):
    clip = _clip_bytes(np.zeros((10, 8, 8, 3), np.uint8))
    return [pa.array([v] * n) for v in (clip, 128, 10, 8, 8, list(range(10)))]


def test_training_clips_leave_a_few_at_a_time(spark, monkeypatch):
    udf = _made(monkeypatch, lambda: clips.rgb_clips(spark.createDataFrame([], _FILES), F.array(F.lit(0)), 16))
    assert max(_udf_slices(udf, *_clip_columns(50), pa.nulls(50, pa.int64()))) == clips.CLIPS


def test_small_clips_leave_a_few_at_a_time(spark, monkeypatch):
    udf = _made(monkeypatch, lambda: clips.small_clips(spark.createDataFrame([], _FILES), F.array(F.lit(0)), 16))
    assert max(_udf_slices(udf, *_clip_columns(50))) == clips.CLIPS


def test_normalised_frames_leave_in_small_pieces(spark, monkeypatch):
    frames = spark.createDataFrame([], "path string, frame_idx int, height int, width int, pixels binary")
    udf = _made(monkeypatch, lambda: clips.normalize_frames(frames))
    assert max(_udf_slices(udf, pa.array([bytes(192)] * 300), pa.array([8] * 300), pa.array([8] * 300))) <= 64
