import math
import struct
import zlib

import numpy as np
import pytest

from builders import T0
from fraywatch.functions import hog, npy, png
from fraywatch.operators import images


def _decoded(spark, payloads):
    rows = [("c", f"f{i}", T0, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "camera_id string, frame_id string, ts timestamp, payload binary")
    return images.decode_frames(df)


def _filtered_png(img: np.ndarray, kinds) -> bytes:
    """A PNG whose rows use the given filter types (encoder written independently for the test)."""
    h, w, c = img.shape
    bpp, stride = c, w * c
    raw = img.reshape(h, stride).astype(np.int32)
    out = bytearray()
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(h):
        k = kinds[y % len(kinds)]
        line = raw[y]
        left = np.concatenate([np.zeros(bpp, dtype=np.int32), line[:-bpp]])
        ul = np.concatenate([np.zeros(bpp, dtype=np.int32), prev[:-bpp]])
        if k == 0:
            f = line
        elif k == 1:
            f = line - left
        elif k == 2:
            f = line - prev
        elif k == 3:
            f = line - (left + prev) // 2
        else:
            p = left + prev - ul
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - ul)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, ul))
            f = line - pred
        out.append(k)
        out += bytes((f & 0xFF).astype(np.uint8))
        prev = line

    def chunk(t, b):
        return struct.pack(">I", len(b)) + t + b + struct.pack(">I", zlib.crc32(t + b))
    color = {1: 0, 3: 2}[c]
    return (png.SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(bytes(out))) + chunk(b"IEND", b""))


@pytest.mark.parametrize("channels", [1, 3])
def test_png_all_filters_round_trip(channels):
    img = np.random.default_rng(channels).integers(0, 256, (9, 7, channels), dtype=np.uint8)
    data = _filtered_png(img, [0, 1, 2, 3, 4])
    assert np.array_equal(png.decode(data), img)


def test_decode_flags_damaged_payloads(spark):
    # made-up payloads for the test: a good PNG, then a wrong checksum, a cut-off file, junk and text
    good = png.encode(np.arange(12, dtype=np.uint8).reshape(3, 4))
    bad_crc = bytearray(good)
    bad_crc[-5] ^= 0xFF
    rgb = png.encode(np.arange(2 * 2 * 3, dtype=np.uint8).reshape(2, 2, 3))
    payloads = [good, bytes(bad_crc), good[:30], b"\xff\xd8\xff\xe0 junk", b"ERROR: camera offline", rgb]
    rows = {r.frame_id: r for r in _decoded(spark, payloads).collect()}
    assert rows["f0"].error is None and (rows["f0"].height, rows["f0"].width, rows["f0"].channels) == (3, 4, 1)
    assert rows["f0"].pixels == bytes(range(12))
    for k in ("f1", "f2", "f3", "f4"):
        assert rows[k].error == "undecodable" and rows[k].pixels is None and rows[k].height is None
    assert rows["f5"].channels == 3 and rows["f5"].pixels == bytes(range(12))


def test_gray_resize_and_intensity_match_loops(spark):
    rng = np.random.default_rng(7)
    rgb = rng.integers(0, 256, (5, 6, 3), dtype=np.uint8)
    gray = rng.integers(0, 256, (4, 9, 1), dtype=np.uint8)
    dec = _decoded(spark, [png.encode(rgb), png.encode(gray)])
    conv = {r.frame_id: r for r in images.convert_color(dec).collect()}
    want = np.array([[round(0.299 * p[0] + 0.587 * p[1] + 0.114 * p[2]) for p in row] for row in rgb.astype(float)])
    got = np.frombuffer(conv["f0"].gray, np.uint8).reshape(5, 6)
    assert np.abs(got.astype(int) - want).max() <= 1
    assert conv["f1"].gray == gray.tobytes()
    small = {r.frame_id: np.frombuffer(r.gray64, np.uint8).reshape(64, 64)
             for r in images.resize_frames(images.convert_color(dec)).collect()}
    src = gray[:, :, 0].astype(float)
    h, w = src.shape
    ref = np.zeros((64, 64))
    for y in range(64):
        sy = min(max((y + 0.5) * h / 64 - 0.5, 0), h - 1)
        y0 = int(np.floor(sy)); y1 = min(y0 + 1, h - 1); fy = sy - y0
        for x in range(64):
            sx = min(max((x + 0.5) * w / 64 - 0.5, 0), w - 1)
            x0 = int(np.floor(sx)); x1 = min(x0 + 1, w - 1); fx = sx - x0
            top = src[y0, x0] * (1 - fx) + src[y0, x1] * fx
            bot = src[y1, x0] * (1 - fx) + src[y1, x1] * fx
            ref[y, x] = top * (1 - fy) + bot * fy
    assert np.abs(small["f1"].astype(int) - np.rint(ref)).max() <= 1
    inten = {r.frame_id: r.intensity for r in images.frame_intensity(dec).collect()}
    assert inten["f0"] == pytest.approx(rgb.astype(float).mean() * 100 / 255, abs=1e-9)


def test_hog_of_blank_window_is_zero_and_has_1764_values():
    out = hog.hog_batch(np.zeros((2, 64, 64), np.uint8))
    assert out.shape == (2, 1764) and hog.n_features() == 1764
    assert not out.any()
    ramp = np.tile(np.arange(64, dtype=np.uint8) * 4, (64, 1))[None]
    f = hog.hog_batch(ramp)
    assert np.isfinite(f).all() and f.max() <= 1.0 and f.min() >= 0.0


def test_npy_probe_rejects_damaged_clips():
    clip = np.zeros((3, 2, 2, 3), np.uint8)
    import io
    buf = io.BytesIO()
    np.save(buf, clip)
    data = buf.getvalue()
    assert npy.clip_shape(data)[1:] == (3, 2, 2)
    assert npy.clip_shape(data[:-1]) is None
    assert npy.clip_shape(b"") is None
    assert npy.clip_shape(None) is None
    buf = io.BytesIO()
    np.save(buf, np.zeros((3, 2, 2), np.uint8))
    assert npy.clip_shape(buf.getvalue()) is None


def _hog_loop(img):
    """Gradient histograms with plain loops, as a second statement of the method for one window."""
    img = img.astype(np.float64)
    h, w = img.shape
    p = np.pad(img, 1, mode="edge")
    votes = np.zeros((h, w, 9))
    for y in range(h):
        for x in range(w):
            gx = p[y + 1, x + 2] - p[y + 1, x]
            gy = p[y + 2, x + 1] - p[y, x + 1]
            mag = math.hypot(gx, gy)
            pos = (math.degrees(math.atan2(gy, gx)) % 180.0) / 20.0 - 0.5
            lo = math.floor(pos)
            frac = pos - lo
            votes[y, x, lo % 9] += mag * (1 - frac)
            votes[y, x, (lo + 1) % 9] += mag * frac
    out = []
    for by in range(7):
        for bx in range(7):
            hist = np.zeros((2, 2, 9))
            for y in range(16):
                for x in range(16):
                    weight = math.exp(-((y - 7.5) ** 2 + (x - 7.5) ** 2) / (2 * 4 ** 2))
                    for cy in range(2):
                        for cx in range(2):
                            near = max(0, 1 - abs(y - 3.5 - 8 * cy) / 8) * max(0, 1 - abs(x - 3.5 - 8 * cx) / 8)
                            hist[cy, cx] += weight * near * votes[by * 8 + y, bx * 8 + x]
            hist = hist.ravel()
            hist = np.minimum(hist / (np.linalg.norm(hist) + 1e-6), 0.2)
            out.append(hist / (np.linalg.norm(hist) + 1e-6))
    return np.concatenate(out)


def test_hog_equals_loop_version():
    img = np.random.default_rng(11).integers(0, 256, (64, 64), dtype=np.uint8)
    assert np.allclose(hog.hog_batch(img[None])[0], _hog_loop(img), atol=1e-5)


def test_fused_hog_equals_step_by_step(spark):
    rng = np.random.default_rng(21)
    payloads = [png.encode(rng.integers(0, 256, (32, 32, 1), dtype=np.uint8)),
                png.encode(rng.integers(0, 256, (24, 32, 3), dtype=np.uint8)), b"not an image"]
    dec = _decoded(spark, payloads)
    steps = {r.frame_id: r.hog for r in images.hog_features(images.resize_frames(images.convert_color(dec))).collect()}
    df = spark.createDataFrame([(f"f{i}", p) for i, p in enumerate(payloads)], "frame_id string, payload binary")
    fused = {r.frame_id: r.hog for r in df.select("frame_id", images.payload_hog(images.F.col("payload")).alias("hog")).collect()}
    assert fused["f2"] is None and set(steps) == {"f0", "f1"}
    for k in steps:
        assert np.allclose(fused[k], steps[k])
