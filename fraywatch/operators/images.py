"""Image operators over tables of frames.

Pixels travel as ``binary`` columns (uint8 samples, row-major, channels interleaved R, G, B) with
``height``, ``width`` and ``channels`` beside them.  The work that needs pixel arithmetic runs in
Arrow-batched UDFs, those that decode or widen images on slices of a batch; inside a slice, frames of the same
shape are stacked and processed as one NumPy array, so the Python cost is per slice and per shape, not per pixel.  Everything else
(filters, projections, joins) stays in native Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraywatch import schemas
from fraywatch.functions import hog as hog_fn
from fraywatch.functions import png
from fraywatch.functions.memory import in_slices

try:  # an installed codec is preferred for JPEG and for payloads beyond plain PNG
    import cv2
except ImportError:
    cv2 = None

UNDECODABLE = "undecodable"

# ITU-R BT.601 luma weights for R, G, B.
LUMA = (0.299, 0.587, 0.114)


def _decode_one(data) -> tuple | None:
    """Size and pixels of an encoded image, or None; whatever is wrong with one image never stops a job."""
    if data is None or len(data) == 0:
        return None
    try:
        img = png.decode(bytes(data))
    except Exception:
        if cv2 is None:
            return None
        try:
            arr = cv2.imdecode(np.frombuffer(data, np.uint8), cv2.IMREAD_UNCHANGED)
        except Exception:
            return None
        if arr is None:
            return None
        img = arr[:, :, ::-1] if arr.ndim == 3 else arr[:, :, None]
    h, w, c = img.shape
    return h, w, c, np.ascontiguousarray(img).tobytes()


def _once(udf):
    """Keep Spark from copying a call into filters that it pushes down, which would decode every image again."""
    return udf.asNondeterministic()


@_once
@in_slices(schemas.IMAGE)
def _decode_udf(payload: pd.Series) -> pd.DataFrame:
    rows = [_decode_one(v) for v in payload]
    return pd.DataFrame({
        "height": [r[0] if r else None for r in rows],
        "width": [r[1] if r else None for r in rows],
        "channels": [r[2] if r else None for r in rows],
        "pixels": [r[3] if r else None for r in rows],
        "error": [None if r else UNDECODABLE for r in rows],
    }).astype({"height": "Int32", "width": "Int32", "channels": "Int32"})


@_once
@in_slices(T.BooleanType())
def _is_image_udf(payload: pd.Series) -> pd.Series:
    return pd.Series([_decode_one(v) is not None for v in payload], dtype=bool)


def is_image(payload: Column) -> Column:
    """True when an encoded image column decodes completely (pixels are not shipped back)."""
    return _is_image_udf(payload)


_SHAPE = T.StructType([f for f in schemas.IMAGE.fields if f.name != "pixels"])


@_once
@in_slices(_SHAPE)
def _shape_udf(payload: pd.Series) -> pd.DataFrame:
    rows = [_decode_one(v) for v in payload]
    return pd.DataFrame({
        "height": [r[0] if r else None for r in rows],
        "width": [r[1] if r else None for r in rows],
        "channels": [r[2] if r else None for r in rows],
        "error": [None if r else UNDECODABLE for r in rows],
    }).astype({"height": "Int32", "width": "Int32", "channels": "Int32"})


def image_shape(payload: Column) -> Column:
    """Struct ``height, width, channels, error`` of an encoded image column: the payload is fully
    decoded (so damage is found) but the pixels are not shipped back."""
    return _shape_udf(payload)


def probe_frames(frames: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Like :func:`decode_frames` without the ``pixels`` column."""
    keep = [c for c in frames.columns if c != payload_col]
    return (frames.select(*keep, image_shape(F.col(payload_col)).alias("_img"))
            .select(*keep, "_img.height", "_img.width", "_img.channels", "_img.error"))


def decode_image(payload: Column) -> Column:
    """Struct ``height, width, channels, pixels, error`` of an encoded image column."""
    return _decode_udf(payload)


def decode_frames(frames: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Decode each frame's payload; undecodable payloads give null pixels and ``error = 'undecodable'``.

    A failed frame never fails the job.  Keeps ``camera_id, frame_id, ts`` and any other columns
    except the payload.
    """
    keep = [c for c in frames.columns if c != payload_col]
    return (frames.select(*keep, decode_image(F.col(payload_col)).alias("_img"))
            .select(*keep, "_img.height", "_img.width", "_img.channels", "_img.pixels", "_img.error"))


def _groups(h: pd.Series, w: pd.Series, c: pd.Series):
    """Row positions of a batch grouped by frame shape."""
    keys = pd.DataFrame({"h": h, "w": w, "c": c})
    ok = keys.notna().all(axis=1)
    for (hh, ww, cc), idx in keys[ok].groupby(["h", "w", "c"]).indices.items():
        yield int(hh), int(ww), int(cc), keys[ok].index[idx]


def _stack(pixels: pd.Series, rows, h: int, w: int, c: int) -> np.ndarray:
    buf = b"".join(bytes(pixels.iloc[i]) for i in rows)
    return np.frombuffer(buf, dtype=np.uint8).reshape(len(rows), h, w, c)


@F.pandas_udf(T.DoubleType())
def _mean_udf(pixels: pd.Series) -> pd.Series:
    out = np.full(len(pixels), np.nan)
    for i, v in enumerate(pixels):
        if v is not None and len(v) > 0:
            a = np.frombuffer(v, dtype=np.uint8)
            out[i] = int(a.sum(dtype=np.int64)) * 100.0 / (255.0 * a.size)
    return pd.Series(out).where(~np.isnan(out), None)


@_once
@in_slices(T.DoubleType())
def _payload_mean_udf(payload: pd.Series) -> pd.Series:
    out = []
    for v in payload:
        r = _decode_one(v)
        if r is None:
            out.append(None)
            continue
        a = np.frombuffer(r[3], dtype=np.uint8)
        out.append(int(a.sum(dtype=np.int64)) * 100.0 / (255.0 * a.size))
    return pd.Series(out, dtype=object).astype("float64")


def payload_intensity(payload: Column) -> Column:
    """Brightness (0–100) straight from an encoded image column, null when it does not decode.

    Decoding and averaging in one Python pass, so the pixels never travel back to the JVM.
    """
    return _payload_mean_udf(payload)


def mean_intensity(pixels: Column) -> Column:
    """Mean of all samples of a pixel column × 100 / 255."""
    return _mean_udf(pixels)


def frame_intensity(decoded: DataFrame) -> DataFrame:
    """Brightness feature on a 0–100 scale: mean of all samples × 100 / 255, per decodable frame.

    Takes decoded frames (``pixels``) or still-encoded ones (``payload``); the latter decode and
    average in one pass.
    """
    if "pixels" not in decoded.columns:
        feats = decoded.select("camera_id", "frame_id", "ts", payload_intensity(F.col("payload")).alias("intensity"))
        return feats.filter(F.col("intensity").isNotNull())
    return (decoded.filter(F.col("error").isNull())
            .select("camera_id", "frame_id", "ts", _mean_udf("pixels").alias("intensity")))


def _gray_pixels(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    out = pd.Series([None] * len(pixels), dtype=object)
    for hh, ww, cc, rows in _groups(h, w, c):
        imgs = _stack(pixels, rows, hh, ww, cc)
        if cc == 1:
            gray = imgs[..., 0]
        else:
            wts = np.asarray(LUMA, dtype=np.float64)
            gray = np.clip(np.rint(imgs[..., :3].astype(np.float64) @ wts), 0, 255).astype(np.uint8)
        for j, i in enumerate(rows):
            out.iloc[i] = gray[j].tobytes()
    return out


@F.pandas_udf(T.BinaryType())
def _gray_udf(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    return _gray_pixels(pixels, h, w, c)


def gray_pixels(pixels: Column, h: Column, w: Column, c: Column) -> Column:
    """Gray bytes of a decoded image column (luma of RGB, gray copied)."""
    return _gray_udf(pixels, h, w, c)


def convert_color(decoded: DataFrame) -> DataFrame:
    """Gray frames: 3-channel frames become ``round(0.299 R + 0.587 G + 0.114 B)``; gray ones are copied."""
    ok = decoded.filter(F.col("error").isNull())
    keep = [c for c in ("camera_id", "frame_id", "ts") if c in decoded.columns]
    return ok.select(*keep, "height", "width", _gray_udf("pixels", "height", "width", "channels").alias("gray"))


def _bilinear_plan(src: int, dst: int):
    """Source indices and weights for resizing one axis with pixel centres aligned."""
    x = (np.arange(dst) + 0.5) * src / dst - 0.5
    x = np.clip(x, 0, src - 1)
    x0 = np.floor(x).astype(np.int64)
    x1 = np.minimum(x0 + 1, src - 1)
    return x0, x1, (x - x0)


def resize_batch(imgs: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize of (N, H, W[, C]) uint8 images, aspect ratio ignored; rounds to nearest."""
    f = imgs.astype(np.float64)
    y0, y1, fy = _bilinear_plan(imgs.shape[1], out_h)
    x0, x1, fx = _bilinear_plan(imgs.shape[2], out_w)
    extra = (None,) * (imgs.ndim - 3)
    fy = fy[(slice(None), None) + extra]
    fx = fx[(slice(None),) + extra]
    top = f[:, y0][:, :, x0] * (1 - fx) + f[:, y0][:, :, x1] * fx
    bot = f[:, y1][:, :, x0] * (1 - fx) + f[:, y1][:, :, x1] * fx
    return np.clip(np.rint(top * (1 - fy) + bot * fy), 0, 255).astype(np.uint8)


def _resized(gray: pd.Series, h: pd.Series, w: pd.Series, size: tuple[int, int]) -> pd.Series:
    out = pd.Series([None] * len(gray), dtype=object)
    ones = pd.Series(np.ones(len(gray), dtype=np.int64))
    for hh, ww, _, rows in _groups(h, w, ones):
        imgs = _stack(gray, rows, hh, ww, 1)[..., 0]
        small = resize_batch(imgs, size[0], size[1])
        for j, i in enumerate(rows):
            out.iloc[i] = small[j].tobytes()
    return out


def resize_gray(gray: Column, h: Column, w: Column, height: int = 64, width: int = 64) -> Column:
    @F.pandas_udf(T.BinaryType())
    def _resize(g: pd.Series, hh: pd.Series, ww: pd.Series) -> pd.Series:
        return _resized(g, hh, ww, (height, width))
    return _resize(gray, h, w)


def thumbnail(gray: Column, h: Column, w: Column, size: int = 8) -> Column:
    """``array<double>``: a gray frame resized to ``size × size``, scaled to [0, 1], row-major."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _thumb(g: pd.Series, hh: pd.Series, ww: pd.Series) -> pd.Series:
        small = _resized(g, hh, ww, (size, size))
        return pd.Series([None if v is None else np.frombuffer(v, np.uint8) / 255.0 for v in small], dtype=object)
    return _thumb(gray, h, w)


def resize_frames(gray_frames: DataFrame, width: int = 64, height: int = 64) -> DataFrame:
    """Resize gray frames to ``height × width`` bytes (bilinear, pixel centres aligned)."""
    keep = [c for c in ("camera_id", "frame_id", "ts") if c in gray_frames.columns]
    return gray_frames.select(*keep, resize_gray(F.col("gray"), F.col("height"), F.col("width"), height,
                                                 width).alias("gray64"))


@in_slices(T.ArrayType(T.FloatType()))
def _hog_udf(gray64: pd.Series) -> pd.Series:
    n = hog_fn.WINDOW
    out = pd.Series([None] * len(gray64), dtype=object)
    rows = [i for i, v in enumerate(gray64) if v is not None and len(v) == n * n]
    for start in range(0, len(rows), 256):
        part = rows[start:start + 256]
        imgs = np.frombuffer(b"".join(bytes(gray64.iloc[i]) for i in part), dtype=np.uint8).reshape(len(part), n, n)
        feats = hog_fn.hog_batch(imgs)
        for j, i in enumerate(part):
            out.iloc[i] = feats[j]
    return out


def _payload_hog(payload: pd.Series) -> pd.Series:
    n = hog_fn.WINDOW
    out = pd.Series([None] * len(payload), dtype=object)
    decoded = [_decode_one(v) for v in payload]
    shapes = pd.DataFrame({"h": [d[0] if d else None for d in decoded], "w": [d[1] if d else None for d in decoded],
                           "c": [d[2] if d else None for d in decoded]})
    pix = pd.Series([d[3] if d else None for d in decoded], dtype=object)
    for hh, ww, cc, rows in _groups(shapes["h"], shapes["w"], shapes["c"]):
        for start in range(0, len(rows), 256):
            part = rows[start:start + 256]
            imgs = _stack(pix, part, hh, ww, cc)
            gray = imgs[..., 0] if cc == 1 else np.clip(np.rint(imgs[..., :3].astype(np.float64) @ np.asarray(LUMA)),
                                                         0, 255).astype(np.uint8)
            feats = hog_fn.hog_batch(resize_batch(gray, n, n))
            for j, i in enumerate(part):
                out.iloc[i] = feats[j]
    return out


@_once
@in_slices(T.ArrayType(T.FloatType()))
def _payload_hog_udf(payload: pd.Series) -> pd.Series:
    return _payload_hog(payload)


def payload_hog(payload: Column) -> Column:
    """Gradient histogram straight from an encoded image column (decode → gray → 64 × 64 → HOG in one
    Python pass, the same steps as :func:`convert_color`, :func:`resize_frames` and
    :func:`hog_features`); null when the payload does not decode."""
    return _payload_hog_udf(payload)


def hog_features(windows: DataFrame, col: str = "gray64") -> DataFrame:
    """1,764-value gradient histogram per 64×64 gray window (``hog`` column)."""
    return windows.withColumn("hog", _hog_udf(col)).drop(col)


def gray64(decoded: DataFrame) -> DataFrame:
    """Decoded frames → 64×64 gray windows, the detector's input."""
    return resize_frames(convert_color(decoded))


def _encode_one(pixels, h, w, c, quality: int):
    if pixels is None:
        return None
    img = np.frombuffer(pixels, np.uint8)
    if img.size != h * w * c:
        return None
    img = img.reshape(h, w, c)
    if cv2 is not None:
        ok, buf = cv2.imencode(".jpg", img[:, :, ::-1] if c == 3 else img, [cv2.IMWRITE_JPEG_QUALITY, quality])
        return buf.tobytes() if ok else None
    return png.encode(img)


def encode_rgb(pixels: Column, h: Column, w: Column, quality: int = 80) -> Column:
    """Encode RGB pixel columns as images (JPEG with OpenCV, else PNG)."""
    @F.pandas_udf(T.BinaryType())
    def _encode(p: pd.Series, hh: pd.Series, ww: pd.Series) -> pd.Series:
        return pd.Series([_encode_one(p.iloc[i], int(hh.iloc[i]), int(ww.iloc[i]), 3, quality)
                          for i in range(len(p))], dtype=object)
    return _encode(pixels, h, w)


def encode_frames(decoded: DataFrame, quality: int = 80) -> DataFrame:
    """Re-encode decoded frames for publishing; frames that fail to encode are dropped.

    JPEG at ``quality`` when OpenCV is installed; otherwise lossless PNG, which every reader of the
    frame topic here decodes as well.  ``format`` names the coding used.
    """
    fmt = "jpeg" if cv2 is not None else "png"

    @F.pandas_udf(T.BinaryType())
    def _encode(p: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series([_encode_one(p.iloc[i], h.iloc[i], w.iloc[i], c.iloc[i], quality)
                          if pd.notna(h.iloc[i]) else None for i in range(len(p))], dtype=object)

    ok = decoded.filter(F.col("error").isNull())
    return (ok.select("camera_id", "frame_id", "ts", F.lit(fmt).alias("format"),
                      _encode("pixels", "height", "width", "channels").alias("value"))
            .filter(F.col("value").isNotNull()))
