"""Minimal lossless image codec for frame payloads: 8-bit gray or RGB PNG, no interlace.

Used when neither OpenCV nor Pillow is installed.  Decoding checks the signature, every chunk's
CRC, the zlib stream and the exact amount of image data, so truncated or corrupted payloads are
reported rather than half-decoded.  Only what the frame topic carries is supported.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG colour types handled here: 0 = gray, 2 = RGB (8 bits per sample).
_CHANNELS = {0: 1, 2: 3}


class NotAnImage(ValueError):
    pass


def _unfilter(raw: bytes, height: int, width: int, channels: int) -> np.ndarray:
    stride = width * channels
    if len(raw) != height * (stride + 1):
        raise NotAnImage("image data size does not match the header")
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    kinds = rows[:, 0]
    data = rows[:, 1:].astype(np.int32)
    if not kinds.any():
        return data.astype(np.uint8).reshape(height, width, channels)
    out = np.zeros((height, stride), dtype=np.int32)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        line = data[y]
        kind = kinds[y]
        if kind == 0:
            cur = line
        elif kind == 1:  # Sub: running sum per channel
            cur = np.cumsum(line.reshape(width, channels), axis=0).reshape(stride) & 0xFF
        elif kind == 2:  # Up
            cur = (line + prev) & 0xFF
        elif kind in (3, 4):  # Average, Paeth: depend on the reconstructed left neighbour
            cur = np.zeros(stride, dtype=np.int32)
            for x in range(stride):
                left = cur[x - channels] if x >= channels else 0
                up = prev[x]
                if kind == 3:
                    pred = (left + up) >> 1
                else:
                    ul = prev[x - channels] if x >= channels else 0
                    p = left + up - ul
                    pa, pb, pc = abs(p - left), abs(p - up), abs(p - ul)
                    pred = left if (pa <= pb and pa <= pc) else (up if pb <= pc else ul)
                cur[x] = (line[x] + pred) & 0xFF
        else:
            raise NotAnImage(f"unknown filter {kind}")
        out[y] = cur
        prev = cur
    return out.astype(np.uint8).reshape(height, width, channels)


def decode(data: bytes) -> np.ndarray:
    """PNG bytes → uint8 array (height, width, channels); raises :class:`NotAnImage`."""
    if data is None or len(data) < len(SIGNATURE) or data[:8] != SIGNATURE:
        raise NotAnImage("no PNG signature")
    pos = 8
    header = None
    idat = []
    ended = False
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        crc = data[pos + 8 + length:pos + 12 + length]
        if len(body) != length or len(crc) != 4:
            raise NotAnImage("truncated chunk")
        if zlib.crc32(kind + body) != struct.unpack(">I", crc)[0]:
            raise NotAnImage("chunk checksum mismatch")
        pos += 12 + length
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
    if header is None or not ended or not idat:
        raise NotAnImage("missing IHDR, IDAT or IEND")
    width, height, depth, color, _, _, interlace = header
    if depth != 8 or color not in _CHANNELS or interlace != 0 or width == 0 or height == 0:
        raise NotAnImage("unsupported PNG form")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise NotAnImage(str(exc)) from exc
    return _unfilter(raw, height, width, _CHANNELS[color])


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def encode(image: np.ndarray, level: int = 6) -> bytes:
    """uint8 array (height, width) or (height, width, 1 or 3) → PNG bytes (filter 0 on every row)."""
    img = np.asarray(image, dtype=np.uint8)
    if img.ndim == 2:
        img = img[:, :, None]
    height, width, channels = img.shape
    color = {1: 0, 3: 2}[channels]
    rows = np.concatenate([np.zeros((height, 1), dtype=np.uint8), img.reshape(height, width * channels)], axis=1)
    ihdr = struct.pack(">IIBBBBB", width, height, 8, color, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(rows.tobytes(), level)) + _chunk(b"IEND", b"")
