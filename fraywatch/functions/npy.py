"""Reader for clip payloads stored as NPY arrays: uint8, shape (frames, height, width, 3)."""

from __future__ import annotations

import ast

MAGIC = b"\x93NUMPY"


def clip_shape(data: bytes | None, length: int | None = None) -> tuple[int, int, int, int] | None:
    """``(header_len, frames, height, width)`` when ``data`` holds a complete uint8 RGB clip, else None.

    The header must declare ``|u1`` samples in C order and a 4-d shape ending in 3, and the data
    after it must hold exactly ``frames × height × width × 3`` bytes.  If ``data`` is only the start of a clip, with the
    whole header, ``length`` is that of the whole.
    """
    if data is None or len(data) < 10 or data[:6] != MAGIC:
        return None
    major = data[6]
    if major == 1:
        hlen, start = int.from_bytes(data[8:10], "little"), 10
    elif major in (2, 3):
        if len(data) < 12:
            return None
        hlen, start = int.from_bytes(data[8:12], "little"), 12
    else:
        return None
    try:
        header = ast.literal_eval(bytes(data[start:start + hlen]).decode("latin1"))
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(header, dict) or header.get("descr") not in ("|u1", "u1", "<u1", ">u1"):
        return None
    if header.get("fortran_order") is not False:
        return None
    shape = header.get("shape")
    if not (isinstance(shape, tuple) and len(shape) == 4 and shape[3] == 3
            and all(isinstance(s, int) and s >= 0 for s in shape)):
        return None
    frames, height, width, _ = shape
    if (len(data) if length is None else length) - start - hlen != frames * height * width * 3:
        return None
    return start + hlen, frames, height, width
