"""Whole texts as packed bytes: words, hashes and shingles for many documents at once.

An Arrow string column already holds its texts as one run of UTF-8 bytes plus offsets.  The helpers
here work on that run with NumPy, so a task handles megabytes of text per call and never builds a
Python string per word.  ``packs`` cuts a batch into packs of a few megabytes, which bounds the
working memory of a task whatever the length of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PACK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS: dict[str, np.ndarray] = {}

#: Lower-cased byte of each word byte, 0 for separators: space and the control characters 9 to 13.
SPACED = np.arange(256, dtype=np.uint8)
SPACED[[32, 9, 10, 11, 12, 13]] = 0
SPACED[65:91] += 32
#: The same with words that keep their case.
CASED = np.arange(256, dtype=np.uint8)
CASED[[32, 9, 10, 11, 12, 13]] = 0
#: The same as the first where only letters, digits and non-ASCII characters make words.
ALNUM = np.arange(256, dtype=np.uint8)
ALNUM[65:91] += 32
ALNUM[[b for b in range(128) if not chr(b).isalnum()]] = 0


@dataclass
class Pack:
    """Consecutive texts of a batch: row ``first`` onwards, text ``i`` being ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def packs(column: pa.Array, max_bytes: int = PACK_BYTES) -> Iterator[Pack]:
    """The texts of a string or binary column in packs of about ``max_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield Pack(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def valid_text(pack: Pack) -> Pack:
    """The pack with bytes that are not UTF-8 replaced, as decoding would; nearly always the pack itself."""
    raw = pack.data.tobytes()
    try:
        raw.decode()
        return pack
    except UnicodeDecodeError:
        texts = [raw[a:b].decode("utf-8", "replace").encode() for a, b in zip(pack.offsets[:-1], pack.offsets[1:])]
        return Pack(pack.first, np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([*map(len, texts)])]))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, PACK_BYTES + 1024)
        for name, base in (("up", _BASE), ("down", _UNBASE)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _POWERS[name] = np.multiply.accumulate(p)
    return _POWERS["up"], _POWERS["down"]


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hash`` takes the polynomial hash of any stretch of ``values``."""
    up, _ = _powers(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for each pair, equal for equal stretches wherever they lie."""
    _, down = _powers(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts])


@dataclass
class Words:
    """Words of a pack: byte range, 64-bit hash, and for each text the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    folded: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def word_bounds(pack: Pack, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, word starts and word ends; a word never crosses two texts."""
    folded = table[pack.data]
    inside = np.zeros(len(folded) + 2, bool)
    inside[1:-1] = folded != 0
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cut = pack.offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(folded))]
    both = cut[inside[cut] & inside[cut + 1]]  # texts that meet without a separator
    starts[both] = True
    ends[both - 1] = True
    return folded, np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(pack: Pack, table: np.ndarray = SPACED) -> Words:
    """Split every text of a pack into lower-cased words."""
    folded, starts, ends = word_bounds(pack, table)
    hashes = range_hash(prefix_hash(folded), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, pack.offsets), folded)


def shingle_sets(pack: Pack, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text as sorted 64-bit hashes, with offsets per text.

    A text with fewer words, but not none, has its whole word sequence as its only shingle.
    """
    w = words(pack)
    counts = w.counts
    per_text = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    text = np.repeat(np.arange(len(pack)), per_text)
    before = np.concatenate([[0], np.cumsum(per_text)])
    start = w.first[text] + np.arange(len(text)) - before[text]
    end = np.minimum(start + size, w.first[text + 1])
    hashes = range_hash(prefix_hash(w.hashes), start, end)
    for a, b in zip(before[:-1], before[1:]):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[before]
