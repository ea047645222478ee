"""Histogram of oriented gradients over a batch of gray windows, vectorised with NumPy.

Dalal and Triggs (CVPR 2005) with the detector's parameters: 64×64 window, 16×16 blocks at a
stride of 8, 8×8 cells, 9 unsigned orientation bins over 180°.  Gradients are centred
``[-1, 0, 1]`` differences (edge pixels replicated).  Each pixel votes with its magnitude into the two
nearest orientation bins and, within each block, into the nearest cells, by distance in both cases.
Pixels are weighted by a Gaussian (σ = a quarter of the block) around the block's centre, and each
block is L2-Hys normalised (clip at 0.2).  7×7 blocks × 2×2 cells × 9 bins = 1,764
values per window, blocks in row-major order.  This is the published method, not a bit-exact copy
of any particular library.
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
BLOCK = 16
STRIDE = 8
CELL = 8
BINS = 9


def n_features(window: int = WINDOW, block: int = BLOCK, stride: int = STRIDE, cell: int = CELL, bins: int = BINS) -> int:
    per_side = (window - block) // stride + 1
    return per_side * per_side * (block // cell) ** 2 * bins


def _side_weights(window: int, block: int, stride: int, cell: int) -> np.ndarray:
    """What a pixel at each place of one axis adds to each cell of each block: (window, blocks × cells of a block).

    The Gaussian and the sharing between cells are products over both axes, so one such matrix serves both.
    """
    place = np.arange(block)
    gauss = np.exp(-((place - (block - 1) / 2) ** 2) / (2 * (block / 4) ** 2))
    centre = (np.arange(block // cell) + 0.5) * cell - 0.5
    share = np.maximum(0, 1 - np.abs(place[:, None] - centre) / cell) * gauss[:, None]
    starts = range(0, window - block + 1, stride)
    out = np.zeros((window, len(starts), block // cell), dtype=np.float32)
    for i, start in enumerate(starts):
        out[start:start + block, i] = share
    return out.reshape(window, -1)


def hog_batch(images: np.ndarray, window: int = WINDOW, block: int = BLOCK, stride: int = STRIDE,
              cell: int = CELL, bins: int = BINS) -> np.ndarray:
    """uint8 or float array (N, window, window) → float32 array (N, n_features)."""
    img = np.asarray(images, dtype=np.float32)
    n = img.shape[0]
    padded = np.pad(img, ((0, 0), (1, 1), (1, 1)), mode="edge")
    gx = padded[:, 1:-1, 2:] - padded[:, 1:-1, :-2]
    gy = padded[:, 2:, 1:-1] - padded[:, :-2, 1:-1]
    mag = np.sqrt(gx * gx + gy * gy)
    ang = np.degrees(np.arctan2(gy, gx)) % 180.0
    width = 180.0 / bins
    pos = ang / width - 0.5
    lo = np.floor(pos)
    frac = (pos - lo).astype(np.float32)
    b0 = lo.astype(np.int64) % bins
    b1 = (b0 + 1) % bins
    # each pixel votes into its two nearest bins; bincount adds the votes by flat (pixel, bin) index
    base = np.arange(b0.size) * bins
    flat = np.bincount(base + b0.ravel(), weights=(mag * (1.0 - frac)).ravel(), minlength=b0.size * bins)
    flat += np.bincount(base + b1.ravel(), weights=(mag * frac).ravel(), minlength=b0.size * bins)
    votes = flat.reshape(b0.shape + (bins,)).astype(np.float32)
    side = _side_weights(window, block, stride, cell)
    rows = np.matmul(side.T, votes.reshape(n, window, window * bins)).reshape(n, side.shape[1], window, bins)
    both = np.matmul(side.T, rows)  # (image, block row × cell row, block column × cell column, bin)
    cells = block // cell
    per_side = side.shape[1] // cells
    blocks = both.reshape(n, per_side, cells, per_side, cells, bins).transpose(0, 1, 3, 2, 4, 5)
    return _l2hys(blocks.reshape(n, per_side, per_side, -1)).astype(np.float32).reshape(n, -1)


def _l2hys(hist: np.ndarray) -> np.ndarray:
    norm = np.sqrt((hist * hist).sum(axis=-1, keepdims=True)) + 1e-6
    hist = np.minimum(hist / norm, 0.2)
    norm = np.sqrt((hist * hist).sum(axis=-1, keepdims=True)) + 1e-6
    return hist / norm
