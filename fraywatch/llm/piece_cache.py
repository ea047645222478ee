"""Token ids of the text pieces that a Python worker has met, so that frequent pieces are encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from fraywatch.llm.tables import take_ragged

MAX_BYTES = 32 << 20


class PieceCache:
    """Ids by 64-bit hash of a piece, in flat arrays: about 40 bytes for a piece of a few ids.

    Beyond ``max_bytes`` it starts anew, so a worker's memory stays bounded however many distinct pieces come.
    """

    def __init__(self, max_bytes: int = MAX_BYTES):
        self.max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.offsets, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def __len__(self) -> int:
        return len(self.hashes)

    @property
    def nbytes(self) -> int:
        return self.hashes.nbytes + self.rows.nbytes + self.offsets.nbytes + self.ids.nbytes

    def take(self, pieces: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
             ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``pieces`` (hashes) back to back, and their offsets by piece.

        ``encode`` gets the indexes at which the pieces not yet known first occur, and returns the number of ids
        of each and all these ids.
        """
        hashes, first, piece = np.unique(pieces, return_index=True, return_inverse=True)
        if self.nbytes > self.max_bytes:
            self._clear()
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        if not known.all():
            new = ~known
            lengths, ids = encode(first[new])
            rows = len(self.rows) + np.arange(len(lengths))
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32, copy=False)])
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
            self.rows = np.insert(self.rows, at[new], rows)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            at = np.searchsorted(self.hashes, hashes)
        take, offsets = take_ragged(self.offsets, self.rows[at][piece])
        return self.ids[take], offsets
