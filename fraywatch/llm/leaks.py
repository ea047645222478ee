"""Benchmark decontamination: find test phrases in training text with an FM-index, and cut them out.

A phrase is a window of 10 consecutive words of an item; a shorter item is one phrase.  Each megabytes-wide
shard of training text gets an FM-index over its words.  All phrases are searched in it at once, backwards,
with ranks from a wavelet matrix.  Sampled suffix positions then locate the occurrences, whose words merge
into removal spans.  Words that no item holds cannot match, so the index covers only the stretches between
them that are long enough.
"""

from __future__ import annotations

import uuid
from functools import lru_cache
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraywatch.llm import files
from fraywatch.llm.tables import take_ragged, with_text_columns
from fraywatch.llm.text import ALNUM, Pack, packs, prefix_hash, range_hash, words
from fraywatch.session import work_dir

WINDOW = 10
PART_BYTES = 8 << 20
_SAMPLED = 8


class WaveletMatrix:
    """Ranks of any symbol in any prefix of a sequence, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for b in range(bits - 1, -1, -1):
            ones = (symbols >> b) & 1
            self.levels.append((b, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before its ``end``."""
        start = np.zeros_like(end)
        for b, ones, zeros in self.levels:
            bit = (symbol >> b) & 1 == 1
            start = np.where(bit, zeros + ones[start], start - ones[start])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """An index of a symbol sequence in which 0 separates stretches and no phrase crosses a 0."""

    def __init__(self, symbols: np.ndarray, bits: int):
        n = len(symbols)
        gaps = symbols == 0
        # each separator is unlike all others, so sorting ends with the longest stretch
        rank = np.where(gaps, np.cumsum(gaps) - 1, symbols + gaps.sum())
        order, width = np.argsort(rank, kind="stable"), 1
        while True:
            key = rank.astype(np.int64) * (n + int(rank.max()) + 2)
            key[:max(0, n - width)] += rank[width:] + 1
            order = np.argsort(key, kind="stable")
            steps = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
            rank = np.empty(n, np.int64)
            rank[order] = steps
            if steps[-1] == n - 1:
                break
            width *= 2
        self.last = symbols[order - 1]  # the symbol before each suffix; the sequence starts and ends with a 0
        self.first = np.searchsorted(symbols[order], np.arange((1 << bits) + 1))
        self.matrix = WaveletMatrix(self.last, bits)
        known = (order % _SAMPLED == 0) | (self.last == 0)
        self.position = np.where(known, order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of the phrases, given as rows of symbols with their last symbol rightmost."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for i in range(phrases.shape[1]):
            live = np.flatnonzero((i < lengths) & (low < high))
            if not len(live):
                break
            symbol = phrases[live, -1 - i]
            low[live] = self.first[symbol] + self.matrix.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.matrix.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes ``rows``: step back to the nearest sampled one."""
        rows, steps, out = rows.copy(), 0, np.full(len(rows), -1)
        open_rows = np.arange(len(rows))
        while len(open_rows):
            found = self.position[rows[open_rows]]
            out[open_rows[found >= 0]] = found[found >= 0] + steps
            open_rows = open_rows[found < 0]
            symbol = self.last[rows[open_rows]]
            rows[open_rows] = self.first[symbol] + self.matrix.rank(symbol, rows[open_rows])
            steps += 1
        return out


def store_phrases(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> list[str]:
    """Write the phrases of all items in parts of bounded size to the shared checkpoint folder.

    A task loads one part at a time, so the benchmark may be of any size.
    """
    rows = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = work_dir(items.sparkSession, "phrases")
    store, path = files.open_store(folder)
    store.create_dir(path, recursive=True)

    def task(batches):
        for batch in batches:
            for pack in packs(batch["text"], PART_BYTES // 4):
                part = f"{folder}/{uuid.uuid4().hex}.npz"
                if _save_phrases(pack, batch["item_id"].slice(pack.first, len(pack)), part, window):
                    yield pa.RecordBatch.from_pydict({"part": [part]})

    parts = rows.repartition(1 + size // PART_BYTES).mapInArrow(task, "part string")
    return [r[0] for r in parts.collect()]  # one path per few megabytes of items


def _save_phrases(pack: Pack, item_ids: pa.Array, part: str, window: int) -> bool:
    w = words(pack, ALNUM)
    per_item = np.where(w.counts == 0, 0, np.maximum(w.counts - window + 1, 1))
    if not per_item.sum():
        return False
    item = np.repeat(np.arange(len(pack)), per_item)
    start = w.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    end = np.minimum(start + window, w.first[item + 1])
    vocabulary, symbols = np.unique(w.hashes, return_inverse=True)
    hashes = range_hash(prefix_hash(w.hashes), start, end)
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    start, lengths = start[order][first], (end - start)[order][first]
    at = (start + lengths)[:, None] - np.arange(window, 0, -1)
    phrases = np.where(at >= start[:, None], symbols[np.maximum(at, 0)] + 1, 0)
    buffer = BytesIO()
    np.savez(buffer, vocabulary=vocabulary, phrases=phrases.astype(np.int32), lengths=lengths,
             items=np.asarray(item_ids.fill_null(-1 << 63))[item[order]], item_offsets=np.append(first, len(order)))
    store, path = files.open_store(part)
    with store.open_output_stream(path) as f:
        f.write(buffer.getvalue())
    return True


@lru_cache(maxsize=1)
def _load_phrases(part: str) -> dict[str, np.ndarray]:
    store, path = files.open_store(part)
    with store.open_input_stream(path) as f:
        return dict(np.load(BytesIO(f.read())))


def occurrences(hashes: np.ndarray, first: np.ndarray, part: dict) -> tuple[np.ndarray, np.ndarray]:
    """Word index and phrase of every occurrence in texts given by word hashes and first words."""
    none = np.zeros(0, np.int64)
    vocabulary, shortest = part["vocabulary"], int(part["lengths"].min())
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.zeros(len(hashes) + 1, bool)
    known[:-1] = vocabulary[at] == hashes
    # stretches of known words within one text
    border = np.zeros(len(hashes) + 1, bool)
    border[first] = True
    starts = np.flatnonzero(known & (border | ~np.concatenate([[False], known[:-1]])))
    stops = np.flatnonzero(np.concatenate([[False], known[:-1]]) & (border | ~known))
    long = stops - starts >= shortest
    starts, stops = starts[long], stops[long]
    if not len(starts):
        return none, none
    lengths = stops - starts + 1  # with the separator after each
    places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    symbols = at[np.minimum(places, len(hashes) - 1)] + 1
    symbols[np.cumsum(lengths) - 1] = 0
    index = FMIndex(np.concatenate([[0], symbols]), int(len(vocabulary)).bit_length())
    low, high = index.search(part["phrases"], part["lengths"])
    found = np.flatnonzero(low < high)
    rows, _ = take_ragged(np.stack([low[found], high[found]], 1).ravel(), np.arange(len(found)) * 2)
    return places[index.locate(rows) - 1], np.repeat(found, (high - low)[found])


def find_leaks(docs: DataFrame, phrases: list[str], text: str = "text", cleaned: str | None = None) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside an occurring phrase), ``items`` (ids of the items with occurring
    phrases, sorted) and ``spans`` (first and end byte of each removal span, in turn).

    ``cleaned`` names a further column for the text without its spans.  Null and empty texts have no words.
    Items without an id count as hits but are not listed.
    """
    columns = "n_words long, n_hit long, items array<long>, spans array<long>" + (
        f", `{cleaned}` string" if cleaned else "")

    def scan(pack):
        w = words(pack, ALNUM)
        change = np.zeros(len(w.hashes) + 1, np.int64)
        pairs = []
        for part in map(_load_phrases, phrases):
            at, phrase = occurrences(w.hashes, w.first, part)
            np.add.at(change, at, 1)
            np.add.at(change, at + part["lengths"][phrase], -1)
            if len(at):
                take, ends = take_ragged(part["item_offsets"], phrase)
                doc = np.searchsorted(w.first, np.repeat(at, np.diff(ends)), "right") - 1
                pairs.append(np.unique(np.stack([doc, part["items"][take]], 1), axis=0))
        hit = np.cumsum(change)[:-1] > 0
        hits = np.concatenate([[0], np.cumsum(hit)])
        n_hit = hits[w.first[1:]] - hits[w.first[:-1]]
        items, spans = [[] for _ in range(len(pack))], [[] for _ in range(len(pack))]
        for doc, item in (np.unique(np.concatenate(pairs), axis=0).tolist() if pairs else ()):
            if item != -1 << 63:
                items[doc].append(item)
        for doc in np.flatnonzero(n_hit):
            a, b = w.first[doc], w.first[doc + 1]
            edge = np.diff(np.concatenate([[0], hit[a:b].astype(np.int8), [0]]))
            pieces = np.stack([w.starts[a + np.flatnonzero(edge == 1)], w.ends[a + np.flatnonzero(edge == -1) - 1]], 1)
            spans[doc] = (pieces.ravel() - pack.offsets[doc]).tolist()
        out = [w.counts, n_hit, items, spans]
        return out + [_without(pack, spans)] if cleaned else out

    return with_text_columns(docs, text, columns, scan)


def _without(pack: Pack, spans: list[list[int]]) -> list[str]:
    data, out = pack.data.tobytes(), []
    for a, b, cut in zip(pack.offsets[:-1].tolist(), pack.offsets[1:].tolist(), spans):
        edges = [0, *cut, b - a]
        out.append(b"".join(data[a + x:a + y] for x, y in zip(edges[::2], edges[1::2])).decode("utf-8", "replace"))
    return out
