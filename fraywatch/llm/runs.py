"""Runs of repeated words: stretches where the same few words come again and again.

A run is a stretch of words with smallest period ``q``, at least ``4 * q`` and 6 words long, that can't be extended
either way with that period.  Every three neighbouring words of a run occur at least three times in it, so a
vectorised pass over hashed word triples first cuts each text down to the stretches where that holds.

Each stretch then goes through its suffix automaton.  The automaton's links form a tree in which every path to the
root holds the suffixes of one prefix, and each node remembers where its strings ended last.  Appending a word
recolours the path of the new prefix.  A link-cut tree keeps nodes of one colour together, so the path falls into few
segments.  A segment with the last end ``j`` and longest string ``n`` says that the ``n`` words up to the new end ``i`` also
end at ``j``: if ``n`` is at least three times ``i - j``, that distance is the period of a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraywatch.llm.tables import with_text_columns
from fraywatch.llm.text import CASED, Pack, prefix_hash, range_hash, word_bounds

LEAST = 6
TIMES = 4
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of ``words``: suffix link and longest length of each state, and the state of each prefix."""
    after: list[dict[int, int]] = [{}]
    link, longest, prefixes, last = [-1], [0], [], 0
    for word in words:
        state = len(link)
        after.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in after[at]:
            after[at][word] = state
            at = link[at]
        if at >= 0:
            to = after[at][word]
            if longest[to] > longest[at] + 1:  # part of its strings get a state of their own
                copy = len(link)
                after.append(after[to].copy())
                longest.append(longest[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and after[at].get(word) == to:
                    after[at][word] = copy
                    at = link[at]
                to = copy
            link[state] = to
        prefixes.append(state)
        last = state
    return link, longest, prefixes


class LastEnds:
    """The links as a link-cut tree: each preferred path, kept as a splay tree, has one last end."""

    def __init__(self, link: list[int]):
        self.up, self.ends = link, [-1] * len(link)  # the end counts at the root of a splay tree only
        self.shallow, self.deep = [0] * len(link), [0] * len(link)  # 0, the root of all, stands for none

    def _rotate(self, x: int, p: int) -> None:
        up, a, b = self.up, self.shallow, self.deep
        if b[p] == x:
            a, b = b, a
        g = up[p]
        if self.shallow[g] == p:
            self.shallow[g] = x
        elif self.deep[g] == p:
            self.deep[g] = x
        a[p] = b[x]
        if b[x]:
            up[b[x]] = p
        b[x] = p
        up[p], up[x] = x, g
        self.ends[x] = self.ends[p]

    def _splay(self, x: int) -> None:
        up, shallow, deep = self.up, self.shallow, self.deep
        while (p := up[x]) and (shallow[p] == x or deep[p] == x):
            g = up[p]
            if g and (shallow[g] == p or deep[g] == p):
                if (shallow[g] == p) == (shallow[p] == x):
                    self._rotate(p, g)
                else:
                    self._rotate(x, p)
                    p = g
            self._rotate(x, p)

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Set the last end of ``state`` and all states above it; return the deepest state and last end of each segment before."""
        found, below, x = [], 0, state
        while x > 0:
            self._splay(x)
            if self.ends[x] >= 0:
                found.append((x, self.ends[x]))
            if cut := self.deep[x]:
                self.ends[cut] = self.ends[x]
            self.deep[x] = below
            below, x = x, self.up[x]
        self.ends[below] = end
        return found


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start, then period."""
    link, longest, prefixes = automaton(words)
    tree, runs, covered = LastEnds(link), [], {}
    for i, state in enumerate(prefixes):
        for node, j in tree.access(state, i):
            period, size = i - j, longest[node] + i - j
            if size >= max(LEAST, TIMES * period) and covered.get(period, -1) < i:
                end = i + 1
                while end < len(words) and words[end] == words[end - period]:
                    end += 1
                covered[period] = end - 1
                runs.append((i + 1 - size, end - (i + 1 - size), period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive_stretches(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the stretches, within one text each, in which every triple of words occurs three times or more."""
    begin = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else np.zeros(0, int)
    end = np.append(begin[1:], len(text))[:len(begin)]
    triples, total = prefix_hash(words), -1
    while total != (total := int((end - begin).sum())) and total:
        sizes = np.maximum(end - begin - 2, 0)
        stretch = np.repeat(np.arange(len(begin)), sizes)
        at = np.arange(len(stretch)) + np.repeat(begin - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        key = range_hash(triples, at, at + 3) + stretch.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        _, kind, count = np.unique(key, return_inverse=True, return_counts=True)
        often = count[kind] >= 3
        change = np.zeros(len(words) + 1, np.int64)
        at, stretch = at[often], stretch[often]
        np.add.at(change, at, 1)
        np.add.at(change, at + 3, -1)
        inside = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
        start = inside[1:-1] & ~inside[:-2]
        start[begin] |= inside[1:-1][begin]  # neighbours from two stretches stay apart
        stop = inside[1:] != inside[:-1]
        stop = (inside[:-1] & stop)[1:]
        stop[begin[1:] - 1] |= inside[1:-1][begin[1:] - 1]
        begin, end = np.flatnonzero(start), np.flatnonzero(stop) + 1
        long = end - begin >= LEAST
        begin, end = begin[long], end[long]
    return begin, end


def collapse_runs(docs: DataFrame, text: str = "text", collapsed: str = "collapsed") -> DataFrame:
    """Replace ``text`` by ``runs`` and ``collapsed``, the text with only the first period of each run.

    Words are separated by spaces and the control characters 9 to 13; case counts.  Starts are word numbers from
    0.  ``collapsed`` holds the remaining words with one space between them.  A text without words, or null, has no runs and an
    empty ``collapsed``.  Other columns pass through; those named like an added one are replaced.
    """

    def compute(pack: Pack) -> tuple:
        folded, starts, ends = word_bounds(pack, CASED)
        first = np.searchsorted(starts, pack.offsets)
        hashes = range_hash(prefix_hash(folded), starts, ends)
        text_of = np.repeat(np.arange(len(pack)), np.diff(first))
        runs: list[list] = [[] for _ in range(len(pack))]
        gone = np.zeros(len(hashes) + 1, np.int64)
        for a, b in zip(*(x.tolist() for x in repetitive_stretches(hashes, text_of))):
            for start, length, period in find_runs(hashes[a:b].tolist()):
                runs[text_of[a]].append((a + start - int(first[text_of[a]]), length, period))
                gone[a + start + period] += 1
                gone[a + start + length] -= 1
        kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
        more = np.flatnonzero(text_of[kept[1:]] == text_of[kept[:-1]])  # kept words with another one behind them
        change = np.zeros(len(pack.data) + 2, np.int64)
        change[starts[kept]] += 1
        np.add.at(change, ends[kept], -1)
        inside, data = np.cumsum(change)[:-2] > 0, pack.data.copy()
        inside[ends[kept[more]]] = True
        data[ends[kept[more]]] = 32
        offsets = np.concatenate([[0], np.cumsum(inside)])[pack.offsets].astype(np.int32)
        left = pa.StringArray.from_buffers(len(pack), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
        rows = [[{"start": s, "length": n, "period": q} for s, n, q in sorted(r, key=lambda r: (r[0], r[2]))] for r in runs]
        return pa.array(rows, pa.list_(_RUN)), left

    return with_text_columns(docs, text, f"runs {RUNS}, `{collapsed}` string", compute, drop=(text,))
