"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a share of all words in proportion to its weight, and at most three times its own size.
A document is taken ``target / size of its source`` times on average: the whole part is certain, and the
rest is an inclusion probability.  The cube method turns these probabilities into decisions while it keeps
the expected number of documents and words: it moves three undecided documents at a time along the one
direction that changes neither total, until one of them reaches 0 or 1.

Documents too large for the others of their group to balance are decided before, and the others' rate makes up for it.
A small landing problem remains at the end: a few documents are taken once more or once less, until the words of the group
meet its target as closely as its sizes allow.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraywatch.llm.tables import with_text_columns
from fraywatch.llm.text import SPACED, word_bounds

MAX_REPEATS = 3
GROUP_ROWS = 1000
_LARGE = 0.05  # share of a group's words from which a document is decided before the others
_NEAR = 0.0005


def with_sizes(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size``, the number of words of each whole text (0 for null)."""
    def count(pack):
        starts = word_bounds(pack, SPACED)[1]
        return (np.diff(np.searchsorted(starts, pack.offsets)),)
    return with_text_columns(docs, text, "size long", count)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source with ``source_size``, ``target`` and ``rows``.

    Sources are ordered by code point, null last, and take ``weights`` in turn.  What a source may not
    take, because of its limit, is shared among the others by weight until none is above its limit.
    """
    rows = [r.asDict() for r in sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                            F.count("*").alias("rows")).collect()]
    rows.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    total, open_rows = sum(r["source_size"] for r in rows), []
    for i, r in enumerate(rows):
        r["weight"], r["target"] = weights[i % len(weights)], 0.0
        open_rows.append(r)
    while open_rows:
        share = total / sum(r["weight"] for r in open_rows)
        full = [r for r in open_rows if share * r["weight"] >= MAX_REPEATS * r["source_size"]]
        for r in full or open_rows:
            r["target"] = float(min(share * r["weight"], MAX_REPEATS * r["source_size"]))
            total -= r["target"]
        open_rows = [r for r in open_rows if r not in full] if full else []
    schema = "source string, source_size long, rows long, target double"
    return sizes.sparkSession.createDataFrame([(r["source"], r["source_size"], r["rows"], r["target"]) for r in rows],
                                              schema)


def cube(chances: list[float], sizes: list[float], rng: random.Random) -> list[bool]:
    """Decide each unit with its chance, keeping the number and the total size of the chosen units."""
    p = list(chances)
    free: list[int] = []
    for i in range(len(p)):
        if _open(p[i]):
            free.append(i)
        while len(free) == 3:
            a, b, c = free
            # orthogonal to (1, 1, 1) and to the sizes, so neither total moves
            u = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
            if u == (0, 0, 0):
                u = (1.0, -1.0, 0.0)
            _move(p, free, u, rng)
            free = [j for j in free if _open(p[j])]
    while len(free) > 1:  # landing: keep the number of units only
        _move(p, free[:2], (1.0, -1.0), rng)
        free = [j for j in free if _open(p[j])]
    for j in free:
        p[j] = float(rng.random() < p[j])
    return [x > 0.5 for x in p]


def _open(x: float) -> bool:
    return 1e-9 < x < 1 - 1e-9


def _move(p, units, u, rng) -> None:
    """Move along ``u`` or against it until a unit is decided; the odds keep every expected value."""
    room = [min(((1 - p[j]) / abs(d) if d * s > 0 else p[j] / abs(d)) for j, d in zip(units, u) if d)
            for s in (1, -1)]
    step = room[0] if rng.random() * (room[0] + room[1]) < room[1] else -room[1]
    for j, d in zip(units, u):
        p[j] = min(1.0, max(0.0, p[j] + step * d))


def take(sizes: np.ndarray, target: float, rng: random.Random) -> np.ndarray:
    """How often to take each document of a group, so that the words taken come to ``target``."""
    copies, words, rest = np.zeros(len(sizes), np.int64), float(sizes.sum()), target
    order = np.argsort(-sizes, kind="stable")
    large = 0
    for i in order:
        if sizes[i] <= _LARGE * words or not words:
            break
        others = words - sizes[i]
        # what the others can't take, this one has to
        least, most = -(-(rest - MAX_REPEATS * others) // sizes[i]), rest // sizes[i]
        whole, chance = divmod(rest / words, 1)
        copies[i] = np.clip(np.clip(whole + (rng.random() < chance), least, max(most, least)), 0, MAX_REPEATS)
        words, rest, large = others, rest - copies[i] * sizes[i], large + 1
    small = order[large:]
    if words:
        rate = min(max(rest / words, 0.0), MAX_REPEATS)
        whole = min(int(rate + 1e-12), MAX_REPEATS)
        mixed = rng.sample(small.tolist(), len(small))  # texts of unlike sizes balance each other
        copies[mixed] = whole + np.array(cube([max(0.0, rate - whole)] * len(mixed), sizes[mixed].tolist(), rng), np.int64)
    return land(sizes, copies, target)


def land(sizes: np.ndarray, copies: np.ndarray, target: float) -> np.ndarray:
    """Take one or two documents once more or once less, again and again, while that brings the words nearer to ``target``."""
    copies = copies.copy()
    while True:
        off = target - float(copies @ sizes)
        if abs(off) <= max(0.5, _NEAR * target):
            return copies
        more, less = np.flatnonzero(copies < MAX_REPEATS), np.flatnonzero(copies > 0)
        row, step = np.concatenate([more, less, [-1]]), np.repeat([1, -1, 0], [len(more), len(less), 1])
        change = step * sizes[row]
        order = np.argsort(change, kind="stable")
        at = np.searchsorted(change[order], off - change)
        best = (abs(off), -1, -1)
        for near in (np.maximum(at - 1, 0), np.minimum(at, len(order) - 1)):
            second = order[near]
            left = np.where(row == row[second], np.inf, np.abs(off - change - change[second]))
            i = int(np.argmin(left))
            best = min(best, (float(left[i]), i, int(second[i])))
        if best[1] < 0:
            return copies
        for i in best[1:]:
            if row[i] >= 0:
                copies[row[i]] += step[i]


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0, doc_id: str = "doc_id",
        source: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each row (0 to 3).

    ``docs`` needs a ``size`` column (see ``with_sizes``).  All other columns pass through; those named like an
    added one are replaced.  Rows are decided in groups of about 1,000 of one source, so a large source spreads
    over many tasks.  The same rows give the same decisions on every run.  Rows with equal ids are
    decided one by one, and sources without any word have the target 0.
    """
    narrow = docs.select(F.col(source).alias("source"), "size")
    targets = source_targets(narrow, weights).withColumnsRenamed({"source": "_source", "rows": "_rows"})
    added = T.StructType.fromDDL("source_size long, target double, copies int")
    docs = docs.drop(*added.names)
    groups = F.greatest(F.ceil(F.col("_rows") / GROUP_ROWS), F.lit(1))
    spread = F.xxhash64(F.lit(seed), F.col(doc_id), F.col("size"))
    # one row per source
    rows = docs.join(F.broadcast(targets), docs[source].eqNullSafe(F.col("_source"))).withColumn("_order", spread)
    rows = rows.withColumn("_group", F.pmod("_order", groups)).drop("_rows")
    schema = T.StructType(docs.schema.fields + added.fields)

    def decide(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("size", "descending"), ("_order", "ascending")]))
        sizes = np.asarray(table["size"], np.int64)
        own, target = table["source_size"][0].as_py(), table["target"][0].as_py()
        rng = random.Random(f"{seed}/{table['_source'][0].as_py()}/{table['_group'][0].as_py()}")
        copies = take(sizes, target * float(sizes.sum()) / own if own else 0.0, rng)
        return table.select(schema.names[:-1]).append_column("copies", pa.array(copies, pa.int32()))

    return rows.groupBy("_source", "_group").applyInArrow(decide, schema)
