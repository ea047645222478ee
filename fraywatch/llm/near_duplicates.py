"""Near duplicates: an exact Jaccard join of 5-word shingle sets, and the groups its links form.

Two sets that share four fifths of their union also share one of their rarest shingles, so each document only
looks for partners under the rarest fifth of its own.  Documents under one shingle form a tile.  Each
tile compares its members with its smallest one first.  Only members that are in different groups after
that are compared among each other, so a tile of thousands of copies costs thousands of comparisons.

A comparison first checks the sizes, then bounds the overlap from above with hashed bitmaps, in which a bit says
whether the number of shingles hashed to it is odd: every bit in which two bitmaps differ stands for a shingle
that only one set holds.  Bitmaps grow with their sets, and the wider of two is folded.  Pairs that pass are decided by
intersecting the sorted sets themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraywatch.llm.graph import components
from fraywatch.llm.tables import likely_in, ragged, release_memory, with_text_columns
from fraywatch.llm.text import packs, shingle_sets
from fraywatch.session import stored

SHINGLE = 5
PERCENT = 80
FREQUENT = 10
MAX_FREQUENT = 1 << 19
_TILE_ROWS = 500


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of shingles that many documents hold, sorted.  They only order shingles, so results never depend on them.

    A task reports the shingles that repeat among its own documents, which any frequent one does.
    """
    def task(batches):
        for batch in batches:
            sets = [shingle_sets(p, SHINGLE)[0] for p in packs(batch["text"])]
            values, counts = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["h", "n"])
        release_memory()

    found = docs.select("text").mapInArrow(task, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    top = found.filter(F.col("n") > FREQUENT).orderBy(F.desc("n"), "h").limit(MAX_FREQUENT)
    return np.sort(np.asarray(top.select("h").toArrow()["h"]).astype(np.int64).view(np.uint64))


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: set size ``n``, hash ``whole`` and ``bitmap`` of the set, and its rarest fifth as ``keys``."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))  # at most MAX_FREQUENT hashes

    def sign(pack):
        hashes, offsets = shingle_sets(pack, SHINGLE)
        sizes = np.diff(offsets)
        common = frequent.value
        late = np.zeros(len(hashes), bool)
        if len(common):
            late = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes
        before = np.concatenate([[0], np.cumsum(late)])
        n_late = before[offsets[1:]] - before[offsets[:-1]]
        row = np.repeat(np.arange(len(pack)), sizes)
        place = np.arange(len(hashes)) - offsets[row]  # in the order: rare ones by hash, then frequent ones by hash
        rank_late = before[:-1] - before[offsets[row]]
        place = np.where(late, (sizes - n_late)[row] + rank_late, place - rank_late)
        wanted = np.where(sizes > 0, sizes - (sizes * PERCENT + 99) // 100 + 1, 0)
        key = place < wanted[row]
        width = np.maximum(256, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        edges = np.concatenate([[0], np.cumsum(width)])
        bit = edges[row] + ((hashes >> np.uint64(7)).astype(np.int64) & (width[row] - 1))
        packed = np.packbits((np.bincount(bit, minlength=edges[-1]) & 1).astype(np.uint8))
        bitmap = pa.Array.from_buffers(pa.binary(), len(pack), [None, pa.py_buffer((edges // 8).astype(np.int32)), pa.py_buffer(packed)])
        total = np.concatenate([[0], np.cumsum(hashes * (hashes | np.uint64(1)))]).astype(np.uint64)
        # 44 bits keep the shuffled keys short; keys that collide only add comparisons
        order = np.flatnonzero(key)
        order = order[np.lexsort((place[order], row[order]))]
        keys = ragged((hashes[order] >> np.uint64(20)).astype(np.int64), np.concatenate([[0], np.cumsum(key)])[offsets])
        return sizes, (total[offsets[1:]] - total[offsets[:-1]]).view(np.int64), bitmap, keys

    return with_text_columns(docs, "text", "n long, whole long, bitmap binary, keys array<long>", sign, drop=("text",))


def _differing(x: pa.Array, y: pa.Array) -> np.ndarray:
    """In how many bits the bitmaps of each pair differ, once the wider is folded to the width of the other."""
    widths = np.stack([np.asarray(pc.binary_length(a)) for a in (x, y)], 1)
    out = np.zeros(len(x), np.int64)
    for pair in np.unique(widths, axis=0):
        rows = np.flatnonzero((widths == pair).all(axis=1))
        folded = []
        for a in (x, y):
            bits = np.frombuffer(b"".join(a.take(pa.array(rows)).to_pylist()), np.uint64).reshape(len(rows), -1, pair.min() // 8)
            folded.append(np.bitwise_xor.reduce(bits, axis=1))
        out[rows] = np.bitwise_count(folded[0] ^ folded[1]).sum(axis=1, dtype=np.int64)
    return out


def _passing(pairs: DataFrame, signs: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose sizes and bitmaps allow a link, with ``same`` for equal sets."""
    side = lambda c: signs.select(F.col("doc").alias(c), F.struct("n", "whole", "bitmap").alias(f"_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")

    def task(batches):
        for batch in batches:
            x, y = batch["_a"], batch["_b"]
            n, m = (np.asarray(s.field("n")) for s in (x, y))
            differ = _differing(x.field("bitmap"), y.field("bitmap"))
            overlap = np.minimum((n + m - differ) // 2, np.minimum(n, m))
            keep = 100 * overlap >= PERCENT * (n + m - overlap)
            same = (n == m) & (np.asarray(x.field("whole")) == np.asarray(y.field("whole")))
            out = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(same)], ["a", "b", "same"])
            yield out.filter(pa.array(keep))

    return both.select("a", "b", "_a", "_b").mapInArrow(task, "a long, b long, same boolean")


def _linked(pairs: DataFrame, signs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs that link, decided on whole texts.

    A text travels once for each partner ``b`` it is compared with.  Partners with many pairs are split into
    tiles, each of which gets the partner's text as its first row.
    """
    passing = stored(_passing(pairs, signs), "pairs")
    tiles = passing.filter("NOT same").groupBy("b").agg(F.ceil(F.count("*") / _TILE_ROWS).alias("tiles"))
    tiles = stored(tiles, "tiles")
    members = passing.filter("NOT same").join(tiles, "b").select(
        F.col("a").alias("doc"), "b", F.pmod(F.xxhash64("a"), "tiles").alias("tile"), F.lit(1).alias("part"))
    firsts = tiles.select(F.col("b").alias("doc"), "b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias(
        "tile"), F.lit(0).alias("part"))
    wanted = stored(members.union(firsts), "tile-rows")
    rows = likely_in(docs, wanted, "doc").join(wanted, "doc")
    rows = rows.repartition("b", "tile").sortWithinPartitions("b", "tile", "part")

    def task(batches):
        key, other = None, None
        for batch in batches:
            b, tile, part, doc = (np.asarray(batch[c]) for c in ("b", "tile", "part", "doc"))
            links = []
            for pack in packs(batch["text"]):
                hashes, offsets = shingle_sets(pack, SHINGLE)
                for i in range(len(pack)):
                    at, own = pack.first + i, hashes[offsets[i]:offsets[i + 1]]
                    if part[at] == 0:
                        key, other = (b[at], tile[at]), own.copy()
                    elif key == (b[at], tile[at]):
                        shared = len(np.intersect1d(own, other, assume_unique=True))
                        if 100 * shared >= PERCENT * (len(own) + len(other) - shared):
                            links.append((doc[at], b[at]))
            found = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    found = rows.select("b", "tile", "part", "doc", "text").mapInArrow(task, "a long, b long")
    return stored(found.union(passing.filter("same").select("a", "b")), "found-links")


def tile_members(keys: DataFrame) -> DataFrame:
    """Rows ``key``, ``doc``, ``n``, ``place`` of keys that several documents hold, with the smallest such ``doc`` as ``head``.

    The keys are sorted once over all tasks, by key and document, so a frequent key spreads over several tasks.
    Each task drops the keys it sees once.  Only its first and last key may go on in other tasks: these rows stay, and the
    heads that tasks report for them, at most two each, are compared afterwards.
    """
    names = ["key", "doc", "n", "place"]

    def task(batches):
        head = first = last = None  # of the key read last, and the first and last key of the task
        held = np.zeros((4, 0), np.int64)  # a row that opened its key at the end of a batch
        for batch in batches:
            rows = np.concatenate([held, np.stack([np.asarray(batch[c]).astype(np.int64) for c in names])], axis=1)
            if not rows.shape[1]:
                continue
            key, doc = rows[0], rows[1]
            opens = np.ones(len(key), bool)
            opens[1:] = key[1:] != key[:-1]
            opens[0] = held.shape[1] > 0 or last is None or key[0] != last
            run = np.maximum.accumulate(np.where(opens, np.arange(len(key)), -1))
            heads = np.where(run < 0, 0 if head is None else head, doc[run])
            if first is None:
                first = (key[0], doc[0])
            keep = ~opens
            keep[:-1] |= ~opens[1:]
            keep |= key == first[0]
            held = rows[:, -1:] if opens[-1] else rows[:, :0]
            keep[-1] &= not opens[-1]
            head, last = heads[-1], key[-1]
            yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (*rows, heads)], [*names, "head"])
        if last is not None:
            ends = np.array([first, (last, head)], np.int64)
            nothing = pa.nulls(2, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), *[nothing] * 3, pa.array(ends[:, 1])], [*names, "head"])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*held, held[1])], [*names, "head"])

    rows = keys.select(names).repartitionByRange("key", "doc").sortWithinPartitions("key", "doc")
    found = stored(rows.mapInArrow(task, "key long, doc long, n long, place long, head long"), "tile-members")
    ends = stored(found.filter("doc IS NULL").groupBy("key").agg(F.min("head").alias("least")), "tile-ends")
    return found.filter("doc IS NOT NULL").join(ends, "key", "left").select(*names, F.coalesce("least", "head").alias("head"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links, for every row.

    Two documents link if their sets share at least 80 % of their union.  A text of fewer than five words has its
    whole word sequence as its only shingle; null and empty texts have none and link with nothing.  Rows with equal
    ids should hold equal texts; they share a group, and rows without an id stay alone with a null group.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    signs = stored(signatures(docs), "signatures")
    one = signs.filter("n > 0 AND doc IS NOT NULL")
    keys = one.select("doc", "n", F.posexplode("keys").alias("place", "key"))
    shared = tile_members(keys)
    docs = docs.filter("doc IS NOT NULL")
    narrow = one.select("doc", "n", "whole", "bitmap")
    first = shared.filter("doc > head").select(F.col("doc").alias("a"), F.col("head").alias("b")).distinct()
    links = _linked(first, narrow, docs)
    # members of a tile that are still in different groups
    groups = components(links).withColumnRenamed("node", "doc")
    grouped = stored(shared.filter("doc > head").join(groups, "doc", "left").select(
        "key", "doc", "n", "place", F.coalesce("component", "doc").alias("group")), "grouped-members")
    mixed = grouped.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h")).filter("g < h")
    open_rows = stored(grouped.join(stored(mixed.select("key"), "mixed"), "key"), "open-members")
    # The first shingle that a linked pair shares leaves room for the whole overlap after it, so later ones need no look.
    x, y = open_rows.alias("x"), open_rows.alias("y")
    rest = x.join(y, F.expr(f"""x.key = y.key AND x.doc > y.doc AND x.group <> y.group
        AND 100 * least(x.n, y.n) >= {PERCENT} * greatest(x.n, y.n)
        AND {100 + PERCENT} * least(x.n - x.place, y.n - y.place) >= {PERCENT} * (x.n + y.n)"""))
    rest = _linked(rest.select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct(), narrow, docs)
    groups = stored(components(links.union(rest)), "groups")
    out = signs.select("doc", "n").join(groups, signs["doc"] == groups["node"], "left")
    return out.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                      F.coalesce("component", "doc").alias("component_id"))
