"""Language-model scores of whole documents, by context-tree weighting over their bytes.

The model reads a document as its lower-cased words, each ended by a space, and one end mark.  It prices every byte bit
by bit.  For every context, from none up to the last ``DEPTH`` bytes, whatever words they belong to, each bit has a
Krichevsky-Trofimov estimate.  Context-tree weighting mixes the estimates of all depths by how well each depth would
have coded the training texts.

Nothing that is learned has a size limit.  Texts are handled in blocks.  A block lists its distinct contexts with
their next byte once; the lists of all blocks meet by context, where the trees are weighed, and each block
gets back the prices of its own list.  Only the tree of the last two bytes is shared with every task.  Word counts serve
``n_known`` and ``base_score``; the commonest words are shared with every task, and all others are joined.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraywatch.functions.memory import release_memory
from fraywatch.llm.tables import ragged, take_ragged, with_text_columns
from fraywatch.llm.text import SPACED, Pack, packs, word_bounds, words
from fraywatch.session import stored

DEPTH = 5
BLOCK_BYTES = 16 << 20
SHARED_WORDS = 1 << 18
MERGE_GRAMS = 1 << 20
_SPREAD = 40503  # odd, so it has an inverse modulo 2**16
_U = np.uint64


def spelled(pack: Pack) -> tuple[np.ndarray, np.ndarray]:
    """One gram, the context and the byte after it, for every byte of the folded texts, and the offsets of the texts.

    The nearest byte leads the context, so contexts that end alike sort together.  The two nearest are scrambled, so
    that equal ranges of grams hold about equally many.  A context never reaches into another text.
    """
    folded, starts, ends = word_bounds(pack, SPACED)
    first = np.searchsorted(starts, pack.offsets)
    after = np.cumsum(ends - starts + 1)
    offsets = np.concatenate([[0], after])[first] + np.arange(len(first))
    text = np.full(offsets[-1], 32, _U)
    inside = np.ones(len(text), bool)
    inside[after - 1 + np.repeat(np.arange(len(pack)), np.diff(first))] = False
    inside[offsets[1:] - 1] = False
    text[inside] = folded[folded != 0]
    text[offsets[1:] - 1] = 10
    grams = text.copy()
    for k in range(1, DEPTH + 1):
        grams[k:] |= text[:-k] << _U(8 * (DEPTH - k + 1))
    for k in range(DEPTH):
        at = offsets[:-1] + k
        grams[at[at < offsets[1:]]] &= _U(255 | (1 << 8 * k) - 1 << 8 * (DEPTH - k + 1))
    return _scramble(grams, 8 * (DEPTH - 1), _SPREAD), offsets


def _scramble(grams: np.ndarray, shift: int, factor: int) -> np.ndarray:
    """Multiply the two nearest bytes, which begin at bit ``shift``, modulo 2**16."""
    return ((grams >> _U(shift)) * _U(factor) & _U(0xFFFF)) << _U(shift) | grams & _U((1 << shift) - 1)


def _merge(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, back = np.unique(np.concatenate(grams), return_inverse=True)
    return keys, np.bincount(back, np.concatenate(counts), len(keys)).astype(np.int64), back


def _summed(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams, sorted, with the sums of their counts; the given lists are emptied first, to free them."""
    keys, n = np.concatenate(grams), np.concatenate(counts)
    grams.clear()
    counts.clear()
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    del order
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(n, first) if len(keys) else n


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - sum(
        np.log(x + i) for i in range(8))


_SMALL = {x: _log_gamma(np.arange(4096) + x) for x in (0.5, 1.0)}


def _log_gamma_of(n: np.ndarray, plus: float) -> np.ndarray:
    out = _SMALL[plus][np.minimum(n, 4095)]
    large = np.flatnonzero(n > 4095)
    out[large] = _log_gamma(n[large] + plus)
    return out


def shorter(grams: np.ndarray, counts: np.ndarray, steps: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The sorted grams, their counts and, for each, its place among those with one context byte less; ``steps`` times."""
    levels = []
    for _ in range(steps):
        keys, fewer, up = _merge([grams >> _U(16) << _U(8) | grams & _U(255)], [counts])
        levels.append((grams, counts, up))
        grams, counts = keys, fewer
    return levels + [(grams, counts, np.zeros(len(grams), np.int64))]


def weigh(levels: list, bit: int, leaves: np.ndarray | None = None) -> tuple[list, np.ndarray]:
    """Weigh the trees of one bit from the longest contexts to the shortest.

    Returns for each level, and each gram in it, the chance of its bit, the weight of that estimate against longer
    contexts, and whether training texts hold the context.  The second result is the log likelihood of the shortest
    contexts' trees, per gram.  ``leaves`` is that of the longest contexts where these have trees of their own.
    """
    out, mixed, into = [], None, None
    for grams, counts, up in levels:
        prefix = grams >> _U(8 - bit)
        new = np.ones(len(grams), bool)
        new[1:] = prefix[1:] != prefix[:-1]
        first, node = np.flatnonzero(new), np.cumsum(new) - 1
        one = (grams >> _U(7 - bit) & _U(1)).astype(np.int64)
        n, ones = np.add.reduceat(counts, first), np.add.reduceat(counts * one, first)
        own = _log_gamma_of(ones, 0.5) + _log_gamma_of(n - ones, 0.5) - _log_gamma_of(n, 1.0) - math.log(math.pi)
        if mixed is None:
            mixed, weight = own if leaves is None else leaves[first], np.ones(len(first))
        else:
            mixed = np.logaddexp(own, np.bincount(node[into], mixed, len(first))) - math.log(2)
            weight = np.exp(own - math.log(2) - mixed)
        into = up[first]
        chance = (np.where(one == 1, ones[node], (n - ones)[node]) + 0.5) / (n[node] + 1)
        out.append((chance, weight[node], n[node] > 0))
    return out, mixed[node]


def descend(state: tuple, up: np.ndarray, level: tuple) -> tuple:
    """Go to contexts one byte longer.  ``state`` is the chance mixed so far, the weight left, and the last estimate with
    its weight; below a context that training texts lack, the last estimate gets all the weight left."""
    done, left, chance, weight = (x[up] for x in state)
    weight = np.where(level[2], weight, 1.0)
    return done + left * weight * chance, left * (1 - weight), level[0], level[1]


def _top_tree(parts: pa.Table) -> tuple[np.ndarray, list]:
    """Grams of one context byte, and for each bit the state in which ``descend`` goes on from them."""
    read = lambda name, kind: np.frombuffer(b"".join(parts[name].to_pylist()), kind)
    grams = _scramble(read("grams", _U), 8, pow(_SPREAD, -1, 1 << 16))
    order = np.argsort(grams)
    levels = shorter(grams[order], read("counts", np.int64)[order], 2)
    likely, states = read("likely", np.float64).reshape(-1, 8)[order], []
    for bit in range(8):
        (_, near, root), _ = weigh(levels, bit, likely[:, bit])
        none = np.zeros(len(root[0]))
        states.append(descend((none, none + 1, root[0], root[1]), levels[1][2], near))
    return levels[1][0], states


def _blocks(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their ``block``, and for each block its distinct grams with their counts in training
    texts, in 256 parts."""
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema] + T.StructType.fromDDL(
        "block long, part int, grams binary, counts binary").fields)
    width = len(docs.columns)

    def task(batches):
        block, size, grams, counts, merged = None, 0, [], [], 0

        def lists():
            keys, n = _summed(grams, counts)
            cuts = np.searchsorted(keys >> _U(8 * DEPTH), np.arange(257, dtype=_U))
            rows = [(p, np.diff(keys[a:b], prepend=_U(0)).tobytes(), n[a:b].tobytes())
                    for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            part, packed, found = zip(*rows)
            table = [pa.nulls(len(rows), f.type) for f in batch.schema] + [
                pa.array([block] * len(rows), pa.int64()), pa.array(part, pa.int32()), pa.array(packed, pa.binary()),
                pa.array(found, pa.binary())]
            return pa.RecordBatch.from_arrays(table, schema.names)

        for batch in batches:
            if not len(batch):
                continue
            block = batch["row"][0].as_py() if block is None else block
            yield pa.RecordBatch.from_arrays(batch.columns[:width] + [
                pa.array([block] * len(batch), pa.int64()), pa.nulls(len(batch), pa.int32()),
                pa.nulls(len(batch), pa.binary()), pa.nulls(len(batch), pa.binary())], schema.names)
            train = np.asarray(batch["train"])
            for pack in packs(batch["text"]):
                found, offsets = spelled(pack)
                learn = np.repeat(train[pack.first:pack.first + len(pack)], np.diff(offsets))
                for keys, factor in ((found[learn], 1), (found[~learn], 0)):
                    keys, n = np.unique(keys, return_counts=True)
                    grams.append(keys)
                    counts.append(n * factor)
                size += len(found)
                if sum(map(len, grams)) > 2 * merged + MERGE_GRAMS:  # texts share most grams, so merged lists stay short
                    keys, n = _summed(grams, counts)
                    grams.append(keys)
                    counts.append(n)
                    merged = len(keys)
            if size >= BLOCK_BYTES:
                yield lists()
                block, size, merged = None, 0, 0
        if grams:
            yield lists()
        release_memory()

    return docs.mapInArrow(task, schema)


def _unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.cumsum(np.frombuffer(x, _U), dtype=_U) for x in column.to_pylist()]


def _tree_scores(blocks: DataFrame) -> DataFrame:
    """``row`` and ``score``, the log10 chance of its whole text, of every row."""
    lists = blocks.filter("part IS NOT NULL").select("block", "part", "grams", "counts")

    def trees(table):
        grams, counts, back = _merge(_unpack(table["grams"]), [np.frombuffer(x, np.int64) for x in table["counts"].to_pylist()])
        return shorter(grams, counts, DEPTH - 2), back

    def likelihood(table: pa.Table) -> pa.Table:
        levels, _ = trees(table)
        likely = np.stack([weigh(levels, bit)[1] for bit in range(8)], 1)
        return pa.table({"grams": [levels[-1][0].tobytes()], "counts": [levels[-1][1].tobytes()], "likely": [likely.tobytes()]})

    top = lists.groupBy("part").applyInArrow(likelihood, "grams binary, counts binary, likely binary").toArrow()
    if not len(top):
        return blocks.select("row", F.lit(0.0).alias("score"))
    shared = blocks.sparkSession.sparkContext.broadcast(_top_tree(top))  # at most one entry per pair of bytes

    def price(table: pa.Table) -> pa.Table:
        levels, back = trees(table)
        near, states = shared.value
        pairs = _scramble(levels[-1][0], 8, pow(_SPREAD, -1, 1 << 16))
        up = np.searchsorted(near, pairs >> _U(16) << _U(8) | pairs & _U(255))
        total = np.zeros(len(levels[0][0]))
        for bit in range(8):
            state, at = states[bit], up
            weighed, _ = weigh(levels, bit)
            for i in range(len(levels) - 1, -1, -1):
                state = descend(state, at, weighed[i])
                at = levels[i - 1][2]
            total += np.log10(state[0] + state[1] * state[2])
        ends = np.cumsum([len(x) // 8 for x in table["grams"].to_pylist()])
        prices = [x.astype(np.float32).tobytes() for x in np.split(total[back], ends[:-1])]
        return pa.table({"block": table["block"], "part": table["part"], "grams": table["grams"], "prices": pa.array(prices, pa.binary())})

    priced = lists.groupBy("part").applyInArrow(price, "block long, part int, grams binary, prices binary")

    def add_up(texts: pa.Table, table: pa.Table) -> pa.Table:
        table, scores = table.sort_by("part"), []
        grams = np.concatenate(_unpack(table["grams"]))
        prices = np.frombuffer(b"".join(table["prices"].to_pylist()), np.float32).astype(float)
        for pack in packs(texts["text"]):
            found, offsets = spelled(pack)
            keys, back = np.unique(found, return_inverse=True)
            scores.append(np.add.reduceat(prices[np.searchsorted(grams, keys)][back], offsets[:-1]))
        return pa.table({"row": texts["row"], "score": np.concatenate(scores)})

    texts = blocks.filter("part IS NULL").select("block", "row", "text")
    return texts.groupBy("block").cogroup(priced.groupBy("block")).applyInArrow(add_up, "row long, score double")


def count_words(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """``hash``, ``word`` and ``count`` in training documents (0 if only others hold it) of every word."""
    def task(batches):
        for batch in batches:
            train, found = np.asarray(batch["train"]), []
            for pack in packs(batch["text"]):
                w = words(pack)
                hashes, first, back = np.unique(w.hashes, return_index=True, return_inverse=True)
                weight = np.repeat(train[pack.first:pack.first + len(pack)], w.counts)
                take, ends = take_ragged(np.stack([w.starts[first], w.ends[first]], 1).ravel(), 2 * np.arange(len(first)))
                binary = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(
                    np.ascontiguousarray(w.folded[take]))])
                found.append(pa.table({"hash": hashes.view(np.int64), "word": binary,
                                       "count": np.bincount(back, weight, len(hashes)).astype(np.int64)}))
            if found:
                merged = pa.concat_tables(found).group_by(["hash"], use_threads=False).aggregate([("word", "min"), ("count", "sum")])
                yield from merged.select(["hash", "word_min", "count_sum"]).rename_columns(["hash", "word", "count"]).to_batches()

    rows = docs.select(F.coalesce(training, F.lit(False)).alias("train"), F.col(text).alias("text"))
    found = rows.mapInArrow(task, "hash long, word binary, count long")
    return found.groupBy("hash", "word").agg(F.sum("count").alias("count"))


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte`` of every row.

    Tokens are the lower-cased words and one end per document; whitespace and case carry no cost.  ``training``
    marks the rows to learn from.  ``score`` is the model's log10 chance of the text, ``base_score`` that of a
    unigram model with 0.1 added to each count.  Null and empty texts have the end only.
    """
    spark = docs.sparkSession
    blocks = stored(_blocks(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.coalesce(
        training, F.lit(False)).alias("train"), F.col(text).alias("text"))), "text-blocks")
    docs = blocks.filter("part IS NULL").select("row", "doc_id", "train", "text")
    vocabulary = stored(count_words(docs, F.col("train")), "vocabulary")
    docs_seen = docs.filter("train").count()
    total, kinds = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    total, kinds = total + docs_seen, kinds + (docs_seen > 0)

    def value(count):
        return np.log10((count + 0.1) / (total + 0.1 * (kinds + 1)))

    top = vocabulary.orderBy(F.desc("count"), "hash").limit(SHARED_WORDS).select("hash", "count").toArrow()
    hashes = np.asarray(top["hash"]).astype(np.int64).view(_U)
    order = np.argsort(hashes)
    count = np.asarray(top["count"]).astype(float)[order]
    shared = spark.sparkContext.broadcast((hashes[order], np.stack([count > 0, value(count)], 1)))  # at most SHARED_WORDS words
    end = np.array([docs_seen > 0, value(docs_seen)], float)

    def add_up(pack):
        common, values = shared.value
        w = words(pack)
        known = np.zeros(len(w.hashes), bool)
        sums = np.tile(end, (len(pack), 1))
        if len(common) and len(w.hashes):
            distinct, back = np.unique(w.hashes, return_inverse=True)
            at = np.minimum(np.searchsorted(common, distinct), len(common) - 1)
            hit = common[at] == distinct
            known, each = hit[back], np.where(hit[:, None], values[at], 0.0)[back]
            full = np.flatnonzero(w.counts)
            sums[full] += np.add.reduceat(each, w.first[full], axis=0)
        rest = ragged(w.hashes[~known].view(np.int64), np.concatenate([[0], np.cumsum(~known)])[w.first])
        size = np.concatenate([[0], np.cumsum(w.ends - w.starts)])[w.first]
        return w.counts + 1, np.diff(size) + w.counts + 1, sums[:, 0].astype(np.int64), sums[:, 1], rest

    columns = "n_tokens long, n_bytes long, known long, base double, rest array<long>"
    rows = stored(with_text_columns(docs.drop("train"), "text", columns, add_up, drop=("text",)), "word-sums")
    base = F.log10((F.col("count") + 0.1) / (total + 0.1 * (kinds + 1)))
    rare = rows.select("row", F.explode("rest").alias("hash")).join(vocabulary.select("hash", "count"), "hash").groupBy("row").agg(
        F.count_if(F.col("count") > 0).alias("known2"), F.sum(base).alias("base2"))
    plus = lambda a: F.col(a) + F.coalesce(F.col(f"{a}2"), F.lit(0))
    out = rows.drop("rest").join(rare, "row", "left").join(_tree_scores(blocks), "row").select(
        "doc_id", "n_tokens", plus("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base").alias("base_score"), "score", "n_bytes")
    return out.withColumn("bits_per_byte", -F.col("score") * math.log2(10) / F.col("n_bytes")).drop("n_bytes")
