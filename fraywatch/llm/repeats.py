"""Repeated passages: remove every 50-byte string that an earlier document already holds.

The method is prefix-free parsing.  A rolling hash of 20 bytes triggers phrase borders at its local minima, so equal
passages are cut equally wherever they lie, and every 50-byte string starts in exactly one phrase that holds
all of it.  Repeated text thus shrinks to a dictionary of distinct phrases, each with its earliest document,
and documents become sequences of phrases.  A phrase that an earlier document holds is covered as a whole.

Phrases around one trigger that differ elsewhere, as at the edges of repeated passages, may still share
50-byte strings.  Only their distinct forms are opened: they are parsed again with a longer trigger, and at last
into their suffixes, ordered by the first 50 bytes.

Each step returns its findings by block of documents, and a later pass over a block reads those of its own
block.  So no text is shuffled, and nothing is gathered beyond one hash bucket or one block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraywatch.llm.files import open_store
from fraywatch.llm.text import Pack, mix, packs, prefix_hash, range_hash
from fraywatch.session import work_dir

LENGTH = 50
TRIGGERS = (20, 35, LENGTH)  # with the last, each phrase is one string
BUCKET_BYTES = 64 << 20
PACK_BYTES = 2 << 20
_PLACE = np.uint64((1 << 22) - 1)
_LAST = (1 << 63) - 1


@dataclass
class Runs:
    """Stretches of start positions in a pack: those from ``begin`` up to ``end``, each within the text ``text``."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def where(self, keep: np.ndarray) -> Runs:
        return Runs(self.text[keep], self.begin[keep], self.end[keep])


def phrases(prefix: np.ndarray, runs: Runs, trigger: int) -> tuple[Runs, np.ndarray, np.ndarray]:
    """Cut runs of starts into phrases, with the hash of each phrase's trigger and of all its bytes.

    All 50-byte strings of a phrase have the same ``trigger``-byte piece as their least, by rolling hash.
    """
    span = LENGTH - trigger + 1
    sizes = runs.end - runs.begin
    if not len(sizes):
        return runs, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    offsets = np.concatenate([[0], np.cumsum(sizes + span - 1)])
    run = np.repeat(np.arange(len(sizes)), sizes + span - 1)
    at = np.arange(offsets[-1]) + (runs.begin - offsets[:-1])[run]
    low = (range_hash(prefix, at, at + trigger) & ~_PLACE) | (at.astype(np.uint64) & _PLACE)
    reach = 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < span:
        low = np.minimum(low[:reach - span], low[span - reach:])
    start = (np.arange(offsets[-1]) - offsets[run] < sizes[run])[:len(low)]
    low, run, at = low[start], run[:len(start)][start], at[:len(start)][start]
    first = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (run[1:] != run[:-1])]))
    found = Runs(runs.text[run[first]], at[first], at[np.append(first[1:], len(at)) - 1] + 1)
    return found, mix(low[first] >> np.uint64(22)), range_hash(prefix, found.begin, found.end + LENGTH - 1)


def _blocks(batches) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """The rows of each block in a task's batches, with their document numbers."""
    for batch in batches:
        block = np.asarray(batch["block"])
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for a, b in zip(edges[:-1], edges[1:]):
            if b > a:
                part = batch.slice(a, b - a)
                yield int(block[a]), np.asarray(part["doc"]), part


def _requests(blocks: DataFrame, answers: list[str], buckets: int) -> DataFrame:
    """Distinct open phrases of each batch at the next trigger length, packed by bucket of their triggers."""
    trigger_length = TRIGGERS[len(answers)]

    def task(batches):
        for block, ids, batch in _blocks(batches):
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for pack in packs(batch["text"], PACK_BYTES):
                prefix = prefix_hash(pack.data)
                runs, trigger, phrase = phrases(prefix, _judge(pack, prefix, ids, answers, block)[1], trigger_length)
                found.append((trigger, phrase, ids[pack.first + runs.text]))
            trigger, phrase, doc = (np.concatenate(x) for x in zip(*found))
            if not len(doc):
                continue
            order = np.lexsort((doc, phrase))
            trigger, phrase, doc = trigger[order], phrase[order], doc[order]
            first = np.flatnonzero(np.concatenate([[True], phrase[1:] != phrase[:-1]]))
            many = doc[np.append(first[1:], len(doc)) - 1] != doc[first]
            trigger, phrase, doc = trigger[first], phrase[first], doc[first]
            bucket = (trigger % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            filled, edges = np.unique(bucket[order], return_index=True)
            rows, base = np.split(order, edges[1:]), int(doc.min())
            narrow = np.uint32 if int(doc.max()) - base < 1 << 32 else np.uint64
            yield pa.RecordBatch.from_arrays([
                pa.array(filled, pa.int32()), pa.array([block] * len(rows), pa.int32()), pa.array([base] * len(rows)),
                # within a bucket 32 bits tell triggers apart; a collision only opens more phrases
                pa.array([(trigger[r] >> np.uint64(32)).astype(np.uint32).tobytes() for r in rows], pa.binary()),
                pa.array([phrase[r].tobytes() for r in rows], pa.binary()),
                pa.array([(doc[r] - base).astype(narrow).tobytes() for r in rows], pa.binary()),
                pa.array([np.packbits(many[r]).tobytes() for r in rows], pa.binary())],
                ["bucket", "block", "base", "trigger", "phrase", "doc", "many"])

    return blocks.mapInArrow(task, "bucket int, block int, base long, trigger binary, phrase binary, doc binary, many binary")


def _answer(table: pa.Table) -> pa.Table:
    """For one bucket: the earliest document of each phrase, and whether its trigger has other phrases.

    Only phrases that matter to a block are sent back to it: those of an earlier document, and opened ones.
    """
    rows = table.to_pylist()
    sizes = [len(r["phrase"]) // 8 for r in rows]
    join = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
    trigger, phrase = join("trigger", np.uint32), join("phrase", np.uint64)
    doc = np.concatenate([np.frombuffer(r["doc"], np.uint32 if len(r["doc"]) == 4 * n else np.uint64).astype(np.int64) + r["base"]
                          for r, n in zip(rows, sizes)])
    many = np.concatenate([np.unpackbits(np.frombuffer(r["many"], np.uint8), count=n) for r, n in zip(rows, sizes)])
    block = np.repeat([r["block"] for r in rows], sizes)
    order = np.lexsort((doc, phrase, trigger))
    trigger, phrase, doc, many, block = trigger[order], phrase[order], doc[order], many[order], block[order]
    new_trigger = np.concatenate([[True], trigger[1:] != trigger[:-1]])
    new = new_trigger | np.concatenate([[True], phrase[1:] != phrase[:-1]])
    earliest = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_trigger))[np.cumsum(new_trigger) - 1]
    opened = kinds > 1
    keep = opened | (doc > earliest) | (many == 1)
    order = np.flatnonzero(keep)[np.argsort(block[keep], kind="stable")]
    kinds, first = np.unique(block[order], return_index=True)
    parts = np.split(order, first[1:]) if len(order) else []
    return pa.table({"block": pa.array(kinds, pa.int32()),
                     "phrase": pa.array([phrase[p].tobytes() for p in parts], pa.binary()),
                     "doc": pa.array([earliest[p].tobytes() for p in parts], pa.binary()),
                     "opened": pa.array([opened[p].tobytes() for p in parts], pa.binary())})


def _by_block(df: DataFrame, job: str) -> str:
    """Write ``df`` with a folder per block and return the path."""
    path = work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").partitionBy("block").parquet(path)
    return path


def _read_block(path: str, block: int) -> pa.Table | None:
    store, place = open_store(f"{path}/block={block}")
    if store.get_file_info(place).type == fs.FileType.NotFound:
        return None
    return pads.dataset(place, filesystem=store, format="parquet").to_table()


@lru_cache(maxsize=len(TRIGGERS))  # one for each step, as every pack of a block needs them all
def _known(path: str, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Answers to a block: sorted phrase hashes, earliest documents, and whether the phrase is opened."""
    table = _read_block(path, block)
    kinds = (("phrase", np.uint64), ("doc", np.int64), ("opened", bool))
    phrase, doc, opened = (np.frombuffer(b"".join(table[c].to_pylist()) if table else b"", kind) for c, kind in kinds)
    order = np.argsort(phrase)
    return phrase[order], doc[order], opened[order]


def _judge(pack: Pack, prefix: np.ndarray, ids: np.ndarray, answers: list[str], block: int) -> tuple[list[Runs], Runs]:
    """Starts of strings that an earlier document holds, and starts still open after the answers so far."""
    text = np.flatnonzero(pack.lengths >= LENGTH)
    runs, covered = Runs(text, pack.offsets[text], pack.offsets[text + 1] - LENGTH + 1), []
    for trigger, path in zip(TRIGGERS, answers):
        known, earliest, opened = _known(path, block)
        if not len(known):
            return covered, runs.where(np.zeros(len(runs.text), bool))
        runs, _, phrase = phrases(prefix, runs, trigger)
        at = np.minimum(np.searchsorted(known, phrase), len(known) - 1)
        hit, doc = known[at] == phrase, ids[pack.first + runs.text]
        covered.append(runs.where(hit & (earliest[at] < doc)))
        runs = runs.where(hit & opened[at] & (earliest[at] == doc))
    return covered, runs


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", cleaned: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every row.

    A byte goes if a 50-byte string over it also starts in a document with a smaller id; strings are judged on the
    input.  ``cleaned`` names a further column for the remaining bytes.  Null texts are empty, texts under 50 bytes
    stay whole, rows with equal ids do not count as earlier than each other, and rows without an id come last.
    """
    spark = docs.sparkSession
    number = F.col(doc_id).cast("long")
    rows = docs.select(number.alias("doc_id"), F.coalesce(number, F.lit(_LAST)).alias("doc"), F.coalesce(
        F.col(text), F.lit("")).cast("binary").alias("text"), F.spark_partition_id().alias("block"))
    path = work_dir(spark, "repeat-blocks")
    rows.write.option("compression", "zstd").parquet(path)
    blocks = spark.read.schema(rows.schema).parquet(path)
    size = blocks.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BUCKET_BYTES))
    answers: list[str] = []
    for _ in TRIGGERS:
        found = _requests(blocks, answers, buckets).groupBy("bucket").applyInArrow(
            _answer, "block int, phrase binary, doc binary, opened binary")
        answers = [*answers, _by_block(found, "repeat-answers")]
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (
        f", `{cleaned}` binary" if cleaned else "")

    def task(batches):
        for block, ids, batch in _blocks(batches):
            for pack in packs(batch["text"], PACK_BYTES):
                change = np.zeros(len(pack.data) + 1, np.int64)
                for runs in _judge(pack, prefix_hash(pack.data), ids, answers, block)[0]:
                    np.add.at(change, runs.begin, 1)
                    np.add.at(change, runs.end + LENGTH - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = [pack.data[a:b][~gone[a:b]].tobytes() for a, b in zip(pack.offsets[:-1], pack.offsets[1:])]
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                first[pack.offsets[:-1][pack.lengths > 0]] = gone[pack.offsets[:-1][pack.lengths > 0]]
                spans = np.concatenate([[0], np.cumsum(first)])[pack.offsets]
                columns = [batch["doc_id"].slice(pack.first, len(pack)), pa.array(pack.lengths),
                           pa.array(pack.lengths - np.array([len(k) for k in kept], np.int64)), pa.array(np.diff(spans)),
                           pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                if cleaned:
                    columns, names = [*columns, pa.array(kept, pa.binary())], [*names, cleaned]
                yield pa.RecordBatch.from_arrays(columns, names)

    return blocks.mapInArrow(task, schema)
