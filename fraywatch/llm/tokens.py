"""Token ids on disk: every document encoded, all ids in one array per file, borders in Elias-Fano code.

A file holds segments of consecutive documents, with the ids of a segment back to back.  The document
borders are a growing sequence, kept in Elias-Fano code: about ``2 + log2(ids / documents)`` bits each, with a sampled select that finds
any border without unpacking the rest.  Only the ids' own width (2 or 4 bytes) depends on the vocabulary.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraywatch.llm import files
from fraywatch.llm.piece_cache import PieceCache
from fraywatch.llm.tables import take_ragged
from fraywatch.llm.text import Pack, packs, prefix_hash, range_hash, valid_text

SHARD_BYTES = 64 << 20
_MAGIC = b"IDS1"
_HEADER = "<4sBxxxQQQ"  # magic, bytes per id, documents, documents without an id, ids
_JOIN = 50
_CALL_TEXTS = 2000  # an encoding takes some kilobytes until its ids are copied out
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13, 28, 29, 30, 31]] = True
_PLAIN = ~_SPACE & (np.arange(256) < 128)
_LETTER = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space.

    The low bits of each value are stored as they are.  The high bits are stored in unary in a bit array,
    where value ``i`` is the ``i``-th one; a running count per 64 bytes lets ``select`` find it.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        blocks = np.add.reduceat(np.bitwise_count(high).astype(np.int64), np.arange(0, len(high), 64)) if len(high) else high
        self.before = np.concatenate([[0], np.cumsum(blocks)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8), bitorder="little"),
                   np.packbits(high, bitorder="little"))

    def select(self, i: int) -> int:
        """Value ``i``, from one block of the high bits and its own low bits."""
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.high[64 * block:64 * block + 64], bitorder="little")
        one = 512 * block + int(np.flatnonzero(bits)[i - self.before[block]])
        at = i * self.low_bits
        low = int.from_bytes(self.low[at // 8:(at + self.low_bits + 7) // 8].tobytes(), "little") >> at % 8
        return (one - i) << self.low_bits | low & ((1 << self.low_bits) - 1)

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        low = bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (ones - np.arange(self.n)) << self.low_bits | low

    def to_bytes(self) -> bytes:
        return struct.pack("<QBQQ", self.n, self.low_bits, len(self.low), len(self.high)) + self.low.tobytes() + \
            self.high.tobytes()

    @classmethod
    def read(cls, f) -> EliasFano:
        n, low_bits, low, high = struct.unpack("<QBQQ", f.read(25))
        return cls(n, low_bits, np.frombuffer(f.read(low), np.uint8), np.frombuffer(f.read(high), np.uint8))


class Encoder:
    """Encodes packs of texts, each distinct word once.

    The tokenizer's byte-level pre-tokenizer always cuts before a space that follows or precedes a plain
    ASCII character, between an ASCII letter and a punctuation mark or line end, and between a line end and a plain ASCII
    character.  It encodes the pieces independently.  So a text's ids are those of its pieces in order, and the pieces met
    before come from a bounded cache.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark spreads the work
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        self.cache = PieceCache()
        vocabulary = self.tokenizer.get_vocab()  # its pieces have one character for each byte
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())  # these stay whole
        self.stops = np.isin(np.arange(256), [ord(c) for c in ",.;:!?'\n" if c not in special])

    def encode(self, pack: Pack) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of the pack, and their offsets by text."""
        pack = valid_text(pack)
        data = pack.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(pack) + 1, np.int64)
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 32) & (_PLAIN[data[:-2]] | _PLAIN[data[2:]])
        cut[1:] |= _LETTER[data[:-1]] & self.stops[data[1:]]
        cut[2:] |= _PLAIN[data[:-2]] & (data[1:-1] == 10) & self.stops[10] & _PLAIN[data[2:]]
        cut[pack.offsets[:-1][pack.lengths > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        raw = data.tobytes()

        def new(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            begin, end = starts[at], ends[at]
            # words with a space before them are cut from whatever precedes, so many of them make one text
            many = (end - begin > 1) & (data[begin] == 32) & _PLAIN[data[np.minimum(begin + 1, len(data) - 1)]]
            order = np.argsort(many, kind="stable")
            words = [raw[a:b] for a, b in zip(begin[order].tolist(), end[order].tolist())]
            single = len(words) - int(many.sum())
            groups = words[:single] + [b"".join(words[i:i + _JOIN]) for i in range(single, len(words), _JOIN)]
            ids = self._encode(groups)
            # each id stands for some bytes of one word
            last = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum((end - begin)[order])) + 1
            take, _ = take_ragged(np.concatenate([[0], last]), np.argsort(order))
            counts = np.empty(len(at), np.int64)
            counts[order] = np.diff(last, prepend=0)
            return counts, ids[take]

        ids, offsets = self.cache.take(range_hash(prefix_hash(data), starts, ends), new)
        return ids, offsets[np.searchsorted(starts, pack.offsets)]

    def _encode(self, texts: list[bytes]) -> np.ndarray:
        parts = [np.zeros(0, np.uint32)]
        for i in range(0, len(texts), _CALL_TEXTS):
            call = [t.decode() for t in texts[i:i + _CALL_TEXTS]]
            found = self.tokenizer.encode_batch_fast(call, add_special_tokens=False)
            parts.append(np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32))
        return np.concatenate(parts)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)  # kept by the Python worker for its next tasks


def write_tokens(docs: DataFrame, out: str, tokenizer_json: str, end_id: int, doc_id: str = "doc_id",
                 text: str = "text", shard_bytes: int = SHARD_BYTES) -> list[dict]:
    """Encode every text, end each with ``end_id``, and write the ids under the new folder ``out``.

    Documents are stored in ascending ``doc_id`` order over all files; null ids come first, and rows with
    equal ids are ordered by text.  A null text counts as empty and has only the end id.  An empty table gives
    an empty manifest.  Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = files.sharded(rows, "doc_id", F.octet_length("text"), shard_bytes)
    rows = rows.sortWithinPartitions("_shard", F.col("doc_id").asc_nulls_first(), "text")
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file: a few megabytes at most

    def encode(batches, roll):
        encoder = _encoder(model.value)
        for batch in batches:
            keys, shards = batch["doc_id"], np.asarray(batch["_shard"])
            for pack in packs(batch["text"]):
                ids, offsets = encoder.encode(pack)
                for shard in np.unique(shards[pack.first:pack.first + len(pack)]):
                    rows = np.flatnonzero(shards[pack.first:pack.first + len(pack)] == shard)
                    a, b = rows[0], rows[-1] + 1
                    with_end = np.insert(ids[offsets[a]:offsets[b]], offsets[a + 1:b + 1] - offsets[a], end_id)
                    borders = offsets[a:b + 1] - offsets[a] + np.arange(b - a + 1)
                    roll.write(int(shard), _segment(keys.slice(pack.first + a, b - a), borders, with_end, encoder.wide),
                               records=int(b - a), items=len(with_end))

    return files.write_files(rows, out, ".ids", 1 << 40, encode)


def _segment(keys: pa.Array, borders: np.ndarray, ids: np.ndarray, wide: bool) -> bytes:
    """Consecutive documents: header, document ids, borders, token ids."""
    kind = np.uint32 if wide else np.uint16
    head = struct.pack(_HEADER, _MAGIC, kind().itemsize, len(keys), keys.null_count, len(ids))
    return b"".join([head, np.asarray(keys.drop_null(), "<i8").tobytes(), EliasFano.encode(borders).to_bytes(),
                     ids.astype(kind).tobytes()])


def read_tokens(spark: SparkSession, manifest: list[dict]) -> DataFrame:
    """The documents in the files of ``manifest``: ``doc_id``, ``start`` (ids of all documents before it over all
    files), ``n_tokens`` and ``ids``, the ids as little-endian unsigned 32-bit integers."""
    if not manifest:
        return spark.createDataFrame([], DOCUMENTS)
    before = np.concatenate([[0], np.cumsum([m["items"] for m in manifest])]).tolist()

    def task(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, path = files.open_store(path)
                with store.open_input_stream(path, compression=None) as f:
                    while head := f.read(struct.calcsize(_HEADER)):
                        part = _read_segment(f, head, start)
                        start += len(part["ids"].buffers()[2]) // 4 if len(part) else 0
                        yield part

    table = files.files_table(spark, [{"path": m["path"], "start": b} for m, b in zip(manifest, before)])
    return table.mapInArrow(task, DOCUMENTS)


DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def _read_segment(f, head: bytes, start: int) -> pa.RecordBatch:
    magic, width, n, nulls, total = struct.unpack(_HEADER, head)
    if magic != _MAGIC:
        raise ValueError("not a token file")
    keys = [None] * nulls + np.frombuffer(f.read(8 * (n - nulls)), "<i8").tolist()
    borders = EliasFano.read(f).decode()
    ids = np.frombuffer(f.read(width * total), f"<u{width}").astype("<u4")
    binary = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((borders * 4).astype(np.int32)), pa.py_buffer(ids)])
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(start + borders[:-1]),
                                       pa.array(np.diff(borders)), binary], ["doc_id", "start", "n_tokens", "ids"])
