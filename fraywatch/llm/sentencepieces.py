"""SentencePiece encoding and decoding for merge-type vocabularies.

A text starts as single characters.  An agenda holds all adjacent pairs whose concatenation is in the vocabulary,
best score first and leftmost first among equals; the best pair is merged, its new neighbours enter the agenda, and
so on until it is empty.  Characters outside the vocabulary become byte pieces.

No piece of such a vocabulary holds a space behind another character, so texts are cut before their spaces and every
distinct word is encoded once.  Words go through the agenda together: each round takes the best pair of every
word.  Long stretches without a space have an agenda of their own, a heap.  Every new word is also encoded by the
sentencepiece library, and differences are counted.
"""

from __future__ import annotations

import codecs
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fraywatch.llm.piece_cache import PieceCache
from fraywatch.llm.tables import take_ragged, with_text_columns
from fraywatch.llm.text import Pack, prefix_hash, range_hash

SPACE = "▁"
_LONG = 256  # characters from which a word has its own heap
_CALL_WORDS = 20_000
_OTHER = 1 << 21  # characters that are no piece are numbered from here, by code point
_NEVER = np.iinfo(np.int64).max
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class Vocabulary:
    """Pieces, merges and byte pieces of a model, in arrays."""

    def __init__(self, model: bytes):
        self.library = lib = SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        names = [lib.id_to_piece(i) for i in range(size)]
        if lib.normalize("A  b ") != f"{SPACE}A{SPACE}{SPACE}b{SPACE}":
            raise ValueError("the model changes its texts; only models that keep them are supported")
        if any(SPACE in p.lstrip(SPACE) for p in names):
            raise ValueError("the model has pieces with a space behind another character")
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        self.bytes = np.full(256, -1)
        pieces = {}
        for i, name in enumerate(names):
            if lib.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
            elif not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)):
                pieces[name] = i
        if (self.bytes < 0).any():
            raise ValueError("the model has no byte pieces")
        symbols = dict(pieces)
        for name in pieces:
            for c in name:
                symbols.setdefault(c, _OTHER + ord(c))
        self.of_char = np.arange(0x110000, dtype=np.int64) + _OTHER
        for c in {c for name in pieces for c in name}:
            self.of_char[ord(c)] = symbols[c]
        _, rank = np.unique([-lib.get_score(i) for i in range(size)], return_inverse=True)
        merges = {}
        for name, i in pieces.items():
            for k in range(1, len(name)):
                left, right = symbols.get(name[:k]), symbols.get(name[k:])
                if left is not None and right is not None:
                    merges[left << 22 | right] = (int(rank[i]), i)
        self.merges = merges
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks, self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int64).reshape(-1, 2).T
        # bytes that each id stands for, with spaces as spaces; control pieces stand for nothing
        text = [b""] * size
        for name, i in pieces.items():
            text[i] = name.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes.tolist()):
            text[i] = bytes([b])
        text[lib.unk_id()] = " ⁇ ".encode()
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.text_offsets = np.concatenate([[0], np.cumsum([len(t) for t in text])])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of adjacent pairs; pairs that are no piece rank last."""
        key = left << 22 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = self.pairs[at] == key
        return np.where(found, self.ranks[at], _NEVER), self.merged[at]

    def merge_words(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many words at once.  ``word`` numbers the word of each symbol in growing order; it is returned for the
        remaining symbols."""
        done = []
        rank, merged = self._pairs(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            at = np.flatnonzero((rank == np.repeat(best, sizes)) & (rank != _NEVER))
            at = at[np.concatenate([[True], word[at[1:]] != word[at[:-1]]])] if len(at) else at  # the leftmost
            symbols[at] = merged[at]
            keep = np.repeat(best != _NEVER, sizes)
            if not keep.all():
                done.append((symbols[~keep], word[~keep]))
            touched = np.zeros(len(symbols), bool)
            touched[at] = True
            touched[np.maximum(at - 1, 0)] = True
            keep[at + 1] = False
            symbols, word, rank, merged, touched = (x[keep] for x in (symbols, word, rank, merged, touched))
            again = np.flatnonzero(touched)
            rank[again], merged[again] = self._pairs(symbols, word, again)
        symbols, word = (np.concatenate(x) for x in zip(*done)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        after = np.minimum(at + 1, len(symbols) - 1)
        rank, merged = self.lookup(symbols[at], symbols[after]) if len(at) else (at, at)
        return np.where((word[at] == word[after]) & (after > at), rank, _NEVER), merged

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one long word: a heap of its pairs, over a linked list of its symbols."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def enter(i: int, j: int) -> None:
            if i >= 0 and j < n and (found := self.merges.get(symbols[i] << 22 | symbols[j])):
                heapq.heappush(agenda, (found[0], i, symbols[i], symbols[j]))

        for i in range(n - 1):
            enter(i, i + 1)
        while agenda:
            _, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # a side was merged since
            symbols[i], symbols[j] = self.merges[left << 22 | right][1], -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            enter(before[i], i)
            enter(i, after[i])
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, which start with their space, and the number of ids of each."""
        chars = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), "<u4")
        symbols, word = self.of_char[points], np.repeat(np.arange(len(words)), chars)
        long = chars > _LONG
        if long.any():
            ends = np.cumsum(chars)
            parts = [(i, self.merge_long(symbols[ends[i] - chars[i]:ends[i]].tolist())) for i in np.flatnonzero(long)]
            short = self.merge_words(symbols[~long[word]], word[~long[word]])
            symbols = np.concatenate([short[0], *(p for _, p in parts)])
            word = np.concatenate([short[1], *(np.full(len(p), i) for i, p in parts)])
            order = np.argsort(word, kind="stable")
            symbols, word = symbols[order], word[order]
        else:
            symbols, word = self.merge_words(symbols, word)
        other = symbols >= _OTHER
        if other.any():  # characters outside the vocabulary: their bytes
            kinds, kind = np.unique(symbols[other] - _OTHER, return_inverse=True)
            raw = [chr(c).encode() for c in kinds.tolist()]
            take, _ = take_ragged(np.concatenate([[0], np.cumsum([len(r) for r in raw])]), kind)
            count = np.ones(len(symbols), np.int64)
            count[other] = np.array([len(r) for r in raw])[kind]
            symbols, word, other = (np.repeat(x, count) for x in (symbols, word, other))
            symbols[other] = self.bytes[np.frombuffer(b"".join(raw), np.uint8)[take]]
        return symbols, np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of the id lists that ``offsets`` marks; ids outside the vocabulary fail."""
        take, of_id = take_ragged(self.text_offsets, ids)
        text, ends = self.text[take], of_id[offsets]
        first = ends[:-1][np.diff(ends) > 0]
        piece = ids[np.searchsorted(of_id, first, "right") - 1]
        drop = first[(text[first] == 32) & (piece != self.bytes[32])]  # the space that encoding puts before each text
        text = np.delete(text, drop)
        ends = ends - np.searchsorted(drop, ends)
        raw = text.tobytes()
        try:
            raw.decode()
        except UnicodeDecodeError:
            return pa.array([raw[a:b].decode("utf-8", "each-byte") for a, b in zip(ends[:-1], ends[1:])], pa.string())
        return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text))


class Encoder:
    """Encodes packs of texts with one vocabulary and remembers their words."""

    def __init__(self, model: bytes):
        self.vocabulary, self.cache = Vocabulary(model), PieceCache()
        self.wrong = np.zeros(0, np.uint64)  # words whose ids differ from the library's

    def encode(self, pack: Pack) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts with begin and end ids, their offsets by text, and the number of words of each text that the
        library encodes otherwise."""
        filled = pack.lengths > 0
        begins = pack.offsets[:-1][filled]
        data = np.insert(pack.data, begins, 32)  # every text starts with a space of its own
        begins = begins + np.arange(len(begins))
        cut = np.zeros(len(data), bool)
        # the last byte of a space character in the text itself is 0x81: don't cut behind any such byte
        cut[1:] = (data[1:] == 32) & (data[:-1] != 32) & (data[:-1] != 0x81)
        cut[begins] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes = range_hash(prefix_hash(data), starts, ends)
        raw = data.tobytes()

        def new(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            ids, counts = self.vocabulary.encode_words(words)
            bad = self._differs(words, ids, counts)
            if len(bad):
                self.wrong = np.union1d(self.wrong, hashes[at[bad]])
            return counts, ids

        ids, of_word = self.cache.take(hashes, new)
        word = np.concatenate([[0], np.searchsorted(starts, begins[1:]), [len(starts)]]) if len(begins) else np.zeros(1, int)
        border = np.zeros(len(pack) + 1, np.int64)
        border[1:][filled] = of_word[word[1:]]
        border = np.maximum.accumulate(border)
        wrong = np.zeros(len(pack), np.int64)
        if len(self.wrong):
            wrong[filled] = np.add.reduceat(np.isin(hashes, self.wrong).astype(np.int64), word[:-1])
        marks = [self.vocabulary.begin, self.vocabulary.end]
        with_marks = np.insert(ids, np.stack([border[:-1], border[1:]], 1).ravel(), np.tile(marks, len(pack)).astype(np.uint32))
        return with_marks, border + 2 * np.arange(len(pack) + 1), wrong

    def _differs(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> list[int]:
        ends, bad = np.cumsum(counts), []
        for a in range(0, len(words), _CALL_WORDS):
            # the library adds the first space itself; a lone one can't be asked for
            theirs = self.vocabulary.library.encode([w[1:] for w in words[a:a + _CALL_WORDS]], num_threads=1)
            flat = [i for t in theirs for i in t]
            begin = ends[a] - counts[a]
            end = ends[min(a + _CALL_WORDS, len(words)) - 1]
            if flat == ids[begin:end].tolist():
                continue
            for i, t in enumerate(theirs, a):
                if len(words[i]) > 1 and t != ids[ends[i] - counts[i]:ends[i]].tolist():
                    bad.append(i)
        return bad


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)  # kept by the Python worker for its next tasks


def encode(docs: DataFrame, model: bytes, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Replace ``text`` by ``ids``, ``n_tokens`` and ``n_differ``.

    ``ids`` are those of the whole text with begin and end ids, as little-endian unsigned 32-bit integers.  ``n_differ``
    counts the words that the sentencepiece library encodes otherwise.  ``decoded`` names a further column for the
    text decoded from the ids.  Null and empty texts have the begin and end ids only.  Other columns pass through;
    those named like an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a vocabulary file: a megabyte or so

    def compute(pack: Pack) -> tuple:
        encoder = _encoder(shared.value)
        ids, offsets, wrong = encoder.encode(pack)
        binary = pa.Array.from_buffers(pa.binary(), len(pack), [
            None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids.astype("<u4", copy=False))])
        columns = (binary, np.diff(offsets), wrong)
        return (*columns, encoder.vocabulary.decode(ids, offsets)) if decoded else columns

    added = "ids binary, n_tokens long, n_differ long" + (f", `{decoded}` string" if decoded else "")
    return with_text_columns(docs, text, added, compute, drop=(text,))


def decode(tokens: DataFrame, model: bytes, ids: str = "ids", decoded: str = "text") -> DataFrame:
    """Add the text ``decoded`` from ``ids`` (see ``encode``).  Null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def compute(pack: Pack) -> tuple:
        return (_encoder(shared.value).vocabulary.decode(np.frombuffer(pack.data.tobytes(), "<u4"), pack.offsets // 4),)

    return with_text_columns(tokens, ids, f"`{decoded}` string", compute)
