"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

A text's vector is the mean embedding of its 2- and 3-byte pieces, whatever its length.  Embeddings and
softmax are trained together by stochastic gradient descent on a bounded sample.  A temperature fitted on
sampled documents that training did not see makes the scores probabilities.  A text is rejected if no
language reaches 0.4, so a text half in one known language and half in another still passes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraywatch.llm.tables import with_text_columns
from fraywatch.llm.text import SPACED, Pack, packs

UNKNOWN = "und"
BUCKETS = 1 << 16
DIMENSIONS = 16
LEAST_SCORE = 0.4
FIT_DOCS_PER_LANGUAGE = 2000
EPOCHS = 5
RATE = 0.1


@dataclass
class LanguageModel:
    """``table`` holds each bucket's contribution to the logit of each language."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0


def subwords(pack: Pack) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per piece length: the bucket of the piece at each byte, and whether it lies within one text."""
    b = SPACED[pack.data].astype(np.uint32)
    left = np.repeat(pack.offsets[1:], pack.lengths) - np.arange(len(b))
    h, out = b * np.uint32(0x9E3779B1), []
    for n, factor in ((2, 0x85EBCA6B), (3, 0xC2B2AE35)):
        h = h.copy()
        h[:len(b) - n + 1] += b[n - 1:] * np.uint32(factor)
        out.append(((h * np.uint32(0x27D4EB2F)) >> np.uint32(16), left >= n))
    return out


def logits(pack: Pack, model: LanguageModel) -> np.ndarray:
    """Uncalibrated logits of every text; texts too short for a piece get the bias."""
    total = np.zeros((len(pack), len(model.languages)))
    count = np.zeros(len(pack))
    full = np.flatnonzero(pack.lengths)
    for buckets, whole in subwords(pack) if len(full) else ():
        at = pack.offsets[full]
        total[full] += np.add.reduceat(np.where(whole[:, None], model.table[buckets], np.float32(0)), at, axis=0)
        count[full] += np.add.reduceat(whole.astype(np.int64), at)
    return total / np.maximum(count, 1)[:, None] + model.bias


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                  per_language: int = FIT_DOCS_PER_LANGUAGE, seed: int = 0) -> LanguageModel:
    """Train on about ``per_language`` documents of each language, chosen by the hash of their ids.

    Rows without a language or text teach nothing.  With no usable row the model knows no language and
    ``identify`` rejects every text.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.filter("lang IS NOT NULL AND length(text) > 0")
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))  # one row per language
    chosen = rows.join(F.broadcast(counts), "lang").filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("n") < 1_000_000 * per_language)
    sample = chosen.select("doc_id", "lang", "text").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    target = np.searchsorted(languages, sample["lang"].to_pylist())
    features = []
    for pack in packs(sample["text"]):
        pieces = subwords(pack)
        for a, b in zip(pack.offsets[:-1], pack.offsets[1:]):
            ids, n = np.unique(np.concatenate([h[a:b][ok[a:b]] for h, ok in pieces]), return_counts=True)
            features.append((ids, (n / max(1, n.sum())).astype(np.float32)))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(features))
    kept, tested = order[len(order) // 5:], order[:len(order) // 5]
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS) ** 2
        for i in rng.permutation(kept):
            ids, share = features[i]
            hidden = share @ embed[ids]
            error = _softmax(hidden @ out + bias)
            error[target[i]] -= 1
            back = out @ error
            out -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            embed[ids] -= rate / (share @ share) * np.outer(share, back)  # the same step for long and short texts
    model = LanguageModel(languages, embed @ out, bias)
    if len(tested):
        raw = np.array([features[i][1] @ model.table[features[i][0]] for i in tested]) + bias
        loss = {t: -np.log(_softmax(raw / t)[np.arange(len(tested)), target[tested]] + 1e-12).mean()
                for t in np.geomspace(0.1, 10, 41)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability) and ``rejected``.

    A null text and a text without a letter get ``und`` and the score 0, and are rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed number of buckets per language

    def predict(pack):
        m = shared.value
        if not m.languages:
            return [UNKNOWN] * len(pack), np.zeros(len(pack))
        p = _softmax(logits(pack, m) / m.temperature)
        return np.array(m.languages, object)[p.argmax(axis=1)], p.max(axis=1)

    docs = with_text_columns(docs.withColumn("_letter", has_letter(F.col(text))), text, "lang_pred string, score double",
                             predict)
    return docs.withColumns({"lang_pred": F.when(F.col("_letter"), F.col("lang_pred")).otherwise(UNKNOWN),
                             "score": F.when(F.col("_letter"), F.col("score")).otherwise(0.0)}).withColumn(
        "rejected", F.col("score") < LEAST_SCORE).drop("_letter")
