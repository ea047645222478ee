"""Quality classifier: a support vector machine on n-gram indicators scaled by naive Bayes ratios.

Each distinct 3-byte piece of a text is an indicator, scaled by the log ratio of how often good and bad
documents hold it.  A few more indicators say how often the text repeats its pieces, for its length.  A linear hinge-loss model on these scaled indicators is fitted by dual coordinate
descent.  A logistic curve, fitted on sampled documents kept out of that fit, turns margins into
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraywatch.llm.tables import with_text_columns
from fraywatch.llm.text import Pack, packs

BITS = 18
FIT_ROWS = 12_000
KEEP_FROM = 0.3


@dataclass
class QualityModel:
    """``weights`` per bucket, ``ratios`` for the norm, and the logistic curve ``slope * margin + shift``."""

    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    shift: float


def indicators(pack: Pack) -> list[np.ndarray]:
    """The distinct buckets of each whole text; a text shorter than a piece has none."""
    b = pack.data.astype(np.uint32)
    h = (b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    out = []
    for a, z in zip(pack.offsets[:-1], pack.offsets[1:]):
        part = np.sort(h[a:max(a, z - 2)])
        if len(part):
            distinct = part[np.concatenate([[True], part[1:] != part[:-1]])]
            levels = np.arange(int(4 * np.log2(len(part) / len(distinct))) + 1, dtype=np.uint32)
            part = np.union1d(distinct, (levels + np.uint32(64 * len(part).bit_length())) * np.uint32(0x85EBCA6B)
                              >> np.uint32(32 - BITS))
        out.append(part)
    return out


def margins(pack: Pack, model: QualityModel) -> np.ndarray:
    return np.array([_margin(ids, model) for ids in indicators(pack)])


def _margin(ids: np.ndarray, model: QualityModel) -> float:
    norm = np.sqrt(np.square(model.ratios[ids]).sum())
    return float(model.weights[ids].sum() / norm) if norm else 0.0


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                label: str = "quality", max_rows: int = FIT_ROWS, seed: int = 0) -> QualityModel:
    """Fit on about ``max_rows`` labelled documents, chosen by the hash of their ids.

    Null ids, labels and texts teach nothing; of conflicting labels of one id the lower counts.  Without
    documents of both classes every text gets the share of good ones (0.5 without any) as its score.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label")).dropna()
    known = known.groupBy("_id").agg(F.min("label").alias("label"))
    rows = known.count()
    chosen = known.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) * F.lit(rows) < 1_000_000 * max_rows)
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).filter("text IS NOT NULL")
    # at most about max_rows labels
    sample = texts.join(F.broadcast(chosen), "_id").toArrow().sort_by([("_id", "ascending"), ("text", "ascending")])
    good = np.array(sample["label"].to_pylist(), np.int64) > 0
    zero = np.zeros(1 << BITS, np.float32)
    if good.all() or not good.any():
        share = float(np.clip(good.mean(), 0.01, 0.99)) if len(good) else 0.5
        return QualityModel(zero, zero, 0.0, float(np.log(share / (1 - share))))
    sets = [ids for pack in packs(sample["text"]) for ids in indicators(pack)]
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sets))
    kept, tested = order[len(order) // 5:], order[:len(order) // 5]
    held = {True: np.ones(1 << BITS), False: np.ones(1 << BITS)}
    for i in kept:
        held[bool(good[i])][sets[i]] += 1
    ratios = np.log(held[True] / held[True].sum()) - np.log(held[False] / held[False].sum())
    weights = _descend([sets[i] for i in kept], np.where(good[kept], 1.0, -1.0), ratios, rng)
    model = QualityModel((weights * ratios).astype(np.float32), ratios.astype(np.float32), 1.0, 0.0)
    test = tested if len(set(good[tested])) == 2 else order
    model.slope, model.shift = _logistic(np.array([_margin(sets[i], model) for i in test]), good[test])
    return model


def _descend(sets, labels, ratios, rng, cost: float = 1.0, rounds: int = 8) -> np.ndarray:
    """Dual coordinate descent for the hinge loss; rows have unit length, so each step is exact."""
    w, alpha = np.zeros(len(ratios)), np.zeros(len(sets))
    scaled = [ratios[s] / max(1e-12, np.sqrt(np.square(ratios[s]).sum())) for s in sets]
    for _ in range(rounds):
        for i in rng.permutation(len(sets)):
            ids, x, y = sets[i], scaled[i], labels[i]
            step = min(max(alpha[i] + 1 - y * (w[ids] @ x), 0.0), cost) - alpha[i]
            if step:
                alpha[i] += step
                w[ids] += step * y * x
    return w


def _logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift by Newton steps, with smoothed targets so that separable data stay finite."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, theta = np.stack([margin, np.ones(len(margin))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * theta)
        theta += np.clip(step, -5, 5)
    return float(theta[0]), float(theta[1])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of a good document, and ``predicted``: 1 from a score of 0.3 on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed number of buckets

    def score(pack):
        m = shared.value
        return (1 / (1 + np.exp(-np.clip(m.slope * margins(pack, m) + m.shift, -30, 30))),)

    return with_text_columns(docs, text, "score double", score).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int"))
