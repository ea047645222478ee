"""Scoring with dense heads: class scores, top class and confidence.

A head computes ``softmax(x · K + b)``.  For narrow inputs (the intensity feature) the whole head
is written as native expressions with the weights as literals, so scoring runs inside generated
code with no Python.  Wide inputs (gradient histograms) go through an Arrow-batched UDF
that multiplies a slice of a batch by the kernel, with the weights shipped once per executor as a
broadcast variable.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraywatch.functions.memory import in_slices
from fraywatch.sources.models import DenseHead

INLINE_MAX_FEATURES = 32


def mean_vector(seq: Column) -> Column:
    """Element-wise mean of an ``array<array<number>>`` over its outer axis."""
    n = F.size(seq)
    first = F.try_element_at(seq, F.lit(1))
    return F.transform(first, lambda _, j: F.try_divide(
        F.aggregate(seq, F.lit(0.0), lambda acc, v: acc + v[j].cast("double")), n))


def class_scores(spark: SparkSession, features: Column, head: DenseHead) -> Column:
    """``array<double>`` of softmax scores for an ``array<number>`` feature column."""
    n_feat, n_cls = head.kernel.shape
    if n_feat <= INLINE_MAX_FEATURES:
        logits = [sum((F.element_at(features, j + 1).cast("double") * F.lit(float(head.kernel[j, c]))
                       for j in range(n_feat)), F.lit(float(head.bias[c]))) for c in range(n_cls)]
        top = F.greatest(*logits) if n_cls > 1 else logits[0]
        exps = [F.exp(lg - top) for lg in logits]
        total = sum(exps[1:], exps[0])
        return F.array(*[e / total for e in exps])
    weights = spark.sparkContext.broadcast((head.kernel, head.bias))

    @in_slices(T.ArrayType(T.DoubleType()), 1024)
    def _scores(x: pd.Series) -> pd.Series:
        kernel, bias = weights.value
        out = pd.Series([None] * len(x), dtype=object)
        rows = [i for i, v in enumerate(x) if v is not None and len(v) == kernel.shape[0]]
        if rows:
            mat = np.stack([np.asarray(x.iloc[i], dtype=np.float64) for i in rows])
            logits = mat @ kernel + bias
            logits -= logits.max(axis=1, keepdims=True)
            e = np.exp(logits)
            p = e / e.sum(axis=1, keepdims=True)
            for j, i in enumerate(rows):
                out.iloc[i] = p[j]
        return out

    return _scores(features)


def narrowed(features: Column, head: DenseHead) -> tuple[Column, DenseHead]:
    """Vectors as short as the list of classes, and the head that scores means of them as ``head`` scores means of ``features``.

    A head is linear up to its softmax, so its kernel may be applied before the mean: windows over wide vectors then
    carry one number per class.
    """
    products = [F.aggregate(F.zip_with(features, F.lit(head.kernel[:, c].astype(float)), lambda x, k: x * k), F.lit(0.0),
                            lambda total, x: total + x) for c in range(len(head.classes))]
    short = replace(head, kernel=np.eye(len(head.classes)))
    return F.when(F.size(features) == head.n_features, F.array(*products)), short


def top_class(scores: Column, classes: tuple[str, ...]) -> tuple[Column, Column]:
    """(label, confidence): the class with the highest score, the first one on a tie."""
    best = F.array_max(scores)
    pos = F.array_position(scores, best)
    label = F.element_at(F.array(*[F.lit(c) for c in classes]), pos.cast("int"))
    return label, best.cast("float")


def score_features(spark: SparkSession, df: DataFrame, features: Column, head: DenseHead,
                   positive: str = "Fight", label_col: str = "label") -> DataFrame:
    """Add ``p_fight`` (the score of class ``positive``), the top class as ``label_col`` and its
    ``confidence`` (float) for a feature column."""
    scores = class_scores(spark, features, head)
    idx = head.classes.index(positive) + 1
    with_scores = df.withColumn("_scores", scores)
    label, conf = top_class(F.col("_scores"), head.classes)
    return (with_scores.withColumn("p_fight", F.element_at("_scores", idx))
            .withColumn(label_col, label).withColumn("confidence", conf).drop("_scores"))
