"""Fitting a dense softmax head with data-parallel gradient descent.

Each epoch is one Spark job over the (checkpointed) training table: the current weights are
broadcast, every partition returns its partial sums (gradient, loss, correct count) in one row,
and the driver adds the partial rows (one per partition, each the size of the model) and takes an
Adam step.  The same pass measures the loss and accuracy of the validation rows.  This is the
shape of MLlib's own iterative trainers; the data never leaves the executors.

Rules: at most ``epochs`` epochs; the learning rate is multiplied by ``factor`` after ``patience``
epochs without a lower validation loss (never below ``min_lr``); training stops after
``stop_patience`` such epochs; the head kept is the epoch with the lowest validation loss.
Weights are kept at float32 precision after every step, so the stored head scores exactly as it
did during training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraywatch.sources.models import DenseHead

EPS = 1e-7


@dataclass
class FitConfig:
    epochs: int = 50
    learning_rate: float = 1e-3
    factor: float = 0.6
    patience: int = 5
    min_lr: float = 1e-5
    stop_patience: int = 10
    scale: float = 1.0 / 255.0   # inputs are multiplied by this before the head (folded into the kernel)
    seed: int = 42


def _f32(a: np.ndarray) -> np.ndarray:
    """Round weights to float32 and read them back as their shortest decimal (as heads are loaded)."""
    return np.array([float(str(np.float32(v))) for v in np.asarray(a, dtype=np.float64).ravel()]).reshape(np.shape(a))


_PARTIAL = T.StructType([
    T.StructField("n_train", T.LongType()), T.StructField("loss_train", T.DoubleType()),
    T.StructField("ok_train", T.LongType()), T.StructField("grad", T.ArrayType(T.DoubleType())),
    T.StructField("n_val", T.LongType()), T.StructField("loss_val", T.DoubleType()),
    T.StructField("ok_val", T.LongType()),
])


def _pass(table: DataFrame, weights, n_classes: int) -> dict:
    """One distributed pass: train loss, accuracy and gradient; validation loss and accuracy."""
    bc = table.sparkSession.sparkContext.broadcast(weights)

    def partial(batches):
        kernel, bias = bc.value
        g = np.zeros(kernel.size + bias.size)
        acc = {"n_train": 0, "loss_train": 0.0, "ok_train": 0, "n_val": 0, "loss_val": 0.0, "ok_val": 0}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["x"]])
            y = pdf["label"].to_numpy().astype(np.int64)
            is_train = pdf["is_train"].to_numpy().astype(bool)
            logits = x @ kernel + bias
            logits -= logits.max(axis=1, keepdims=True)
            p = np.exp(logits)
            p /= p.sum(axis=1, keepdims=True)
            p_true = np.clip(p[np.arange(len(y)), y], EPS, 1 - EPS)
            loss = -np.log(p_true)
            pred = np.argmax(p, axis=1)
            for flag, tag in ((is_train, "train"), (~is_train, "val")):
                acc[f"n_{tag}"] += int(flag.sum())
                acc[f"loss_{tag}"] += float(loss[flag].sum())
                acc[f"ok_{tag}"] += int((pred[flag] == y[flag]).sum())
            d = p[is_train].copy()
            d[np.arange(int(is_train.sum())), y[is_train]] -= 1.0
            g[:kernel.size] += (x[is_train].T @ d).ravel()
            g[kernel.size:] += d.sum(axis=0)
        yield pd.DataFrame([{**acc, "grad": g}])

    rows = table.mapInPandas(partial, _PARTIAL).collect()  # one row per partition
    bc.unpersist()
    total = {k: sum(r[k] for r in rows) for k in ("n_train", "loss_train", "ok_train", "n_val", "loss_val", "ok_val")}
    total["grad"] = np.sum([np.asarray(r["grad"]) for r in rows], axis=0) if rows else np.zeros(1)
    return total


def fit_dense_head(spark: SparkSession, data: DataFrame, n_features: int, classes=("NonFight", "Fight"),
                   config: FitConfig | None = None, name: str = "fitted_head",
                   input_shape: tuple[int, ...] = ()) -> tuple[DenseHead, DataFrame]:
    """Fit ``softmax(x · K + b)`` on rows ``x array<double>, label int, is_train boolean``.

    Returns the kept head (kernel already scaled for raw inputs) and the per-epoch history
    ``epoch, train_loss, val_loss, train_acc, val_acc``.  ``data`` should be checkpointed or
    otherwise stored: it is read once per epoch.
    """
    cfg = config or FitConfig()
    k = len(classes)
    scaled = data.select(F.transform("x", lambda v: v * F.lit(cfg.scale)).alias("x"), "label", "is_train")
    rng = np.random.default_rng(cfg.seed)
    limit = np.sqrt(6.0 / (n_features + k))
    kernel = _f32(rng.uniform(-limit, limit, size=(n_features, k)))
    bias = np.zeros(k)
    m = np.zeros(kernel.size + k)
    v = np.zeros(kernel.size + k)
    lr, b1, b2, eps = cfg.learning_rate, 0.9, 0.999, 1e-7
    history, best, best_loss, since_best, since_cut = [], None, np.inf, 0, 0
    stats = _pass(scaled, (kernel, bias), k)
    for epoch in range(1, cfg.epochs + 1):
        grad = stats["grad"] / max(stats["n_train"], 1)
        m = b1 * m + (1 - b1) * grad
        v = b2 * v + (1 - b2) * grad * grad
        step = lr * (m / (1 - b1 ** epoch)) / (np.sqrt(v / (1 - b2 ** epoch)) + eps)
        flat = np.concatenate([kernel.ravel(), bias]) - step
        kernel, bias = _f32(flat[:kernel.size].reshape(kernel.shape)), _f32(flat[kernel.size:])
        stats = _pass(scaled, (kernel, bias), k)
        row = (epoch,
               stats["loss_train"] / stats["n_train"] if stats["n_train"] else None,
               stats["loss_val"] / stats["n_val"] if stats["n_val"] else None,
               stats["ok_train"] / stats["n_train"] if stats["n_train"] else None,
               stats["ok_val"] / stats["n_val"] if stats["n_val"] else None)
        history.append(row)
        val_loss = row[2] if row[2] is not None else row[1]
        if val_loss is not None and val_loss < best_loss:
            best_loss, best, since_best, since_cut = val_loss, (kernel.copy(), bias.copy()), 0, 0
        else:
            since_best += 1
            since_cut += 1
            if since_cut >= cfg.patience:
                lr, since_cut = max(lr * cfg.factor, cfg.min_lr), 0
            if since_best >= cfg.stop_patience:
                break
    kernel, bias = best if best is not None else (kernel, bias)
    head = DenseHead(name, _f32(kernel * cfg.scale), bias, tuple(classes), tuple(input_shape))
    hist = spark.createDataFrame(history, "epoch int, train_loss double, val_loss double, train_acc double, "
                                          "val_acc double")
    return head, hist
