"""Fitting a dense head on clips that are augmented anew in every epoch.

Each epoch is one distributed pass over the stored clips: tasks augment the training clips, reduce each clip to one vector and
return sums of gradient, loss and hits.  The same pass measures the validation clips with the weights that
the epoch before left.  Draws depend on seed, epoch and path alone, so neither partitions nor lost executors change them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraywatch.operators.clips import augment_frames, clip_vector
from fraywatch.sources.models import DenseHead

EPS = 1e-7
SCALE = 2.0 ** -7  # inputs are multiplied by this; a power of two, so folding it into the kernel loses nothing
_SUMS = "slot int, n_train long, loss_train double, ok_train long, n_val long, loss_val double, ok_val long, gradient binary"
_COUNTS = ["n_train", "loss_train", "ok_train", "n_val", "loss_val", "ok_val"]
HISTORY = ("epoch int, train_loss double, val_loss double, train_acc double, val_acc double, learning_rate double, "
           "kept boolean")


@dataclass
class Course:
    """When the learning rate falls, which epoch is kept, and when training ends."""

    rate: float = 1e-3
    factor: float = 0.5
    cut_after: int = 6        # epochs running without a lower validation loss
    margin: float = 0.9999    # a loss is lower if it is below this share of the last lower one
    stop_after: int = 10      # epochs running without a new highest validation accuracy
    epochs: int = 100
    kept: int | None = None   # the first epoch with the highest accuracy
    _loss: float = field(default=np.inf, repr=False)
    _accuracy: float = field(default=0.0, repr=False)
    _flat: int = field(default=0, repr=False)
    _stale: int = field(default=0, repr=False)

    def note(self, epoch: int, loss: float | None, accuracy: float | None) -> bool:
        """Take in an epoch's validation results; False if training ends with it."""
        if loss is not None and loss < self.margin * self._loss:
            self._loss, self._flat = loss, 0
        else:
            self._flat += 1
            if self._flat == self.cut_after:
                self.rate, self._flat = self.rate * self.factor, 0
        if accuracy is not None and accuracy > self._accuracy:
            self._accuracy, self.kept, self._stale = accuracy, epoch, 0
        else:
            self._stale += 1
        return self._stale < self.stop_after and epoch < self.epochs


def _draws(seed: int, epoch: int, path: str) -> np.random.Generator:
    return np.random.default_rng(int.from_bytes(hashlib.sha256(f"{seed},{epoch},{path}".encode()).digest()[:8], "little"))


def _add(parts: pd.DataFrame) -> pd.DataFrame:
    gradient = np.sum([np.frombuffer(g) for g in parts["gradient"]], axis=0)
    return pd.DataFrame([{"slot": parts["slot"].iloc[0], **parts[_COUNTS].sum(), "gradient": gradient.tobytes()}])


def _pass(clips: DataFrame, weights: np.ndarray, size: int, epoch: int, seed: int, slots: int | None) -> dict:
    """Sums over all clips with ``weights`` (features and a one, by class), training clips augmented for ``epoch``."""
    shared = clips.sparkSession.sparkContext.broadcast(weights)

    def sums(batches):
        w = shared.value
        gradient, acc = np.zeros_like(w), dict.fromkeys(_COUNTS, 0)
        for batch in batches:
            for path, label, is_train, clip in zip(batch["path"], batch["label"], batch["is_train"], batch["clip"]):
                frames = np.frombuffer(clip, dtype=np.uint8).reshape(-1, size, size, 3)
                if is_train:
                    frames = augment_frames(frames, _draws(seed, epoch, path))
                x = np.append(clip_vector(frames) * SCALE, 1.0)
                z = x @ w
                p = np.exp(z - z.max())
                p /= p.sum()
                part = "train" if is_train else "val"
                acc[f"n_{part}"] += 1
                acc[f"loss_{part}"] -= float(np.log(np.clip(p[label], EPS, 1 - EPS)))
                acc[f"ok_{part}"] += int(np.argmax(p) == label)
                if is_train:
                    p[label] -= 1
                    gradient += np.outer(x, p)
        slot = TaskContext.get().partitionId() % (slots or 1)
        yield pd.DataFrame([{"slot": slot, **acc, "gradient": gradient.tobytes()}])

    parts = clips.mapInPandas(sums, _SUMS)
    if slots:  # many tasks: add up their gradients on the executors first
        parts = parts.groupBy("slot").applyInPandas(_add, _SUMS)
    rows = parts.collect()  # a bounded number of rows, each as large as the model
    shared.unpersist()
    total = {c: sum(r[c] for r in rows) for c in _COUNTS}
    total["gradient"] = np.sum([np.frombuffer(r["gradient"]) for r in rows], axis=0).reshape(weights.shape)
    return total


def fit_augmented_head(spark: SparkSession, clips: DataFrame, size: int, classes: tuple[str, ...], name: str,
                       input_shape: tuple[int, ...] = (), decay: float = 1e-5, seed: int = 42, course: Course | None = None,
                       most_rows: int = 64) -> tuple[DenseHead | None, DataFrame]:
    """Fit ``softmax(x K + b)`` on the clip vectors by Adam with decoupled weight decay, one step an epoch.

    ``clips`` has ``path, label, is_train, clip`` with ``size × size`` uint8 frames and is read once per epoch: store it
    first.  Returns the head of the kept epoch (None if no validation clip was ever right) and one row per epoch.
    ``train_loss`` and ``train_acc`` are those of the augmented clips before the epoch's step, validation results those after it.
    If more than ``most_rows`` tasks read the clips, their sums are added up on the executors before they
    reach the driver.  Without training clips there are no epochs.
    """
    course = course or Course()
    tasks = clips.select(F.spark_partition_id().alias("task")).distinct().count()
    slots = most_rows if tasks > most_rows else None
    weights = np.zeros((3 * size * size + 1, len(classes)))
    first, second, kept, rows = np.zeros_like(weights), np.zeros_like(weights), None, []

    def share(s: dict, what: str, part: str) -> float | None:
        return s[f"{what}_{part}"] / s[f"n_{part}"] if s[f"n_{part}"] else None

    sums = _pass(clips, weights, size, 1, seed, slots) if tasks else {"n_train": 0}
    epoch, going = 1, sums["n_train"] > 0
    while going:
        gradient, rate = sums["gradient"] / sums["n_train"], course.rate
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        step = first / (1 - 0.9 ** epoch) / (np.sqrt(second / (1 - 0.999 ** epoch)) + 1e-8)
        weights[:-1] *= 1 - rate * decay
        weights = (weights - rate * step).astype(np.float32).astype(np.float64)  # as precise as the stored head
        after = _pass(clips, weights, size, epoch + 1, seed, slots)
        loss, accuracy = share(after, "loss", "val"), share(after, "ok", "val")
        rows.append((epoch, share(sums, "loss", "train"), loss, share(sums, "ok", "train"), accuracy, rate))
        going = course.note(epoch, loss, accuracy)
        if course.kept == epoch:
            kept = weights
        sums, epoch = after, epoch + 1
    history = spark.createDataFrame([(*r, r[0] == course.kept) for r in rows], HISTORY)
    head = None if kept is None else DenseHead(name, kept[:-1] * SCALE, kept[-1], tuple(classes), tuple(input_shape))
    return head, history
