"""Model heads stored as named tensors: one row per (model, tensor) with classes and input shape.

Heads are small and of fixed size (a dense kernel and bias), so scoring jobs read one into the
driver once and ship it to executors as literals or a broadcast variable.  The size is checked
before anything is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraywatch import schemas

MAX_HEAD_VALUES = 50_000_000


@dataclass(frozen=True)
class DenseHead:
    """``softmax(x · kernel + bias)`` over ``classes``; ``kernel`` is (features, classes)."""

    name: str
    kernel: np.ndarray
    bias: np.ndarray
    classes: tuple[str, ...]
    input_shape: tuple[int, ...]

    @property
    def n_features(self) -> int:
        return int(self.kernel.shape[0])


def _as_decimal(values) -> np.ndarray:
    # float32 weights are read as the shortest decimal that round-trips, i.e. the value written
    return np.array([float(str(np.float32(v))) for v in values], dtype=np.float64)


def load_head(tensors: DataFrame, name: str) -> DenseHead:
    """Read head ``name`` (``dense/kernel`` and ``dense/bias``) from a model-tensor table."""
    rows = tensors.filter(F.col("model") == name)
    # one job: the size of the whole head is checked on the executors, and the data of a head over
    # the limit is withheld, so nothing oversized reaches the driver
    size = F.sum(F.size("data")).over(Window.partitionBy("model"))
    found_rows = rows.select("tensor", "shape", "classes", "input_shape", size.alias("_n"),
                             F.when(size <= F.lit(MAX_HEAD_VALUES), F.col("data")).alias("data")).collect()
    if not found_rows:
        raise KeyError(f"model {name!r} not found")
    if found_rows[0]["_n"] > MAX_HEAD_VALUES:
        raise ValueError(f"model {name!r} has {found_rows[0]['_n']} values, more than {MAX_HEAD_VALUES}")
    found = {r["tensor"]: r for r in found_rows}
    k, b = found["dense/kernel"], found["dense/bias"]
    kernel = _as_decimal(k["data"]).reshape(tuple(k["shape"]))
    bias = _as_decimal(b["data"]).reshape(tuple(b["shape"]))
    return DenseHead(name, kernel, bias, tuple(k["classes"]), tuple(k["input_shape"] or ()))


def save_model(tensors: DataFrame, path: str) -> None:
    """Write each model of a model-tensor table to its own folder ``<path>/<model>``."""
    for model in [r["model"] for r in tensors.select("model").distinct().collect()]:
        (tensors.filter(F.col("model") == model).coalesce(1)
         .write.mode("overwrite").parquet(f"{path.rstrip('/')}/{model}"))


def load_model(spark: SparkSession, path: str, model: str) -> DataFrame:
    """Load the tensors saved for ``model`` under ``path``."""
    return spark.read.schema(schemas.MODEL_TENSORS).parquet(f"{path.rstrip('/')}/{model}")


def head_tensors(spark: SparkSession, head: DenseHead, name: str | None = None) -> DataFrame:
    """A fitted head as model-tensor rows (float32 data, row-major)."""
    name = name or head.name
    classes = list(head.classes)
    shape = [int(s) for s in head.input_shape]
    rows = [
        (name, "dense/kernel", [int(s) for s in head.kernel.shape], [float(x) for x in head.kernel.astype(np.float32).ravel()],
         classes, shape),
        (name, "dense/bias", [int(s) for s in head.bias.shape], [float(x) for x in head.bias.astype(np.float32).ravel()],
         classes, shape),
    ]
    return spark.createDataFrame(rows, schemas.MODEL_TENSORS)
