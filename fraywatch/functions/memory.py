"""Memory of Python workers: column functions on few rows at a time, and freed memory given back."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Tuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 4 << 20


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task: Python workers live on beside those of later stages."""
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except AttributeError:  # only the GNU C library keeps it until asked
        pass


def slices(columns: tuple[pa.Array, ...], rows: int) -> Iterator[tuple[pd.Series, ...]]:
    """The columns of a batch in slices of at most ``rows`` rows and about ``SLICE_BYTES``, one row at least."""
    total = len(columns[0])
    step = max(1, min(rows, total * SLICE_BYTES // max(1, sum(c.nbytes for c in columns))))
    for start in range(0, total, step):
        yield tuple(c.slice(start, step).to_pandas() for c in columns)


def in_slices(kind: T.DataType, rows: int = 64):
    """Like ``pandas_udf``, for images and clips: the function gets a batch in :func:`slices`.

    Each slice's results leave for Spark before the next slice is computed, so memory follows the slice and not the
    number of rows in a batch.
    """
    arrow = to_arrow_type(kind)

    def packed(found: pd.Series | pd.DataFrame) -> pa.Array:
        if isinstance(found, pd.DataFrame):
            return pa.StructArray.from_arrays([pa.array(found[f.name], f.type, from_pandas=True) for f in arrow], fields=list(arrow))
        return pa.array(found, arrow, from_pandas=True)

    def wrap(compute: Callable):
        def run(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for columns in batches:
                for part in slices(columns if isinstance(columns, tuple) else (columns,), rows):
                    yield packed(compute(*part))
            release_memory()

        return F.arrow_udf(run, kind)

    return wrap
