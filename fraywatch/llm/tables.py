"""Table helpers of the text operators: stored intermediate tables and columns computed from whole texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fraywatch.functions.memory import release_memory
from fraywatch.llm.text import Pack, packs

FILTER_WORDS = 1 << 19


def likely_in(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` may occur in that of ``ids``, to drop wide rows before a join shuffles them.

    This is a Bloom filter with one hash: no row with a match is lost, and some without one pass.  At most
    ``FILTER_WORDS`` rows are broadcast, however many ids there are; with very many, more rows pass.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(64 * FILTER_WORDS))
    words = ids.select(bit.alias("_bit")).groupBy(F.expr("shiftright(_bit, 6)").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(_bit % 64 AS INT)))").alias("_set"))
    marked = df.withColumn("_bit", bit).join(F.broadcast(words), F.expr("shiftright(_bit, 6) = _word"))
    return marked.filter("(shiftright(_set, CAST(_bit % 64 AS INT)) & 1) = 1").select(df.columns)


def with_text_columns(df: DataFrame, text: str, columns: str, compute: Callable[[Pack], tuple],
                      drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``columns`` (a DDL string), computed by ``compute`` from packs of whole texts.

    ``compute`` returns one array per column, each with a value per text of the pack; null texts come as
    empty.  Existing columns of the same names are replaced, and ``drop`` leaves columns out.
    """
    added = T.StructType.fromDDL(columns)
    kinds = [to_arrow_type(f.dataType) for f in added]
    kept = [f for f in df.schema if f.name not in added.names and f.name not in drop]
    df = df.select(*[f"`{f.name}`" for f in kept], F.col(f"`{text}`").alias("_whole_text"))

    def task(batches):
        for batch in batches:
            parts = [compute(p) for p in packs(batch.column(len(kept)))]
            new = [_column([p[i] for p in parts], kind) for i, kind in enumerate(kinds)]
            names = [f.name for f in kept] + added.names
            yield pa.RecordBatch.from_arrays(batch.columns[:len(kept)] + new, names)
        release_memory()

    return df.mapInArrow(task, T.StructType(kept + added.fields))


def _column(parts: list, kind: pa.DataType) -> pa.Array:
    if not parts:
        return pa.array([], kind)
    parts = [p.cast(kind) if isinstance(p, pa.Array) else pa.array(p, kind) for p in parts]
    return pa.concat_arrays(parts)


def ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column: row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def take_ragged(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the values of the lists ``rows``, in order, and the offsets of the result."""
    lengths = (offsets[1:] - offsets[:-1])[rows]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return np.arange(ends[-1]) + np.repeat(offsets[rows] - ends[:-1], lengths), ends
