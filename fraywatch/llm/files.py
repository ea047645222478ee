"""Sharded binary files: deterministic shards in, committed files and their manifest out.

Spark has no writer for formats of our own, so tasks write the files themselves through
``pyarrow.fs``, which reaches every store a URI can name.  Each attempt of a task writes under a name
of its own in a staging folder.  Only the files of attempts that Spark counted as successful appear in
the manifest, and only those are renamed to their final names; the manifest is written last.  A lost
executor or a repeated task therefore never leaves a half-written or doubled file behind.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraywatch.llm.tables import release_memory

MANIFEST = "shard int, part int, staged string, path string, records long, bytes long, items long"
_SAMPLE_PER_SHARD = 200


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri`` and the path inside it; a bare path is local or mounted."""
    return fs.FileSystem.from_uri(uri)


def sharded(df: DataFrame, key: str, size: Column, shard_bytes: int) -> DataFrame:
    """Partition ``df`` into key ranges of about ``shard_bytes`` each and sort each by ``key``.

    Adds ``_shard``.  The borders are quantiles of the keys whose hash falls in a fixed class, so the
    same rows give the same shards on every run and with any partitioning.  Null keys come first.
    """
    total, rows = df.agg(F.sum(size), F.count("*")).first()
    n = max(1, math.ceil((total or 0) / shard_bytes))
    borders: list = []
    if n > 1:
        every = max(1, rows // (n * _SAMPLE_PER_SHARD))
        chosen = df.filter(F.col(key).isNotNull() & (F.pmod(F.xxhash64(key), F.lit(every)) == 0))
        keys = sorted(r[0] for r in chosen.select(key).collect())
        borders = sorted({keys[len(keys) * i // n] for i in range(1, n)}) if keys else []
    shard = F.lit(0)
    if borders:
        shard = F.size(F.filter(F.lit(borders), lambda b: b <= F.col(key)))
        shard = F.when(F.col(key).isNull(), 0).otherwise(shard)
    return df.withColumn("_shard", shard.cast("int")).repartitionById(len(borders) + 1, F.col("_shard"))


class Roll:
    """One task's output files: a new one per shard, and whenever ``max_bytes`` are written."""

    def __init__(self, out: str, staging: str, suffix: str, max_bytes: int):
        self.out, self.staging, self.suffix, self.max_bytes = out, staging, suffix, max_bytes
        self.rows: list[dict] = []
        self._file, self._row = None, None

    def write(self, shard: int, data: bytes, records: int = 1, items: int = 0) -> None:
        """Append whole records; they never cross a file border."""
        row = self._row
        if row is None or row["shard"] != shard or row["bytes"] >= self.max_bytes:
            part = row["part"] + 1 if row is not None and row["shard"] == shard else 0
            self.close()
            name = f"{shard:06d}-{part:05d}{self.suffix}"
            staged = f"{self.staging}/{name}.{uuid.uuid4().hex}"
            store, path = open_store(staged)
            self._file = store.open_output_stream(path, compression=None)
            row = self._row = {"shard": shard, "part": part, "staged": staged, "path": f"{self.out}/{name}",
                               "records": 0, "bytes": 0, "items": 0}
            self.rows.append(row)
        self._file.write(data)
        row["bytes"] += len(data)
        row["records"] += records
        row["items"] += items

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
            self._file = None


def write_files(df: DataFrame, out: str, suffix: str, max_bytes: int,
                encode: Callable[[Iterator[pa.RecordBatch], Roll], None]) -> list[dict]:
    """Write the sorted, sharded ``df`` under ``out`` and return the manifest, one row per file in order.

    ``encode`` turns a task's batches into records and hands them to the ``Roll``.  ``out`` must be new.
    """
    spark = df.sparkSession
    staging = f"{out}/_staging-{uuid.uuid4().hex}"
    store, path = open_store(staging)
    store.create_dir(path, recursive=True)

    def task(batches):
        roll = Roll(out, staging, suffix, max_bytes)
        encode(batches, roll)
        roll.close()
        if roll.rows:
            yield pa.RecordBatch.from_pylist(roll.rows, schema=_MANIFEST_ARROW)
        release_memory()

    rows = [r.asDict() for r in df.mapInArrow(task, MANIFEST).collect()]  # one row per file
    rows.sort(key=lambda r: (r["shard"], r["part"]))
    if rows:
        files_table(spark, rows).mapInArrow(_publish, "path string").count()
    store.delete_dir(path)
    manifest = [{k: v for k, v in r.items() if k != "staged"} for r in rows]
    store, path = open_store(f"{out}/manifest.json")
    with store.open_output_stream(path, compression=None) as f:
        f.write(json.dumps(manifest).encode())
    return manifest


def _publish(batches):
    for batch in batches:
        for row in batch.to_pylist():
            store, staged = open_store(row["staged"])
            _, final = open_store(row["path"])
            if store.get_file_info(staged).type != fs.FileType.NotFound:  # else an earlier attempt renamed it
                store.move(staged, final)
        yield pa.RecordBatch.from_arrays([batch["path"]], ["path"])


_MANIFEST_ARROW = pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("staged", pa.string()),
                             ("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()),
                             ("items", pa.int64())])


def files_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A table of files with each file in a partition of its own, so that tasks read them in parallel."""
    order = [r | {"_at": i} for i, r in enumerate(rows)]
    return spark.createDataFrame(order).repartitionById(len(rows), F.col("_at").cast("int")).drop("_at")
