"""An append-only message log in a shared folder: a topic for jobs and tests without a broker.

Each ``publish`` adds one folder ``<number>-<name>`` of Parquet files, moved into place when it is complete.
A name is published once: doing it again, after a failure say, changes nothing.  Readers get the columns of a
message topic.  A record's partition comes from its key, and its offset from the number of its folder, file and row, so
offsets grow with every publish and nothing has to be numbered or sorted.  One job at a time may publish to a log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX = "log:"
PARTITIONS = 6
_COMPUTED = ("partition", "offset")
# bits of an offset for the file within its folder and for the row within its file
_FILE_BITS, _ROW_BITS = 16, 24


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def publish(records: DataFrame, path: str, name: str, topic: str) -> bool:
    """Append ``key``, ``value`` and, if present, ``headers`` and ``timestamp`` (default: now) to the log at ``path``.

    Rows keep the order that they have in ``records``.  Returns False if ``name`` was published before.
    """
    spark = records.sparkSession
    store, log = _folder(spark, path)
    store.mkdirs(log)
    names = [s.getPath().getName() for s in store.listStatus(log) if s.isDirectory()]
    done = [n.split("-", 1) for n in names if not n.startswith("_")]
    if name in [n for _, n in done]:
        return False
    given = {"timestamp": F.current_timestamp(), "headers": None}
    columns = [F.col(c) if c in records.columns else given[c].alias(c) for c in ("timestamp", "headers")
               if c in records.columns or given[c] is not None]
    rows = records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                          F.lit(topic).alias("topic"), *columns, F.lit(0).alias("timestampType"))
    staged = f"{path}/_staged-{uuid.uuid4().hex}"
    rows.write.parquet(staged)
    number = max((int(n) for n, _ in done), default=0) + 1
    _, final = _folder(spark, f"{path}/{number:09d}-{name}")
    if not store.rename(_folder(spark, staged)[1], final):
        raise OSError(f"could not move {staged} to {final}")
    return True


def read(spark: SparkSession, path: str, schema: T.StructType, stream: bool = False,
         max_files_per_trigger: int | None = None) -> DataFrame:
    """The log at ``path`` with the columns of ``schema`` (a topic's), as a table or a stream from the earliest record."""
    store, log = _folder(spark, path)
    store.mkdirs(log)
    reader = (spark.readStream if stream else spark.read).option("recursiveFileLookup", "true")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.schema(T.StructType([f for f in schema.fields if f.name not in _COMPUTED])).parquet(path)
    place = F.col("_metadata.file_path")
    number = F.regexp_extract(place, r"/([0-9]{9})-[^/]*/part-[0-9]+[^/]*$", 1).cast("long")
    file = F.regexp_extract(place, r"/part-([0-9]+)[^/]*$", 1).cast("long")
    offset = F.shiftleft(F.shiftleft(number, _FILE_BITS) + file, _ROW_BITS) + F.col("_metadata.row_index")
    computed = {"partition": F.pmod(F.xxhash64("key"), F.lit(PARTITIONS)).cast("int"), "offset": offset}
    return rows.select(*[computed[f.name].alias(f.name) if f.name in computed else f.name for f in schema.fields])
