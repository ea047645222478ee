"""Global order without one big partition: row indexes and running sums over a sorted table.

A window with an ORDER BY and no PARTITION BY moves the whole table into one task.  Here the table
is range-partitioned on the sort key instead and sorted within each partition; every partition
numbers (or sums) its own rows, and the offsets of the partitions come from a table with one row
per partition (and group), which is small and bounded by the number of partitions.  The result
equals the single-task window; only the per-partition totals meet in one place.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraywatch.session import materialize

_ID_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_global_index(df: DataFrame, order: list[Column], groups: tuple[str, ...] = (), name: str = "_index",
                      n_partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group in ``order``.

    With ``total``, also add that column holding the number of rows in the group.

    ``order`` must be a total order within a group (add a unique column as the last key), so the
    numbering is the same on every run.
    """
    n = n_partitions or _partitions(df)
    keys = [F.col(g) for g in groups] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    ix = (ranged.withColumn("_mid", mid)
          .withColumn("_pid", F.shiftright("_mid", _ID_SHIFT))
          .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid"), _ID_SHIFT)))
    ix = materialize(ix)  # range borders are sampled, so a second run of this step could cut elsewhere
    counts = ix.groupBy("_pid", *groups).agg(F.min("_local").alias("_start"), F.count("*").alias("_cnt"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *groups, "_start",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_cnt").over(Window.partitionBy(*groups)).alias("_total"))
    # one row per (partition, group): bounded by the partition count times the group count
    joined = ix.join(F.broadcast(offsets), ["_pid", *groups])
    out = joined.withColumn(name, F.col("_offset") + F.col("_local") - F.col("_start"))
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.drop("_mid", "_pid", "_local", "_start", "_offset", "_total")


def running_sums(df: DataFrame, order_col: str, sum_cols: list[str], descending: bool = True,
                 n_partitions: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` (the sum of ``c`` over this row and every row before it in order) and
    ``total_<c>`` (the sum over all rows) for each ``c``.

    ``order_col`` must be unique (for example one row per distinct score).
    """
    n = n_partitions or _partitions(df)
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranged = df.repartitionByRange(n, key).sortWithinPartitions(key)
    out_schema = T.StructType(df.schema.fields + [T.StructField("_pid", T.IntegerType())]
                              + [T.StructField(f"cum_{c}", T.LongType()) for c in sum_cols])

    def local_sums(batches):
        pid = TaskContext.get().partitionId()
        carry = {c: 0 for c in sum_cols}
        for pdf in batches:
            pdf = pdf.copy()
            pdf["_pid"] = pid
            for c in sum_cols:
                s = pdf[c].fillna(0).astype("int64").cumsum() + carry[c]
                pdf[f"cum_{c}"] = s
                if len(s):
                    carry[c] = int(s.iloc[-1])
            yield pdf

    local = materialize(ranged.mapInPandas(local_sums, out_schema))
    totals = local.groupBy("_pid").agg(*[F.max(f"cum_{c}").alias(f"_t_{c}") for c in sum_cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                      for c in sum_cols],
                            *[F.sum(f"_t_{c}").over(everything).alias(f"total_{c}") for c in sum_cols])
    joined = local.join(F.broadcast(offsets), "_pid")
    for c in sum_cols:
        joined = joined.withColumn(f"cum_{c}", F.col(f"cum_{c}") + F.col(f"_o_{c}"))
    return joined.drop("_pid", *[f"_o_{c}" for c in sum_cols])
