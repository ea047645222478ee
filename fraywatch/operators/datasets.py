"""Training-set preparation over the listed clip corpus: labels, class counts, splits and batches.

Splits and shuffles must be exact (a given number of rows) and reproducible, which rules out
``sample``/``sampleBy``.  Rows are ordered by a seeded MD5 of their path instead and numbered with
:func:`fraywatch.operators.ordering.with_global_index`, which keeps the numbering distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraywatch.operators.ordering import with_global_index

# Default class list: index 0 = NonFight, 1 = Fight.
CLASSES = ("NonFight", "Fight")


def seeded_key(seed: int, *cols) -> F.Column:
    """A reproducible pseudo-random sort key (hex MD5 of the seed and the columns)."""
    return F.md5(F.concat_ws("\u0001", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def encode_labels(listed: DataFrame, classes: tuple[str, ...] | None = CLASSES) -> DataFrame:
    """``path, class_name, label, one_hot``: class index by a given list or by the sorted names.

    With ``classes=None`` the list is the distinct class names in byte order; those few names are
    ranked in a small table joined back on the name.
    """
    if classes is not None:
        names = F.array(*[F.lit(c) for c in classes])
        label = (F.array_position(names, F.col("class_name")) - 1).cast("int")
        k = F.lit(len(classes))
        out = listed.select("path", "class_name", F.when(label >= 0, label).alias("label"), k.alias("_k"))
    else:
        distinct = listed.select("class_name").filter(F.col("class_name").isNotNull()).distinct()
        ranked = distinct.select("class_name",
                                 (F.dense_rank().over(Window.orderBy("class_name")) - 1).cast("int").alias("label"),
                                 F.count("*").over(Window.partitionBy()).alias("_k"))
        out = listed.select("path", "class_name").join(F.broadcast(ranked), "class_name", "left")
    one_hot = F.when(F.col("label").isNotNull(),
                     F.transform(F.sequence(F.lit(0), F.col("_k") - 1),
                                 lambda i: F.when(i == F.col("label"), 1).otherwise(0)))
    return out.select("path", "class_name", "label", one_hot.alias("one_hot"))


def class_distribution(listed: DataFrame) -> DataFrame:
    """Clips per ``(split, class_name)``, per split (class null) and in total (both null)."""
    return listed.rollup("split", "class_name").agg(F.count("*").alias("clips"))


def stratified_split(clips: DataFrame, test: float = 0.2, seed: int = 42, label: str = "label") -> DataFrame:
    """``path, label, subset``: exactly ``ceil(test × N)`` test rows, split across classes by share.

    Each class gets the floor of its share of the test total; the rows left over go to the classes
    with the largest remainders (ties to the lower label).  Within a class the test rows are those
    first in seeded-hash order.
    """
    counts = clips.groupBy(label).agg(F.count("*").alias("_n"))
    everything = Window.partitionBy()
    total = F.sum("_n").over(everything)
    # exact decimal arithmetic, so that e.g. 0.2 × 15 is 3 and not 3.0000000000000004
    target = F.ceil(total.cast("decimal(38,0)") * F.lit(test).cast("decimal(20,10)"))
    exact = target.cast("decimal(38,0)") * F.col("_n").cast("decimal(38,0)") / total.cast("decimal(38,0)")
    quotas = counts.select(label, "_n", target.alias("_target"), F.floor(exact).alias("_floor"),
                           (exact - F.floor(exact)).alias("_frac"))
    by_frac = Window.orderBy(F.col("_frac").desc(), F.col(label))
    quotas = quotas.select(label, "_floor", "_target", F.row_number().over(by_frac).alias("_r"),
                           F.sum("_floor").over(everything).alias("_given"))
    # the per-class table has one row per class
    quotas = quotas.select(label, (F.col("_floor") + F.when(F.col("_r") <= F.col("_target") - F.col("_given"), 1)
                                   .otherwise(0)).alias("_quota"))
    ranked = with_global_index(clips.select("path", label, seeded_key(seed, "path").alias("_h")),
                               [F.col("_h"), F.col("path")], groups=(label,), name="_rank")
    return (ranked.join(F.broadcast(quotas), label)
            .select("path", label, F.when(F.col("_rank") < F.col("_quota"), "test").otherwise("train").alias("subset")))


def validation_split(clips: DataFrame, fraction: float = 0.2, order: str = "path") -> DataFrame:
    """``path, subset``: the first ``floor(N × (1 - fraction))`` rows in ``order`` train, the rest validate."""
    keys = [F.col(order)] + ([F.col("path")] if order != "path" else [])
    ranked = with_global_index(clips, keys, name="_rank", total="_N")
    cut = F.floor(F.col("_N").cast("decimal(38,0)") * (F.lit(1) - F.lit(fraction).cast("decimal(20,10)")))
    return ranked.select("path", F.when(F.col("_rank") < cut, "train").otherwise("validation").alias("subset"))


def shuffled_batches(clips: DataFrame, size: int = 8, seed: int = 42, epochs: int = 3) -> DataFrame:
    """``path, epoch, batch, pos``: every clip once per epoch, in an order reshuffled each epoch."""
    per_epoch = clips.select("path", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    keyed = per_epoch.withColumn("_h", seeded_key(seed, "epoch", "path"))
    ranked = with_global_index(keyed, [F.col("_h"), F.col("path")], groups=("epoch",), name="_rank")
    return ranked.select("path", F.col("epoch").cast("int").alias("epoch"),
                         (F.col("_rank") / size).cast("int").alias("batch"),
                         (F.col("_rank") % size).cast("int").alias("pos"))
