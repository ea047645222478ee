"""Evaluation metrics over a table of predictions: ``label`` (true class), ``predicted``, ``p_fight``.

All of them are aggregates: the table is reduced with partial aggregation and only a handful of
rows (one per class or per distinct score) reach the final step.  ROC needs the counts of each
class at or above every distinct score; that is a per-score aggregate followed by a running sum
over the (distinct) scores, computed with a range-partitioned window of partial sums rather than
one unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraywatch.operators.ordering import running_sums

# Class names by index.
CLASSES = ("NonFight", "Fight")
# Probabilities are clipped to [EPS, 1 - EPS] before taking logs.
EPS = 1e-7


def accuracy(preds: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """``n, correct, accuracy`` (null when there are no rows)."""
    return preds.agg(
        F.count("*").alias("n"),
        F.coalesce(F.sum((F.col(label) == F.col(predicted)).cast("long")), F.lit(0)).cast("long").alias("correct"),
    ).select("n", "correct", F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"))


def cross_entropy(preds: DataFrame, label: str = "label", p_col: str = "p_fight") -> DataFrame:
    """``n, loss``: mean of ``-ln p(true class)`` with ``p`` clipped to ``[1e-7, 1 - 1e-7]``."""
    p_true = F.when(F.col(label) == 1, F.col(p_col)).otherwise(1 - F.col(p_col))
    clipped = F.least(F.greatest(p_true, F.lit(EPS)), F.lit(1 - EPS))
    return preds.agg(F.count("*").alias("n"), F.avg(-F.log(clipped)).alias("loss"))


def confusion_matrix(preds: DataFrame, label: str = "label", predicted: str = "predicted",
                     n_classes: int = 2) -> DataFrame:
    """``true_label, predicted, count`` for every pair of classes, zeros included."""
    spark = preds.sparkSession
    grid = spark.range(n_classes * n_classes).select(
        (F.col("id") / n_classes).cast("int").alias("true_label"), (F.col("id") % n_classes).cast("int").alias("predicted"))
    counts = preds.groupBy(F.col(label).cast("int").alias("true_label"),
                           F.col(predicted).cast("int").alias("predicted")).count()
    return (grid.join(F.broadcast(counts), ["true_label", "predicted"], "left")
            .select("true_label", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def classification_report(preds: DataFrame, label: str = "label", predicted: str = "predicted",
                          classes=CLASSES) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted averages.

    Any 0/0 is 0.  The accuracy row carries accuracy as ``f1`` and all rows as support.
    """
    aggs = []
    for i, _ in enumerate(classes):
        t, p = F.col(label) == i, F.col(predicted) == i
        aggs += [F.count_if(t & p).alias(f"tp{i}"), F.count_if(p).alias(f"pp{i}"), F.count_if(t).alias(f"ap{i}")]
    totals = preds.agg(F.count("*").alias("n"), F.count_if(F.col(label) == F.col(predicted)).alias("ok"), *aggs)

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    rows = []
    for i, name in enumerate(classes):
        prec = ratio(F.col(f"tp{i}"), F.col(f"pp{i}"))
        rec = ratio(F.col(f"tp{i}"), F.col(f"ap{i}"))
        f1 = ratio(2 * prec * rec, prec + rec)
        rows.append((name, prec, rec, f1, F.col(f"ap{i}")))
    acc = ratio(F.col("ok"), F.col("n"))
    k = len(classes)
    macro = [sum((r[j] for r in rows), F.lit(0.0)) / k for j in (1, 2, 3)]
    weighted = [ratio(sum((r[j] * r[4] for r in rows), F.lit(0.0)), F.col("n")) for j in (1, 2, 3)]
    null = F.lit(None).cast("double")
    rows.append(("accuracy", null, null, acc, F.col("n")))
    rows.append(("macro avg", *macro, F.col("n")))
    rows.append(("weighted avg", *weighted, F.col("n")))
    structs = [F.struct(F.lit(r[0]).alias("row"), r[1].cast("double").alias("precision"),
                        r[2].cast("double").alias("recall"), r[3].cast("double").alias("f1"),
                        r[4].cast("long").alias("support")) for r in rows]
    return totals.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def roc_curve(preds: DataFrame, label: str = "label", score: str = "p_fight", positive: int = 1) -> DataFrame:
    """``threshold, fpr, tpr`` at +Infinity and at every distinct score, rates null when a class is absent."""
    per_score = preds.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == positive).alias("pos"), F.count_if(F.col(label) != positive).alias("neg"))
    cum = running_sums(per_score, "threshold", ["pos", "neg"], descending=True)
    totals = preds.agg(F.count_if(F.col(label) == positive).alias("P"), F.count_if(F.col(label) != positive).alias("N"))
    origin = totals.select(F.lit(float("inf")).alias("threshold"), F.lit(0).cast("long").alias("cum_pos"),
                           F.lit(0).cast("long").alias("cum_neg"), "P", "N")
    pts = cum.select("threshold", "cum_pos", "cum_neg", F.col("total_pos").alias("P"),
                     F.col("total_neg").alias("N")).unionByName(origin)
    return pts.select("threshold",
                      F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
                      F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"))


def roc_auc(preds: DataFrame, label: str = "label", score: str = "p_fight", positive: int = 1) -> DataFrame:
    """Trapezoid area under the ROC curve of ``score`` (null when a class is absent).

    Walking the curve by falling threshold, the point of a distinct score adds ``neg / N`` to the
    false positive rate and lifts the true positive rate from ``(cum_pos - pos) / P`` to
    ``cum_pos / P``; its trapezoid is ``neg × (2 cum_pos - pos) / (2 P N)``.  Ties in score share one
    point, so they count half.  One running sum over the distinct scores gives every segment.
    """
    per_score = preds.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == positive).alias("pos"), F.count_if(F.col(label) != positive).alias("neg"))
    cum = running_sums(per_score, "threshold", ["pos", "neg"], descending=True)
    area = F.try_divide(F.col("neg") * (2 * F.col("cum_pos") - F.col("pos")),
                        2.0 * F.col("total_pos") * F.col("total_neg"))
    return cum.agg(F.when((F.max("total_pos") > 0) & (F.max("total_neg") > 0), F.sum(area)).alias("auc"))


def evaluate(preds: DataFrame, label: str = "label", predicted: str = "predicted", score: str = "p_fight") -> DataFrame:
    """One row: ``n, accuracy, loss, auc, macro_f1``.

    Accuracy, loss and the per-class counts behind macro F1 come from one aggregate; the area under
    ROC needs the per-score running sums.  The two one-row results are stacked and folded with
    ``max`` (each column is set by exactly one of them).
    """
    preds = preds.select(label, predicted, score).persist()
    p_true = F.when(F.col(label) == 1, F.col(score)).otherwise(1 - F.col(score))
    clipped = F.least(F.greatest(p_true, F.lit(EPS)), F.lit(1 - EPS))
    aggs = [F.count("*").alias("n"), F.count_if(F.col(label) == F.col(predicted)).alias("ok"),
            F.avg(-F.log(clipped)).alias("loss")]
    for i in range(len(CLASSES)):
        t, p = F.col(label) == i, F.col(predicted) == i
        aggs += [F.count_if(t & p).alias(f"tp{i}"), F.count_if(p).alias(f"pp{i}"), F.count_if(t).alias(f"ap{i}")]
    totals = preds.agg(*aggs)

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    f1s = []
    for i in range(len(CLASSES)):
        prec, rec = ratio(F.col(f"tp{i}"), F.col(f"pp{i}")), ratio(F.col(f"tp{i}"), F.col(f"ap{i}"))
        f1s.append(ratio(2 * prec * rec, prec + rec))
    null = F.lit(None).cast("double")
    first = totals.select(F.col("n"), F.when(F.col("n") > 0, F.col("ok") / F.col("n")).alias("accuracy"),
                          F.col("loss"), null.alias("auc"), (sum(f1s[1:], f1s[0]) / len(f1s)).alias("macro_f1"))
    auc = roc_auc(preds, label, score).select(F.lit(None).cast("long").alias("n"), null.alias("accuracy"),
                                              null.alias("loss"), "auc", null.alias("macro_f1"))
    stacked = first.unionByName(auc)
    return stacked.agg(*[F.max(c).alias(c) for c in ["n", "accuracy", "loss", "auc", "macro_f1"]])
