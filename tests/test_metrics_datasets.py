import pytest
from pyspark.sql import functions as F

from fraywatch.operators import datasets, metrics, ordering


def _preds(spark):
    return spark.createDataFrame([(0, 0, 0.0), (0, 0, 0.0), (0, 1, 1.0), (1, 1, 1.0), (1, 0, 0.0)],
                                 "label int, predicted int, p_fight double")


def test_accuracy_confusion_auc_example(spark):
    p = _preds(spark)
    assert metrics.accuracy(p).collect()[0].accuracy == pytest.approx(0.6)
    cm = {(r.true_label, r.predicted): r["count"] for r in metrics.confusion_matrix(p).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    assert metrics.roc_auc(p).collect()[0].auc == pytest.approx(7 / 12)


def test_roc_curve_and_report(spark):
    p = spark.createDataFrame([(i % 2, 0, (i * 37 % 11) / 11.0) for i in range(40)], "label int, predicted int, p_fight double")
    pts = sorted(metrics.roc_curve(p).collect(), key=lambda r: -r.threshold)
    assert pts[0].threshold == float("inf") and (pts[0].fpr, pts[0].tpr) == (0.0, 0.0)
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(pts, pts[1:]))
    rep = {r.row: r for r in metrics.classification_report(p).collect()}
    assert rep["Fight"].precision == 0.0 and rep["Fight"].recall == 0.0 and rep["Fight"].f1 == 0.0
    assert rep["NonFight"].recall == 1.0 and rep["accuracy"].support == 40
    one = spark.createDataFrame([(1, 1, 0.7)], "label int, predicted int, p_fight double")
    assert metrics.roc_auc(one).collect()[0].auc is None


def test_auc_matches_pairwise_count_and_evaluate(spark):
    import random
    rnd = random.Random(4)
    rows = [(rnd.randint(0, 1), 0, rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9, 0.95])) for _ in range(200)]
    p = spark.createDataFrame(rows, "label int, predicted int, p_fight double")
    pos = [s for y, _, s in rows if y == 1]
    neg = [s for y, _, s in rows if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc(p).collect()[0].auc == pytest.approx(want)
    ev = metrics.evaluate(p).collect()[0]
    assert ev.auc == pytest.approx(want) and ev.n == 200
    assert ev.accuracy == pytest.approx(metrics.accuracy(p).collect()[0].accuracy)
    assert ev.loss == pytest.approx(metrics.cross_entropy(p).collect()[0].loss)
    rep = {r.row: r for r in metrics.classification_report(p).collect()}
    assert ev.macro_f1 == pytest.approx(rep["macro avg"].f1)


def test_cross_entropy_clips(spark):
    p = spark.createDataFrame([(1, 1, 1.0), (0, 0, 1.0)], "label int, predicted int, p_fight double")
    row = metrics.cross_entropy(p).collect()[0]
    import math
    assert row.loss == pytest.approx((-math.log(1 - 1e-7) - math.log(1e-7)) / 2)


def test_global_index_and_running_sums(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("k"), (F.col("id") % 3).alias("g"))
    ix = ordering.with_global_index(df, [F.col("k")], groups=("g",), name="i", total="n").collect()
    by_g = {}
    for r in ix:
        by_g.setdefault(r.g, []).append((r.k, r.i, r.n))
    for rows in by_g.values():
        rows.sort()
        assert [i for _, i, _ in rows] == list(range(len(rows)))
        assert {n for _, _, n in rows} == {len(rows)}
    sums = ordering.running_sums(spark.range(100).withColumn("v", F.col("id") % 5), "id", ["v"], descending=False)
    got = sorted((r.id, r.cum_v, r.total_v) for r in sums.collect())
    acc = 0
    for i, c, t in got:
        acc += i % 5
        assert c == acc and t == sum(j % 5 for j in range(100))


def test_stratified_and_validation_splits(spark):
    clips = spark.createDataFrame([(f"p{i:03d}", i % 2) for i in range(100)], "path string, label int")
    s = datasets.stratified_split(clips, 0.2, 42).collect()
    test = [r for r in s if r.subset == "test"]
    assert len(test) == 20 and sum(r.label for r in test) == 10
    again = {r.path for r in datasets.stratified_split(clips, 0.2, 42).collect() if r.subset == "test"}
    assert again == {r.path for r in test}
    train = clips.join(spark.createDataFrame([(r.path,) for r in s if r.subset == "train"], "path string"), "path")
    v = datasets.validation_split(train, 0.2).collect()
    assert sum(r.subset == "train" for r in v) == 64 and sum(r.subset == "validation" for r in v) == 16
    odd = spark.createDataFrame([(f"p{i}", 0 if i < 13 else 1) for i in range(15)], "path string, label int")
    t = [r for r in datasets.stratified_split(odd, 0.2, 42).collect() if r.subset == "test"]
    assert len(t) == 3 and sum(r.label == 0 for r in t) in (2, 3)


def test_shuffled_batches(spark):
    clips = spark.createDataFrame([(f"p{i}",) for i in range(19)], "path string")
    rows = datasets.shuffled_batches(clips, 8, 42, 3).collect()
    for e in (1, 2, 3):
        ep = [r for r in rows if r.epoch == e]
        assert sorted(r.path for r in ep) == sorted(f"p{i}" for i in range(19))
        sizes = {}
        for r in ep:
            sizes[r.batch] = sizes.get(r.batch, 0) + 1
        assert sizes == {0: 8, 1: 8, 2: 3}
    order = {e: [r.path for r in sorted([r for r in rows if r.epoch == e], key=lambda r: (r.batch, r.pos))] for e in (1, 2)}
    assert order[1] != order[2]


def test_encode_labels_sorted_names(spark):
    listed = spark.createDataFrame([("a", "NonFight"), ("b", "Fight"), ("c", "fight")], "path string, class_name string")
    got = {r.path: (r.label, list(r.one_hot)) for r in datasets.encode_labels(listed, None).collect()}
    assert got == {"b": (0, [1, 0, 0]), "a": (1, [0, 1, 0]), "c": (2, [0, 0, 1])}
    given = {r.path: r.label for r in datasets.encode_labels(listed).collect()}
    assert given == {"a": 0, "b": 1, "c": None}


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(0, 1000))
def test_stratified_split_counts_for_any_mix(spark, labels, seed):
    import math
    clips = spark.createDataFrame([(f"p{i:03d}", y) for i, y in enumerate(labels)], "path string, label int")
    rows = datasets.stratified_split(clips, 0.2, seed).collect()
    n = len(labels)
    test = [r for r in rows if r.subset == "test"]
    assert len(rows) == n and len(test) == math.ceil(0.2 * n - 1e-9)
    total = len(test)
    for c in set(labels):
        share = total * labels.count(c) / n
        got = sum(1 for r in test if r.label == c)
        assert math.floor(share) <= got <= math.ceil(share)
    again = {r.path for r in datasets.stratified_split(clips, 0.2, seed).collect() if r.subset == "test"}
    assert again == {r.path for r in test}
