"""The source mix against targets worked out here.  All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraywatch.llm import mixing


def targets(sizes):
    """Water-filling: raise one level until the shares use up all words, no source above three times its own."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    low, high = 0.0, 4.0 * sum(sizes.values())
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(level * weight[s], 3 * sizes[s]) for s in sizes) < sum(sizes.values()):
            low = level
        else:
            high = level
    return {s: min(level * weight[s], 3 * sizes[s]) for s in sizes}


def test_words_taken_meet_the_targets_beside_a_very_long_text(spark):
    rng = random.Random(2)
    rows = [(i, rng.randrange(0, 60), rng.choice(["a", "a", "a", "é", None, ""])) for i in range(6000)]
    rows += [(6000, 50_000, "long")] + [(6001 + i, rng.randrange(1, 60), "long") for i in range(999)]
    rows += [(7001 + i, rng.randrange(100, 9000), "few") for i in range(15)] + [(8000, 0, "none"), (8000, 0, "none")]
    df = spark.createDataFrame([(i, "w " * n, s, 1, 1) for i, n, s in rows],
                               "doc_id long, text string, source string, rows int, _text int").repartition(6)
    out = mixing.mix(mixing.with_sizes(df)).collect()
    assert sorted(r["doc_id"] for r in out) == sorted(r[0] for r in rows)
    own = {s: sum(n for _, n, x in rows if x == s) for s in {r[2] for r in rows}}
    for source, target in targets(own).items():
        mine = [r for r in out if r["source"] == source]
        assert all(0 <= r["copies"] <= 3 and r["source_size"] == own[source] for r in mine)
        assert mine[0]["target"] == pytest.approx(target, rel=1e-6)
        assert sum(r["copies"] * r["size"] for r in mine) == pytest.approx(target, rel=0.01)


def test_every_document_can_be_taken(spark):
    taken = np.zeros(40)
    for seed in range(60):
        taken += mixing.take(np.arange(100, 140), 0.4 * 4780, random.Random(seed))
    assert (taken > 8).all() and (taken < 42).all()  # about 24 of 60 times each


def test_sizes_are_words_of_whole_texts(spark):
    df = spark.createDataFrame([(1, " a\tb\nc "), (2, None), (3, ""), (4, "x" * 100 + " y" * 300_000)], "doc_id long, text string")
    assert {r["doc_id"]: r["size"] for r in mixing.with_sizes(df).collect()} == {1: 3, 2: 0, 3: 0, 4: 300_001}
    assert mixing.with_sizes(df.select("*", F.lit("x").alias("_text"))).columns[-1] == "size"
