"""The filter audit against a run of every order, document by document.  All rows are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from fraywatch.llm import filters

DOCS = "doc_id long, text string, source string, failed int, part string, print string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6)))
    long = lambda n, pool: " ".join(rng.choices(pool, k=n))
    texts = []
    for i in range(300):
        pool = [word() for _ in range(rng.choice([30, 2000]))]
        t = long(rng.choice([3, 199, 200, 450]), pool)
        t = t.upper() if i % 7 == 0 else t
        texts.append(t + (" a|b" if i % 5 == 0 else ""))
    texts += ["copy me " * 80] * 150 + texts[:40] + [None, "", " ", None, "", "A" * 3 + "b" * 147, "A" * 3 + "b" * 146, "x " * 100_000]
    return [(i, t, rng.choice(["a", "b", None, ""])) for i, t in enumerate(texts)]


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {k for k, bad in {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                             "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text)}.items() if bad}


def test_audit_equals_running_every_order(spark, rows):
    labels = [(i, i % 3 == 0, i % 4 == 0) for i, _, _ in rows if i % 5]
    seen, docs = set(), []
    for i, text, source in rows:
        fails = failed(text or "") | ({"E"} if (text or "") in seen else set())
        seen.add(text or "")
        docs.append((source or "", fails, i % 5 and i % 3 == 0, i % 5 and i % 4 == 0))
    want, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {d[0] for d in docs}:
            left = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[1]]
                all_failing = sum(f in d[1] for d in docs if d[0] == part)
                left = [d for d in left if f not in d[1]]
                shapley[part, f] += len(out)
                want[part, order, step] = (len(left), len(out), all_failing - len(out), sum(d[0] == part and d[1] == {f} for d in docs),
                                           sum(bool(d[2]) for d in out), sum(bool(d[3]) for d in out))
    df = spark.createDataFrame([(i, t, s, 9, "clash", "clash") for i, t, s in rows], DOCS).repartition(5)
    marks = spark.createDataFrame([(i, int(q), int(t)) for i, q, t in labels], "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filters.audit(df, marks).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_sketch_keeps_every_repeat_and_clears_most_others(spark):
    prints = spark.range(20_000).select(F.col("id").alias("doc_id"), F.xxhash64(F.when(F.col("id") < 18_000, F.col("id")).otherwise(
        F.col("id") % 700)).alias("print"))
    left = {r["doc_id"] for r in filters.possible_repeats(prints).collect()}
    assert left >= set(range(18_000, 20_000)) | {i % 700 for i in range(18_000, 20_000)} and len(left) < 3_500


def test_rows_without_id_and_repeated_ids(spark):
    df = spark.createDataFrame([(None, "x", "s"), (None, "x", "s"), (4, "x", "s"), (4, "x", "s"), (5, "x", "s")],
                               "doc_id long, text string, source string")
    labels = spark.createDataFrame([(4, 1, None), (4, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r["failed"], r["n"], r["good"], r["toxic"]) for r in filters.failure_counts(df, labels).collect()}
    assert got == {(1, 4, 2, 2), (17, 1, 0, 0)}
    assert filters.audit(df.limit(0), labels).count() == 0
