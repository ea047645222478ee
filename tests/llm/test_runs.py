"""Runs of repeated words against a direct search.  All texts are made up for the tests."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from fraywatch.llm import runs


def direct(w):
    found = set()
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            size = i + q - start
            part = w[start:start + size]
            if size >= max(6, 4 * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                found.add((start, size, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


PIECE = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.sampled_from([1, 1, 4, 5, 7]))


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECE, max_size=8))
def test_runs_of_any_sequence(pieces):
    words = [w for part, times in pieces for w in part * times]
    assert runs.find_runs(words) == direct(words)


def test_collapsed_texts(spark):
    rng = random.Random(9)
    part = lambda: " ".join(rng.choice(["a", "B", "b", "é", "longer"]) for _ in range(rng.randrange(1, 9)))
    texts = ["\n ".join([part(), *[part()] * rng.choice([1, 4, 6]), part()]) + rng.choice(["", " ", "\t"]) for _ in range(600)]
    texts += [None, "", " \n", "a", "a " * 6, "a" + " a" * 5, "A a " * 4, "x y " * 200_000, "a a a", "a a a", "no run here"]
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)],
                               "doc_id long, text string, runs string, _text int").repartition(4)
    rows = runs.collapse_runs(df).collect()
    assert len(rows) == len(texts)
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        want = direct(w) if len(w) < 1000 else [(0, len(w), 2)]
        assert [tuple(x) for x in r["runs"]] == want
        gone = {i for start, size, q in want for i in range(start + q, start + size)}
        assert r["collapsed"] == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert runs.collapse_runs(df.limit(0)).count() == 0
