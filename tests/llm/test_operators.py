"""Text operators against brute-force versions and exact round trips.  All rows are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from math import exp, lgamma, log, log10, pi

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraywatch.llm import language, leaks, mixing, near_duplicates, neighbours, quality, repeats, scoring, tokens, warc
from fraywatch.llm.tables import likely_in
from fraywatch.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n, pool=400):
    return " ".join(f"w{rng.randrange(pool)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Unique texts, exact and near copies, shared passages, and odd rows: null, empty, blank, tiny, very long."""
    rng = random.Random(1)
    rows = [_words(rng, rng.randrange(20, 120)) for _ in range(40)]
    passage = _words(rng, 30)
    rows += rows[:5]
    rows += [re.sub(r"^\w+", "changed", rows[i]) for i in range(5, 12)]
    rows += [_words(rng, 15) + " " + passage + " " + _words(rng, 15) for _ in range(4)]
    rows += [None, "", " \n\t", "Éa", "one two", "a" * 300, "a" * 200, _words(rng, 20_000), "x y  z   <|endoftext|> é è"]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}" if i % 7 else None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicate_groups(docs, texts, empty):
    sets, parent = [_shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = parent[i], parent[j]
                parent = [min(a, b) if p in (a, b) else p for p in parent]
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), parent[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_tile_members_over_any_batches_and_tasks(spark):
    rng = random.Random(4)
    rows = [(rng.choice([7, rng.randrange(200)]), i, 9, i % 3) for i in range(400)]
    holders = Counter(r[0] for r in rows)
    heads = {k: min(r[1] for r in rows if r[0] == k) for k in holders}
    keys = spark.createDataFrame(rows, "key long, doc long, n long, place int").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = [tuple(r) for r in near_duplicates.tile_members(keys).filter("doc > head").collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(got) == sorted((*r, heads[r[0]]) for r in rows if r[1] > heads[r[0]])


def test_filter_before_a_join_loses_no_match(spark):
    ids = spark.range(0, 3000, 3).withColumnRenamed("id", "doc")
    rows = spark.range(-500, 3000).select(F.col("id").alias("doc"), F.lit("x").alias("text"))
    got = {r["doc"] for r in likely_in(rows, ids, "doc").collect()}
    assert got >= set(range(0, 3000, 3)) and len(got) < 1100
    assert likely_in(rows, ids.limit(0), "doc").count() == 0


def test_repeated_strings_are_removed(docs, texts, empty):
    first, want = {}, {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if first.setdefault(data[s:s + 50], i) < i:
                gone[s:s + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeats.without_repeats(docs).collect()} == want
    assert repeats.without_repeats(empty).count() == 0


def test_benchmark_phrases_are_found_and_cut(spark, docs, texts):
    inside = texts[3].split()
    items = [(0, " ".join(inside[4:18])), (1, "one, TWO"), (2, None), (3, "no such phrase in any text"), (None, texts[4])]
    found = leaks.find_leaks(docs, leaks.store_phrases(spark.createDataFrame(items, "item_id long, text string")),
                             cleaned="rest")
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows[3]["items"] == [0] and rows[3]["n_hit"] == 14
    assert rows[3]["rest"].split() == inside[:4] + inside[18:]
    assert [i for i, r in rows.items() if r["items"] == [1]] == [texts.index("one two")]
    assert rows[4]["items"] == [] and rows[4]["n_hit"] == rows[4]["n_words"]
    assert rows[texts.index(None)]["n_words"] == 0
    assert leaks.find_leaks(docs, []).agg(F.sum("n_hit")).first()[0] == 0


def test_archives_round_trip(spark):
    big = "é" * 600
    pages = [(1, "http://a", big), (2, "http://b", big), (3, None, None), (4, "u", "small"), (5, "u", "small"), (2, "http://b", big),
             (None, "u", "x" * 2000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_warc(df, work_dir(spark, "test"), shard_bytes=1500, file_bytes=200)
    rows = warc.read_warc(spark, manifest).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"], r["payload_bytes"]) for r in rows if r["page_id"] != 2) == [
        (0, "response", None, 2000), (1, "revisit", 2, 1200), (3, "response", None, 0), (4, "response", None, 5), (5, "response", None, 5)]
    assert sorted(r["record_type"] for r in rows if r["page_id"] == 2) == ["response", "revisit"]
    assert {r["payload"].decode() for r in rows if r["page_id"] == 2 and r["payload"]} == {big}
    again = warc.write_warc(df.repartition(5), work_dir(spark, "test"), shard_bytes=1500, file_bytes=200)
    assert [m["bytes"] for m in again] == [m["bytes"] for m in manifest]


def test_archives_of_moderate_tables_spread_over_files(spark):
    pages = spark.range(12).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.expr(
        "repeat(CAST(id % 10 AS STRING), 12000000 + CAST(id AS INT))").alias("html"))
    manifest = warc.write_warc(pages, work_dir(spark, "test"))
    assert len(manifest) > 1
    assert warc.read_warc(spark, manifest, payloads=False).count() == 12


def test_borders_in_elias_fano_code():
    for values in ([0], [0, 0, 5, 5, 900, 100_000], list(range(0, 40_000, 7))):
        code = tokens.EliasFano.encode(np.array(values))
        assert code.decode().tolist() == values
        assert [code.select(i) for i in range(0, len(values), 97)] == values[::97]


def test_token_files_hold_the_tokenizer_s_ids(spark, docs, texts):
    from fraywatch.llm.queries import tokenizer_json
    from tokenizers import Tokenizer
    text, start = tokenizer_json(), 0
    plain = Tokenizer.from_str(text)
    manifest = tokens.write_tokens(docs, work_dir(spark, "test"), text, 2, shard_bytes=20_000)
    assert len({m["shard"] for m in manifest}) > 1
    for r, t in zip(tokens.read_tokens(spark, manifest).orderBy("doc_id").collect(), texts, strict=True):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == plain.encode(t or "", add_special_tokens=False).ids + [2] and r["start"] == start
        start += len(ids)


def test_mix_meets_its_targets(spark, empty):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 60), None, ["a", "b", "c", None][min(3, i % 9)], 0) for i in range(6000)]
    sized = mixing.with_sizes(spark.createDataFrame(rows, DOCS))
    out = mixing.mix(sized).withColumn("taken", F.col("size") * F.col("copies"))
    for r in out.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                       F.first("source_size").alias("size")).collect():
        assert r["target"] <= 3 * r["size"] and abs(r["taken"] / r["target"] - 1) < 0.02
    key = lambda df: sorted((r["doc_id"], r["copies"]) for r in df.collect())
    assert key(out) == key(mixing.mix(sized.repartition(11)))
    assert mixing.mix(mixing.with_sizes(empty)).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 8)).astype(np.float32)
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0, None] * 4), (1004, []), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {(r[0], r[1]): r[2] for r in neighbours.nearest(df, df.filter("vec_id % 50 = 0")).collect()}
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hit = 0
    for q in range(0, 900, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        hit += sum(got[q, k + 1] == j for k, j in enumerate(np.argsort(-near, kind="stable")[:5]))
    assert len(got) == 90 and hit >= 81
    assert [got[50, k] for k in range(1, 6)] == [51, 52, 53, 54, 55]
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def test_neighbours_beside_a_large_group_of_copies(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(30_000, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    graph = neighbours.fit_graph(unit, 75)
    assert len(np.unique(graph.centroids.round(9), axis=0)) == len(graph.centroids) > 60
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    # queries around the copies, whose own neighbours are no copies
    near = np.argsort(-(unit @ unit[0]), kind="stable")[10_000:10_200:4]
    asked = df.filter(F.col("vec_id").isin(near.tolist()))
    got = {(r[0], r[2]) for r in neighbours.nearest(df, asked).collect()}
    hit = 0
    for q in near.tolist():
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        hit += sum((q, int(j)) in got for j in np.argsort(-score, kind="stable")[:5])
    assert hit >= 0.95 * 5 * len(near)


def test_scores_count_all_training_words(docs, texts, empty):
    train = [i for i in range(len(texts)) if i % 4]
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["\n"]
    count = Counter(w for i in train for w in split(texts[i]))
    total, kinds = sum(count.values()), len(count)
    for r in scoring.score_texts(docs, F.col("doc_id") % 4 != 0).collect():
        w = split(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(x in count for x in w), total)
        assert r["base_score"] == pytest.approx(sum(log10((count[x] + 0.1) / (total + 0.1 * (kinds + 1))) for x in w))
        assert r["score"] < 0
    assert scoring.score_texts(empty, F.lit(True)).count() == 0


def test_scores_depend_on_the_order_of_words(spark):
    rng = random.Random(8)
    known = [_words(rng, 60) for _ in range(20)]
    rows = [(i, known[i % 20]) for i in range(100)]
    for i, t in enumerate(known):
        loose = t.split()
        rng.shuffle(loose)
        rows += [(100 + i, t), (200 + i, " ".join(loose))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in scoring.score_texts(df, F.col("doc_id") < 100).collect()}
    for i in range(20):
        assert got[100 + i]["base_score"] == pytest.approx(got[200 + i]["base_score"])
        assert got[100 + i]["score"] > got[200 + i]["score"] + 5


def test_scores_are_those_of_one_tree_over_all_texts(spark):
    texts = ["Ab  abc a", "abcab", "b\tca ab", None, "abc abd", "é a"]
    read = lambda t: "".join(w + " " for w in (t or "").lower().split()).encode() + b"\n"
    ones = Counter()
    bits = lambda s: [(bytes(scoring.DEPTH) + s[:i], (c + 256) >> (8 - b), c >> (7 - b) & 1) for i, c in enumerate(s) for b in range(8)]
    for t in texts[:4]:
        for past, node, bit in bits(read(t)):
            for d in range(scoring.DEPTH + 1):
                ones[past[len(past) - d:], node, bit] += 1
    children = {}
    for past, node, _ in ones:
        if past:
            children.setdefault((past[1:], node), set()).add(past)
    count = lambda past, node: (ones[past, node, 0], ones[past, node, 1])

    def own(past, node):
        a, b = count(past, node)
        return lgamma(a + 0.5) + lgamma(b + 0.5) - lgamma(a + b + 1) - log(pi)

    def tree(past, node):
        if len(past) == scoring.DEPTH:
            return own(past, node)
        return float(np.logaddexp(own(past, node), sum(tree(c, node) for c in children[past, node]))) - log(2)

    def chance(past, node, bit, d=0):
        here = past[len(past) - d:]
        n = count(here, node)
        p = (n[bit] + 0.5) / (sum(n) + 1)
        if d == scoring.DEPTH or not sum(count(past[len(past) - d - 1:], node)):
            return p
        w = exp(own(here, node) - log(2) - tree(here, node))
        return w * p + (1 - w) * chance(past, node, bit, d + 1)

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for r in scoring.score_texts(df, F.col("doc_id") < 4).collect():
        want = sum(log10(chance(*x)) for x in bits(read(texts[r["doc_id"]])))
        assert r["score"] == pytest.approx(want, rel=1e-5)


def test_classifiers_learn_and_take_odd_rows(spark, docs, empty):
    rng = random.Random(4)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ung", "ber", "ein"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(30)), k, None, 0)
            for i in range(400) for k in [["xx", "yy"][i % 2]]]
    train = spark.createDataFrame(rows[:300], DOCS)
    test = spark.createDataFrame(rows[300:], DOCS)
    found = language.identify(test, language.fit_languages(train))
    assert found.filter("lang_pred <> lang OR rejected").count() == 0
    labels = train.select("doc_id", (F.col("lang") == "xx").cast("int").alias("quality"))
    scored = quality.score_quality(test, quality.fit_quality(train, labels))
    assert scored.filter("(predicted = 1) <> (lang = 'xx')").count() == 0
    odd = language.identify(docs, language.fit_languages(train)).filter("text IS NULL OR trim(text) = ''")
    assert {(r["lang_pred"], r["score"], r["rejected"]) for r in odd.collect()} == {("und", 0.0, True)}
    assert language.identify(docs, language.fit_languages(empty)).filter("NOT rejected").count() == 0
    assert {r["score"] for r in quality.score_quality(docs, quality.fit_quality(empty, labels)).collect()} == {0.5}
