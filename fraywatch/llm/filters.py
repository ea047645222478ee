"""How five text filters interact: what each removes, alone and in any order.

The filters, by letter: ``A`` too few words, ``B`` too many repeated words, ``C`` too many capitals, ``D`` markup
characters, ``E`` a repeat of a document with a smaller id.  A document fails some set of them, its *mask*.  Whatever
the order in which the filters run, all results are sums over masks, so each document is judged once and only counts
per mask are combined.

``E`` needs equal texts to meet.  A counting Bloom sketch goes first: every text counts into two cells, the counts of all
tasks are added, and a text with a cell that nobody else used is unique for certain.  Only the others are
shuffled and compared as full texts, with one row per text and task.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraywatch.llm.tables import likely_in, with_text_columns
from fraywatch.llm.text import CASED, Pack, prefix_hash, range_hash, word_bounds
from fraywatch.session import stored

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKUP = "#$%&*|"
_LINE_TEXTS = 4  # texts for each line of 64 cells, so an eighth of the cells are in use
_IS_MARKUP = np.isin(np.arange(256), list(MARKUP.encode()))


def with_failures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``failed``, a bit for each of the filters A to D that the whole text fails (1, 2, 4, 8).  Null counts as empty."""

    def judge(pack: Pack) -> tuple:
        folded, starts, ends = word_bounds(pack, CASED)
        first = np.searchsorted(starts, pack.offsets)
        words = np.diff(first)
        text_of = np.repeat(np.arange(len(pack)), words)
        hashes = range_hash(prefix_hash(folded), starts, ends)
        order = np.lexsort((hashes, text_of))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text_of[1:] != text_of[:-1])
        distinct = np.bincount(text_of[new], minlength=len(pack))
        count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[pack.offsets])
        capitals = count((pack.data >= 65) & (pack.data <= 90))
        points = count((pack.data & 0xC0) != 0x80)
        return ((words < MIN_WORDS) + 2 * (100 * distinct < MIN_DISTINCT_PERCENT * words)
                + 4 * (100 * capitals > MAX_CAPITALS_PERCENT * points) + 8 * (count(_IS_MARKUP[pack.data]) > 0),)

    return with_text_columns(docs, text, "failed int", judge)


def possible_repeats(prints: DataFrame) -> DataFrame:
    """Rows of ``prints`` whose text may occur twice, by a counting Bloom sketch over their 64-bit ``print``.

    No repeated text is missing; about 2 % of the unique ones remain.  A text's two cells lie in one line of 64, so one join
    checks both.  Tasks add up their own counts before the shuffle, so a very frequent text costs no more than others.
    """
    lines = prints.count() // _LINE_TEXTS + 1
    spread = F.xxhash64("print")
    one = F.pmod(spread, F.lit(64))
    two = F.pmod(one + 1 + F.pmod(F.shiftrightunsigned(spread, 6), F.lit(63)), F.lit(64))  # another cell than the first
    marked = prints.withColumns({"line": F.pmod("print", F.lit(lines)), "one": one.cast("int"), "two": two.cast("int")})
    used = marked.select("line", F.explode(F.array("one", "two")).alias("cell")).groupBy("line", "cell").count()
    sketch = used.filter("count > 1").groupBy("line").agg(F.expr("bit_or(shiftleft(1L, cell))").alias("again"))
    found = marked.join(stored(sketch, "repeat-sketch"), "line")
    return found.filter("(shiftright(again, one) & shiftright(again, two) & 1) = 1").select(prints.columns)


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source", doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``part``, ``failed``, ``n``, ``good`` and ``toxic``: documents by the set of filters they fail (``E`` counts 16).

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  Null texts count as empty and so equal each other, null parts as
    the empty string.  A row without an id repeats nothing and has no label; of repeated ids none is smaller.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    judged = stored(with_failures(docs.withColumn("print", F.xxhash64("text"))).drop("text"), "filter-failures")
    prints = judged.filter("doc_id IS NOT NULL").select("doc_id", "print")
    possible = stored(possible_repeats(prints).distinct(), "possible-repeats")
    texts = likely_in(docs.select("doc_id", "text"), possible, "doc_id")
    firsts = texts.groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.xxhash64("text").alias("print"))
    repeats = possible.join(firsts, ["doc_id", "print"], "left_anti").withColumn("repeat", F.lit(16))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = judged.join(repeats, ["doc_id", "print"], "left").join(marks, "doc_id", "left")
    mask = F.col("failed") + F.coalesce("repeat", F.lit(0))
    return rows.groupBy("part", mask.alias("failed")).agg(F.count("*").alias("n"), *(
        F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")))


def audit(docs: DataFrame, labels: DataFrame, part: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What each filter does in each of the 120 orders, for every ``part`` of ``docs``: one row per order and step.

    ``kept``, ``removed``, ``redundant`` (fails, but was removed before), ``unique_fails`` (fails this filter only),
    ``good_lost``, ``toxic_lost`` and ``shapley``, the number removed by the filter summed over all orders.  An empty table has no
    part and gives no row.  See ``failure_counts`` for nulls and repeated ids.
    """
    masks = F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("masks")  # at most 32 for each part
    parts = stored(failure_counts(docs, labels, part, doc_id, text).groupBy("part").agg(masks), "filter-masks")
    orders = ["".join(p) for p in permutations(FILTERS)]
    rows = parts.select("part", "masks", F.explode(F.lit(orders)).alias("filter_order"))
    rows = rows.withColumn("bits", F.expr(f"transform(sequence(1, {len(FILTERS)}), i -> "
                                          f"shiftleft(1, instr('{FILTERS}', substring(filter_order, i, 1)) - 1))"))
    rows = rows.select("*", F.posexplode("bits").alias("before", "own"))
    rows = rows.withColumn("earlier", F.expr("aggregate(slice(bits, 1, before), 0, (a, b) -> a + b)"))

    def total(value: str, condition: str) -> Column:
        return F.expr(f"aggregate(masks, 0L, (sum, m) -> sum + IF({condition}, m.{value}, 0L))")

    removed = "m.failed & own <> 0 AND m.failed & earlier = 0"
    orders_first = f"{len(orders)} DIV bit_count(m.failed)"  # in how many orders this filter meets the document first
    return rows.select(
        "part", "filter_order", (F.col("before") + 1).alias("step"),
        total("n", "m.failed & (own | earlier) = 0").alias("kept"), total("n", removed).alias("removed"),
        total("n", "m.failed & own <> 0 AND m.failed & earlier <> 0").alias("redundant"),
        total("n", "m.failed = own").alias("unique_fails"),
        total("good", removed).alias("good_lost"), total("toxic", removed).alias("toxic_lost"),
        F.expr(f"aggregate(masks, 0L, (sum, m) -> sum + IF(m.failed & own <> 0, m.n * ({orders_first}), 0L))").alias("shapley"))
