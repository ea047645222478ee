"""Approximate nearest neighbours by cosine, over balanced posting lists.

The space is divided by centroids, and each vector is posted to its nearest one and to those that are hardly
further away, so vectors near a border are found from both sides.  A small graph over the centroids, held in
memory, finds the lists near a vector.  A query reads only lists whose distance is within a fixed ratio of its
nearest one.  Long lists are cut into tiles of bounded size, and so are the queries of a list, so no task
gets more than one tile of each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraywatch.session import stored

FIT_ROWS = 20_000
LIST_ROWS = 400
MAX_LISTS = 4096
POST_RATIO, POST_LISTS = 1.08, 4
READ_RATIO, READ_LISTS, READ_LEAST = 1.5, 40, 8
TILE_ROWS, TILE_QUERIES = 2000, 500
_NEAR, _FAR, _BEAM = 16, 8, 32


@dataclass
class CentroidGraph:
    """Unit centroids and, for each, its nearest neighbours and a few random ones that keep the graph connected."""

    centroids: np.ndarray
    links: np.ndarray

    def search(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest centroids found for each unit vector, and their distances, nearest first."""
        n, width = len(self.centroids), min(max(k, _BEAM), len(self.centroids))
        beam = np.tile(np.linspace(0, n - 1, width).astype(np.int64), (len(vectors), 1))
        near = vectors @ self.centroids[beam[0]].T
        done = np.zeros(beam.shape, bool)
        row = np.arange(len(vectors))[:, None]
        seen = np.zeros((len(vectors), n), bool)
        seen[row, beam] = True
        while not done.all():
            at = np.where(done, -np.inf, near).argmax(axis=1)
            live = np.flatnonzero(~done[row[:, 0], at])
            node = beam[live, at[live]]
            done[live, at[live]] = True
            more = self.links[node]
            score = np.einsum("qmd,qd->qm", self.centroids[more], vectors[live])
            score[seen[live[:, None], more]] = -np.inf
            seen[live[:, None], more] = True
            all_near = np.concatenate([near[live], score], 1)
            keep = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
            pick = np.arange(len(live))[:, None]
            beam[live] = np.concatenate([beam[live], more], 1)[pick, keep]
            done[live] = np.concatenate([done[live], np.zeros(more.shape, bool)], 1)[pick, keep] | ~np.isfinite(
                all_near[pick, keep])
            near[live] = all_near[pick, keep]
        order = np.argsort(-near, axis=1, kind="stable")[:, :k]
        return beam[row, order], np.sqrt(np.maximum(0, 2 - 2 * near[row, order]))

    def lists(self, vectors: np.ndarray, ratio: float, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and list of the ``least`` nearest lists and all within ``ratio`` of the nearest one, up to ``most``."""
        found, far = self.search(vectors, min(most, len(self.centroids)))
        row, column = np.nonzero((far <= ratio * far[:, :1] + 1e-9) | (np.arange(far.shape[1]) < least))
        return row, found[row, column]


def fit_graph(vectors: np.ndarray, lists: int, seed: int = 0, rounds: int = 8) -> CentroidGraph:
    """Centroids of ``vectors`` (unit rows) by k-means, linked into a graph.

    Copies count once, so however many there are, they get no more centroids than a single vector.
    """
    rng = np.random.default_rng(seed)
    vectors = np.unique(vectors.round(12), axis=0)
    centroids = vectors[rng.choice(len(vectors), min(lists, len(vectors)), replace=False)].copy()
    for _ in range(rounds):
        own = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in np.array_split(vectors, 1 + len(vectors) // 4096)])
        order = np.argsort(own, kind="stable")
        kinds, first = np.unique(own[order], return_index=True)
        centroids = np.add.reduceat(vectors[order], first, axis=0)  # those without a vector go
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    centroids = np.unique(centroids.round(12), axis=0)
    centroids = centroids[rng.permutation(len(centroids))]
    near = min(_NEAR, len(centroids))
    links = np.concatenate([np.argpartition(-(part @ centroids.T), near - 1, axis=1)[:, :near]
                            for part in np.array_split(centroids, 1 + len(centroids) // 1024)])
    return CentroidGraph(centroids, np.concatenate([links, rng.integers(0, len(centroids), (len(centroids), _FAR))], 1))


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable rows of a list column, and their vectors in double precision."""
    sizes = np.asarray(pc.fill_null(pc.list_value_length(column), -1))
    rows = np.flatnonzero(sizes == width)
    flat = pc.fill_null(column.take(pa.array(rows)).flatten().cast(pa.float64()), np.nan)
    vectors = np.asarray(flat).reshape(len(rows), width)
    good = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
    return rows[good], vectors[good]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large or small values stay finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors found for each query.

    ``score`` is the cosine in double precision; ties go to the smaller id, and a query never finds its own id.
    Rows without an id take no part, nor do vectors that are null, zero, of another length than most, or
    that hold a null or non-finite component.  The centroids come from at most about ``FIT_ROWS`` vectors;
    every vector is posted.  A query reads ``READ_LISTS`` lists at most.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v")).filter("id IS NOT NULL")
    asked = queries.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v")).filter("id IS NOT NULL")
    widths = rows.filter("size(v) > 0").groupBy(F.size("v").alias("w")).count().orderBy(F.desc("count"), "w").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if widths is None:  # no vector at all
        return spark.createDataFrame([], schema)
    width, total = widths
    sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * F.lit(total) < 1_000_000 * FIT_ROWS).toArrow()
    _, known = _matrix(sample.sort_by("id")["v"].combine_chunks(), width)
    if not len(known):
        known = np.eye(1, width)
    graph = spark.sparkContext.broadcast(fit_graph(_unit(known), min(MAX_LISTS, 1 + total // LIST_ROWS)))

    def posted(ratio, least, most):
        def task(batches):
            for batch in batches:
                at, found = _matrix(batch["v"], width)
                ids = np.asarray(batch["id"])[at]
                # of equal vectors only the smallest ids can be among the nearest
                order = np.arange(len(ids))
                if ratio == POST_RATIO and len(ids) > k + 1:
                    order = np.lexsort((ids, *found.T))
                    v = found[order]
                    equal = np.zeros(len(ids), np.int64)
                    equal[1:] = (v[1:] == v[:-1]).all(axis=1)
                    start = np.maximum.accumulate(np.where(equal == 0, np.arange(len(ids)), 0))
                    order = order[np.arange(len(ids)) - start <= k]
                for part in np.array_split(order, 1 + len(order) // 2000):
                    row, lists = graph.value.lists(_unit(found[part]), ratio, least, most) if len(part) else (part, part)
                    data = found[part][row]
                    packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * width), len(row), [None, pa.py_buffer(
                        np.ascontiguousarray(data))]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int64()), pa.array(ids[part][row], pa.int64()), packed],
                                                     ["list", "id", "v"])
        return task

    posts = stored(rows.mapInArrow(posted(POST_RATIO, 1, POST_LISTS), "list long, id long, v binary"), "posting-lists")
    reads = stored(asked.mapInArrow(posted(READ_RATIO, READ_LEAST, READ_LISTS), "list long, id long, v binary"), "list-reads")
    tiles = posts.groupBy("list").agg(F.ceil(F.count("*") / TILE_ROWS).alias("p")).join(
        reads.groupBy("list").agg(F.ceil(F.count("*") / TILE_QUERIES).alias("q")), "list")
    tiles = stored(tiles, "list-tiles")  # at most MAX_LISTS rows
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = posts.join(F.broadcast(tiles), "list").withColumn("p", F.pmod(F.xxhash64("id"), "p")).withColumn("q", every("q"))
    right = reads.join(F.broadcast(tiles), "list").withColumn("q", F.pmod(F.xxhash64("id"), "q")).withColumn("p", every("p"))

    def compare(posted_rows: pa.Table, read_rows: pa.Table) -> pa.Table:
        ids, wanted = (np.asarray(t["id"].combine_chunks()) for t in (posted_rows, read_rows))
        v, q = (np.frombuffer(b"".join(t["v"].to_pylist()), np.float64).reshape(-1, width) for t in (posted_rows, read_rows))
        if len(v) and len(q):
            v, q = _unit(v), _unit(q)
            near = q @ v.T
            near[wanted[:, None] == ids] = -np.inf
            least = np.partition(near, -min(k, len(v)), axis=1)[:, -min(k, len(v))]
            a, b = np.nonzero((near >= least[:, None] - 1e-9) & np.isfinite(near))
            score = np.einsum("ij,ij->i", q[a], v[b])
            order = np.lexsort((ids[b], -score, a))
            a, b, score = a[order], b[order], score[order]
            best = np.arange(len(a)) - np.searchsorted(a, a) < k
            return pa.table({"query_id": wanted[a[best]], "vec_id": ids[b[best]], "score": score[best]})
        return pa.table({"query_id": wanted[:0], "vec_id": ids[:0], "score": np.zeros(0)})

    found = left.groupBy("list", "p", "q").cogroup(right.groupBy("list", "p", "q")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
