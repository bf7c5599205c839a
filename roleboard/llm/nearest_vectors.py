"""Nearest vectors by inner product, found by counting collisions on random lines.

Every vector is projected on a few dozen random lines, and each block of
candidates keeps its projections sorted, one array per line. A query opens a
window around its own projection on every line. A candidate that lies in
enough of these windows is verified with its true inner product. Widening the
windows is a virtual rehash: nothing is hashed again, the windows only take in
the next entries of the sorted arrays. It ends when the k-th best candidate so
far is closer than the radius that the windows stand for, so the share of true
neighbours that is missed follows from the threshold, not from the table size.

Queries meet candidates in cells, a block of one by a block of the other, so a
task's memory is bounded whatever the sizes of the two tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roleboard.llm.store import keep
from roleboard.llm.vector_cells import finite, in_cells, matrix, n_blocks
from roleboard.sources.tables import read_table

LINES = 48
#: Half a window's width, in units of the radius that it stands for.
WIDTH = 0.9
#: A candidate at the radius itself lies in enough windows with this probability, nearer ones more often.
FOUND = 0.93
GROWTH = 1.15
#: Positions in a block are kept in 16 bits.
CANDIDATE_BLOCK = 32_768
QUERY_BLOCK = 8_192


def needed_collisions(lines: int = LINES, width: float = WIDTH, found: float = FOUND) -> int:
    """The most windows that a candidate at the radius lies in with probability ``found``."""
    p = math.erf(width / math.sqrt(2))
    below, k = 0.0, 0
    while True:
        below += math.comb(lines, k) * p**k * (1 - p) ** (lines - k)
        if below > 1 - found:
            return k
        k += 1


class SortedLines:
    """One block of candidates, sorted along each random line."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int = LINES):
        norms = (vectors**2).sum(axis=1)
        self.longest = math.sqrt(norms.max())
        self.ids, self.vectors = ids, vectors
        self.unit = vectors / self.longest
        self.rough = self.unit.astype(np.float32)
        # One more component makes all candidates equally long: then the largest inner product is the smallest distance.
        level = np.sqrt(np.maximum(0, 1 - norms / self.longest**2))
        self.directions = np.random.default_rng(20240501).standard_normal((vectors.shape[1] + 1, lines))
        at = (self.unit @ self.directions[:-1] + level[:, None] * self.directions[-1]).T
        order = np.argsort(at, axis=1)
        self.sorted = np.take_along_axis(at, order, axis=1)
        self.order = order.astype(np.uint16)
        self.opened = np.empty(order.size, dtype=np.int64)

    def first_radius(self, query: np.ndarray, k: int) -> float:
        """The distance within which about ``k`` candidates should lie, guessed from a few of them."""
        few = self.unit[:256] @ query
        guess = few.mean() + NormalDist().inv_cdf(1 - min(0.5, k / len(self.ids))) * few.std()
        return math.sqrt(max(2 - 2 * guess, 1e-3))

    def search(self, query: np.ndarray, own: int, k: int, needed: int, width: float = WIDTH) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best candidates found, without the id ``own``."""
        unit = query / math.sqrt(query @ query)
        here, rough = unit @ self.directions[:-1], unit.astype(np.float32)
        radius = self.first_radius(unit, k)
        counts, waiting = np.zeros(len(self.ids), dtype=np.int64), self.ids != own
        low = high = [s.searchsorted(x) for s, x in zip(self.sorted, here, strict=True)]
        rows, near = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32)
        while True:
            reach = radius * width
            left = [s.searchsorted(x) for s, x in zip(self.sorted, here - reach, strict=True)]
            right = [s.searchsorted(x, side="right") for s, x in zip(self.sorted, here + reach, strict=True)]
            wider = [o[i:j] for o, i, j in zip(self.order, left, low, strict=True)]
            wider += [o[i:j] for o, i, j in zip(self.order, high, right, strict=True)]
            low, high = left, right
            opened = self.opened[: sum(map(len, wider))]
            np.concatenate(wider, out=opened)
            counts += np.bincount(opened, minlength=len(counts))
            new = np.flatnonzero((counts >= needed) & waiting)
            waiting[new] = False
            rows = np.concatenate([rows, new])
            near = np.concatenate([near, self.rough.take(new, axis=0) @ rough])
            worst = float(np.partition(near, -k)[-k]) if len(near) >= k else -math.inf
            kth = math.sqrt(max(2 - 2 * worst, 0.0))
            if kth <= radius or not waiting.any():
                break
            radius = min(radius * GROWTH, max(kth, radius * 1.001))
        rows = rows[near >= worst - 1e-5]  # single precision only sorts out the clear cases
        # Summed component by component, so that equal vectors have equal scores.
        scores = np.ascontiguousarray((self.vectors[rows] * query).T).sum(axis=0)
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[first]], scores[first]


def search_cell(k: int, size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The search of one block of queries in one block of candidates."""
    needed = needed_collisions()

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        query_ids, ids, scores = [], [], []
        if candidates.num_rows and queries.num_rows:
            block = SortedLines(candidates["vec_id"].to_numpy(), matrix(candidates["embedding"], size))
            for own, query in zip(queries["vec_id"].to_numpy(), matrix(queries["embedding"], size), strict=True):
                found, score = block.search(query, own, k, needed)
                query_ids.append(np.full(len(found), own))
                ids.append(found)
                scores.append(score)
        return pa.table({
            "query_id": np.concatenate([np.zeros(0, np.int64), *query_ids]),
            "vec_id": np.concatenate([np.zeros(0, np.int64), *ids]),
            "score": np.concatenate([np.zeros(0), *scores]),
        })

    return search


def find_nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding; other columns are ignored. Returns
    (query_id, rank, vec_id, score), nearest first, ties to the smaller vec_id;
    fewer than ``k`` rows where there are fewer candidates, and no rows for an
    empty table. Rows without a vec_id, and vectors that are null, zero or hold
    null or non-finite components, take no part. Of rows that share a vec_id the
    one with the smallest vector counts. Shorter vectors count as ending in zeros.
    """
    double = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
    some = F.exists("embedding", lambda x: x != 0)
    one = double.where(F.col("vec_id").isNotNull() & finite(F.col("embedding")) & some).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"), F.max("asks").alias("asks"))
    rows = keep(one, "vectors")
    n, n_queries, size = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("embedding"))).first()
    # Of equal vectors only the first k can be among the nearest, and one more as a query leaves itself out.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = rows.select("vec_id", "embedding", F.row_number().over(copies).alias("copy")).where(
        F.col("copy") <= k + 1).drop("copy")
    across = n_blocks(n, CANDIDATE_BLOCK, vectors.sparkSession.sparkContext.defaultParallelism)
    found = in_cells(candidates, rows.where("asks").drop("asks"), across, n_blocks(n_queries, QUERY_BLOCK)).applyInArrow(
        search_cell(k, size or 1), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched in the whole table."""
    return find_nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
