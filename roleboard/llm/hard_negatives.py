"""Hard negatives for contrastive training: vectors of other labels that score almost as high as a positive.

Scores are inner products of vectors in whole numbers, so that results are exact.
The anchors of a block are joined by a minimum spanning tree. A candidate's score
at a child anchor can differ from that at its parent by no more than the edge's
length times the candidate's norm. Only candidates whose bounds reach into the
window that counts are scored again, and the bounds pass on down the tree. It
saves most where anchors lie close together; where they are all far apart, all
candidates are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roleboard.llm.store import keep
from roleboard.llm.vector_cells import finite, in_cells, matrix, n_blocks
from roleboard.sources.tables import read_table

SCALE = 256
#: Squared norm up to which inner products are exact in doubles.
LONGEST = 2.0**52
CANDIDATE_BLOCK = 16_384
ANCHOR_BLOCK = 256


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Each point with its parent and the distance to it, parents first; the first point's parent is -1."""
    norms = (points**2).sum(axis=1)
    nearest, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    left, here = np.ones(len(points), dtype=bool), 0
    while True:
        yield here, int(parent[here]), float(nearest[here])
        left[here] = False
        if not left.any():
            return
        away = np.sqrt(np.maximum(norms + norms[here] - 2 * (points @ points[here]), 0))
        closer = left & (away < nearest)
        nearest[closer], parent[closer] = away[closer], here
        here = int(np.argmin(np.where(left, nearest, np.inf)))


class Candidates:
    """A block of candidates, and bounds of their scores at each anchor of a tree."""

    def __init__(self, table: pa.Table, size: int):
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.vectors = matrix(table["vector"], size)
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))

    def along(self, anchors: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]):
        """Yields each anchor with the candidates that ``wanted`` picks by their bounds, and their true scores."""
        tree = list(spanning_tree(anchors))
        children = np.bincount([parent + 1 for _, parent, _ in tree], minlength=len(tree) + 1)
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for here, parent, edge in tree:
            if parent < 0:
                low = high = self.vectors @ anchors[here]
            else:
                slack = edge * (1 + 1e-9) * self.norms + 1
                low, high = bounds[parent][0] - slack, bounds[parent][1] + slack
                children[parent + 1] -= 1
                if not children[parent + 1]:
                    del bounds[parent]
            rows = np.flatnonzero(wanted(here, low, high))
            if parent >= 0 and 4 * len(rows) > len(low):  # scoring all is quicker than picking so many
                low = high = self.vectors @ anchors[here]
            elif parent >= 0:
                low[rows] = high[rows] = self.vectors.take(rows, axis=0) @ anchors[here]
            if children[here + 1]:
                bounds[here] = low, high
            yield here, rows, low[rows].astype(np.int64)

    def first(self, rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` highest scores, ties by smaller id."""
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def positives_of(k: int, size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best candidates with the label of each anchor."""

    def find(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if candidates.num_rows and anchors.num_rows:
            block, ids, labels = Candidates(candidates, size), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()

            def wanted(here: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (block.labels == labels[here]) & (block.ids != ids[here])
                surely = low[same]
                return same & (high >= np.partition(surely, -k)[-k]) if len(surely) > k else same

            for here, rows, scores in block.along(matrix(anchors["vector"], size), wanted):
                best, score = block.first(rows, scores, k)
                found.append((np.full(len(best), ids[here]), best, score))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)), strict=True)))

    return find


def negatives_of(k: int, size: int, lowest: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best candidates of other labels that score between ``lowest`` percent of a positive and the positive."""

    def find(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        if candidates.num_rows and anchors.num_rows:
            block, ids, labels = Candidates(candidates, size), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            positives = [[(p["positive_id"], p["positive_score"]) for p in each] for each in anchors["positives"].to_pylist()]
            # The window of a negative score is empty.
            windows = [[(i, top, -(-lowest * top // 100)) for i, top in each if top >= 0] for each in positives]

            def wanted(here: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                if not windows[here]:
                    return np.zeros(len(low), dtype=bool)
                reach = (high >= min(w[2] for w in windows[here])) & (low <= max(w[1] for w in windows[here]))
                return reach & (block.labels != labels[here])

            for here, rows, scores in block.along(matrix(anchors["vector"], size), wanted):
                for positive, top, bottom in windows[here]:
                    inside = (scores >= bottom) & (scores <= top)
                    best, score = block.first(rows[inside], scores[inside], k)
                    same = [np.full(len(best), x, np.int64) for x in (ids[here], positive, top)]
                    found.append((*same, best, score))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)), strict=True)))

    return find


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = 80, scale: int = SCALE
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives just below the positive.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Components
    become floor(scale * x), a score is an inner product, higher scores come first and
    ties go to the smaller vec_id. An anchor's positives are its ``positives`` best other
    rows with its label; its negatives have another label and score at least ``lowest``
    percent of the positive and no more than it. Returns (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score); a pair without negatives has no rows.

    Rows without vec_id or label, vectors that are null or hold null or non-finite
    components, and those too long for exact scores (norm over 2**26 when scaled) take no
    part. Of rows that share a vec_id the one with the smallest label, then vector, counts.
    Shorter vectors count as ending in zeros. An empty table gives no rows.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding"))).select(
        "vec_id", F.col("label").cast("long").alias("label"), scaled.alias("vector"), is_anchor.alias("leads"))
    short = whole.where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) <= LONGEST)
    one = short.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "leads")).alias("row")).select("vec_id", "row.*")
    rows = keep(one, "vectors")
    n, n_anchors, size = rows.agg(F.count("*"), F.count_if("leads"), F.max(F.size("vector"))).first()
    # Equal vectors score equally, so only the smallest ids among them can come first.
    copies = Window.partitionBy("label", "vector").orderBy("vec_id")
    candidates = rows.select("vec_id", "label", "vector", F.row_number().over(copies).alias("copy")).where(
        F.col("copy") <= max(positives + 1, negatives)).drop("copy")
    anchors = rows.where("leads").select("vec_id", "label", "vector")
    across = n_blocks(n, CANDIDATE_BLOCK, vectors.sparkSession.sparkContext.defaultParallelism)
    down = n_blocks(n_anchors, ANCHOR_BLOCK)

    def best(found: DataFrame, keys: list[str], side: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{side}_score"), f"{side}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    same = in_cells(candidates, anchors, across, down).applyInArrow(
        positives_of(positives, size or 1), "anchor_id long, positive_id long, positive_score long")
    chosen = best(same, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    led = keep(anchors.join(chosen, "vec_id"), "positives")
    other = in_cells(candidates, led, across, down).applyInArrow(
        negatives_of(negatives, size or 1, lowest),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best(other, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh one has its label moved on by one of ten."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(read_table(spark, data_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)
