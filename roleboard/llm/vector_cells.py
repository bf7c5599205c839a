"""Two tables of vectors met block by block, so that a task's memory is bounded whatever their sizes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks get smaller than asked for while cores would be idle, but not below this.
LEAST_BLOCK = 2_048


def finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    each = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(each, F.lit(False))


def matrix(vectors: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def n_blocks(rows: int, most: int, cores: int = 1) -> int:
    """How many blocks of at most about ``most`` rows a table has."""
    return max(1, math.ceil(rows / most), min(cores, rows // LEAST_BLOCK))


def in_cells(candidates: DataFrame, queries: DataFrame, across: int, down: int):
    """Candidates and queries by cell, ready for ``applyInArrow``: each block of one meets each block of the other.

    Both tables need a vec_id, which deals their rows evenly to ``across`` and ``down`` blocks.
    """

    def deal(rows: DataFrame, own: int, others: int, cell: str):
        rows = rows.withColumn("_own", F.pmod(F.xxhash64("vec_id"), F.lit(own)))
        rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return rows.withColumn("cell", F.expr(cell)).drop("_own", "_other").groupBy("cell")

    return deal(candidates, across, down, f"_own * {down} + _other").cogroup(
        deal(queries, down, across, f"_other * {down} + _own"))
