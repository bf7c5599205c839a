"""Dealing documents into shards of nearly equal bytes by a histogram sort.

Documents are ordered by (hash of the text, doc_id): the order is random, and
copies of a text stay side by side. The boundaries between shards come from
exact counts, not from a sample: each round counts the bytes and rows below a
set of candidate keys over all partitions and refines the candidates around each
wanted boundary until it is within the tolerance. Only then do texts move, once.

Candidates first lie between different texts, so a group of copies is cut only
where it alone is larger than the tolerance. A shard is sorted in pieces of
bounded size, so a large shard is not one task.

A null text counts as empty. Rows equal in doc_id and text share a key and stay
together. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roleboard.llm.store import keep
from roleboard.sources.tables import read_table

SHARDS = 16
#: A boundary may be off by this share of a piece's bytes.
TOLERANCE = 0.005
PIECE_BYTES = 32 << 20
PROBES = 32
_LOW = -(2**63)

Key = tuple[int, int]


def _below(probes: np.ndarray, key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """How many of the sorted probes (rows: hash, doc_id) are at or below each row's key."""
    left = np.searchsorted(probes[:, 0], key, side="left")
    right = np.searchsorted(probes[:, 0], key, side="right")
    tied = np.flatnonzero(right > left)
    for lo in np.unique(left[tied]):
        rows = tied[left[tied] == lo]
        left[rows] = lo + np.searchsorted(probes[lo : right[rows[0]], 1], doc[rows], side="right")
    return left


def _histogram(keys: DataFrame, probes: list[Key]) -> tuple[np.ndarray, np.ndarray, list]:
    """Exact bytes and rows below each probe (and in all), and the smallest and largest key between probes."""
    at = np.array(probes, dtype=np.int64).reshape(-1, 2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bucket = _below(at, b.column("key").to_numpy(), b.column("doc").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), *b.columns], names=["bucket", *b.schema.names])

    k = F.struct("key", "doc")
    found = keys.mapInArrow(count, "bucket long, key long, doc long, size long").groupBy("bucket").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min(k).alias("low"), F.max(k).alias("high")).collect()
    size, rows, ends = np.zeros(len(at) + 1, np.int64), np.zeros(len(at) + 1, np.int64), [None] * (len(at) + 1)
    for r in found:
        size[r["bucket"]], rows[r["bucket"]], ends[r["bucket"]] = r["bytes"], r["rows"], (tuple(r["low"]), tuple(r["high"]))
    return np.cumsum(size), np.cumsum(rows), ends


def _refine(low: Key, high: Key) -> list[Key]:
    """Candidate boundaries in (low, high]: between texts if there are several, else between copies."""
    if low[0] < high[0]:
        step = max(1, (high[0] - low[0]) // PROBES)
        return [(h, _LOW) for h in range(low[0] + step, high[0], step)] + [(high[0], _LOW)]
    step = max(1, (high[1] - low[1]) // PROBES)
    return [(low[0], d) for d in range(low[1] + step, high[1], step)] + [high]


def find_splitters(keys: DataFrame, pieces: int, tolerance: float = TOLERANCE) -> list[tuple[Key, int]]:
    """``pieces - 1`` boundaries (key, rows below it) that cut ``keys`` (key, doc, size) into equal bytes.

    The driver holds some numbers for each piece and probe, never rows.
    """
    settled: dict[int, Key] = {}
    probes: list[Key] = []
    while True:
        size, rows, ends = _histogram(keys, probes)
        total = int(size[-1])
        allowed = tolerance * total / pieces
        more: set[Key] = set()
        for i in range(1, pieces):
            goal = i * total / pieces
            if i in settled:
                continue
            bucket = int(np.searchsorted(size, goal, side="right"))
            near = [j for j in (bucket - 1, bucket) if 0 <= j < len(probes)]
            best = min(near, key=lambda j: abs(size[j] - goal), default=None)
            span = ends[bucket] if bucket < len(ends) else None
            if best is not None and (abs(size[best] - goal) <= allowed or span is None or span[0] == span[1]):
                settled[i] = probes[best]
            elif span is None or span[0] == span[1]:
                settled[i] = span[1] if span else (0, _LOW)
            else:
                more.update(_refine(*span))
                more.update(probes[j] for j in near)
        if not more:
            break
        probes = sorted(more | set(settled.values()))
    probes = sorted(set(settled.values()))
    _, rows, _ = _histogram(keys, probes)
    return [(settled[i], int(rows[probes.index(settled[i])])) for i in range(1, pieces)]


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``documents`` with size, shard and slot, the row's place in its shard from 0."""
    own = documents.withColumns({
        "_key": F.xxhash64("text"), "_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOW + 1)),
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
    })
    keys = keep(own.select(F.col("_key").alias("key"), F.col("_doc").alias("doc"), "size"), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, -(-total // (shards * PIECE_BYTES)))
    cuts = find_splitters(keys, shards * per_shard) if total else []
    at = np.array([k for k, _ in cuts], dtype=np.int64).reshape(-1, 2)
    before = [0, *(n for _, n in cuts)]
    base = [n - before[i - i % per_shard] for i, n in enumerate(before)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            piece = _below(at, b.column("_key").to_numpy(), b.column("_doc").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(piece, pa.int64()), pa.array(np.asarray(base, np.int64)[piece])], names=[*b.schema.names, "_piece", "_base"])

    schema = own.withColumns({"_piece": F.lit(0).cast("long"), "_base": F.lit(0).cast("long")}).schema
    order = Window.partitionBy("_piece").orderBy("_key", "_doc")
    return own.mapInArrow(place, schema).withColumns({
        "shard": F.floor(F.col("_piece") / per_shard).cast("int"),
        "slot": F.col("_base") + F.row_number().over(order) - 1,
    }).drop("_key", "_doc", "_piece", "_base")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes, with a checksum of the text that moved."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(documents).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
