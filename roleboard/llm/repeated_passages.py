"""Removing passages that already occurred earlier in the corpus.

A window is 20 neighbouring words of one document. A word goes if a window over
it has the same words as a window that starts earlier (in a document with a
smaller doc_id, or earlier in the same one).

Method: a prefilter. Each window is represented by the smallest of its
8-word hashes, which equal windows share, and these are counted over all
documents. No repeated one is missed, so a window whose representative occurs
once is unique and stays in its task. Only the others are grouped exactly, by
the hash of all 20 words. Of equal windows in one slice of a task only the first
is sent, so the rows sent for a passage grow with the number of slices it is in
and not with its copies.

Null and blank texts have no words. Texts under 20 words stay whole. Repeated
rows (same doc_id and text) are one document: neither removes the other's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roleboard.llm.repeats import count_repeats, sketch_bits
from roleboard.llm.store import keep
from roleboard.llm.words import STEP_BYTES, bound_batches, column_bytes, find_words, hash_windows, hash_words, release_memory, slices
from roleboard.sources.tables import read_table

WINDOW = 20
GRAM = 8
_SPREAD = WINDOW - GRAM + 1
_NO_ID = -(2**63)


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes; first word of each text; starts of all windows; their representatives; doubled grams."""
    raw, at = column_bytes(texts)
    starts, ends, first = find_words(raw, at)
    words = hash_words(raw, starts, ends, fold_case=False)
    grams = hash_windows(words, GRAM)
    if len(words) < WINDOW:
        none = np.zeros(0, np.uint64)
        return words, first, np.zeros(0, np.int64), none, none
    low, width = grams, 1
    while 2 * width <= _SPREAD:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(low) - (_SPREAD - width)], low[_SPREAD - width :])
    inside = np.ones(len(low), dtype=bool)
    for d in range(1, WINDOW):
        edge = first - d
        inside[edge[(edge >= 0) & (edge < len(inside))]] = False
    doubled = np.zeros(len(grams), dtype=bool)
    for d in range(1, _SPREAD + 1):
        doubled[:-d] |= grams[:-d] == grams[d:]
    window = np.flatnonzero(inside)
    return words, first, window, low[window], grams[doubled]


def _representatives(batch: pa.RecordBatch) -> np.ndarray:
    """One key for each stretch of windows with the same representative.

    Two equal windows of one stretch have a gram that recurs at most _SPREAD words
    later, as every window between them holds it; so such a gram is counted as
    repeated at once.
    """
    keys = []
    for part in slices([batch], size=STEP_BYTES):
        _, _, window, low, doubled = _windows(part.column("text"))
        new = np.ones(len(low), dtype=bool)
        new[1:] = (low[1:] != low[:-1]) | (np.diff(window) != 1)
        keys += [low[new], doubled, doubled]
    return np.concatenate(keys)


def _suspects(documents: DataFrame, levels) -> DataFrame:
    """Per document: starts that surely repeat an earlier window, and windows still to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, before = [], 0
            for part in slices([batch], size=STEP_BYTES):
                words, first, window, low, _ = _windows(part.column("text"))
                new = np.ones(len(low), dtype=bool)
                new[1:] = low[1:] != low[:-1]
                run_of = np.cumsum(new) - 1
                window = window[levels.value.of(low[new])[run_of] > 0]
                row = np.searchsorted(first, window, side="right") - 1
                found.append((hash_windows(words, WINDOW)[window], row + before, window - first[row]))
                before += part.num_rows
            whole, row, start = (np.concatenate(x) for x in zip(*found, strict=True))
            ids = batch.column("doc_id").to_numpy()[row]
            order = np.lexsort((start, ids, whole))
            whole, row, ids, start = whole[order], row[order], ids[order], start[order]
            head = np.ones(len(whole), dtype=bool)
            head[1:] = whole[1:] != whole[:-1]
            group = np.flatnonzero(head)[np.cumsum(head) - 1]
            later = (ids > ids[group]) | (start > start[group])

            def lists(pick: np.ndarray, values: np.ndarray, rows: int = batch.num_rows, row: np.ndarray = row) -> pa.Array:
                by = np.argsort(row[pick], kind="stable")
                cut = np.searchsorted(row[pick][by], np.arange(rows + 1))
                return pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(values[pick][by]))

            start = start.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), lists(later, start), lists(~later, start), lists(~later, whole.view(np.int64))],
                names=["doc_id", "text_key", "sure", "starts", "windows"],
            )

    return documents.mapInArrow(run, "doc_id long, text_key long, sure array<int>, starts array<int>, windows array<long>").where(
        "size(sure) > 0 or size(starts) > 0")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text and any others) with n_words, n_removed and kept, the words that stay joined by one space."""
    spark = documents.sparkSession
    bound_batches(spark)
    own = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    texts = documents.select(own.alias("_d")).select("_d.*")
    levels = spark.sparkContext.broadcast(count_repeats(texts, _representatives, sketch_bits(texts, 0.03)))
    suspects = keep(_suspects(texts, levels), "repeated-windows")
    opened = suspects.select("doc_id", "text_key", F.explode(F.arrays_zip("starts", "windows")).alias("w")).select(
        "doc_id", "text_key", F.col("w.starts").alias("start"), F.col("w.windows").alias("window"))
    place = F.struct("doc_id", "start")
    late = (
        opened.withColumn("first", F.min(place).over(Window.partitionBy("window")))
        .where(place > F.col("first")).select("doc_id", "text_key", "start")
    )
    sure = suspects.where("size(sure) > 0").select("doc_id", "text_key", F.explode("sure").alias("start"))
    covered = late.union(sure).groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("_starts"))
    marked = documents.withColumns({"_id": own["doc_id"], "_key": own["text_key"]}).join(
        covered.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_starts"), ["_id", "_key"], "left")
    return marked.withColumn("_kept", _cut("text", "_starts")).select(
        *[F.col(f"`{c}`") for c in documents.columns if c not in ("n_words", "n_removed", "kept")], "_kept.*")


_KEPT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])


@F.arrow_udf(_KEPT)
def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, starts in batches:
        total, removed, kept = [], [], []
        for text, at in zip(texts, starts, strict=True):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if at.is_valid:
                at = at.values.to_numpy()
                edge = np.zeros(len(words) + 1, dtype=np.int32)
                np.add.at(edge, at, 1)
                np.subtract.at(edge, at + WINDOW, 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], _KEPT.names)
    release_memory()


# Spark would run it once more for a filter on its result, with two more workers' memory on each executor.
_cut = _cut.asNondeterministic()


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document: doc_id, n_words, n_removed and the SHA-256 of the kept words."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
