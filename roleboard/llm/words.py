"""Splitting whole texts into words and hashing them, many texts at a time.

Tasks get texts as Arrow columns. Words are found in the column's bytes with
numpy, so no Python object is made per word, and each word becomes a 64-bit
hash. Memory follows the slice that is being worked on, not the partition.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 8 << 20
#: Text that is worked on at a time where its hashes and keys take many times as much memory.
STEP_BYTES = 2 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BLOCK_BYTES = 1 << 18

# ASCII white space separates words; every other byte belongs to a word.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_rng = np.random.default_rng(20240501)
_EXACT = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]
for _t in (_EXACT, _FOLDED):
    _t[_SPACE] = 0

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base modulo 2**64, and their inverses."""
    have = _powers.get(base)
    if have is None or len(have[0]) <= n:
        size = max(BLOCK_BYTES, 1 << (n + 1).bit_length())
        out = []
        for b in (base, pow(base, -1, 2**64)):
            p = np.full(size, b, dtype=np.uint64)
            p[0] = 1
            out.append(np.multiply.accumulate(p))
        have = _powers[base] = (out[0], out[1])
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x9FB21C651E98DF25)
    return h ^ (h >> np.uint64(32))


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def find_words(raw: np.ndarray, at: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word number of each text (one more at the end).

    ``between`` marks the byte values that separate words.
    """
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    inside = ~between[raw]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    edge = at[at < len(raw)]
    before[edge] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[edge[edge > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, at)


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """A 64-bit hash of each word; fold_case hashes A-Z as a-z."""
    table = _FOLDED if fold_case else _EXACT
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + BLOCK_BYTES, side="right")))
        n = int(ends[j - 1] - lo)
        power, inverse = _power_tables(_BYTE_BASE, n)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(table[raw[lo : lo + n]] * power[:n], out=sums[1:])
        a, b = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    return mix(out)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring words, whatever text they are in."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    power, inverse = _power_tables(_WORD_BASE, len(words))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * power[: len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * inverse[:n])


def release_memory() -> None:
    """Give freed memory back to the system: workers live on after a task, next to those of later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def bound_batches(spark: SparkSession) -> None:
    """Let the session send tasks' rows to Python in batches of at most SLICE_BYTES, and a row more.

    Spark's own limit is many times as large, and a batch is held both by the executor and by its worker.
    A limit that the session was given stays.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(SLICE_BYTES))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, and whole texts."""
    for batch in batches:
        _, at = column_bytes(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(at, at[i] + size, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j
    release_memory()
