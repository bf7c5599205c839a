"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts become templates: a number, a capitalised word inside a sentence and a unit
after a number turn into typed placeholders; other words stay, without case and
punctuation. Windows of ten template words are matched by hash. A match counts if
its slots are consistent over the whole passage: wherever the question repeats a
value, the document repeats its own. Windows that are mostly placeholders prove
nothing with other values.

Every window with placeholders is also matched by its literal words. So a copy that
is word for word is found even if it is all numbers, names or capitals, or if the
text around it makes other words of it count as names.

Documents are only read by one pass: a bit map of the benchmark's windows, of
fixed size, drops nearly all windows before the join.

Items of 5 to 9 words are matched as a whole; shorter ones are too short to prove
a leak. Null and empty texts match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roleboard.llm.words import STEP_BYTES, bound_batches, column_bytes, find_words, hash_windows, hash_words, slices
from roleboard.sources.tables import read_table

WINDOW = 10
SHORTEST = 5
MAP_BITS = 24

#: Units that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres "
    "kilometer kilometers g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonnes "
    "ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hr hour hours day days week "
    "weeks month months year years mph kmh percent dollar dollars euro euros cent cents degree degrees"
).split()

_BETWEEN = np.zeros(256, dtype=bool)
_BETWEEN[:128] = [not chr(c).isalnum() for c in range(128)]
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[0x30:0x3A] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".!?:\n"]] = True
_NUMBER, _NAME, _UNIT = np.array([0x6E756D626572, 0x6E616D65, 0x756E6974], dtype=np.uint64)


def _word_hashes(words: list[str]) -> np.ndarray:
    raw, at = column_bytes(pa.array(words))
    starts, ends, _ = find_words(raw, at, _BETWEEN)
    return hash_words(raw, starts, ends, fold_case=True)


_UNIT_HASHES = np.sort(_word_hashes(UNITS))


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words; the words themselves; which are placeholders; the first word of each text."""
    raw, at = column_bytes(texts)
    starts, ends, first = find_words(raw, at, _BETWEEN)
    words = hash_words(raw, starts, ends, fold_case=True)
    if not len(words):
        return words, words, np.zeros(0, dtype=bool), first
    digits = np.concatenate([[0], np.cumsum(_DIGIT[raw], dtype=np.int64)])
    number = digits[ends] - digits[starts] == ends - starts
    after = np.zeros_like(number)
    after[1:] = number[:-1]
    unit = np.zeros_like(number)
    at_unit = np.flatnonzero(after & ~number)
    unit[at_unit] = np.isin(words[at_unit], _UNIT_HASHES)
    stops = np.concatenate([[0], np.cumsum(_STOP[raw], dtype=np.int64)])
    inside = np.zeros_like(number)
    inside[1:] = stops[starts[1:]] == stops[ends[:-1]]
    inside[first[first < len(words)]] = False
    name = inside & (raw[starts] >= ord("A")) & (raw[starts] <= ord("Z"))
    out = words.copy()
    for kind, mark in ((number, _NUMBER), (unit, _UNIT), (name & ~unit, _NAME)):
        out[kind] = mark
    return out, words, number | unit | name, first


def _windows(texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """Hash, text, start and placeholders' use of each window; then all words, placeholders and first words.

    Windows with enough plain words are hashed as templates, and windows with placeholders by their literal words.
    """
    template, words, slot, first = templates(texts)
    hashes = hash_windows(template, size)
    row = np.searchsorted(first, np.arange(len(hashes)), side="right") - 1
    filled = np.concatenate([[0], np.cumsum(slot)])
    slots = filled[size:] - filled[: len(hashes)]
    inside = np.arange(len(hashes)) + size <= first[row + 1]
    general, literal = np.flatnonzero(inside & (2 * slots <= size)), np.flatnonzero(inside & (slots > 0))
    use = np.concatenate([general, literal])
    hashes = np.concatenate([hashes[general], hash_windows(words, size)[literal]])
    return hashes, row[use], use, np.arange(len(use)) < len(general), words, slot, first


def _rows(ids: pa.Array, size: int, found: tuple, pick: np.ndarray) -> pa.RecordBatch:
    hashes, row, at, general, words, slot, first = found
    values = [words[i : i + size][slot[i : i + size] & g].view(np.int64) for i, g in zip(at[pick], general[pick], strict=True)]
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array(row[pick])),
            pa.array(np.full(len(pick), size), pa.int64()),
            pa.array(hashes[pick].view(np.int64)),
            pa.array(at[pick] - first[row[pick]]),
            pa.array(values, pa.list_(pa.int64())),
            pa.array(np.diff(first)[row[pick]]),
        ],
        names=["id", "size", "window", "at", "slots", "n_words"],
    )


_ROWS = "id long, size long, window long, at long, slots array<long>, n_words long"


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id) with n_windows matched and same_values: no number, name or unit was changed.

    Also literal: a window is there word for word; and share: how much of the question one aligned passage has.
    """

    def item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            length = np.diff(templates(batch.column("text"))[3])
            for size in range(SHORTEST, WINDOW + 1):
                part = batch.filter(pa.array((length == size) | ((length > size) & (size == WINDOW))))
                found = _windows(part.column("text"), size)
                yield _rows(part.column("id"), size, found, np.arange(len(found[0])))

    bound_batches(documents.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").mapInArrow(item_windows, _ROWS)
    places = items.select("size", F.shiftrightunsigned("window", 64 - MAP_BITS).alias("place")).distinct()
    sizes: set[int] = set()
    seen = np.zeros(1 << MAP_BITS, dtype=bool)
    for r in places.toLocalIterator():
        sizes.add(r["size"])
        seen[r["place"]] = True
    bitmap = documents.sparkSession.sparkContext.broadcast(np.packbits(seen, bitorder="little"))

    def matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=STEP_BYTES):
            for size in sorted(sizes):
                found = _windows(batch.column("text"), size)
                place = (found[0] >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                hit = (bitmap.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1
                yield _rows(batch.column("id"), size, found, np.flatnonzero(hit))

    near = documents.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(matching, _ROWS)
    item = items.select(F.col("id").alias("item_id"), "size", "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"), F.col("n_words").alias("item_words"))
    both = near.join(item, ["size", "window"]).select(
        F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", "size", "item_words",
        F.arrays_zip(F.col("item_slots").alias("asked"), F.col("slots").alias("found")).alias("pairs"))
    # Within one aligned passage each of the question's values must stand for one value of the document.
    places = F.transform(F.collect_set("item_at"), lambda i: F.sequence(i, i + F.max("size") - 1))
    passages = both.groupBy("doc_id", "item_id", "shift").agg(
        F.size(F.collect_set("item_at")).alias("n"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
        F.max(F.size("pairs") == 0).alias("literal"), (F.size(F.array_distinct(F.flatten(places))) / F.max("item_words")).alias("share"))
    asked = F.transform("pairs", lambda p: p["asked"])
    return (
        passages.where(F.size(F.array_distinct(asked)) == F.size("pairs"))
        .groupBy("doc_id", "item_id")
        .agg(F.sum("n").alias("n_windows"), F.max(F.forall("pairs", lambda p: p["asked"] == p["found"])).alias("same_values"),
             F.max("literal").alias("literal"), F.max("share").alias("share"))
    )


def leaked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "item_id", "n_windows", "same_values")
