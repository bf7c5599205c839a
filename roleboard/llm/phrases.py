"""Fixed phrases of two to four words, counted on a weighted de Bruijn graph of the corpus.

The graph's edges are runs of four words, each joining the run of its first three
words to that of its last three. Only edges are counted. A shorter phrase occurs
where it starts an edge, so its count is the flow that leaves it, plus the places
where no edge starts: there the piece of text ends, or the next edge is too rare to
matter. Such a place counts for the longest run that does matter. Edges that follow
one another equally often form an unbranched path, which is sent as one record.

What is too rare is known beforehand from filters of the common runs, first of words,
then of pairs of common words, then of longer runs of common pairs. A filter misses
none, so no phrase with enough occurrences is lost, and all counts are exact. Filters
have a largest size: in very large corpora they let more rare runs pass, which costs
shuffling but changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roleboard.llm.repeats import Levels, count_repeats, sketch_bits
from roleboard.llm.store import keep
from roleboard.llm.words import bound_batches, column_bytes, find_words, hash_windows, hash_words, mix, slices
from roleboard.sources.tables import read_table

LONGEST = 4
#: Expected words per byte of text.
WORDS_PER_BYTE = 0.16

_PIECE_END = np.zeros(256, dtype=bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _PIECE_END.copy()
_BETWEEN[[0x20, 0x09]] = True


class Runs:
    """The words of a slice of texts, and how many words each one starts within its piece."""

    def __init__(self, batch: pa.RecordBatch):
        self.raw, at = column_bytes(batch.column("text"))
        self.starts, self.ends, self.first = find_words(self.raw, at, _BETWEEN)
        n = len(self.starts)
        last = np.ones(n, dtype=bool)
        if n:
            seen = np.cumsum(_PIECE_END[self.raw], dtype=np.int32)
            last[:-1] = seen[self.starts[1:]] != seen[self.ends[:-1] - 1]
            last[self.first[self.first > 0] - 1] = True
        self.room = np.ones(n, dtype=np.int8)
        for size in range(1, LONGEST):
            self.room[: n - size][(self.room[: n - size] == size) & ~last[size - 1 : n - 1]] = size + 1
        self.words = hash_words(self.raw, self.starts, self.ends, fold_case=True)

    def keys(self, size: int) -> np.ndarray:
        """A hash of the run of ``size`` words from each word on; of no use where the piece is shorter."""
        if size == 1:
            return self.words
        out = np.zeros(len(self.words), dtype=np.uint64)
        runs = hash_windows(self.words, size)
        out[: len(runs)] = runs
        return out

    def common(self, sketches: list[Levels]) -> np.ndarray:
        """How many words the longest run from each word on has that the sketches know as common."""
        size = np.zeros(len(self.words), dtype=np.int8)
        for k in range(1, len(sketches) + 1):
            here = np.flatnonzero((size == k - 1) & (self.room >= k))
            size[here[sketches[k - 1].of(self.keys(k)[here]) > 0]] = k
        return size


def candidates_of(sketches: list[Levels], sizes: tuple[int, ...]) -> Callable[[pa.RecordBatch], np.ndarray]:
    """The runs of the given sizes all of whose shorter runs are common."""

    def keys_of(batch: pa.RecordBatch) -> np.ndarray:
        runs = Runs(batch)
        if not sketches:
            return runs.words
        k = len(sketches)
        common, out = runs.common(sketches), []
        for size in sizes:
            fits = runs.room >= size
            for i in range(size - k + 1):  # every run of k words inside it
                fits[: len(fits) - i] &= common[i:] >= k
            out.append(runs.keys(size)[fits])
        return np.concatenate(out)

    return keys_of


def paths_of(sketches: list[Levels]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each slice's edges as unbranched paths, the shorter runs where none starts, and its number of words."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = Runs(batch)
            coded = batch.column("lang").fill_null("und").dictionary_encode()
            names, codes = coded.dictionary, coded.indices.to_numpy()
            lang = np.repeat(codes, np.diff(runs.first))
            size = runs.common(sketches)
            keys = np.zeros(len(size), dtype=np.uint64)
            for k in range(1, LONGEST + 1):
                keys[size == k] = runs.keys(k)[size == k]
            used = np.flatnonzero(size)
            salted = mix(keys[used] + (lang[used] * 8 + size[used]).astype(np.uint64))
            _, at, counts = np.unique(salted, return_index=True, return_counts=True)
            order = np.argsort(at)
            at, counts = used[at[order]], counts[order]
            # An edge goes on with the path before it if it starts one word later and occurs as often.
            joins = np.zeros(len(at), dtype=bool)
            joins[1:] = (np.diff(at) == 1) & (np.diff(counts) == 0) & (size[at[1:]] == LONGEST) & (size[at[:-1]] == LONGEST)
            begins = np.flatnonzero(~joins)
            ends = np.append(begins[1:], len(at)) - 1
            low = runs.raw.tobytes().lower()
            a, b = runs.starts[at[begins]], runs.ends[at[ends] + size[at[ends]] - 1] if len(at) else at
            texts = [b" ".join(low[i:j].split()) for i, j in zip(a.tolist(), b.tolist(), strict=True)]
            total = np.bincount(lang, minlength=len(names))
            code = np.concatenate([lang[at[begins]], np.arange(len(names))]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    names.take(pa.array(code)),
                    pa.array([*texts, *[b""] * len(names)], pa.binary()).cast(pa.string()),
                    pa.array(np.concatenate([size[at[begins]], np.zeros(len(names), np.int8)]), pa.int32()),
                    pa.array(np.concatenate([counts[begins], total]), pa.int64()),
                ],
                names=["lang", "path", "size", "n"],
            )

    return paths


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Runs of up to four words with at least ``least`` occurrences (lang, phrase, words, f), and words per lang (lang, n)."""
    bound_batches(docs.sparkSession)
    texts = docs.select("text", F.col("lang").cast("string").alias("lang"))
    bits = sketch_bits(texts, WORDS_PER_BYTE)
    words = count_repeats(texts, candidates_of([], (1,)), bits, (least,))
    pairs = count_repeats(texts, candidates_of([words], (2,)), bits, (least,))
    longer = count_repeats(texts, candidates_of([words, pairs], (3, 4)), bits, (least,))
    sketches = [words, pairs, longer, longer]
    records = texts.mapInArrow(paths_of(sketches), "lang string, path string, size int, n long")
    paths = keep(records.groupBy("lang", "path", "size").agg(F.sum("n").alias("n")), "paths")
    flow = F.expr("""explode(flatten(transform(sequence(1, size(w) - size + 1), s ->
        transform(sequence(1, size), k -> struct(k as words, array_join(slice(w, s, k), ' ') as phrase)))))""")
    counts = (
        paths.where("size > 0").select("lang", "size", "n", F.split("path", " ").alias("w"))
        .select("lang", "n", flow.alias("run"))
        .groupBy("lang", "run.phrase", "run.words").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    )
    return keep(counts, "phrases"), paths.where("size = 0").select("lang", "n")


def find_phrases(docs: DataFrame, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """Each language's best phrases of two to four words: those whose parts seldom occur without each other.

    ``docs`` has text and lang; other columns are ignored. Texts are lower-cased (A-Z), cut
    into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs. For a
    phrase with ``a`` occurrences, cut in two parts with ``l`` and ``r``, the score is
    floor(2000000 * a / (l + r)) at the cut where that is lowest, or the first such cut. Phrases
    under ``least`` occurrences are left out, and so are those inside a longer phrase that
    has at least ``covered`` percent as many. Returns (lang, rank, phrase, a, l, r, n, score),
    ``most`` per language by score, then occurrences, then phrase; n is the language's number
    of words. A null text counts as empty, a null language as ``und``, and repeated rows
    count as often as they are there. An empty table gives no rows.
    """
    counts, totals = count_phrases(docs, least)
    phrases = counts.where("words > 1").withColumnRenamed("f", "a")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).withColumn(
        "left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    part = counts.select("lang", "phrase", "f")
    cut = (
        cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(part.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr("cast(a as decimal(19, 0)) * 2000000 div cast(l + r as decimal(19, 0))"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inside = F.expr("""explode(flatten(transform(sequence(2, words - 1), k ->
        transform(sequence(1, words - k + 1), s -> array_join(slice(split(phrase, ' '), s, k), ' ')))))""")
    longer = phrases.where("words > 2").select("lang", "a", inside.alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    own = cut.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language in all documents."""
    return find_phrases(read_table(spark, data_dir, "documents"))
