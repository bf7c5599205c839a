"""A word model of the corpus that scores whole texts.

Two scores per document, both log10 probabilities of its words and its end:

* ``base_score``: single words by their exact counts in the training documents,
  each count plus one.
* ``score``: a maximum-entropy model. Features are hashes of the previous word, of
  the word before that (a skip) and of both; a softmax gives the next word's
  class, and a word's share of its class comes from the counts. The most frequent
  words are classes of their own.

Counting, training and scoring read all of their documents. Training is by
gradient steps in a fixed number of tasks, whose weights are averaged after each
round. Every task knows the counts of the most frequent words (at most KNOWN_WORDS);
the other words of a document are looked up by a join, so the vocabulary may grow
without end. Those words form the last class.

Null counts as an empty text, which has only its end. An untrained model (no
training documents) gives every word the probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roleboard.llm.store import keep
from roleboard.llm.words import bound_batches, column_bytes, find_words, hash_words, mix, slices
from roleboard.sources.tables import read_table

CLASSES = 64
#: Words that are a class of their own; the end of a text is one of them.
OWN_CLASS = 48
KNOWN_WORDS = 1 << 20
BUCKET_BITS = 13
FEATURES = 3
TRAINERS = 32
ROUNDS = 2
RATE = 0.2
BATCH = 1 << 15
#: Tokens whose class scores are computed together.
STEP = 1 << 11
SCORE_LIMIT = 40
#: Buckets with so many rows in a batch are summed on their own.
MANY_ROWS = 16
END = np.uint64(0x656E642D74657874)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with END closing each text, and where each text starts."""
    raw, at = column_bytes(texts)
    starts, ends, first = find_words(raw, at)
    words = hash_words(raw, starts, ends, fold_case=True)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def contexts(words: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Feature buckets of every token; the start of a text looks like an END before it."""
    before = np.concatenate([[END], words[:-1]])
    skip = np.concatenate([[END], before[:-1]])
    skip[at[:-1]] = END
    shift = np.uint64(64 - BUCKET_BITS)
    return [(mix(x) >> shift).astype(np.uint16) for x in (before, skip + np.uint64(1), before * np.uint64(31) + skip)]


@dataclass
class Vocabulary:
    """Known words sorted by hash, with counts and classes; totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    total: int
    distinct: int
    class_sizes: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and class of each word; unknown words get -1 and the last class."""
        different, back = np.unique(words, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, different), len(self.words) - 1)
        known = self.words[at] == different
        return np.where(known, self.counts[at], -1)[back], np.where(known, self.classes[at], CLASSES - 1)[back]


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n): how often each hashed token occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, n = np.unique(tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary | None:
    """The words that every task may know, chosen by a count threshold that keeps them within KNOWN_WORDS."""
    sizes = sorted(((r["n"], r["count"]) for r in counts.groupBy("n").count().collect()), reverse=True)
    if not sizes:
        return None
    total, distinct = sum(n * k for n, k in sizes), sum(k for _, k in sizes)
    least, held = sizes[0][0], 0
    for n, k in sizes:
        held += k
        if held > KNOWN_WORDS:
            break
        least = n
    known = counts.where(F.col("n") >= least).toArrow()
    words, n = known["word"].to_numpy().view(np.uint64), known["n"].to_numpy()
    order = np.lexsort((words, -n, words != END))
    classes = np.empty(len(words), dtype=np.int64)
    rest = order[OWN_CLASS:]
    classes[order[:OWN_CLASS]] = np.arange(min(OWN_CLASS, len(order)))
    # The others share classes of about equal weight, from frequent to rare.
    weight = np.cumsum(n[rest] + 1)
    shared = CLASSES - 1 - OWN_CLASS
    if len(rest):
        classes[rest] = OWN_CLASS + np.minimum(shared - 1, (weight - 1) * shared // weight[-1])
    inside = np.bincount(classes, weights=n + 1, minlength=CLASSES)
    inside[-1] = total + distinct + 1 - inside.sum()
    by_hash = np.argsort(words)
    return Vocabulary(words[by_hash], n[by_hash], classes[by_hash], total, distinct, inside)


def _class_weights(weights: np.ndarray, bias: np.ndarray, buckets: list[np.ndarray], out: np.ndarray) -> np.ndarray:
    """Put the exponentials of each token's class scores into ``out``; returns their sums.

    Few tokens at a time, so that they stay in the processor's cache. Scores are held
    within SCORE_LIMIT, far beyond what training reaches, so that no exponential overflows.
    """
    sums = np.empty(len(out), dtype=np.float32)
    one = np.ones(CLASSES, dtype=np.float32)
    for i in range(0, len(out), STEP):
        z = out[i : i + STEP]
        np.add(weights[0].take(buckets[0][i : i + STEP], axis=0), bias, out=z)
        for j in range(1, FEATURES):
            z += weights[j].take(buckets[j][i : i + STEP], axis=0)
        np.clip(z, -SCORE_LIMIT, SCORE_LIMIT, out=z)
        np.exp(z, out=z)
        np.matmul(z, one, out=sums[i : i + STEP])
    return sums


def _sum_by_bucket(errors: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that occur, and the sum of the rows of ``errors`` in each.

    The k-th rows of all buckets are added at once; buckets with many rows go one by one.
    """
    order = np.argsort(bucket, kind="stable")
    first = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1))
    size = np.diff(first, append=len(order))
    largest = np.argsort(-size, kind="stable")
    first, size = first[largest], size[largest]
    out = errors.take(order[first], axis=0)
    many = int(np.searchsorted(-size, -MANY_ROWS, side="right"))
    for i in range(many):
        errors.take(order[first[i] : first[i] + size[i]], axis=0).sum(axis=0, out=out[i])
    for k in range(1, MANY_ROWS):
        longer = int(np.searchsorted(-size, -k))
        if longer <= many:
            break
        out[many:longer] += errors.take(order[first[many:longer] + k], axis=0)
    return bucket[order[first]], out


def train(documents: DataFrame, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Weights (feature, bucket, class) and bias of the class softmax."""
    sc = documents.sparkSession.sparkContext
    known = sc.broadcast(words)
    bias = np.log(np.maximum(words.class_sizes, 1) / words.class_sizes.sum()).astype(np.float32)
    weights = np.zeros((FEATURES, 1 << BUCKET_BITS, CLASSES), dtype=np.float32)
    part = (1 << BUCKET_BITS) // 16

    def descend(batches: Iterator[pa.RecordBatch], start) -> Iterator[pa.RecordBatch]:
        w = start.value.copy()
        squares = np.full_like(w, 1e-2)
        room = np.empty((BATCH, CLASSES), dtype=np.float32)
        seen = 0
        for batch in slices(batches):
            hashes, at = tokens(batch.column("text"))
            target, buckets = known.value.find(hashes)[1], contexts(hashes, at)
            for i in range(0, len(hashes), BATCH):
                b = [x[i : i + BATCH] for x in buckets]
                error = room[: len(b[0])]
                total = _class_weights(w, bias, b, error)
                error /= total[:, None]
                error[np.arange(len(error)), target[i : i + BATCH]] -= 1
                for j in range(FEATURES):
                    rows, gradient = _sum_by_bucket(error, b[j])
                    scale = squares[j].take(rows, axis=0)
                    scale += gradient * gradient
                    squares[j][rows] = scale
                    gradient *= RATE
                    gradient /= np.sqrt(scale, out=scale)
                    w[j][rows] -= gradient
            seen += len(hashes)
        if seen:
            for k in range(16):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int32()), pa.array([seen], pa.int64()), pa.array([w[:, k * part : (k + 1) * part].tobytes()], pa.binary())],
                    names=["part", "seen", "weights"])

    def average(table: pa.Table) -> pa.Table:
        seen = table["seen"].to_numpy().astype(np.float64)
        total = sum(np.frombuffer(w.as_buffer(), np.float32) * np.float32(s / seen.sum()) for w, s in zip(table["weights"], seen, strict=True))
        return pa.table({"part": table["part"][:1], "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    for turn in range(ROUNDS):
        start = sc.broadcast(weights)
        share = documents.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text").coalesce(TRAINERS)
        found = share.mapInArrow(lambda b, s=start: descend(b, s), "part int, seen long, weights binary").groupBy("part").applyInArrow(
            average, "part int, weights binary").collect()
        weights = weights.copy()
        for r in found:
            weights[:, r["part"] * part : (r["part"] + 1) * part] = np.frombuffer(r["weights"], np.float32).reshape(FEATURES, part, CLASSES)
    return weights, bias


_SCORED = "doc_id long, text_key long, n_tokens long, n_known long, base double, model double, rare array<long>"


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): token counts and both scores, learned where ``training`` holds."""
    spark = documents.sparkSession
    bound_batches(spark)
    learned = documents.where(training)
    counts = keep(count_words(learned), "word-counts")
    words = vocabulary(counts)
    if words is None:
        n = F.size(F.split(F.trim(F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\f\r", "     ")), " +"))
        n = F.when(F.trim(F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\f\r", "     ")) == "", 1).otherwise(n + 1)
        zero = F.lit(0).cast("long")
        return documents.select("doc_id", n.cast("long").alias("n_tokens"), zero.alias("n_known"), zero.alias("train_tokens"),
                                F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))
    model = spark.sparkContext.broadcast((words, *train(learned, words)))
    whole = float(words.total + words.distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, bias = model.value
        inside = np.log10(np.maximum(known.class_sizes, 1))
        room = np.empty((BATCH, CLASSES), dtype=np.float32)
        for batch in slices(batches):
            hashes, at = tokens(batch.column("text"))
            count, cls = known.find(hashes)
            buckets = contexts(hashes, at)
            share = np.empty(len(hashes))
            for i in range(0, len(hashes), BATCH):
                each = room[: len(hashes) - i]
                total = _class_weights(weights, bias, [x[i : i + BATCH] for x in buckets], each)
                share[i : i + BATCH] = np.log(each[np.arange(len(each)), cls[i : i + BATCH]] / total)
            # A rare word's count follows by join; here it adds the logarithm of one.
            own = np.log10(np.maximum(count, 0) + 1.0)
            rare = np.flatnonzero(count < 0)
            cut = np.searchsorted(rare, at)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(at)),
                    pa.array(np.add.reduceat((count >= 0).astype(np.int64), at[:-1])),
                    pa.array(np.add.reduceat(own, at[:-1]) - np.diff(at) * np.log10(whole)),
                    pa.array(np.add.reduceat(own - inside[cls] + share / np.log(10), at[:-1])),
                    pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(hashes[rare].view(np.int64))),
                ],
                names=["doc_id", "text_key", "n_tokens", "n_known", "base", "model", "rare"])

    own = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    scored = keep(own.mapInArrow(run, _SCORED), "scored-texts")
    row = F.xxhash64("doc_id", "text_key").alias("row")
    rare = scored.dropDuplicates(["doc_id", "text_key"]).select(row, F.explode("rare").alias("word")) if words.distinct > len(words.words) else None
    out = scored.withColumn("row", row)
    if rare is None:
        out = out.withColumns({"more": F.lit(0.0), "found": F.lit(0)})
    else:
        added = rare.join(counts, "word").groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found"))
        out = out.join(added, "row", "left").fillna({"more": 0.0, "found": 0})
    return out.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.col("found")).alias("n_known"), F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more")).alias("base_score"), (F.col("model") + F.col("more")).alias("score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model scores of all documents, learned without a held-out seventh."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    apart = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(documents, ~apart()).select(
        "doc_id", apart().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
