"""Scoring documents for toxicity by how well two dictionaries compress them.

Both zstandard dictionaries hold the same ordinary text; the toxic one also holds
wording that toxic documents share and ordinary ones lack. A window of ten words
that the toxic dictionary compresses to fewer bytes has such wording. A
document's score is calibrated on labelled documents from its best window and the
number of windows that reach each threshold.

The dictionaries and the calibration are fitted on at most TOXIC_SAMPLE toxic and
ORDINARY_SAMPLE other labelled documents, chosen by hash; scoring reads every
word of every document. Null and empty texts have no windows and get the score of
a text without toxic wording. Without labels of both kinds all scores are the
share of toxic labels (0 without labels).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roleboard.llm.words import bound_batches, column_bytes, slices
from roleboard.sources.tables import read_table

TOXIC_SAMPLE, ORDINARY_SAMPLE = 2_000, 8_000
WINDOW = 10
#: Bytes of ordinary text in both dictionaries.
ORDINARY_BYTES = 20_000
LEVEL = 5
#: Wording counts as toxic if this share of toxic documents has it and it is e**2.5 times as common there.
LEAST_SHARE, LEAST_CONTRAST = 0.02, 2.5
STEM = 5
THRESHOLDS = (1, 3)

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def windows(words: list[bytes]) -> list[bytes]:
    return [b" " + b" ".join(words[i : i + WINDOW]) + b" " for i in range(0, len(words), WINDOW)]


def _toxic_wording(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> list[bytes]:
    """Words and word beginnings that mark toxic documents, the strongest first, none inside another."""
    bare = lambda words: {b" " + w.strip(b".,;:!?\"'()") + b" " for w in words}
    common = Counter(w for words in toxic for w in bare(words))
    stems = {w[:k] for w, n in common.items() if n > 1 for k in range(STEM, len(w) + 1)}
    counts = []
    for texts in (toxic, ordinary):
        counts.append(Counter(s for words in texts for s in {w[:k] for w in bare(words) for k in range(STEM, len(w) + 1)} & stems))
    ranked = []
    for stem, n in counts[0].items():
        contrast = np.log((n + 0.5) / (len(toxic) + 1)) - np.log((counts[1][stem] + 0.5) / (len(ordinary) + 1))
        if n >= max(3, LEAST_SHARE * len(toxic)) and contrast > LEAST_CONTRAST:
            ranked.append((n * contrast, len(stem), stem))
    chosen: list[bytes] = []
    for _, _, stem in sorted(ranked, reverse=True):
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen


def _thin_copies(texts: list[list[bytes]]) -> list[list[bytes]]:
    """One text for each smallest five-word hash, so near copies of one text do not pass for shared wording."""
    kept: dict[int, list[bytes]] = {}
    for words in texts:
        kept.setdefault(min((hash(tuple(words[i : i + 5])) for i in range(max(1, len(words) - 4))), default=0), words)
    return list(kept.values())


@dataclass
class Detector:
    """Two dictionaries and the weights that turn window lengths into a score."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, dict_size=len(self.toxic), write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        out = []
        for content in (self.ordinary, self.toxic):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings))
        return out

    @staticmethod
    def features(words: list[bytes], compressors: list[zstandard.ZstdCompressor]) -> list[float]:
        ordinary, toxic = (c.compress for c in compressors)
        gain = [len(ordinary(w)) - len(toxic(w)) for w in windows(words)]
        return [1.0, min(8, max(0, max(gain, default=0))), *(np.log1p(sum(g >= t for g in gain)) for t in THRESHOLDS), np.log1p(len(gain)) / 5]

    def scores(self, rows: list[list[float]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.array(rows).reshape(-1, len(self.weights)) @ self.weights, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weighted logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.diag([0.0] + [1.0] * (x.shape[1] - 1)) + 1e-6 * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weight * (p - y)) + penalty @ w)
        w -= step
        if abs(step).max() < 1e-6:
            break
    return w


def fit(toxic: list[str], ordinary: list[str], toxic_share: float) -> Detector:
    """``toxic_share``: how common toxic documents are outside this sample."""
    same: dict[bytes, bytes] = {}  # one object for each different word, as the sample repeats most of them
    groups = [[[same.setdefault(w, w) for w in _words(t.encode())] for t in texts] for texts in (toxic, ordinary)]
    thin = [_thin_copies(g) for g in groups]
    wording = b"".join(reversed(_toxic_wording(*thin)))
    plain, size = [], 0
    for words in thin[1]:
        plain += windows(words)[:2]
        size += sum(map(len, plain[-2:]))
        if size >= ORDINARY_BYTES:
            break
    base = b"".join(plain) + b" " * 8
    # The shared text ends both dictionaries, so it costs the same in both.
    detector = Detector(base, wording + base, np.zeros(3 + len(THRESHOLDS)))
    compressors = detector.compressors()
    x = np.array([detector.features(w, compressors) for g in groups for w in g])
    y = np.repeat([1.0, 0.0], [len(g) for g in groups])
    weight = np.where(y == 1, toxic_share / len(toxic), (1 - toxic_share) / len(ordinary)) * len(y)
    detector.weights = _logistic(x, y, weight)
    return detector


def train(documents: DataFrame, labels: DataFrame) -> Detector | float:
    """A detector from ``labels`` (doc_id, toxic), or the share of toxic labels if only one kind is there."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        return float(counts.get(1, 0) > 0)
    first = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(first).limit(TOXIC_SAMPLE).union(known.where("toxic = 0").orderBy(first).limit(ORDINARY_SAMPLE))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").orderBy("doc_id").select("toxic", "text").collect()
    toxic, ordinary = ([r["text"] for r in sample if r["toxic"] == kind] for kind in (1, 0))
    return fit(toxic, ordinary, counts[1] / total) if toxic and ordinary else counts[1] / total


def score_toxicity(documents: DataFrame, detector: Detector | float) -> DataFrame:
    """``documents`` with score (0 to 1)."""
    if isinstance(detector, float):
        return documents.withColumn("score", F.lit(detector))
    bound_batches(documents.sparkSession)
    if "score" in documents.columns:
        documents = documents.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = detector.compressors()
        for batch in slices(batches):
            raw, at = column_bytes(batch.column("text"))
            data = raw.tobytes()
            rows = [detector.features(_words(data[a:b]), compressors) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(detector.scores(rows))], names=[*batch.schema.names, "score"])

    return documents.mapInArrow(run, documents.withColumn("score", F.lit(0.0)).schema)


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """Whether a document's labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 0, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned without the held-out fifth of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(documents, train(documents, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
