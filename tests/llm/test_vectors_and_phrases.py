"""Nearest vectors, hard negatives and fixed phrases against plain versions."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roleboard.llm import hard_negatives, nearest_vectors, phrases

VECTORS = "vec_id long, embedding array<float>, label int, score double"


def _vectors(spark, rows):
    # Vectors made up for the test; the column score clashes with one that the jobs return.
    return spark.createDataFrame([(i, v, label, 0.5) for i, v, label in rows], VECTORS)


def _odd_vectors():
    """Random vectors with copies, ties, nulls and values that are not finite."""
    rng = np.random.default_rng(7)
    some = rng.standard_normal((300, 8)).round(2)
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(some)]
    rows += [(400 + i, some[5].tolist(), 0) for i in range(120)]  # one vector stored many times
    rows += [(600, None, 1), (620, [], 1), (640, [0.0] * 8, 1), (660, [1.0, None] + [0.0] * 6, 1)]
    rows += [(680, [float("nan")] * 8, 1), (700, [float("inf")] + [0.0] * 7, 1), (720, [3.0], 2), (None, [1.0] * 8, 0)]
    return rows + [rows[0], (740, some[1].tolist(), None)]


def _padded(vector, size=8):
    return np.array([*vector, *[0.0] * (size - len(vector))], dtype=np.float32).astype(float)


def test_nearest_vectors(spark):
    rows = _odd_vectors()
    got = defaultdict(list)
    for r in nearest_vectors.find_nearest(_vectors(spark, rows), F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id, r["rank"]))
    good = {i: _padded(v) for i, v, _ in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    queries = [i for i in good if i % 20 == 0]
    assert sorted(got) == sorted(queries) and 720 in got and 640 not in got
    hits = 0
    for q in queries:
        want = sorted((-float(sum(a * b for a, b in zip(v, good[q]))), i) for i, v in good.items() if i != q)[:10]
        found = [(s, i) for s, i, _ in got[q]]
        assert found == sorted(found) and [r for _, _, r in got[q]] == list(range(1, 11))
        for s, i in found:
            assert i != q and s == pytest.approx(-good[i] @ good[q], abs=1e-12)
        hits += len({i for _, i in found} & {i for _, i in want})
    assert hits >= 0.9 * 10 * len(queries)


def test_vector_jobs_on_few_rows_and_none(spark):
    two = _vectors(spark, [(0, [1.0, 0.0], 1), (100, [0.5, 0.5], 1)])
    got = nearest_vectors.find_nearest(two, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 100, 0.5)]
    assert hard_negatives.mine_negatives(two, F.col("vec_id") == 0).collect() == []
    none = two.limit(0)
    assert nearest_vectors.find_nearest(none, F.lit(True)).collect() == []
    assert hard_negatives.mine_negatives(none, F.lit(True)).collect() == []


def test_recall_on_a_table_of_vectors(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = {r.vec_id: np.array(r.embedding, float) for r in table.collect()}
    found = {(r.query_id, r.vec_id) for r in nearest_vectors.nearest_vectors(spark, sf001).collect()}
    want = {(q, i) for q in rows if q % 20 == 0
            for _, i in sorted((-(v @ rows[q]), i) for i, v in rows.items() if i != q)[:20]}
    assert len(found) == len(want) and len(found & want) >= 0.9 * len(want)


def test_hard_negatives(spark):
    rows = _odd_vectors()
    got = {tuple(r) for r in hard_negatives.mine_negatives(_vectors(spark, rows), F.col("vec_id") % 20 == 0).collect()}
    good = {i: (label, np.floor(256 * _padded(v)).astype(int)) for i, v, label in rows
            if i is not None and v is not None and label is not None and None not in v and np.isfinite(v).all()}
    want = set()
    for a in (i for i in good if i % 20 == 0):
        order = sorted((-int(v @ good[a][1]), i, label) for i, (label, v) in good.items() if i != a)
        for top, p, _ in [x for x in order if x[2] == good[a][0]][:5]:
            below = [(s, i) for s, i, label in order if label != good[a][0] and 80 * -top <= 100 * -s <= 100 * -top][:5]
            want |= {(a, p, n + 1, i, -top, -s) for n, (s, i) in enumerate(below)}
    assert got == want and len(want) > 100


def test_spanning_tree_bounds_leave_out_far_candidates():
    """With anchors close together, bounds spare most candidates and lose none that counts."""
    import pyarrow as pa

    rng = np.random.default_rng(3)
    anchors = (rng.integers(-200, 200, 16) + rng.integers(-2, 3, (30, 16))).astype(float)
    points = rng.integers(-200, 200, (2000, 16)).astype(float)
    table = pa.table({"vec_id": np.arange(2000), "label": np.zeros(2000, int), "vector": points.tolist()})
    block, scored = hard_negatives.Candidates(table, 16), 0
    top = np.sort(points @ anchors.T, axis=0)[-20]
    for here, rows, scores in block.along(anchors, lambda here, low, high: high >= top[here]):
        true = points @ anchors[here]
        assert set(np.flatnonzero(true >= top[here])) <= set(rows) and (scores == true[rows]).all()
        scored += len(rows)
    assert scored < 0.2 * 30 * 2000


def _plain_phrases(docs, least, most):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, n, out = defaultdict(Counter), Counter(), []
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(low)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 80 * f[p[i : i + k]]}
        rows = []
        for p in found.keys() - inside:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, most", [(3, 2000), (5, 7)])
def test_phrases(spark, least, most):
    # Texts made up for the test: few words, so that runs repeat, overlap and tie.
    rng = np.random.default_rng(11)
    words = np.array(["New", "york", "york", "city", "ünder", "the", "THE", "a", "of,", "x.", "end\n", "tab\tbed", "a  b", "(c)"])
    docs = [(" ".join(rng.choice(words, rng.integers(0, 40))), ["en", "de", None, "und"][i % 4]) for i in range(240)]
    docs += [(None, "en"), ("", "en"), (" ,. ", None), ("a b c d e f g " * 3000, "fr"), ("w" * 200_000, "fr")]
    docs += [("exactly this notice stands here, always", "en")] * 9
    df = spark.createDataFrame([(t, lang, 1.0) for t, lang in docs], "text string, lang string, score double").repartition(5)
    got = sorted(tuple(r) for r in phrases.find_phrases(df, least, most).collect())
    assert got == _plain_phrases(docs, least, most)


def test_phrases_of_no_documents(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert phrases.find_phrases(none).collect() == []
