"""Hard negatives against scores of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipyard.llm import hard_negatives as hn


def plain_negatives(rows, chosen):
    """All scores of every anchor, with whole numbers."""
    clean = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            clean[i] = min(clean.get(i, (label, vector)), (label, vector))
    whole = {i: [math.floor(256 * x) for x in v] for i, (_, v) in clean.items()}
    found = []
    for a in filter(chosen, clean):
        score = {i: sum(x * y for x, y in zip(whole[a], v)) for i, v in whole.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if clean[i][0] == clean[a][0]][:5]:
            hard = [i for i in ranked if clean[i][0] != clean[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(a, p, r + 1, n, score[p], score[n]) for r, n in enumerate(hard[:3])]
    return sorted(found)


@pytest.mark.parametrize("size", [1.0, 5e5])
def test_negatives_equal_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hn, "SIDE", 60)  # several cells
    monkeypatch.setattr(hn, "CHUNK", 16)
    rng = random.Random(3)
    centres = [[rng.gauss(0, size) for _ in range(6)] for _ in range(5)]
    vector = lambda: [float(np.float32(x + rng.gauss(0, 0.3 * size))) for x in rng.choice(centres)]
    rows = [(i, rng.randrange(3), vector()) for i in range(400)]
    rows += [(i, i % 3, rows[8][2]) for i in range(400, 480)]  # one vector many times
    rows += [(480, None, vector()), (481, 1, None), (484, 1, [1.0, None]), (488, 2, [math.nan] * 6), (492, 2, [math.inf] * 6),
             (496, 0, []), (500, 1, vector()[:3]), (None, 1, vector()), rows[4], (8, 2, vector())]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, label int, embedding array<float>, score int, positives int")
    got = hn.hard_negatives(df, F.col("vec_id") % 4 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 4 == 0)


def test_bounds_save_scores_and_nothing_is_lost(monkeypatch):
    monkeypatch.setattr(hn, "CHUNK", 100)
    rng = np.random.default_rng(4)
    anchors = np.floor(rng.normal(0, 100, 8)) + np.floor(rng.normal(0, 2, (50, 8)))
    vectors = np.floor(rng.normal(0, 100, (3000, 8)))
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ np.asarray(other)

    arrays = lambda x, start: {"ids": np.arange(start, start + len(x)), "labels": np.zeros(len(x), int), "vectors": x}
    windows = [[hn.Best(-np.inf, np.inf, 5)] for _ in anchors]
    hn.search(arrays(anchors, 10000), arrays(vectors, 0) | {"vectors": vectors.view(Counted)}, windows, True)
    for anchor, (window,) in zip(anchors, windows):
        scores = vectors @ anchor
        assert [i for _, i in window.rows] == sorted(range(3000), key=lambda i: (-scores[i], i))[:5]
    assert sum(scored) < 0.3 * len(anchors) * len(vectors)


def test_no_rows_and_vectors_beyond_a_bigint(spark):
    df = spark.createDataFrame([(0, 1, [1e30]), (1, 1, [1.0]), (2, 2, [0.9])], "vec_id long, label int, embedding array<double>")
    for some in (df, df.limit(0)):
        assert hn.hard_negatives(some, F.col("vec_id") % 2 == 0).count() == 0
