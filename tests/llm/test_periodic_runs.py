"""Periodic runs against a search through all periods."""

import hashlib
import random

import numpy as np

from clipyard.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch of each period, kept where no shorter period fits."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            smaller = any(all(words[x] == words[x + r] for x in range(i, i + length - r)) for r in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_words(rng):
    words = []
    for _ in range(rng.randrange(1, 5)):
        words += [rng.choice("abc") for _ in range(rng.randrange(8))]
        words += ([rng.choice("abcd") for _ in range(rng.randrange(1, 9))] * rng.randrange(1, 8))[:rng.randrange(1, 50)]
    return words


def test_runs_equal_a_search_through_all_periods():
    rng = random.Random(1)
    for _ in range(1500):
        words = looping_words(rng)
        got = periodic_runs.find_runs(np.array([ord(w) - 97 for w in words]), 6, 4)
        assert [tuple(r) for r in got.tolist()] == plain_runs(words), words


def test_documents_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "PASS_WORDS", 100)  # several passes
    rng = random.Random(2)
    texts = [None, "", " \t\n", "one", "x " * 5, "x\x0b" * 6, "É é " * 4, "a b c " * 40000, "same " * 9, "same " * 9]
    texts += [rng.choice([" ", "\n "]).join(looping_words(rng)) for _ in range(60)]
    df = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], "doc_id long, text string, start int, runs string")
    found = periodic_runs.repeated_stretches(df.union(df.where("doc_id = 1"))).collect()
    rows = {r.doc_id: r for r in found}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        words = (text or "").replace("\x0b", " ").split()
        runs = [(0, 120000, 3)] if len(words) > 1000 else plain_runs(words)
        again = {x for s, n, q in runs for x in range(s + q, s + n)}
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        r = rows[i]
        assert r.n_runs == len(runs) and r.runs_sha256 == digest("".join("%d,%d,%d\n" % x for x in runs))
        assert r.collapsed_sha256 == digest(" ".join(w for x, w in enumerate(words) if x not in again))
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (r.start, r.length, r.period) == best
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert periodic_runs.repeated_stretches(df.limit(0)).count() == 0
