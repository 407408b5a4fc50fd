"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period, long enough to hold several whole
periods and extended as far as the period holds. Runs are found with a
dictionary of basic factors: all stretches of one, two, four, ... words get
names such that equal stretches have equal names. Inside a run, a stretch at
least one period long comes back exactly one period later, so neighbouring
positions with the same distance to their successor are a run.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col

# Words that one pass looks at; short texts share a pass, a longer one has its own.
PASS_WORDS = 1 << 17

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("strongest", RUN), ("collapsed", pa.string())])


def find_runs(codes: np.ndarray, least_length: int, least_periods: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of codes from 0, by start, then period.

    ``least_periods`` is 3 or more. A period q is looked for among stretches of
    the first power of two from q on: that is long enough for the successor to
    be exactly q away, and each run is found at one length only. Stretches that
    occur once can't be in a longer one that occurs twice, so few remain.
    """
    found, width = [np.empty((0, 3), np.int64)], 1
    at, keys, most = np.arange(len(codes)), codes.astype(np.int64), len(codes) // least_periods
    while len(at) and width < 2 * most:
        order = np.argsort(keys, kind="stable")
        ranked, here = keys[order], at[order]
        again = ranked[1:] == ranked[:-1]
        away = np.zeros(len(codes), np.int64)
        away[here[:-1][again]] = (here[1:] - here[:-1])[again]
        near = np.flatnonzero((2 * away > width) & (away <= width))
        if len(near):
            period = away[near]
            first = np.flatnonzero(np.r_[True, (np.diff(near) != 1) | (np.diff(period) != 0)])
            last = np.r_[first[1:], len(near)] - 1
            length = near[last] - near[first] + width + period[first]
            long = length >= np.maximum(least_length, least_periods * period[first])
            found.append(np.stack([near[first], length, period[first]], 1)[long])
        # Names of the next length: pairs of names, where both stretches occur more than once.
        names = np.full(len(codes) + width, -1)
        repeated = np.r_[again, False] | np.r_[False, again]
        names[here[repeated]] = np.cumsum(np.r_[True, ~again])[repeated]
        at = np.flatnonzero((names[:-width] >= 0) & (names[width:] >= 0))
        keys = names[at] * (len(codes) + 1) + names[at + width]
        width *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]], least_length: int, least_periods: int) -> list[dict]:
    """Runs, the strongest run and the collapsed text of some texts, given as words."""
    known, starts = {}, np.cumsum([0] + [len(words) + 1 for words in texts])
    codes = np.empty(starts[-1], np.int64)
    for words, start in zip(texts, starts):
        codes[start:start + len(words)] = [known.setdefault(w, len(known)) for w in words]
    # A code of its own behind each text keeps runs from crossing it.
    codes[starts[1:] - 1] = len(known) + np.arange(len(texts))
    runs = find_runs(codes, least_length, least_periods)
    repeats = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats) == 0
    edges = np.searchsorted(runs[:, 0], starts)
    results = []
    for words, start, a, b in zip(texts, starts, edges, edges[1:]):
        own = [{"start": s - int(start), "length": n, "period": q} for s, n, q in runs[a:b].tolist()]
        strongest = min(own, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]), default=None)
        left = [words[i] for i in np.flatnonzero(kept[start:start + len(words)])] if own else words
        results.append({"n_words": len(words), "runs": own, "strongest": strongest, "collapsed": b" ".join(left).decode()})
    return results


def word_runs(text: Column | str, least_length: int = 6, least_periods: int = 4) -> Column:
    """Runs of a text's words, as ``struct<n_words, runs, strongest, collapsed>``.

    Words are what ASCII white space separates, numbered from 0; NULL has none.
    ``runs`` holds ``start, length, period`` of each run, by start, then period.
    ``strongest`` is the run with the most periods (ties: the first, then the
    shorter period), NULL without runs. ``collapsed`` is the text with one space
    between words and only the first period of every run.
    """

    @F.arrow_udf("struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, "
                 "strongest: struct<start: bigint, length: bigint, period: bigint>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        done, some, size = [], [], 0
        for text in texts:
            some.append((text.as_py() or "").encode().split())
            size += len(some[-1])
            if size >= PASS_WORDS:
                done.append(pa.array(_search(some, least_length, least_periods), FOUND))
                some, size = [], 0
        return pa.concat_arrays(done + [pa.array(_search(some, least_length, least_periods), FOUND)])

    return search(text)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """How repetitive each document is, with digests of its runs and of its collapsed text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated
    rows stay. ``start, length, period, exponent_milli`` describe the strongest
    run. ``runs_sha256`` covers one line ``start,length,period`` for each run.
    """
    found = docs.select("doc_id", word_runs("text").alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
