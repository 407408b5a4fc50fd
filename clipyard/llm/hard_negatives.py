"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Anchors and rows are dealt into a grid of cells, so that every anchor meets
every row once and a cell holds a bounded part of both. A cell links its
anchors by a spanning tree of short edges. The score of a row at an anchor
differs from that at the anchor's parent by at most the length of the edge
times the length of the row, so most scores need not be worked out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.session import checkpointed

c = F.col

# Most anchors and most rows of a cell, and rows that a cell scores at a time.
SIDE, CHUNK = 8192, 1024
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, other_id bigint, score bigint"


def spanning_tree(vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Minimum spanning tree as (node, parent, length of the edge), parents first; the root's parent is -1."""
    points = vectors.astype(float)
    squares = (points ** 2).sum(1)
    near, parent, at = np.full(len(points), np.inf), np.full(len(points), -1), 0
    left = np.ones(len(points), bool)
    for _ in range(len(points)):
        yield at, int(parent[at]), float(np.linalg.norm(points[at] - points[parent[at]])) if parent[at] >= 0 else 0.0
        left[at] = False
        away = squares + squares[at] - 2 * (points @ points[at])
        closer = left & (away < near)
        near[closer], parent[closer] = away[closer], at
        at = int(np.argmin(np.where(left, near, np.inf))) if np.isfinite(near[left]).any() else int(np.argmax(left))


class Best:
    """The first ``keep`` rows by score, then id, with scores from ``low`` to ``high``."""

    def __init__(self, low: float, high: float, keep: int):
        self.low, self.high, self.keep, self.rows = low, high, keep, []

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows that are ordered by descending score, then id."""
        first = np.searchsorted(-scores, -self.high) if self.high < np.inf else 0
        some = slice(first, first + self.keep)
        new = [(-int(s), int(i)) for s, i in zip(scores[some], ids[some]) if s >= self.low]
        if new:
            self.rows = sorted(self.rows + new)[:self.keep]
            if len(self.rows) == self.keep:
                self.low = max(self.low, -self.rows[-1][0])


def search(anchors: dict, rows: dict, windows: list[list[Best]], same_label: bool) -> None:
    """Fill each anchor's windows with rows of its own label, itself left out, or of other labels.

    ``anchors`` and ``rows`` hold arrays ``ids``, ``labels`` and ``vectors``. Known scores and bounds of a row
    at an anchor bound those at its children; only rows whose bounds touch a window are scored.
    """
    tree = list(spanning_tree(anchors["vectors"]))
    lengths = np.linalg.norm(rows["vectors"].astype(float), axis=1)
    # Allows for rounding, also of scores beyond a double's 53 bits.
    rounding = 1e-12 * np.linalg.norm(anchors["vectors"].astype(float), axis=1).max()
    for at in range(0, len(lengths), CHUNK):
        ids, labels, vectors = (rows[k][at:at + CHUNK] for k in ("ids", "labels", "vectors"))
        bounds = {}
        for node, parent, edge in tree:
            anchor, wanted = anchors["vectors"][node], windows[node]
            if parent < 0:
                scores = vectors @ anchor
                low = high = scores.astype(float)
                near = np.arange(len(ids))
            else:
                reach = (edge * (1 + 1e-9) + rounding) * lengths[at:at + CHUNK]
                low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
                touched = (high >= min((w.low for w in wanted), default=np.inf)) & (low <= max((w.high for w in wanted), default=-np.inf))
                near = np.flatnonzero(touched)
                scores = vectors[near] @ anchor
                low[near] = high[near] = scores
            bounds[node] = low, high
            able = ((labels[near] == anchors["labels"][node]) == same_label) & (ids[near] != anchors["ids"][node])
            scores, some = scores[able], ids[near][able]
            order = np.lexsort((some, -scores))
            for window in wanted:
                window.add(scores[order], some[order])


def _arrays(table: pa.Table, scale: int) -> dict:
    """Ids, labels and whole-numbered vectors; shorter vectors end in zeros."""
    lists = table["embedding"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((len(sizes), sizes.max(initial=0)))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
    return {"ids": table["vec_id"].to_numpy(), "labels": table["label"].to_numpy(), "vectors": vectors}


def _meet(anchors: DataFrame, rows: DataFrame, keep: int, same_label: bool, percent: tuple[int, int], scale: int) -> DataFrame:
    """First ``keep`` rows of each anchor and, if it has ``positives``, of each positive's window of scores."""
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = rows.count()
    across = max(1, -(-anchors.count() // SIDE))
    down = max(1, -(-n_rows // SIDE), min(-(-spread // across), -(-n_rows // CHUNK)))

    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            some, others = _arrays(left, scale), _arrays(right, scale)
            width = max(x["vectors"].shape[1] for x in (some, others))
            for x in (some, others):
                x["vectors"] = np.pad(x["vectors"], ((0, 0), (0, width - x["vectors"].shape[1])))
            # Doubles are exact up to 53 bits; greater scores need whole numbers.
            if np.prod([np.linalg.norm(x["vectors"], axis=1).max() for x in (some, others)]) >= 2 ** 53:
                for x in (some, others):
                    x["vectors"] = x["vectors"].astype(np.int64)
            positives = [p or [{"id": None, "score": None}] for p in left["positives"].to_pylist()]
            windows = [[Best(-np.inf, np.inf, keep) if p["id"] is None else
                        Best(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100, keep) for p in ps] for ps in positives]
            search(some, others, windows, same_label)
            found = [(int(i), p["id"], p["score"], other, -score) for i, ps, ws in zip(some["ids"], positives, windows)
                     for p, w in zip(ps, ws) for score, other in w.rows]
        names = [x.split()[0] for x in FOUND.split(", ")]
        return pa.table({k: pa.array([r[i] for r in found], pa.int64()) for i, k in enumerate(names)})

    lane = lambda lanes: F.pmod(F.xxhash64("vec_id"), F.lit(lanes)).cast("int")
    left = anchors.withColumn("across", lane(across)).withColumn("down", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    # Columns of their own, since both sides of a cogroup may not share any.
    right = rows.select(*[c(x).alias(x) for x in rows.columns]).withColumn("down", lane(down)).withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
    met = left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(cell, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(c("score").desc(), "other_id")
    return met.withColumn("rank", F.row_number().over(order)).where(c("rank") <= keep)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """The hardest negatives of every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. ``anchors`` is a condition on these columns. Components are
    multiplied by ``scale`` and rounded down; scores are inner products, the
    higher the better, ties by smaller id. Positives are the first rows of the
    anchor's label. Negatives are the first rows of other labels whose score
    lies within ``percent`` of the positive's; there are fewer, or none, where
    fewer exist.

    Rows with a NULL or non-finite part take no part, nor do vectors so long
    that a score might not fit into a bigint. Of rows that repeat an id, the one
    with the smallest label, then vector, counts. Vectors of different lengths
    are compared as if the shorter ended in zeros.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2.0)))
    rows = checkpointed(
        vectors.where(c("vec_id").isNotNull() & c("label").isNotNull() & sound).where(square < 2.0 ** 62)
        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
    chosen = rows.where(anchors)
    near = _meet(chosen.withColumn("positives", F.lit(None).cast("array<struct<score: bigint, id: bigint>>")),
                 rows, positives, True, percent, scale)
    near = near.groupBy(c("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("score", c("other_id").alias("id"))).alias("positives"))
    found = _meet(checkpointed(chosen.join(near, "vec_id")), rows, negatives, False, percent, scale)
    return found.select("anchor_id", "positive_id", "rank", c("other_id").alias("negative_id"), "positive_score", c("score").alias("negative_score"))
