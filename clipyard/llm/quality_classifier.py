"""Quality classifier trained from few labels by co-training two views of a document.

One classifier reads the text, the other the metadata: source, language and
length. In every round each labels all unlabelled documents that it is sure
about for the other; the cluster adds them up to sums of fixed size, from which
both are fitted again. The calibrated answers of both are then added up to score every
document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.text_vectors import byte_pair_vector
from clipyard.session import checkpointed

c = F.col

TEXT_BITS, METADATA_SLOTS = 8, 128
# Labelled rows that the driver trains on, at most about.
LABELLED_ROWS = 5000
# Groups of tasks whose sums are added up on the cluster before the driver gets them.
SUM_GROUPS = 64
ROUNDS = 4
# A view passes on a label when its calibrated probability is this near to 0 or 1.
SURE = 0.98
COLUMNS = ("text", "lang", "source", "n_chars")


def text_view(text: str | None) -> np.ndarray:
    """Byte pairs of the whole text, and how much its words and lines repeat."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    size = len(words) or 1
    shape = [len(set(words)) / size, len(set(zip(words, words[1:], words[2:]))) / size, len(set(lines)) / len(lines), np.log1p(size) / 8]
    return np.concatenate([8 * byte_pair_vector(text, TEXT_BITS), 4 * np.float32(shape)])


def metadata_view(lang: str | None, source: str | None, n_chars: int | None) -> np.ndarray:
    """Hashed source and language, their pair, and the stated length."""
    view = np.zeros(METADATA_SLOTS + 1, np.float32)
    for name in (f"lang {lang}", f"source {source}", f"both {lang} {source}"):
        view[zlib.crc32(name.encode()) % METADATA_SLOTS] += 1
    view[-1] = np.log1p(max(0, n_chars or 0)) / 8
    return view


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights of a logistic regression, the constant last.

    Every step solves with the same upper bound of the curvature, which is
    inverted once and makes each step an improvement.
    """
    x = np.c_[x, np.ones(len(x), np.float32)].astype(np.float32)
    bound = np.linalg.inv(x.T @ x / (4 * len(x)) + penalty * np.eye(x.shape[1]))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        miss = _probability(x @ weights.astype(np.float32)) - y
        weights = weights - bound @ (x.T @ miss.astype(np.float32) / len(x) + penalty * weights)
    return weights.astype(np.float32)


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


@dataclass(frozen=True)
class View:
    """A classifier and the line that calibrates its log-odds."""
    weights: np.ndarray
    calibration: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.calibration[0] * (x @ self.weights[:-1] + self.weights[-1]) + self.calibration[1]


@dataclass(frozen=True)
class QualityModel:
    """Both views and the log-odds of a good document among the labelled ones."""
    text: View | None
    metadata: View | None
    prior: float

    def probability(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Chance that each document is good; both views hold the prior, which counts once."""
        if self.text is None:
            return np.full(len(text), 1.0 if self.prior >= 0 else 0.0)
        return _probability(self.text.log_odds(text) + self.metadata.log_odds(metadata) - self.prior)


def co_train(views: list[np.ndarray], labels: np.ndarray, unlabelled_sums: Callable[[list[list[View]]], list[np.ndarray]]) -> QualityModel:
    """Train both views on labelled rows (1 or 0) and on what they tell each other about the unlabelled ones.

    ``unlabelled_sums`` gets the views of all rounds so far and returns the
    ``label_sums`` of the unlabelled rows for each view. A fifth of the labelled
    rows is held out to calibrate. Without labels of both kinds every document
    gets the kind that there is, good if there is none.
    """
    good, bad = (labels == 1).sum(), (labels == 0).sum()
    if min(good, bad) < 5:
        return QualityModel(None, None, float(good - bad))
    held = np.arange(1, len(labels) + 1) % 5 == 0
    rounds = [[_calibrated(fit_logistic(x[~held], labels[~held]), x[held], labels[held]) for x in views]]
    while len(rounds) < ROUNDS:
        sums = [label_sums(x[~held], labels[~held]) + more for x, more in zip(views, unlabelled_sums(rounds))]
        rounds.append([_calibrated(fit_sums(total), x[held], labels[held]) for total, x in zip(sums, views)])
    return QualityModel(*rounds[-1], float(np.log(good / bad)))


def _calibrated(weights: np.ndarray, x: np.ndarray, labels: np.ndarray) -> View:
    raw = x @ weights[:-1] + weights[-1]
    return View(weights, fit_logistic(raw[:, None].astype(np.float32), labels, penalty=1e-2))


def passed_labels(rounds: list[list[View]], views: list[np.ndarray]) -> list[np.ndarray]:
    """Labels that each view gets from the other, the latest that it was sure about; NaN if there is none."""
    passed = [np.full(len(x), np.nan) for x in views]
    for trained in rounds:
        for view, x, other in zip(trained, views, passed[::-1]):
            chance = _probability(view.log_odds(x))
            sure = np.abs(chance - 0.5) > SURE - 0.5
            other[sure] = chance[sure] > 0.5
    return passed


def label_sums(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Products of all columns, a constant and the label as 1 or -1, summed over the rows that have a label."""
    known = ~np.isnan(labels)
    rows = np.c_[x[known], np.ones(known.sum()), 2 * labels[known] - 1].astype(np.float32)
    return (rows.T @ rows).astype(float)


def fit_sums(sums: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights as after the first Newton step of a logistic regression, the constant last: a least-squares fit."""
    sums = sums / sums[-2, -2]
    return np.linalg.solve(sums[:-1, :-1] / 4 + penalty * np.eye(len(sums) - 1), sums[:-1, -1] / 2).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> QualityModel:
    """Co-train on all of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; NULL rows are ignored).
    Of the labelled documents about ``labelled_rows`` at most, chosen by a hash of
    the ids, are used with their label; the others count as unlabelled.
    """
    labels = labels.where(c("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("known_quality"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    some = labels.where(chance < labelled_rows / max(1, labels.count()))
    rows = docs.select("doc_id", *COLUMNS).join(F.broadcast(some), "doc_id", "left")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.to_pydict()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "quality": batch["known_quality"].cast(pa.float64()),
                "text": pa.array([text_view(x).astype(np.float32).tobytes() for x in own["text"]], pa.binary()),
                "metadata": pa.array([metadata_view(*x).tobytes() for x in zip(own["lang"], own["source"], own["n_chars"])], pa.binary())})

    found = checkpointed(rows.mapInArrow(vectors, "doc_id long, quality double, text binary, metadata binary"))
    known = found.where(c("quality").isNotNull()).toArrow().sort_by("doc_id")
    unlabelled = found.where(c("quality").isNull()).select("text", "metadata")
    return co_train(_matrices(known), known["quality"].to_numpy().astype(float), lambda rounds: _cluster_sums(unlabelled, rounds))


def _matrices(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[name].to_pylist()), np.float32).reshape(len(rows[name]), -1) if len(rows[name]) else np.empty((0, 1), np.float32)
            for name in ("text", "metadata")]


def _cluster_sums(unlabelled: DataFrame, rounds: list[list[View]]) -> list[np.ndarray]:
    """The ``label_sums`` of all unlabelled documents for both views, added up in tasks, then in groups of tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0, 0]
        for batch in batches:
            if len(batch["text"]):
                views = _matrices(batch)
                totals = [total + label_sums(x, y) for total, x, y in zip(totals, views, passed_labels(rounds, views))]
        if not np.isscalar(totals[0]):
            yield pa.RecordBatch.from_pydict({"text": [totals[0].tobytes()], "metadata": [totals[1].tobytes()]})

    def total(table: pa.Table, name: str) -> np.ndarray | int:
        # In the order of the tasks, so that every run rounds alike.
        return sum(np.frombuffer(x) for x in table.sort_by("task")[name].to_pylist())

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"task": pa.array([min(table["task"].to_pylist())], pa.int32()),
                         "text": [total(table, "text").tobytes()], "metadata": [total(table, "metadata").tobytes()]})

    parts = unlabelled.mapInArrow(add, "text binary, metadata binary").withColumn("task", F.spark_partition_id())
    merged = parts.groupBy((c("task") % SUM_GROUPS).alias("part")).applyInArrow(
        lambda key, table: merge(table), "task int, text binary, metadata binary").toArrow()
    sums = [total(merged, name) for name in ("text", "metadata")]
    return [x if np.isscalar(x) else x.reshape(int(len(x) ** 0.5), -1) for x in sums]


def quality_score(model: QualityModel, text: Column | str = "text", lang: Column | str = "lang",
                  source: Column | str = "source", n_chars: Column | str = "n_chars") -> Column:
    """Chance that a document is good, from its whole text and its metadata; NULLs count as values of their own."""

    @F.arrow_udf("double")
    def score(texts: pa.Array, langs: pa.Array, sources: pa.Array, sizes: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        own = np.array([text_view(x.as_py()) for x in texts])
        other = np.array([metadata_view(*x) for x in zip(langs.to_pylist(), sources.to_pylist(), sizes.to_pylist())])
        return pa.array(model.probability(own, other).astype(float))

    return score(text, lang, source, n_chars)


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it is kept: a good document is more likely than not."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.select("doc_id", quality_score(model).alias("score")).withColumn("kept", c("score") >= 0.5)
