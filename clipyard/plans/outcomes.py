"""Queries of the generation side: attempts, outcomes and upload receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import outcomes as O
from clipyard.operators import requests as Q
from clipyard.sources.tables import Tables

c = F.col


def result_url_extraction(spark: SparkSession, root: str) -> DataFrame:
    """The output URL of every distinct returned task payload."""
    tasks = Tables(spark, root).attempts.select("task").where(c("task").isNotNull()).distinct()
    return O.with_result_url(tasks).select("task", "output_url")


def outcome_classification(spark: SparkSession, root: str) -> DataFrame:
    """Distinct logged attempts sorted into outcome kinds, with normalised errors."""
    return O.classify_attempts(Tables(spark, root).attempts).select(
        "run_id", "attempt_no", "started_at", "logged_at", "outcome", "record_kind", "resulting_status",
        "error_name", "error_message", "error_status")


def outcome_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One current outcome per run from the attempt log."""
    return O.current_outcomes(O.classify_attempts(Tables(spark, root).attempts))


def retry_history(spark: SparkSession, root: str) -> DataFrame:
    """Each run's attempts in order, its final outcome and time to first success."""
    return O.retry_history(O.classify_attempts(Tables(spark, root).attempts))


def failure_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts per week, outcome and error name."""
    return O.failure_breakdown(O.classify_attempts(Tables(spark, root).attempts))


def attempt_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate attempt duration quantiles per outcome."""
    return O.latency_quantiles(O.classify_attempts(Tables(spark, root).attempts))


def upload_uri_extraction(spark: SparkSession, root: str) -> DataFrame:
    """The service URI of each uploaded file from its latest usable receipt."""
    return Q.upload_uris(Tables(spark, root).upload_receipts)


def unusable_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Upload receipts that yield no service URI, with the reason."""
    return Q.unusable_receipts(Tables(spark, root).upload_receipts)
