"""Generation attempts: result URLs, outcome kinds, current outcome per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.functions.json import vint, vstr, vtype, with_json
from clipyard.settings import OUTCOME_PRECEDENCE

c = F.col


def with_result_url(df: DataFrame, task: str = "task", out: str = "output_url") -> DataFrame:
    """Add the one output URL of a returned task payload.

    In order: ``output[0]`` when it is a string; ``output[0].url`` when that
    is a non-empty string; ``output`` when it is a string. An empty result,
    non-JSON text and JSON null give NULL.
    """
    df = with_json(df, task, "_tj")
    v = c("_tj.value")
    is_obj = c("_tj.kind") == "object"
    df = (df.withColumn("_out_t", F.when(is_obj, vtype(v, "$.output")))
          .withColumn("_first_t", F.when(is_obj, vtype(v, "$.output[0]"))))
    url = (F.when(c("_out_t").startswith("ARRAY") & (c("_first_t") == "STRING"), vstr(v, "$.output[0]"))
           .when(c("_out_t").startswith("ARRAY") & c("_first_t").startswith("OBJECT"), vstr(v, "$.output[0].url"))
           .when(c("_out_t") == "STRING", vstr(v, "$.output")))
    return df.withColumn(out, F.nullif(url, F.lit(""))).drop("_tj", "_out_t", "_first_t")


def with_error_fields(df: DataFrame, error: str = "error") -> DataFrame:
    """Add ``error_name``, ``error_message`` and ``error_status`` of a logged error.

    The name defaults to ``Error`` and the message to the error text itself;
    the status is kept only when it is a whole number. All three are NULL
    without an error.
    """
    df = with_json(df, error, "_ej")
    v = c("_ej.value")
    has = c(error).isNotNull()
    obj = c("_ej.kind") == "object"
    return (df.withColumn("error_name", F.when(has, F.coalesce(F.when(obj, vstr(v, "$.name")), F.lit("Error"))))
            .withColumn("error_message", F.when(has, F.coalesce(F.when(obj, vstr(v, "$.message")), c(error))))
            .withColumn("error_status", F.when(has & obj, vint(v, "$.status")))
            .drop("_ej"))


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """Distinct attempt rows with their outcome, the record it leaves and the status it implies."""
    rows = with_error_fields(with_result_url(attempts.distinct()))
    kind = c("error_kind")
    outcome = (F.when(kind == "task_failed", F.lit("task_failed"))
               .when(kind == "timed_out", F.lit("timed_out"))
               .when(kind == "denied", F.lit("denied"))
               .when(kind.isNotNull(), F.lit("request_failed"))
               .when(c("output_url").isNull(), F.lit("no_output_url"))
               .when(c("download_status").between(200, 299), F.lit("succeeded"))
               .otherwise(F.lit("download_failed")))
    rows = rows.withColumn("outcome", outcome)
    o = c("outcome")
    record = (F.when(o == "task_failed", F.lit("task_failed"))
              .when(o.isin("denied", "request_failed"), F.lit("request_failed"))
              .when(o == "succeeded", F.lit("success")))
    rows = rows.withColumn("record_kind", record)
    status = (F.when(c("record_kind") == "success", F.lit("succeeded"))
              .when(c("record_kind").isNotNull(), F.lit("failed"))
              .otherwise(F.lit("preflight_only")))
    rank = F.create_map(*[F.lit(x) for i, name in enumerate(OUTCOME_PRECEDENCE) for x in (name, i)])
    return (rows.withColumn("resulting_status", status)
            .withColumn("outcome_rank", F.element_at(rank, o)))


def attempt_order(prefix: str = "") -> list:
    """Sort key of attempts: attempt number, start, log time; among ties the better outcome is later."""
    return [c(prefix + "attempt_no"), c(prefix + "started_at"), c(prefix + "logged_at"),
            (-c(prefix + "outcome_rank")).alias("neg_rank")]


LATEST_FIELDS = ("outcome", "resulting_status", "record_kind", "task_id", "output_url", "error_name",
                 "error_status")


def outcome_partials(classified: DataFrame) -> DataFrame:
    """Per run: attempt count, latest attempt and last log time of some attempt rows.

    ``max`` over a struct led by the sort key is an arg-max that Spark
    combines map-side, so a run with very many attempts still costs one row
    per partition before the shuffle. Partials of disjoint row sets merge by
    ``sum`` and ``max`` (:func:`finish_outcomes`).
    """
    tie_break = [c("ended_at"), c("error"), c("task"), c("download_status"), c("error_kind")]
    latest = F.max(F.struct(*attempt_order(), *[c(f) for f in LATEST_FIELDS], *tie_break))
    return classified.groupBy("run_id").agg(F.count("*").alias("attempts"), latest.alias("l"),
                                            F.max("logged_at").alias("last_logged_at"))


def finish_outcomes(partials: DataFrame) -> DataFrame:
    """One current outcome row per run from merged partials."""
    merged = partials.groupBy("run_id").agg(F.sum("attempts").cast("bigint").alias("attempts"), F.max("l").alias("l"),
                                            F.max("last_logged_at").alias("last_logged_at"))
    return merged.select("run_id", "attempts", c("l.outcome").alias("final_outcome"),
                         c("l.resulting_status").alias("final_status"), c("l.record_kind").alias("record_kind"),
                         c("l.task_id").alias("task_id"), c("l.output_url").alias("output_url"),
                         c("l.error_name").alias("error_name"), c("l.error_status").alias("error_status"),
                         "last_logged_at")


def current_outcomes(classified: DataFrame) -> DataFrame:
    """One row per run: its latest attempt's outcome and the attempt count."""
    return finish_outcomes(outcome_partials(classified))


def retry_history(classified: DataFrame) -> DataFrame:
    """Per run: its attempts' outcomes in order, the final one and the time to first success."""
    # Attempts that tie on the order have one outcome, so their place among each other makes no difference.
    item = F.struct(*attempt_order(), c("ended_at"), c("outcome"))
    grouped = classified.groupBy("run_id").agg(
        F.array_sort(F.collect_list(item)).alias("seq"), F.min("started_at").alias("first_started_at"))
    first_success = F.get(F.filter(c("seq"), lambda x: x["outcome"] == "succeeded"), 0)
    return grouped.select(
        "run_id", F.size("seq").cast("bigint").alias("attempts"),
        F.transform(c("seq"), lambda x: x["outcome"]).alias("outcomes"),
        F.element_at(c("seq"), -1)["outcome"].alias("final_outcome"),
        "first_started_at",
        ((F.unix_micros(first_success["ended_at"]) - F.unix_micros(c("first_started_at"))) / 1e6)
        .alias("seconds_to_success"))


def failure_breakdown(classified: DataFrame) -> DataFrame:
    """Failed attempts per week (Monday, UTC), outcome and error name."""
    failed = classified.where(c("outcome") != "succeeded")
    return (failed.groupBy(F.to_date(F.date_trunc("week", c("started_at"))).alias("week_start"), "outcome", "error_name")
            .agg(F.count("*").alias("attempts"), F.countDistinct("run_id").alias("runs")))


def latency_quantiles(classified: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile attempt duration per outcome.

    ``percentile_approx`` keeps a mergeable sketch per partition; with
    ``accuracy`` 10000 the rank error is at most 0.01% of the rows.
    """
    done = classified.where(c("ended_at").isNotNull()).withColumn(
        "seconds", (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6)
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (done.groupBy("outcome").agg(F.count("*").alias("attempts"), q.alias("q"))
            .select("outcome", "attempts", c("q")[0].alias("p50_seconds"), c("q")[1].alias("p90_seconds"),
                    c("q")[2].alias("p99_seconds")))


