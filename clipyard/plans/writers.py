"""Jobs that write the pipeline's tables, safe to re-run after a stop.

Every job writes numbered batches through :mod:`clipyard.streaming.changelog`
and commits a marker last, so a stopped run is simply started again: the
interrupted batch goes on under the same number and nothing already
committed is redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import jobs as J
from clipyard.operators import outcomes as O
from clipyard.plans import catalog as CA
from clipyard.plans import preflight as PF
from clipyard.session import checkpointed, scratch_folder
from clipyard.sources import runs as R
from clipyard.sources.tables import Tables, check_schema, row_key
from clipyard.streaming.changelog import BatchLog, is_written, read_batches, write_batch

c = F.col


def _next_batch(log: BatchLog) -> int:
    done = log.committed()
    return done[-1] + 1 if done else 0


def run_batch_preflight(spark: SparkSession, root: str, out: str) -> dict:
    """Plan the jobs under ``root`` that no earlier run has planned and write the outputs below ``out``.

    The plans are stored first and all outputs derived from them: run-folder
    collisions; rejected jobs with their reason; one preflight record per
    accepted job, partitioned by run date; requests of jobs going on to
    generation; review rows of preflight-only stops. A run that was stopped is
    finished by the next: it keeps the stored plans and every finished output,
    and leaves jobs that came since to the run after it.
    """
    t = Tables(spark, root)
    for name in ("jobs", "media_files", "video_reports", "image_reports"):
        check_schema(getattr(t, name), name)
    log = BatchLog(spark, out)
    done = log.committed()
    batch = _next_batch(log)
    if not is_written(spark, f"{out}/planned", batch):
        new = PF.planned_jobs(spark, root)
        if done:
            new = new.join(read_batches(spark, f"{out}/planned", "job_id bigint", done).select("job_id"), "job_id", "left_anti")
        write_batch(new, f"{out}/planned", batch)
    planned = spark.read.parquet(f"{out}/planned/data/batch={batch}")
    rows = PF.batch_preflight_rows(planned)
    outputs = {
        "collisions": J.folder_collisions(J.with_run_ids(J.distinct_jobs(t.jobs))),
        "rejected": rows.where(~c("accepted")).select("job_id", "reject_reason", "run_id", "run_folder"),
        "preflight": PF.record_rows(planned).select("job_id", "run_id", "run_date", "record_json"),
        "requests": PF.request_rows(planned),
        "review": rows.where(c("accepted") & c("preflight_only")).select("job_id", "run_id", "run_folder", "ratio", "warning_codes"),
    }
    for name, output in outputs.items():
        if not is_written(spark, f"{out}/{name}", batch):
            write_batch(output, f"{out}/{name}", batch, ["run_date"] if name == "preflight" else None)
    counts = {"processed": planned.count()}
    log.commit(batch, counts)
    return counts


def write_run_records(spark: SparkSession, root: str, out: str) -> None:
    """Save every valid run record partitioned by run date and kind; set corrupt ones aside with their path.

    The record text is kept as written (trimmed), so member order and
    null-valued members survive; reading the table back gives the same rows.
    """
    records = R.read_records(Tables(spark, root).sidecars)
    CA.run_record_write_rows(spark, root).write.mode("overwrite").partitionBy("run_date", "kind").parquet(f"{out}/records")
    (records.where(~c("valid")).select("path", "run_id", "kind", "modification_time", "text")
     .write.mode("overwrite").parquet(f"{out}/corrupt"))


def read_run_records(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/records").select("run_id", "kind", "run_date", "record")


def ingest_outcomes(spark: SparkSession, attempts: DataFrame, out: str) -> None:
    """Upsert the current outcome of every run in ``attempts`` and write the records outcomes leave.

    Repeated log rows are ignored and late rows simply join their run: each
    ingest merges its rows' partial aggregates with those of earlier
    ingests. Success and failure records are written partitioned by run date
    and kind, with null members kept.
    """
    check_schema(attempts, "attempts")
    log = BatchLog(spark, out)
    batch = _next_batch(log)
    done = log.committed()
    classified = O.classify_attempts(attempts)
    if done:
        seen = read_batches(spark, f"{out}/rows", "row string", done).select("row")
        classified = classified.withColumn("row", row_key("attempts")).join(seen, "row", "left_anti").drop("row")
    write_batch(classified.select(row_key("attempts").alias("row")), f"{out}/rows", batch)
    write_batch(O.outcome_partials(classified), f"{out}/partials", batch)
    log.commit(batch)
    current = current_outcomes(spark, out)
    day = F.coalesce(F.to_date(R.decode_run_id(c("run_id"))["name_time"]), F.to_date("last_logged_at"))
    record = F.to_json(F.struct("run_id", "final_outcome", "task_id", "output_url", "error_name", "error_status"),
                       {"ignoreNullFields": "false"})
    (current.where(c("record_kind").isNotNull())
     .select("run_id", day.alias("run_date"), c("record_kind").alias("kind"), record.alias("record"))
     .write.mode("overwrite").partitionBy("run_date", "kind").parquet(f"{out}/records"))


def current_outcomes(spark: SparkSession, out: str) -> DataFrame:
    done = BatchLog(spark, out).committed()
    schema = spark.read.parquet(f"{out}/partials/data/batch={done[0]}").schema
    return O.finish_outcomes(read_batches(spark, f"{out}/partials", schema, done).drop("batch"))


def write_catalog(spark: SparkSession, root: str, out: str) -> None:
    """Write the run catalog table; corrupt records are named in it, never fatal."""
    CA.run_catalog_build(spark, root).write.mode("overwrite").parquet(f"{out}/catalog")


def write_review_queue(spark: SparkSession, root: str, out: str) -> None:
    """Write the review queue table."""
    CA.review_queue(spark, root).write.mode("overwrite").parquet(f"{out}/review_queue")


def write_generation_requests(spark: SparkSession, root: str, out: str) -> None:
    """Write the request table of runs going on to generation (preflight-only stops are dropped)."""
    CA.generation_requests(spark, root).write.mode("overwrite").parquet(f"{out}/generation_requests")


def preflight_record_write(spark: SparkSession, root: str) -> DataFrame:
    """Save the preflight record of every accepted job, partitioned by run date, and read the table back.

    Rows of a date are brought together before writing, large dates in several
    files. A hash sum over all rows shows that the table holds what was given
    to it; if not, the job fails.
    """
    rows = checkpointed(PF.preflight_record_build(spark, root).select("job_id", "run_id", "run_date", c("record_json").alias("record")))
    folder = scratch_folder(spark, "preflight-records")
    rows.hint("rebalance", "run_date").write.partitionBy("run_date").parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    if _content(written) != _content(rows):
        raise RuntimeError(f"the table in {folder} differs from the records written to it")
    return written


def _content(rows: DataFrame) -> tuple:
    """Row count and hash sum of a table, the same in any order."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())
