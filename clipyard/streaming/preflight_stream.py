"""Preflight of jobs as they are submitted, with the results of the batch run.

Jobs arrive as a stream; repeated rows are dropped by state keyed on
``job_id``, which is forgotten after a stated time. Each micro-batch plans its
new jobs against a facts table (media existence and latest probes) written
whenever the stream starts, and appends their plans. A job planned again, by a
copy that came after that time, counts once with its latest plan. Collision
flags are worked out on reading, so a later job sharing a folder revises those
of earlier jobs without rewriting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipyard.operators import jobs as J
from clipyard.plans import preflight as PF
from clipyard.session import scratch_folder
from clipyard.streaming.changelog import BatchLog, latest_per_key, read_batches, write_batch
from clipyard.streaming.common import first_copies, run_available, table_stream

# Columns of the plan rows a batch writes (the preflight row without its collision flag).
PLAN_SCHEMA = ("job_id bigint, accepted boolean, reject_reason string, run_id string, run_folder string, "
               "preflight_only boolean, needs_conversion boolean, auto_crop_applied boolean, crop_x int, crop_y int, "
               "crop_width int, crop_height int, trim_start_seconds double, trim_duration_seconds double, "
               "auto_trim_applied boolean, prepared_duration_seconds double, ratio string, "
               "warning_codes array<string>")


def run_preflight_stream(spark: SparkSession, tables: str, state: str, jobs_folder: str | None = None,
                         files_per_trigger: int | None = None, remember: str = "90 days") -> None:
    """Consume the jobs stream available now; resumable from ``state``.

    Copies of a job are not planned again for at least ``remember`` after it arrived.
    """
    log = BatchLog(spark, state)
    facts = []
    for role, table in zip(("video", "image"), PF.build_facts(spark, tables)):
        path = f"{state}/facts/{role}"
        table.write.mode("overwrite").parquet(path)
        facts.append(spark.read.parquet(path))
    stream = first_copies(table_stream(spark, jobs_folder or tables, "jobs", files_per_trigger), ["job_id"], remember)

    def each(batch: DataFrame, batch_id: int) -> None:
        planned = PF.planned_jobs(spark, tables, jobs=batch, facts=tuple(facts), collisions=False)
        write_batch(PF.batch_preflight_rows(planned, with_collision=False).drop("collision"), f"{state}/plans", batch_id)
        log.commit(batch_id)

    run_available(stream, f"{state}/checkpoint", each, "preflight_stream")


def preflight_result(spark: SparkSession, state: str) -> DataFrame:
    """Current preflight rows: each job's latest committed plan with its collision flag."""
    plans = read_batches(spark, f"{state}/plans", PLAN_SCHEMA, BatchLog(spark, state).committed())
    return J.with_collisions(latest_per_key(plans, ["job_id"])).select(*PF.PREFLIGHT_COLUMNS)


def preflight_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the jobs table through the preflight planner and return the final rows."""
    state = scratch_folder(spark, "preflight-stream")
    run_preflight_stream(spark, root, state)
    return preflight_result(spark, state)
