"""Preflight while media are still arriving.

Jobs, media files and probe reports are read as streams and may come in any
order. A job whose file or report is missing is judged on what there is, and
judged again when that arrives. What has arrived is kept in tables below the
state folder; each planning step takes new jobs and the jobs that use a path
with news, and writes their rows as the next batch. A job's latest row counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipyard.functions.paths import resolve_path
from clipyard.operators import jobs as J
from clipyard.plans import preflight as PF
from clipyard.session import checkpointed, scratch_folder
from clipyard.settings import DEFAULT_SETTINGS
from clipyard.sources.probes import image_probe_table, video_probe_table
from clipyard.sources.tables import SCHEMAS
from clipyard.streaming.changelog import BatchLog, latest_per_key, read_batches, write_batch
from clipyard.streaming.common import run_available, table_stream
from clipyard.streaming.preflight_stream import PLAN_SCHEMA

c = F.col

# What is kept of each stream: of media files only that they are there.
KEPT = {name: SCHEMAS[name] for name in ("jobs", "video_reports", "image_reports")} | {"media_files": T.StructType([SCHEMAS["media_files"]["path"]])}


def take_arrivals(spark: SparkSession, folder: str, state: str, tables: Iterable[str] = tuple(KEPT), files_per_trigger: int | None = None) -> None:
    """Add what has newly arrived in ``folder`` for the given tables to those in ``state``; resumes after a stop."""
    for name in tables:
        def keep(batch: DataFrame, number: int, name: str = name) -> None:
            write_batch(batch, f"{state}/{name}", number)
            BatchLog(spark, f"{state}/{name}").commit(number)

        run_available(table_stream(spark, folder, name, files_per_trigger).select(*KEPT[name].names), f"{state}/checkpoints/{name}", keep, f"arriving {name}")


def plan_arrivals(spark: SparkSession, state: str) -> None:
    """Plan new jobs, and once more those whose video or image has a new file or report.

    How far each table was read is committed with the rows, so a step that was
    stopped is repeated under the same number.
    """
    log = BatchLog(spark, state)
    done = log.committed()
    planned = log.meta(done[-1]) if done else {}
    batches = {name: BatchLog(spark, f"{state}/{name}").committed() for name in KEPT}
    arrived = {name: read_batches(spark, f"{state}/{name}", KEPT[name], batches[name]) for name in KEPT}
    news = {name: rows.where(c("batch") > planned.get(name, -1)) for name, rows in arrived.items()}
    reached = {name: max(numbers, default=-1) for name, numbers in batches.items()}
    if reached == planned:
        return
    jobs = arrived["jobs"].drop("batch")
    paths = news["media_files"].select("path").union(news["video_reports"].select("path")).union(news["image_reports"].select("path")).distinct()
    # Jobs that came since the last step are planned anyway; only earlier ones are looked up by their paths.
    named = [resolve_path(c(name), DEFAULT_SETTINGS.lake_root) for name in ("video_path", "image_path")]
    uses = arrived["jobs"].where(c("batch") <= planned.get("jobs", -1)).select("job_id", F.explode(F.array(*named)).alias("path"))
    wanted = uses.join(paths, "path", "left_semi").select("job_id").union(news["jobs"].select("job_id")).distinct()
    # Written once, since planning reads them twice: to find heavy paths, then to plan.
    chosen = checkpointed(jobs.join(wanted, "job_id", "left_semi").select(*KEPT["jobs"].names).distinct())
    files = arrived["media_files"].select("path")
    facts = (J.role_facts(files, video_probe_table(arrived["video_reports"].drop("batch")), "vp"),
             J.role_facts(files, image_probe_table(arrived["image_reports"].drop("batch")), "ip"))
    plans = PF.planned_jobs(spark, state, jobs=chosen, facts=facts, collisions=False)
    number = done[-1] + 1 if done else 0
    write_batch(PF.batch_preflight_rows(plans, with_collision=False).drop("collision"), f"{state}/plans", number)
    log.commit(number, reached)


def arrived_plans(spark: SparkSession, state: str) -> DataFrame:
    """The preflight row of every job that has arrived, as of the last planning step."""
    plans = read_batches(spark, f"{state}/plans", PLAN_SCHEMA, BatchLog(spark, state).committed())
    return J.with_collisions(latest_per_key(plans, ["job_id"])).select(*PF.PREFLIGHT_COLUMNS)


def media_arrival_stream(spark: SparkSession, root: str) -> DataFrame:
    """Plan all jobs before any of their media are there, then again as files and reports arrive."""
    state = scratch_folder(spark, "arrivals")
    for tables in (("jobs",), ("media_files", "video_reports", "image_reports")):
        take_arrivals(spark, root, state, tables)
        plan_arrivals(spark, state)
    return arrived_plans(spark, state)
