"""What earlier runs are good for: jobs to retry, and results to use again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.json import vbool, vnum, vstr
from clipyard.functions.numbers import plain_number_text
from clipyard.operators import catalog as C
from clipyard.operators import outcomes as O
from clipyard.plans.catalog import catalog_rows, preflight_objects
from clipyard.plans.preflight import planned_jobs
from clipyard.session import checkpointed, scratch_folder
from clipyard.sources import runs as R
from clipyard.sources.tables import Tables

c = F.col


def retry_jobs(spark: SparkSession, root: str) -> DataFrame:
    """A new job for every run whose generation failed, with the inputs and preparation its record holds.

    The trim window is stated, so automatic trimming is off. Runs without a
    logged attempt, without files or without a readable preflight record give none.
    """
    t = Tables(spark, root)
    failed = O.current_outcomes(O.classify_attempts(t.attempts)).where(c("final_outcome") != "succeeded")
    open_runs = C.run_status(R.run_folder_scan(t.run_files), R.read_records(t.sidecars)).where(c("status") != "succeeded")
    v = c("v")
    inputs = preflight_objects(spark, root).select(
        "run_id", vstr(v, "$.sourceVideo").alias("video_path"), vstr(v, "$.sourceImage").alias("image_path"),
        vnum(v, "$.preparation.trimStartSeconds").alias("start"), vnum(v, "$.preparation.trimDurationSeconds").alias("duration"),
        vstr(v, "$.ratio").alias("ratio"), vbool(v, "$.preparation.autoCropApplied").alias("cropped"))
    return (inputs.join(failed.select("run_id", "final_outcome"), "run_id").join(open_runs.select("run_id"), "run_id")
            .select(c("run_id").alias("retry_of"), c("final_outcome").alias("last_outcome"), "video_path", "image_path",
                    plain_number_text(c("start")).alias("start"), plain_number_text(c("duration")).alias("duration"), "ratio",
                    F.lit(False).alias("preflight_only"), F.coalesce(~c("cropped"), F.lit(False)).alias("no_auto_crop"),
                    F.lit(True).alias("no_auto_trim")))


def retry_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the jobs to retry as a table in ``out``, a new shared folder by default, and read it back."""
    jobs, out = retry_jobs(spark, root), out or scratch_folder(spark, "retry-jobs")
    jobs.write.parquet(out)
    return spark.read.schema(jobs.schema).parquet(out)


# What a job and a successful run must agree on for the run's output to serve the job.
SAME = ("video", "image", "ratio", "start", "duration", "crop")


def reusable_results(spark: SparkSession, root: str) -> DataFrame:
    """Accepted jobs that an earlier successful run already answers, with the newest such run and its output.

    Runs are reduced to one row per set of inputs and preparation before they
    meet the jobs, so repeated runs and jobs never multiply. A source file that
    changed after the run was created rules the run out.
    """
    files = Tables(spark, root).media_files.select("path", "modification_time")
    runs = catalog_rows(spark, root).where((c("status") == "succeeded") & c("output_url").isNotNull()).select(
        "run_id", "created_at", "output_url", c("source_video").alias("video"), c("source_image").alias("image"), "ratio",
        c("pf.trim_start").alias("start"), c("pf.trim_duration").alias("duration"), c("pf.auto_crop").alias("crop"))
    for role in ("video", "image"):
        unchanged = files.select(c("path").alias(role), c("modification_time").alias("changed_at"))
        runs = runs.join(unchanged, role).where(c("changed_at") <= c("created_at")).drop("changed_at")
    # Checkpointed, so that adaptive execution can split the jobs that share one set of inputs.
    results = checkpointed(runs.groupBy(*SAME).agg(F.count("*").alias("matches"), F.max(F.struct("created_at", "run_id", "output_url")).alias("newest")))
    jobs = planned_jobs(spark, root).where(c("accepted") & ~c("preflight_only")).select(
        "job_id", "video", "image", c("choice.ratio").alias("ratio"), c("trim.trim_start_seconds").alias("start"),
        c("trim.trim_duration_seconds").alias("duration"), c("auto_crop_applied").alias("crop"))
    return jobs.join(results, list(SAME)).select("job_id", "newest.run_id", "newest.output_url", "matches")
