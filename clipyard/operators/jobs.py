"""Jobs: de-duplication, option parsing, run folders and media lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.numbers import parse_option_number
from clipyard.functions.paths import last_segment, non_empty, resolve_path
from clipyard.operators.skew import heavy_values, spread_join
from clipyard.settings import DEFAULT_SETTINGS, Settings

RUN_STAMP_FORMAT = "yyyy-MM-dd'T'HH-mm-ss-SSS'Z'"


def distinct_jobs(jobs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per job_id with resolved paths, parsed options and plain flags.

    Rows equal in ``job_id`` are copies, so any one of them stands for the job.
    """
    base = settings.lake_root
    # Copies are whole-row equal, so a hash aggregate on every column removes them.
    flags = {name: F.coalesce(F.col(name), F.lit(False)) for name in ("preflight_only", "no_auto_crop", "no_auto_trim")}
    return jobs.distinct().withColumns({
        "video": resolve_path(F.col("video_path"), base), "image": resolve_path(F.col("image_path"), base),
        "start_opt": parse_option_number(F.col("start")), "duration_opt": parse_option_number(F.col("duration")),
        "timeout_opt": parse_option_number(F.col("timeout_minutes")), **flags})


def run_slug(label: Column) -> Column:
    """Label lower-cased, runs of other characters than a-z 0-9 _ - made one '-', outer dashes cut."""
    dashed = F.regexp_replace(F.lower(F.coalesce(label, F.lit(""))), r"[^a-z0-9_-]+", "-")
    return F.regexp_replace(dashed, r"^-+|-+$", "")


def run_stamp(ts: Column) -> Column:
    """The submission instant as a sortable, file-name-safe UTC stamp."""
    return F.date_format(ts, RUN_STAMP_FORMAT)


def with_run_ids(jobs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``run_id`` and ``run_folder`` from submission time, label and output folder."""
    slug = run_slug(F.col("label"))
    generated = F.concat(run_stamp(F.col("submitted_at")), F.when(slug != "", F.concat(F.lit("-"), slug)).otherwise(""))
    custom = non_empty(F.col("output_dir"))
    folder = resolve_path(F.col("output_dir"), settings.lake_root)
    return (jobs
            .withColumn("run_id", F.when(custom, last_segment(folder)).otherwise(generated))
            .withColumn("run_folder", F.when(custom, folder)
                        .otherwise(F.concat(F.lit(settings.runs_root.rstrip("/") + "/"), F.col("run_id")))))


def heavy_keys(jobs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> dict[str, dict]:
    """Videos, images and custom run folders that a large share of some raw jobs names.

    Paths are counted as written; only the heavy ones are resolved.
    """
    found = heavy_values(jobs, ["video_path", "image_path", "output_dir"])
    written = [(role, path, tasks) for role, values in zip(("video", "image", "run_folder"), found.values())
               for path, tasks in values.items() if path or role != "run_folder"]
    resolved = jobs.sparkSession.createDataFrame(written, "role string, path string, tasks int").select(
        "role", resolve_path(F.col("path"), settings.lake_root).alias("path"), "tasks")
    heavy = {"video": {}, "image": {}, "run_folder": {}}
    for role, path, tasks in resolved.collect():
        heavy[role][path] = heavy[role].get(path, 0) + tasks
    return heavy


def folder_collisions(jobs_with_ids: DataFrame, heavy: dict | None = None) -> DataFrame:
    """Run folders claimed by two or more distinct jobs, with the ids of those jobs.

    Folders are counted first, so only the jobs of shared folders are gathered.
    """
    return (with_collisions(jobs_with_ids, heavy).where(F.col("collision")).groupBy("run_folder")
            .agg(F.count("*").alias("jobs"),
                 F.sort_array(F.collect_list("job_id")).alias("job_ids"),
                 F.min("submitted_at").alias("first_submitted_at"),
                 F.max("submitted_at").alias("last_submitted_at"),
                 F.max(non_empty(F.col("output_dir"))).alias("custom")))


def with_collisions(jobs_with_ids: DataFrame, heavy: dict | None = None) -> DataFrame:
    """Add ``collision``: another distinct job writes into the same run folder.

    The count per folder combines before its shuffle; folders in ``heavy`` (see
    :func:`heavy_keys`) are joined back in several tasks.
    """
    shared = (jobs_with_ids.groupBy("run_folder").agg(F.count("*").alias("n"))
              .where(F.col("n") > 1).select("run_folder", F.lit(True).alias("collision")))
    return (spread_join(jobs_with_ids, shared, "run_folder", (heavy or {}).get("run_folder", {}), "job_id")
            .withColumn("collision", F.coalesce(F.col("collision"), F.lit(False))))


def role_facts(media_files: DataFrame | None = None, probes: DataFrame | None = None, probe_col: str = "vp") -> DataFrame:
    """One row per media path: whether the file exists and its latest probe (as struct ``probe_col``).

    File paths and probe rows are unioned and grouped once by path, so each
    job-side join meets one row per path.
    """
    parts = []
    if media_files is not None:
        parts.append(media_files.select("path", F.lit(True).alias("exists")))
    if probes is not None:
        parts.append(probes.select("path", F.struct(*[c for c in probes.columns if c != "path"]).alias(probe_col)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    aggs = [F.max(c).alias(c) for c in ("exists", probe_col) if c in union.columns]
    return union.groupBy("path").agg(*aggs).where(F.col("path") != "")


def attach_role(jobs: DataFrame, facts: DataFrame, role: str, heavy: dict | None = None) -> DataFrame:
    """Left-join jobs to the facts of their ``role`` path (``video`` or ``image``).

    An equi-join on the resolved path; NULL and '' paths match nothing. Jobs of
    the paths in ``heavy`` (see :func:`heavy_keys`), such as a popular reference
    video or the missing path, are spread over several tasks.
    """
    renamed = facts.withColumnRenamed("path", role)
    if "exists" in facts.columns:
        renamed = renamed.withColumnRenamed("exists", f"{role}_exists")
    return spread_join(jobs, renamed, role, (heavy or {}).get(role, {}), "job_id")
