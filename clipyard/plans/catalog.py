"""Queries of the run lake: catalog, status, listings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard.functions.json import vbool, vint, vnum, vobject, vstr, vtype
from clipyard.functions.numbers import fixed2, js_number_text
from clipyard.operators import catalog as C
from clipyard.operators import jobs as J
from clipyard.operators import outcomes as O
from clipyard.operators import planning as P
from clipyard.operators.catalog import value_text
from clipyard.operators.graph import connected_components
from clipyard.operators.ranking import with_global_position
from clipyard.session import checkpointed
from clipyard.operators.requests import request_json, upload_uris
from clipyard.settings import DEFAULT_SETTINGS, Settings
from clipyard.sources import runs as R
from clipyard.sources.tables import Tables

c = F.col


def _lake(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t, R.run_folder_scan(t.run_files), R.read_records(t.sidecars)


def catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    t, scan, records = _lake(spark, root)
    return C.catalog_rows(scan, records)


def run_folder_scan(spark: SparkSession, root: str) -> DataFrame:
    """Files of every run folder under the run root."""
    return R.run_folder_scan(Tables(spark, root).run_files)


def run_id_decode(spark: SparkSession, root: str) -> DataFrame:
    """Creation time and label slug encoded in each run folder name."""
    return R.run_id_decode(Tables(spark, root).run_files)


def sidecar_read(spark: SparkSession, root: str) -> DataFrame:
    """The JSON records of every run, valid, present or corrupt."""
    return R.sidecar_read(Tables(spark, root).sidecars)


def corrupt_records(spark: SparkSession, root: str) -> DataFrame:
    """Run records that are not valid JSON, to be repaired."""
    records = R.read_records(Tables(spark, root).sidecars)
    return records.where(~c("valid")).select("path", "run_id", "kind", F.octet_length("text").cast("bigint").alias("bytes"),
                                              "modification_time")


def artifact_index(spark: SparkSession, root: str) -> DataFrame:
    """Links of the five known files of every run, NULL where absent."""
    links = C.artifact_links(R.run_folder_scan(Tables(spark, root).run_files))
    return links.select("run_id", *[c(f"link_{k}").alias(k) for k in
                                    ("prepared_image", "normalized_image", "prepared_video", "output_video", "review")])


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """Each run's status from the records its folder holds."""
    t, scan, records = _lake(spark, root)
    return C.run_status(scan, records)


def run_catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """One catalog row per run folder."""
    return catalog_rows(spark, root).select(*C.CATALOG_COLUMNS)


def run_listing(spark: SparkSession, root: str) -> DataFrame:
    """All runs newest first: descending folder name under Unicode collation."""
    status = run_status(spark, root).select("run_id", "status")
    order = [F.collate(c("run_id"), "UNICODE").desc(), c("run_id").desc()]
    return with_global_position(status, order).select("run_id", "position", "status")


def preferred_run(spark: SparkSession, root: str, preferred_id: str | None = None) -> DataFrame:
    """The requested run if it exists, else the newest run; no row without runs."""
    status = run_status(spark, root).select("run_id", "status")
    wanted = c("run_id").eqNullSafe(F.lit(preferred_id).cast("string"))
    top = (status.withColumn("chosen_by", F.when(wanted, "preferred").otherwise("latest"))
           .orderBy(wanted.desc(), F.collate(c("run_id"), "UNICODE").desc(), c("run_id").desc()).limit(1))
    return top.select("run_id", "status", "chosen_by")


def run_detail_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each run's report fields as the run viewer shows them."""
    return C.detail_summary(catalog_rows(spark, root))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Runs to review, with inputs, task link and a blank checklist."""
    return C.review_queue(catalog_rows(spark, root))


def missing_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose records imply files the folder lacks or holds empty."""
    return C.missing_artifacts(catalog_rows(spark, root))


def run_storage_usage(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes of the run lake per day and category of file."""
    files = Tables(spark, root).run_files
    return (files.groupBy(F.to_date("modification_time").alias("day"), C.storage_category(c("path")).alias("category"))
            .agg(F.count("*").alias("files"), F.sum("length").cast("bigint").alias("bytes")))


def hidden_failures(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose success record hides a failure record in the same folder."""
    rows = catalog_rows(spark, root).where(c("has_success") & (c("has_request_failed") | c("has_task_failed")))
    failure = F.greatest(c("time_request_failed"), c("time_task_failed"))
    return rows.select("run_id", "has_request_failed", "has_task_failed", c("time_success").alias("success_time"),
                       failure.alias("failure_time"), (failure < c("time_success")).alias("stale"))


def daily_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Runs per creation day and status, with how many carried warnings."""
    rows = catalog_rows(spark, root)
    named = R.decode_run_id(c("run_id"))["name_time"]
    day = F.to_date(F.coalesce(c("created_at"), named, c("first_file_time")))
    return (rows.groupBy(day.alias("day"), "status")
            .agg(F.count("*").alias("runs"), F.count(F.when(F.size("warnings") > 0, 1)).alias("with_warnings")))


def outcome_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Runs, successes and failures per source video."""
    rows = catalog_rows(spark, root).where(c("source_video").isNotNull())
    counts = rows.groupBy("source_video").agg(
        F.count("*").alias("runs"),
        F.count(F.when(c("status") == "succeeded", 1)).alias("succeeded"),
        F.count(F.when(c("status") == "failed", 1)).alias("failed"),
        F.count(F.when(c("status") == "preflight_only", 1)).alias("preflight_only"))
    return counts.withColumn("success_rate", F.try_divide(c("succeeded").cast("double"), c("succeeded") + c("failed")))


def job_run_status(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Whether each job's run folder already exists in the run lake, and its status."""
    t, scan, records = _lake(spark, root)
    jobs = J.with_run_ids(J.distinct_jobs(t.jobs, settings), settings)
    folders = C.run_status(scan, records).select(
        F.concat(F.lit(settings.runs_root.rstrip("/") + "/"), c("run_id")).alias("run_folder"),
        F.lit(True).alias("run_exists"), "status")
    return (jobs.join(folders, "run_folder", "left")
            .select("job_id", "run_id", "run_folder", F.coalesce(c("run_exists"), F.lit(False)).alias("run_exists"),
                    "status"))


def preflight_objects(spark: SparkSession, root: str) -> DataFrame:
    """One row per run whose preflight record is a JSON object: run_id, modification_time, v (variant)."""
    records = R.read_records(Tables(spark, root).sidecars)
    return records.where((c("kind") == "preflight") & (c("doc.kind") == "object")) \
        .select("run_id", "modification_time", c("doc.value").alias("v"))


def generation_requests_rows(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    v = c("v")
    pre = (preflight_objects(spark, root)
           .where(~F.coalesce(vbool(v, "$.preflightOnly"), F.lit(False)))
           .select("run_id", vstr(v, "$.preparedImage").alias("prepared_image"),
                   vstr(v, "$.preparedVideo").alias("prepared_video"), vstr(v, "$.ratio").alias("ratio")))
    uris = upload_uris(Tables(spark, root).upload_receipts).select("path", "uri")
    joined = (pre.join(uris.select(c("path").alias("prepared_image"), c("uri").alias("image_receipt")), "prepared_image", "left")
              .join(uris.select(c("path").alias("prepared_video"), c("uri").alias("video_receipt")), "prepared_video", "left"))
    return joined.select(
        "run_id", F.lit(settings.model).alias("model"),
        F.coalesce(c("image_receipt"), c("prepared_image")).alias("image_uri"),
        F.coalesce(c("video_receipt"), c("prepared_video")).alias("video_uri"), "ratio",
        (c("image_receipt").isNotNull() & c("video_receipt").isNotNull()).alias("from_receipts"),
    ).withColumn("request", request_json(c("model"), c("image_uri"), c("video_uri"), c("ratio")))


def generation_requests(spark: SparkSession, root: str) -> DataFrame:
    """Generation requests of runs whose preflight did not ask to stop, with uploaded asset URIs."""
    return generation_requests_rows(spark, root)


def generation_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Runs prepared for generation with no outcome record and no logged attempt yet."""
    t, scan, records = _lake(spark, root)
    status = C.catalog_rows(scan, records).where(c("status") == "preflight_only").select("run_id", "created_at")
    attempted = t.attempts.select("run_id").distinct()
    requests = generation_requests_rows(spark, root).select("run_id", c("from_receipts").alias("uploaded"))
    return (requests.join(status, "run_id").join(attempted, "run_id", "left_anti")
            .select("run_id", "created_at", "uploaded"))


def run_stage_timings(spark: SparkSession, root: str) -> DataFrame:
    """Times of each run's stages, from preflight through uploads and attempts to success."""
    t = Tables(spark, root)
    records = R.read_records(t.sidecars)
    v = c("doc.value")
    pre = records.where((c("kind") == "preflight") & (c("doc.kind") == "object")).select(
        "run_id", C._iso_instant(vstr(v, "$.createdAt")).alias("created_at"),
        vstr(v, "$.preparedImage").alias("pi"), vstr(v, "$.preparedVideo").alias("pv"))
    success = records.where((c("kind") == "success") & c("present")).select("run_id", c("modification_time").alias("success_at"))
    uploads = t.upload_receipts.groupBy("path").agg(F.min("uploaded_at").alias("first"))
    tries = t.attempts.groupBy("run_id").agg(F.min("started_at").alias("first_attempt_at"),
                                             F.max("ended_at").alias("last_attempt_end"))
    joined = (pre.join(uploads.select(c("path").alias("pi"), c("first").alias("ui")), "pi", "left")
              .join(uploads.select(c("path").alias("pv"), c("first").alias("uv")), "pv", "left")
              .join(tries, "run_id", "left").join(success, "run_id", "left"))
    secs = lambda a, b: (F.unix_micros(a) - F.unix_micros(b)) / 1e6
    return joined.select(
        "run_id", "created_at", F.least("ui", "uv").alias("first_upload_at"), "first_attempt_at", "last_attempt_end",
        "success_at", secs(c("first_attempt_at"), c("created_at")).alias("seconds_to_first_attempt"),
        secs(c("success_at"), c("created_at")).alias("seconds_to_success"))


def incomplete_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs reading as preflight only that never asked to stop there, with their last attempt outcome."""
    t, scan, records = _lake(spark, root)
    rows = C.catalog_rows(scan, records)
    asked = c("preflight_object") & F.coalesce(c("preflight_only"), F.lit(False))
    stuck = rows.where((c("status") == "preflight_only") & ~asked).select("run_id", "has_preflight")
    outcomes = O.current_outcomes(O.classify_attempts(t.attempts)).select("run_id", "final_outcome", "attempts")
    return (stuck.join(outcomes, "run_id", "left")
            .select("run_id", "has_preflight", c("final_outcome").alias("last_outcome"),
                    F.coalesce(c("attempts"), F.lit(0)).cast("bigint").alias("attempts")))


def experiment_groups(spark: SparkSession, root: str) -> DataFrame:
    """Runs grouped into experiments: connected through shared source videos or images."""
    pre = preflight_objects(spark, root)
    v = c("v")
    keyed = pre.select(c("run_id").alias("node"), vstr(v, "$.sourceVideo").alias("sv"), vstr(v, "$.sourceImage").alias("si"))
    keys = checkpointed(keyed.select("node", F.explode(F.array_compact(F.array(
        F.when(c("sv").isNotNull(), F.concat(F.lit("video:"), c("sv"))),
        F.when(c("si").isNotNull(), F.concat(F.lit("image:"), c("si")))))).alias("key")))
    # One link per run and source: to the first run of that source, not to every other run.
    first = keys.groupBy("key").agg(F.min("node").alias("first"))
    labels = connected_components(keys.join(first, "key").select("node", "first"))
    grouped = (keyed.select("node").distinct().join(labels, "node", "left")
               .select(c("node").alias("run_id"), F.coalesce("label", "node").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("run_id", "group_id", "group_size")


def attempt_changes(spark: SparkSession, root: str) -> DataFrame:
    """For each run, the previous run on the same source video and what changed since.

    Runs of one video are ordered by creation time. The ordering window is
    partitioned by (video, creation day), so a heavily reused video is spread
    over many tasks; the last run of each earlier day, one row per video and
    day, bridges the day boundaries.
    """
    v = c("v")
    pre = preflight_objects(spark, root).select(
        "run_id", vstr(v, "$.sourceVideo").alias("source_video"),
        C._iso_instant(vstr(v, "$.createdAt")).alias("created_at"),
        F.struct(vstr(v, "$.sourceImage").alias("image"), vnum(v, "$.preparation.trimStartSeconds").alias("start"),
                 vnum(v, "$.preparation.trimDurationSeconds").alias("length"),
                 vbool(v, "$.preparation.autoCropApplied").alias("crop"), vstr(v, "$.ratio").alias("ratio")).alias("f"))
    pre = pre.where(c("source_video").isNotNull() & c("created_at").isNotNull()).withColumn("day", F.to_date("created_at"))
    key = F.struct("created_at", "run_id")
    in_day = Window.partitionBy("source_video", "day").orderBy("created_at", "run_id")
    rows = pre.withColumn("prev", F.lag(F.struct(c("run_id"), c("f")), 1).over(in_day))
    last_of_day = pre.groupBy("source_video", "day").agg(F.max(F.struct(key.alias("k"), F.struct("run_id", "f").alias("r"))).alias("last"))
    by_day = Window.partitionBy("source_video").orderBy("day")
    bridge = last_of_day.select("source_video", "day", F.lag(c("last.r"), 1).over(by_day).alias("prev_day_last"))
    rows = rows.join(bridge, ["source_video", "day"], "left").withColumn("p", F.coalesce(c("prev"), c("prev_day_last")))
    first = c("p").isNull()
    diff = lambda a, b: F.when(~first, ~a.eqNullSafe(b))
    changed = {
        "changed_image": diff(c("f.image"), c("p.f.image")),
        "changed_trim": F.when(~first, ~(c("f.start").eqNullSafe(c("p.f.start")) & c("f.length").eqNullSafe(c("p.f.length")))),
        "changed_crop": diff(c("f.crop"), c("p.f.crop")),
        "changed_ratio": diff(c("f.ratio"), c("p.f.ratio")),
    }
    out = rows.select("run_id", "source_video", c("p.run_id").alias("previous_run_id"),
                      *[col.alias(name) for name, col in changed.items()])
    total = sum((F.col(n).cast("int") for n in changed), F.lit(0))
    return out.withColumn("changes", F.when(c("previous_run_id").isNotNull(), total).cast("int"))


def preflight_audit(spark: SparkSession, root: str) -> DataFrame:
    """Recorded preflight results checked against the preparation rules."""
    v = c("v")
    pre = preflight_objects(spark, root).select(
        "run_id",
        vint(v, "$.image.source.width").alias("sw"), vint(v, "$.image.source.height").alias("sh"),
        vint(v, "$.image.prepared.width").alias("pw"), vint(v, "$.image.prepared.height").alias("ph"),
        vint(v, "$.video.prepared.width").alias("vw"), vint(v, "$.video.prepared.height").alias("vh"),
        vnum(v, "$.video.prepared.duration").alias("vd"),
        vbool(v, "$.preparation.autoCropApplied").alias("auto_crop"),
        F.lower(vstr(v, "$.sourceImage")).rlike(r"\.(heic|heif)$").alias("heic"),
        vstr(v, "$.ratio").alias("ratio"),
        F.when(vtype_is_array(v, "$.warnings"), F.size(F.try_variant_get(v, "$.warnings", "array<variant>"))).alias("recorded_warnings"))
    boxed = P.with_portrait_crop(pre, "sw", "sh", "box")
    use_box = c("auto_crop") & ~F.coalesce(c("heic"), F.lit(False))
    ew = F.when(use_box, c("box.crop_width")).when(c("auto_crop") == F.lit(False), c("sw"))
    eh = F.when(use_box, c("box.crop_height")).when(c("auto_crop") == F.lit(False), c("sh"))
    boxed = boxed.withColumn("expected_crop_width", ew).withColumn("expected_crop_height", eh)
    expected_ratio = F.when(c("vw").isNotNull() & c("vh").isNotNull(), P.nearest_ratio(c("vw"), c("vh")))
    boxed = boxed.withColumn("expected_ratio", expected_ratio).withColumn(
        "expected_warnings", P.warning_codes(c("vd"), c("vw"), c("vh"), c("pw"), c("ph")))
    return boxed.select(
        "run_id", "expected_crop_width", "expected_crop_height",
        ((c("expected_crop_width") == c("pw")) & (c("expected_crop_height") == c("ph"))).alias("crop_matches"),
        "expected_ratio", (c("ratio") == c("expected_ratio")).alias("ratio_matches"),
        "expected_warnings", c("recorded_warnings").cast("int").alias("recorded_warnings"),
        (c("recorded_warnings") == F.size("expected_warnings")).alias("warnings_match"))


def vtype_is_array(v, path):
    return vtype(v, path).startswith("ARRAY")


def preflight_media_lines(spark: SparkSession, root: str) -> DataFrame:
    """The four media summary lines of each run's preflight report."""
    v = c("v")

    def num(path):
        return vnum(v, path)

    def size(obj):
        return F.concat(js_number_text(num(f"{obj}.width")), F.lit("x"), js_number_text(num(f"{obj}.height")))

    def needs(obj, *fields):
        cond = vobject(v, obj).isNotNull()
        for f in fields:
            cond = cond & num(f"{obj}.{f}").isNotNull()
        return cond

    sv, pv, si, pi = "$.video.source", "$.video.prepared", "$.image.source", "$.image.prepared"
    fps = F.coalesce(js_number_text(num(f"{sv}.frameRate")), F.lit("unknown"))
    return preflight_objects(spark, root).select(
        "run_id",
        F.when(needs(sv, "width", "height", "duration"),
               F.concat(size(sv), F.lit(", "), fixed2(num(f"{sv}.duration")), F.lit("s, "), fps, F.lit(" fps")))
        .alias("source_video_line"),
        F.when(needs(pv, "width", "height", "duration"),
               F.concat(size(pv), F.lit(", "), fixed2(num(f"{pv}.duration")), F.lit("s"))).alias("prepared_video_line"),
        F.when(needs(si, "width", "height"), F.concat(size(si), F.lit(", "), value_text(v, f"{si}.format")))
        .alias("source_image_line"),
        F.when(needs(pi, "width", "height"), F.concat(size(pi), F.lit(", "), value_text(v, f"{pi}.format")))
        .alias("prepared_image_line"))


def run_record_write_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid run records as rows of the record table (before writing)."""
    records = R.read_records(Tables(spark, root).sidecars)
    return records.where(c("valid")).select("run_id", "kind", F.to_date("modification_time").alias("run_date"),
                                            F.regexp_replace("text", r"^\s+|\s+$", "").alias("record"))


def run_record_write(spark: SparkSession, root: str) -> DataFrame:
    """Every valid run record, as saved in the record table partitioned by run date and kind."""
    return run_record_write_rows(spark, root)




# Reference SQL (DuckDB) for run_folder_scan over the run_files view.
RUN_FOLDER_SCAN_SQL = """
SELECT regexp_extract(path, '^/lake/runs/([^/]+)/(.+)$', 1) AS run_id,
       regexp_extract(path, '^/lake/runs/([^/]+)/(.+)$', 2) AS name, length, modification_time
FROM run_files WHERE regexp_matches(path, '^/lake/runs/[^/]+/.+$')
"""

# Reference SQL (DuckDB) for artifact_index over the run_files view.
ARTIFACT_INDEX_SQL = """
WITH s AS (
  SELECT regexp_extract(path, '^/lake/runs/([^/]+)/(.+)$', 1) AS run_id,
         regexp_extract(path, '^/lake/runs/([^/]+)/(.+)$', 2) AS name
  FROM run_files WHERE regexp_matches(path, '^/lake/runs/[^/]+/.+$'))
SELECT run_id,
       max(CASE WHEN name = 'prepared-image.jpg' THEN '/runs/' || run_id || '/' || name END) AS prepared_image,
       max(CASE WHEN name = 'normalized-image.png' THEN '/runs/' || run_id || '/' || name END) AS normalized_image,
       max(CASE WHEN name = 'prepared-video.mp4' THEN '/runs/' || run_id || '/' || name END) AS prepared_video,
       max(CASE WHEN name = 'generation-output.mp4' THEN '/runs/' || run_id || '/' || name END) AS output_video,
       max(CASE WHEN name = 'review.md' THEN '/runs/' || run_id || '/' || name END) AS review
FROM s GROUP BY run_id
"""

# Reference SQL (DuckDB) for run_storage_usage over the run_files view.
RUN_STORAGE_USAGE_SQL = """
WITH f AS (
  SELECT CAST(timezone('UTC', modification_time) AS DATE) AS day, length,
         regexp_matches(path, '^/lake/runs/[^/]+/[^/]+$') AS direct,
         regexp_matches(path, '^/lake/runs/[^/]+/[^/]+/.+$') AS nested,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM run_files)
SELECT day,
       CASE WHEN direct AND name IN ('preflight.json', 'generation-task.json', 'request.failed.json', 'task.failed.json')
              THEN 'record'
            WHEN direct AND name IN ('prepared-image.jpg', 'normalized-image.png', 'prepared-video.mp4',
                                     'generation-output.mp4', 'review.md') THEN 'artifact'
            WHEN nested THEN 'scratch' ELSE 'other' END AS category,
       count(*) AS files, sum(length) AS bytes
FROM f GROUP BY ALL
"""
