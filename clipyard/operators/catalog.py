"""The run catalog: one row per run folder with status, record fields and links.

Files and records are reshaped into one row per run with conditional
aggregates (``max(when(kind = ...))``) rather than one join per file: each
input is shuffled once by ``run_id`` and both aggregates come out hash
partitioned on it, so joining them needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.json import is_numeric_type, vbool, vnum, vobject, vstr, vtruthy, vtype
from clipyard.functions.numbers import js_number_text
from clipyard.settings import ARTIFACT_FILES, DEFAULT_SETTINGS, RECORD_FILES, Settings

c = F.col
RECORD_KINDS = tuple(kind for _, kind in RECORD_FILES)
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?$"


def artifact_links(scan: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per run: links of its five known files (NULL when absent) and their sizes."""
    prefix = settings.link_prefix.rstrip("/") + "/"
    aggs = []
    for name, key in ARTIFACT_FILES:
        here = c("name") == name
        aggs.append(F.max(F.when(here, F.concat(F.lit(prefix), c("run_id"), F.lit("/" + name)))).alias(f"link_{key}"))
        aggs.append(F.max(F.when(here, c("length"))).alias(f"length_{key}"))
    aggs.append(F.min("modification_time").alias("first_file_time"))
    return scan.groupBy("run_id").agg(*aggs)


def _iso_instant(text: Column) -> Column:
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def value_text(v: Column, path: str) -> Column:
    """How a template literal prints the JSON value at ``path`` ('undefined' when absent)."""
    t = vtype(v, path)
    return (F.when(t.isNull(), F.lit("undefined"))
            .when(t == "VOID", F.lit("null"))
            .when(is_numeric_type(t), js_number_text(F.try_variant_get(v, path, "double")))
            .when(t == "STRING", F.try_variant_get(v, path, "string"))
            .when(t == "BOOLEAN", F.try_variant_get(v, path, "string"))
            .when(t.startswith("OBJECT"), F.lit("[object Object]"))
            .otherwise(F.to_json(F.try_variant_get(v, path, "variant"))))


def preflight_fields(v: Column) -> list:
    """Report fields of a preflight record object, as a list of named columns."""
    created = vtype(v, "$.createdAt")
    prep = vobject(v, "$.preparation").isNotNull()
    trim = F.concat(value_text(v, "$.preparation.trimStartSeconds"), F.lit("s for "),
                    value_text(v, "$.preparation.trimDurationSeconds"), F.lit("s"))
    return [
        (created.isNotNull() & (created != "VOID")).alias("created_present"),
        _iso_instant(vstr(v, "$.createdAt")).alias("created_at"),
        vstr(v, "$.ratio").alias("ratio"),
        F.coalesce(F.try_variant_get(v, "$.warnings", "array<string>"), F.array().cast("array<string>")).alias("warnings"),
        vstr(v, "$.sourceVideo").alias("source_video"),
        vstr(v, "$.sourceImage").alias("source_image"),
        vstr(v, "$.preparedVideo").alias("prepared_video"),
        vstr(v, "$.preparedImage").alias("prepared_image"),
        vbool(v, "$.preflightOnly").alias("preflight_only"),
        F.when(prep, trim).alias("trim_text"),
        vnum(v, "$.preparation.trimStartSeconds").alias("trim_start"),
        vnum(v, "$.preparation.trimDurationSeconds").alias("trim_duration"),
        vtruthy(v, "$.preparation.autoCropApplied").alias("auto_crop_truthy"),
        vtruthy(v, "$.preparation.autoTrimApplied").alias("auto_trim_truthy"),
        vbool(v, "$.preparation.autoCropApplied").alias("auto_crop"),
        vbool(v, "$.preparation.autoTrimApplied").alias("auto_trim"),
    ]


def record_summary(records: DataFrame) -> DataFrame:
    """One row per run from its classified records (``read_records`` output)."""
    v = c("doc.value")
    is_obj = c("doc.kind") == "object"
    rows = records.withColumn("pf", F.when((c("kind") == "preflight") & is_obj, F.struct(*preflight_fields(v)))) \
        .withColumn("suc", F.when((c("kind") == "success") & is_obj,
                                  F.struct(vstr(v, "$.taskId").alias("task_id"), vstr(v, "$.outputUrl").alias("output_url"))))
    aggs = []
    for kind in RECORD_KINDS:
        aggs.append(F.max(F.when(c("kind") == kind, c("present"))).alias(f"has_{kind}"))
        aggs.append(F.max(F.when((c("kind") == kind) & ~c("valid"), F.lit(True))).alias(f"corrupt_{kind}"))
        aggs.append(F.max(F.when((c("kind") == kind) & c("present"), c("modification_time"))).alias(f"time_{kind}"))
        aggs.append(F.max(F.when((c("kind") == kind) & c("valid") & (c("doc.kind") != "null"), F.lit(True)))
                    .alias(f"shown_{kind}"))
    aggs += [F.max("pf").alias("pf"), F.max("suc").alias("suc"),
             F.max(F.when((c("kind") == "preflight") & is_obj, F.lit(True))).alias("preflight_object")]
    return rows.groupBy("run_id").agg(*aggs)


def with_status(df: DataFrame) -> DataFrame:
    """Add ``status``: a success record wins, then any failure record, else preflight only."""
    for kind in RECORD_KINDS:
        df = df.withColumn(f"has_{kind}", F.coalesce(c(f"has_{kind}"), F.lit(False)))
    status = (F.when(c("has_success"), F.lit("succeeded"))
              .when(c("has_request_failed") | c("has_task_failed"), F.lit("failed"))
              .otherwise(F.lit("preflight_only")))
    return df.withColumn("status", status)


def catalog_rows(scan: DataFrame, records: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every run of the scan with status, record fields, corrupt record kinds and artifact links.

    Keeps helper columns (``pf``, ``suc``, ``has_*``, ``time_*``,
    ``length_*``) for the report queries built on top of it.
    """
    return finish_catalog(artifact_links(scan, settings), record_summary(records))


def finish_catalog(links: DataFrame, summary: DataFrame) -> DataFrame:
    """Join per-run file links and record summaries into catalog rows.

    Runs are the runs holding files; a run whose records arrive without any
    listed file does not appear until its files do.
    """
    df = with_status(links.join(summary, "run_id", "left"))
    corrupt = F.array_compact(F.array(*[F.when(c(f"corrupt_{k}"), F.lit(k)) for k in RECORD_KINDS]))
    df = df.withColumn("corrupt_sidecars", corrupt).withColumn("preflight_object", F.coalesce(c("preflight_object"), F.lit(False)))
    for f in ("created_at", "ratio", "source_video", "source_image", "prepared_video", "prepared_image", "preflight_only"):
        df = df.withColumn(f, c(f"pf.{f}"))
    return (df.withColumn("warnings", F.coalesce(c("pf.warnings"), F.array().cast("array<string>")))
            .withColumn("incomplete", (c("status") == "preflight_only") & ~F.coalesce(c("preflight_only"), F.lit(False)))
            .withColumn("task_id", c("suc.task_id")).withColumn("output_url", c("suc.output_url")))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine several per-run partial rows of :func:`artifact_links` or :func:`record_summary`.

    Every column of those aggregates is a ``max`` except ``first_file_time``
    (a ``min``), so partial results of disjoint inputs merge exactly.
    """
    aggs = [(F.min(n) if n == "first_file_time" else F.max(n)).alias(n) for n in partials.columns if n != "run_id"]
    return partials.groupBy("run_id").agg(*aggs)


CATALOG_COLUMNS = ("run_id", "status", "created_at", "ratio", "warnings", "source_video", "source_image",
                   "prepared_video", "prepared_image", "preflight_only", "incomplete", "corrupt_sidecars",
                   "task_id", "output_url", "link_prepared_image", "link_normalized_image", "link_prepared_video",
                   "link_output_video", "link_review")


def run_catalog(scan: DataFrame, records: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The public run catalog columns."""
    return catalog_rows(scan, records, settings).select(*CATALOG_COLUMNS)


def run_status(scan: DataFrame, records: DataFrame) -> DataFrame:
    """Every run with its record flags and status."""
    flags = records.groupBy("run_id").agg(*[F.max(F.when(c("kind") == k, c("present"))).alias(f"has_{k}")
                                            for k in RECORD_KINDS])
    runs = scan.select("run_id").distinct()
    return with_status(runs.join(flags, "run_id", "left")).select(
        "run_id", "status", "has_preflight", "has_success", "has_request_failed", "has_task_failed")


STATUS_LABELS = {"succeeded": "Succeeded", "failed": "Failed", "preflight_only": "Preflight only"}


def detail_summary(catalog: DataFrame) -> DataFrame:
    """Report fields of each run as the run viewer renders them."""
    dash = F.lit("—")
    label = (F.when(c("status") == "succeeded", F.lit("Succeeded"))
             .when(c("status") == "failed", F.lit("Failed"))
             .when(c("status") == "preflight_only", F.lit("Preflight only"))
             .when(c("status").isNull(), F.lit("Unknown"))
             .otherwise(c("status")))
    created = (F.when(c("created_at").isNotNull(), F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
               .when(F.coalesce(c("pf.created_present"), F.lit(False)), F.lit("Invalid Date"))
               .otherwise(F.lit("Unknown timestamp")))
    payload = (F.when(c("shown_success"), F.lit("success"))
               .when(c("shown_request_failed"), F.lit("request_failed"))
               .when(c("shown_task_failed"), F.lit("task_failed"))
               .otherwise(F.lit("note")))
    return catalog.select(
        "run_id", label.alias("status_label"), created.alias("created_text"),
        F.coalesce(c("ratio"), dash).alias("ratio_text"),
        F.coalesce(c("source_video"), dash).alias("source_video_text"),
        F.coalesce(c("source_image"), dash).alias("source_image_text"),
        F.coalesce(c("pf.trim_text"), dash).alias("trim_text"),
        F.when(F.coalesce(c("pf.auto_crop_truthy"), F.lit(False)), "true").otherwise("false").alias("auto_crop_text"),
        F.when(F.coalesce(c("pf.auto_trim_truthy"), F.lit(False)), "true").otherwise("false").alias("auto_trim_text"),
        F.when(F.size("warnings") == 0, F.lit("No warnings.")).otherwise(F.array_join("warnings", "\n")).alias("warnings_text"),
        payload.alias("payload_kind"))


def review_checklist() -> Column:
    """Markdown review sheet: inputs, task link or a note, acceptance checks, failure notes, next steps."""
    def show(col):
        return F.coalesce(col.cast("string"), F.lit("—"))
    task = F.when(c("generation_called"),
                  F.concat(F.lit("- Task: "), show(c("task_id")), F.lit("\n- Output: "), show(c("output_url"))))\
        .otherwise(F.lit("- Generation was not called (stopped at preflight)."))
    return F.concat(
        F.lit("# Review "), c("run_id"), F.lit("\n\n## Inputs\n"),
        F.lit("- Source video: "), show(c("source_video")), F.lit("\n"),
        F.lit("- Source image: "), show(c("source_image")), F.lit("\n"),
        F.lit("- Prepared image: "), show(c("prepared_image")), F.lit("\n"),
        F.lit("- Prepared video: "), show(c("prepared_video")), F.lit("\n"),
        F.lit("- Ratio: "), show(c("ratio")), F.lit("\n"),
        F.lit("- Automatic crop: "), show(c("auto_crop")), F.lit("\n"),
        F.lit("- Automatic trim: "), show(c("auto_trim")), F.lit("\n"),
        F.lit("\n## Generation\n"), task, F.lit("\n"),
        F.lit("\n## Acceptance checks\n"
              "- [ ] The face matches the portrait\n"
              "- [ ] Lips follow the speech of the source clip\n"
              "- [ ] Head motion and expressions follow the source performance\n"
              "- [ ] No flicker, warping or artifacts around the face\n"
              "- [ ] Framing and ratio suit the intended use\n"
              "\n## Failure notes\n"
              "- Identity drift:\n"
              "- Mouth or lip sync:\n"
              "- Motion or timing:\n"
              "- Visual artifacts:\n"
              "- Other:\n"
              "\n## Next steps\n"
              "- [ ] Accept this run\n"
              "- [ ] Shorten or re-trim the clip\n"
              "- [ ] Choose a cleaner take or a manual start time\n"
              "- [ ] Improve or replace the portrait crop\n"))


def review_queue(catalog: DataFrame) -> DataFrame:
    """Runs a person should review: preflight-only stops and successes, each with a checklist."""
    rows = catalog.where(c("preflight_object") & (F.coalesce(c("preflight_only"), F.lit(False)) | (c("status") == "succeeded")))
    rows = (rows.withColumn("generation_called", c("status") == "succeeded")
            .withColumn("auto_crop", c("pf.auto_crop")).withColumn("auto_trim", c("pf.auto_trim"))
            .withColumn("task_id", F.when(c("generation_called"), c("task_id")))
            .withColumn("output_url", F.when(c("generation_called"), c("output_url"))))
    return rows.select("run_id", "source_video", "source_image", "prepared_image", "prepared_video", "ratio",
                       "auto_crop", "auto_trim", "generation_called", "task_id", "output_url",
                       review_checklist().alias("checklist"))


def missing_artifacts(catalog: DataFrame) -> DataFrame:
    """Expected artifacts a run folder lacks, or holds with zero bytes."""
    heic = F.lower(F.coalesce(c("source_image"), F.lit(""))).rlike(r"\.(heic|heif)$")
    reviewable = F.coalesce(c("preflight_only"), F.lit(False)) | (c("status") == "succeeded")
    expected = [("prepared_image", c("preflight_object")), ("prepared_video", c("preflight_object")),
                ("normalized_image", c("preflight_object") & heic),
                ("output_video", c("status") == "succeeded"), ("review", reviewable)]
    items = F.array_compact(F.array(*[F.when(cond, F.struct(F.lit(key).alias("artifact"), c(f"length_{key}").alias("length")))
                                      for key, cond in expected]))
    exploded = catalog.select("run_id", F.explode(items).alias("a"))
    problem = F.when(c("a.length").isNull(), F.lit("missing")).when(c("a.length") == 0, F.lit("empty"))
    return exploded.select("run_id", c("a.artifact").alias("artifact"), problem.alias("problem")) \
        .where(c("problem").isNotNull())


def storage_category(path: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """record, artifact, scratch (nested in a run folder) or other."""
    root = r"^\Q" + settings.runs_root.rstrip("/") + r"/\E"
    direct = path.rlike(root + r"[^/]+/[^/]+$")
    nested = path.rlike(root + r"[^/]+/[^/]+/.+$")
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return (F.when(direct & name.isin(*[n for n, _ in RECORD_FILES]), F.lit("record"))
            .when(direct & name.isin(*[n for n, _ in ARTIFACT_FILES]), F.lit("artifact"))
            .when(nested, F.lit("scratch"))
            .otherwise(F.lit("other")))
