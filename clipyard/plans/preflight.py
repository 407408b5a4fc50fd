"""Queries of the batch preflight pipeline: jobs in, plans and rejects out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard.functions.paths import extension, non_empty
from clipyard.operators import jobs as J
from clipyard.operators import planning as P
from clipyard.operators.requests import request_json
from clipyard.settings import DEFAULT_SETTINGS, Settings
from clipyard.sources.probes import image_probe_table, video_probe_table
from clipyard.sources.tables import Tables

c = F.col


def planned_jobs(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                 media: bool = True, videos: bool = True, images: bool = True,
                 jobs: DataFrame | None = None, facts: tuple | None = None,
                 collisions: bool = True) -> DataFrame:
    """Distinct jobs with run ids, collision flags, asset facts and every plan column.

    ``jobs`` and ``facts`` default to the tables under ``root``; a stream
    passes each micro-batch of jobs and facts tables written once.
    Collisions are counted on the light job rows, before the media joins.
    """
    t = Tables(spark, root)
    raw = t.jobs if jobs is None else jobs
    heavy = J.heavy_keys(raw, settings)
    jobs = J.with_run_ids(J.distinct_jobs(raw, settings), settings)
    if collisions:
        jobs = J.with_collisions(jobs, heavy)
    if facts is None:
        facts = build_facts(spark, root, media, videos, images)
    video_facts, image_facts = facts
    joined = jobs
    if video_facts is not None:
        joined = J.attach_role(joined, video_facts, "video", heavy)
    if image_facts is not None:
        joined = J.attach_role(joined, image_facts, "image", heavy)
    for col in ("video_exists", "image_exists"):
        if col not in joined.columns:
            joined = joined.withColumn(col, F.lit(None).cast("boolean"))
    for col, fields in (("vp", "ok boolean, width int, height int, duration double"),
                        ("ip", "ok boolean, width int, height int")):
        if col not in joined.columns:
            joined = joined.withColumn(col, F.lit(None).cast(f"struct<{fields}>"))
    return P.plan_jobs(joined, settings)


def build_facts(spark: SparkSession, root: str, media: bool = True, videos: bool = True,
                images: bool = True) -> tuple:
    """(video facts, image facts): per media path, existence and latest probe of that kind."""
    t = Tables(spark, root)
    files = t.media_files if media else None
    video = J.role_facts(files, video_probe_table(t.video_reports) if videos else None, "vp") \
        if (media or videos) else None
    image = J.role_facts(files, image_probe_table(t.image_reports) if images else None, "ip") \
        if (media or images) else None
    return video, image


def job_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct job with its first reject reason, or none."""
    return planned_jobs(spark, root).select("job_id", "reject_reason", "accepted")


def run_id_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct job's run id and folder, and whether another job shares that folder."""
    t = Tables(spark, root)
    jobs = J.with_run_ids(J.distinct_jobs(t.jobs))
    return J.with_collisions(jobs, J.heavy_keys(t.jobs)).select("job_id", "run_id", "run_folder", "collision")


def run_folder_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Run folders that two or more distinct jobs would write into."""
    t = Tables(spark, root)
    jobs = J.with_run_ids(J.distinct_jobs(t.jobs))
    return J.folder_collisions(jobs, J.heavy_keys(t.jobs)).select("run_folder", "jobs", "job_ids", "first_submitted_at",
                                            "last_submitted_at", "custom")


def image_routing(spark: SparkSession, root: str) -> DataFrame:
    """Whether each job's image is converted from HEIC, and the prepared file paths."""
    t = Tables(spark, root)
    jobs = J.with_run_ids(J.distinct_jobs(t.jobs)).where(non_empty(c("image_path")))
    conv = P.needs_conversion(c("image"))
    return jobs.select(
        "job_id",
        extension(c("image")).alias("extension"),
        conv.alias("needs_conversion"),
        (~c("no_auto_crop")).alias("auto_crop_applied"),
        F.when(conv, F.concat(c("run_folder"), F.lit("/normalized-image.png"))).otherwise(c("image")).alias("normalized_input"),
        F.concat(c("run_folder"), F.lit("/prepared-image.jpg")).alias("prepared_image"),
    )


def portrait_crop_plan(spark: SparkSession, root: str) -> DataFrame:
    """The 4:5 portrait crop box of every probed image."""
    probes = image_probe_table(Tables(spark, root).image_reports)
    boxed = P.with_portrait_crop(probes.where((c("width") >= 1) & (c("height") >= 1)), "width", "height", "b")
    return boxed.select("path", "width", "height", "b.crop_x", "b.crop_y", "b.crop_width", "b.crop_height")


def trim_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each job's clip window, for jobs whose start and length options are valid."""
    jobs = planned_jobs(spark, root, media=False, images=False)
    return (jobs.where(c("start_opt.valid") & c("duration_opt.valid"))
            .select("job_id", "trim.trim_start_seconds", "trim.trim_duration_seconds", "trim.auto_trim_applied",
                    "trim.prepared_duration_seconds", "trim.empty_clip"))


def output_ratio_choice(spark: SparkSession, root: str) -> DataFrame:
    """The requested ratio checked, or the supported ratio nearest the video's shape."""
    jobs = planned_jobs(spark, root, media=False, images=False)
    return (jobs.where(F.coalesce(c("vp.ok"), F.lit(False)))
            .select("job_id", "choice.ratio", "choice.ratio_overridden", "choice.bad_ratio"))


def quality_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted jobs with their predicted prepared media and the warnings those raise."""
    return (planned_jobs(spark, root).where(c("accepted"))
            .select("job_id", "prepared_image_width", "prepared_image_height", "prepared_video_width",
                    "prepared_video_height", c("trim.prepared_duration_seconds").alias("prepared_duration_seconds"),
                    "warning_codes"))


def attach_probes(spark: SparkSession, root: str) -> DataFrame:
    """Every job with the measured metadata of its source video and image."""
    jobs = planned_jobs(spark, root, media=False)
    return jobs.select(
        "job_id", c("video").alias("video_path"), c("image").alias("image_path"),
        c("vp.width").alias("video_width"), c("vp.height").alias("video_height"), c("vp.codec").alias("video_codec"),
        c("vp.duration").alias("video_duration"), c("vp.size_bytes").alias("video_size_bytes"),
        c("vp.frame_rate").alias("video_frame_rate"),
        c("ip.width").alias("image_width"), c("ip.height").alias("image_height"),
        c("ip.format").alias("image_format"), c("ip.size_bytes").alias("image_size_bytes"))


def missing_media(spark: SparkSession, root: str) -> DataFrame:
    """Jobs naming a video or image file that the media lake does not hold."""
    t = Tables(spark, root)
    jobs = J.distinct_jobs(t.jobs)
    roles = jobs.select("job_id", F.explode(F.array(
        F.struct(F.lit("video").alias("role"), c("video").alias("path"), c("video_path").alias("raw")),
        F.struct(F.lit("image").alias("role"), c("image").alias("path"), c("image_path").alias("raw")))).alias("r"))
    wanted = roles.select("job_id", "r.role", "r.path", "r.raw").where(non_empty(c("raw")))
    return wanted.join(t.media_files.select("path"), "path", "left_anti").select("job_id", "role", "path")


def prepared_facts(t: Tables) -> DataFrame:
    """One row per run folder with the latest probes of its prepared video (``vm``) and image (``im``)."""
    def of_folder(probes: DataFrame, name: str, column: str, *fields: str) -> DataFrame:
        known = F.when(F.forall(F.array(*[c(x).isNotNull() for x in fields]), lambda x: x), F.struct(*fields))
        return (probes.where(c("path").endswith(name))
                .select(F.substring(c("path"), F.lit(1), F.char_length("path") - len(name)).alias("folder"), known.alias(column)))

    videos = of_folder(video_probe_table(t.prepared_video_reports), "/prepared-video.mp4", "vm", "width", "height", "duration")
    images = of_folder(image_probe_table(t.prepared_image_reports), "/prepared-image.jpg", "im", "width", "height")
    return videos.unionByName(images, allowMissingColumns=True).groupBy("folder").agg(F.max("vm").alias("vm"), F.max("im").alias("im"))


def prepared_probe_join(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Accepted jobs judged on measured prepared media, on predictions where nothing was measured.

    Files in a folder that several jobs share cannot be told apart, so those
    jobs keep their predictions. They are joined on their id, which matches no
    folder and spreads them over the tasks.
    """
    jobs = planned_jobs(spark, root, settings).where(c("accepted"))
    jobs = jobs.withColumn("folder", F.when(c("collision"), c("job_id").cast("string")).otherwise(c("run_folder")))
    joined = jobs.join(prepared_facts(Tables(spark, root)), "folder", "left")
    video, image = c("vm").isNotNull(), c("im").isNotNull()
    measured = joined.select(
        "job_id", video.alias("video_measured"), image.alias("image_measured"),
        F.when(video, c("vm.width")).otherwise(c("prepared_video_width")).alias("prepared_video_width"),
        F.when(video, c("vm.height")).otherwise(c("prepared_video_height")).alias("prepared_video_height"),
        F.when(video, c("vm.duration")).otherwise(c("trim.prepared_duration_seconds")).alias("prepared_duration_seconds"),
        F.when(image, c("im.width")).otherwise(c("prepared_image_width")).alias("prepared_image_width"),
        F.when(image, c("im.height")).otherwise(c("prepared_image_height")).alias("prepared_image_height"),
        c("ratio").alias("requested"))
    ratio = P.choose_ratio(c("requested"), c("prepared_video_width"), c("prepared_video_height"), settings)["ratio"]
    codes = P.warning_codes(c("prepared_duration_seconds"), c("prepared_video_width"), c("prepared_video_height"),
                            c("prepared_image_width"), c("prepared_image_height"), settings)
    return measured.withColumn("ratio", ratio).withColumn("warning_codes", codes).drop("requested")


PREFLIGHT_COLUMNS = ("job_id", "accepted", "reject_reason", "run_id", "run_folder", "collision", "preflight_only",
                     "needs_conversion", "auto_crop_applied", "crop_x", "crop_y", "crop_width", "crop_height",
                     "trim_start_seconds", "trim_duration_seconds", "auto_trim_applied", "prepared_duration_seconds",
                     "ratio", "warning_codes")


def batch_preflight_rows(planned: DataFrame, with_collision: bool = True) -> DataFrame:
    """The batch preflight table from planned jobs (see :func:`batch_preflight`)."""
    acc = c("accepted")
    crop_on = acc & c("auto_crop_applied")
    keep = lambda col: F.when(acc, col)
    if not with_collision:
        planned = planned.withColumn("collision", F.lit(None).cast("boolean"))
    return planned.select(
        "job_id", "accepted", "reject_reason", "run_id", "run_folder", "collision", "preflight_only",
        keep(c("needs_conversion")).alias("needs_conversion"),
        keep(c("auto_crop_applied")).alias("auto_crop_applied"),
        F.when(crop_on, c("crop.crop_x")).alias("crop_x"),
        F.when(crop_on, c("crop.crop_y")).alias("crop_y"),
        F.when(crop_on, c("crop.crop_width")).alias("crop_width"),
        F.when(crop_on, c("crop.crop_height")).alias("crop_height"),
        keep(c("trim.trim_start_seconds")).alias("trim_start_seconds"),
        keep(c("trim.trim_duration_seconds")).alias("trim_duration_seconds"),
        keep(c("trim.auto_trim_applied")).alias("auto_trim_applied"),
        keep(c("trim.prepared_duration_seconds")).alias("prepared_duration_seconds"),
        keep(c("choice.ratio")).alias("ratio"),
        keep(c("warning_codes")).alias("warning_codes"),
    )


def batch_preflight(spark: SparkSession, root: str) -> DataFrame:
    """Plan a whole batch: validate, name the run, plan crop, trim and ratio, warn."""
    return batch_preflight_rows(planned_jobs(spark, root))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct jobs per submission day and reject reason ('accepted' when none)."""
    jobs = planned_jobs(spark, root)
    return (jobs.groupBy(F.to_date("submitted_at").alias("day"),
                         F.coalesce(c("reject_reason"), F.lit("accepted")).alias("reason"))
            .agg(F.count("*").alias("jobs")))


def warning_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted jobs per quality warning code, plus 'none' for jobs without warnings."""
    accepted = planned_jobs(spark, root).where(c("accepted")).select("warning_codes")
    exploded = accepted.select(F.explode(F.when(F.size("warning_codes") == 0, F.array(F.lit("none")))
                                         .otherwise(c("warning_codes"))).alias("code"))
    total = accepted.agg(F.count("*")).scalar()
    return (exploded.groupBy("code").agg(F.count("*").alias("jobs"))
            .select("code", "jobs", (c("jobs") / total).alias("share")))


def ratio_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Accepted jobs per output ratio, split into requested and chosen ones."""
    accepted = planned_jobs(spark, root).where(c("accepted"))
    return (accepted.groupBy(c("choice.ratio").alias("ratio"))
            .agg(F.count("*").alias("jobs"), F.count(F.when(c("choice.ratio_overridden"), 1)).alias("requested"))
            .select("ratio", "jobs", "requested", (c("jobs") - c("requested")).alias("chosen")))


def source_reuse(spark: SparkSession, root: str) -> DataFrame:
    """How often each source video is used, with how many portraits and over what period."""
    jobs = J.distinct_jobs(Tables(spark, root).jobs).where(non_empty(c("video_path")))
    return jobs.groupBy(c("video").alias("video_path")).agg(
        F.count("*").alias("jobs"),
        F.countDistinct(F.when(non_empty(c("image_path")), c("image"))).alias("images"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"))


def top_source_videos(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The most reused source videos by number of distinct jobs, with their share.

    Per-path counts are combined map-side; the top rows are taken with a
    bounded per-partition heap (``TakeOrderedAndProject``), so numbering them
    afterwards touches at most ``top`` rows.
    """
    jobs = J.distinct_jobs(Tables(spark, root).jobs).where(non_empty(c("video_path")))
    counts = jobs.groupBy(c("video").alias("video_path")).agg(F.count("*").alias("jobs"))
    total = jobs.agg(F.count("*")).scalar()
    ranked = counts.orderBy(c("jobs").desc(), c("video_path").asc()).limit(top)
    order = Window.orderBy(c("jobs").desc(), c("video_path").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "video_path", "jobs",
                         (c("jobs") / total).alias("share"))


def distinct_sources_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct source videos and portraits per submission day (HyperLogLog++, 1% error)."""
    jobs = J.distinct_jobs(Tables(spark, root).jobs)
    return jobs.groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.count("*").alias("jobs"),
        F.approx_count_distinct(F.when(non_empty(c("video_path")), c("video")), 0.01).alias("videos_approx"),
        F.approx_count_distinct(F.when(non_empty(c("image_path")), c("image")), 0.01).alias("images_approx"))


def job_requests(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Generation requests, with their wait limit, for accepted jobs that go on past preflight."""
    return request_rows(planned_jobs(spark, root, settings), settings)


def request_rows(planned: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The generation requests of planned jobs (see :func:`job_requests`)."""
    rows = planned.where(c("accepted") & ~c("preflight_only"))
    image_uri = F.concat(c("run_folder"), F.lit("/prepared-image.jpg"))
    video_uri = F.concat(c("run_folder"), F.lit("/prepared-video.mp4"))
    return rows.select(
        "job_id", "run_id", F.lit(settings.model).alias("model"), image_uri.alias("image_uri"),
        video_uri.alias("video_uri"), c("choice.ratio").alias("ratio"),
        P.timeout_ms(c("timeout_opt"), settings).alias("timeout_ms"),
    ).withColumn("request", request_json(c("model"), c("image_uri"), c("video_uri"), c("ratio")))



def warning_messages(codes, duration) -> "F.Column":
    """Human-readable text of each warning code, in the same order."""
    from clipyard.functions.numbers import fixed2
    text = {
        "duration_out_of_range": F.concat(F.lit("Prepared clip lasts "), fixed2(duration),
                                          F.lit("s; keep it between 3 and 30 seconds.")),
        "video_landscape": F.lit("Prepared video is landscape; a portrait or square clip frames a face better."),
        "image_small": F.lit("Prepared portrait is smaller than 900x1100 pixels."),
        "image_wide": F.lit("Prepared portrait is wider than 0.9 of its height."),
    }
    return F.transform(codes, lambda code: F.coalesce(*[F.when(code == k, v) for k, v in text.items()]))


def preflight_record(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """The nested preflight record of a planned, accepted job: inputs, plans, probes and warnings."""
    prepared_image = F.concat(c("run_folder"), F.lit("/prepared-image.jpg"))
    prepared_video = F.concat(c("run_folder"), F.lit("/prepared-video.mp4"))
    normalized = F.when(c("needs_conversion"), F.concat(c("run_folder"), F.lit("/normalized-image.png"))).otherwise(c("image"))
    return F.struct(
        c("submitted_at").alias("createdAt"),
        c("video").alias("sourceVideo"), c("image").alias("sourceImage"),
        prepared_image.alias("preparedImage"), prepared_video.alias("preparedVideo"),
        c("preflight_only").alias("preflightOnly"), F.lit(settings.model).alias("model"),
        c("choice.ratio").alias("ratio"),
        F.struct(c("auto_crop_applied").alias("autoCropApplied"), c("trim.auto_trim_applied").alias("autoTrimApplied"),
                 normalized.alias("normalizedImageInput"), c("trim.trim_start_seconds").alias("trimStartSeconds"),
                 c("trim.trim_duration_seconds").alias("trimDurationSeconds")).alias("preparation"),
        F.struct(
            F.struct(c("image").alias("path"), c("ip.width").alias("width"), c("ip.height").alias("height"),
                     c("ip.format").alias("format"), c("ip.size_bytes").alias("sizeBytes")).alias("source"),
            F.struct(prepared_image.alias("path"), c("prepared_image_width").alias("width"),
                     c("prepared_image_height").alias("height"), F.lit("jpeg").alias("format"),
                     F.lit(None).cast("bigint").alias("sizeBytes")).alias("prepared")).alias("image"),
        F.struct(
            F.struct(c("video").alias("path"), c("vp.width").alias("width"), c("vp.height").alias("height"),
                     c("vp.codec").alias("codec"), c("vp.duration").alias("duration"),
                     c("vp.size_bytes").alias("sizeBytes"), c("vp.frame_rate").alias("frameRate")).alias("source"),
            F.struct(prepared_video.alias("path"), c("prepared_video_width").alias("width"),
                     c("prepared_video_height").alias("height"), F.lit("h264").alias("codec"),
                     c("trim.prepared_duration_seconds").alias("duration"), F.lit(None).cast("bigint").alias("sizeBytes"),
                     c("vp.frame_rate").alias("frameRate")).alias("prepared")).alias("video"),
        warning_messages(c("warning_codes"), c("trim.prepared_duration_seconds")).alias("warnings"),
    )


def record_text(record: Column) -> Column:
    """A preflight record as JSON, null members kept."""
    return F.to_json(record, {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"})


def preflight_record_build(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The preflight record of every accepted job, as a struct and as JSON.

    Prepared media are predicted (no transcoding happens here): the image is
    the crop box when cropping is on, the video keeps the source size and
    lasts the planned window; ``prepared_is_measured`` says so.
    """
    return record_rows(planned_jobs(spark, root, settings), settings)


def record_rows(planned: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The preflight records of planned jobs (see :func:`preflight_record_build`)."""
    return planned.where(c("accepted")).select(
        "job_id", "run_id", "run_folder", "collision", F.to_date("submitted_at").alias("run_date"),
        preflight_record(settings).alias("record"), c("warning_codes"), F.lit(False).alias("prepared_is_measured"),
    ).withColumn("record_json", record_text(c("record")))
