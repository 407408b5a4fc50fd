"""Per-job preparation plans: validation, crop, trim, ratio and warnings.

Everything here is a narrow projection over one job row, so the whole plan
fuses into the same whole-stage-codegen span as the joins that feed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.numbers import clamp, round_half_up
from clipyard.functions.paths import extension, non_empty
from clipyard.settings import DEFAULT_SETTINGS, Settings


def with_portrait_crop(df: DataFrame, w: str, h: str, out: str = "crop",
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``out`` = the 4:5 crop box of a ``w`` x ``h`` image, centred across and biased to the top.

    ``struct<crop_x, crop_y, crop_width, crop_height>`` (ints), NULL unless
    both sides are at least 1. Each intermediate is its own projection step.
    """
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    wl, hl = F.col(w).cast("bigint"), F.col(h).cast("bigint")
    cw, ch = F.col(f"{out}__w"), F.col(f"{out}__h")
    df = df.withColumn(f"{out}__w", clamp(F.least(round_half_up(wl * settings.crop_width_share),
                                                  round_half_up(hl * settings.crop_aspect), wl), one, wl))
    df = df.withColumn(f"{out}__h", clamp(round_half_up(cw / settings.crop_aspect), one, hl))
    x = clamp(round_half_up((wl - cw) / 2), zero, wl - cw)
    y = clamp(round_half_up(F.greatest(zero, hl - ch) * settings.crop_top_bias), zero, hl - ch)
    box = F.struct(x.cast("int").alias("crop_x"), y.cast("int").alias("crop_y"),
                   cw.cast("int").alias("crop_width"), ch.cast("int").alias("crop_height"))
    return df.withColumn(out, F.when((wl >= 1) & (hl >= 1), box)).drop(f"{out}__w", f"{out}__h")


def trim_window(start: Column, duration: Column, source_duration: Column, no_auto_trim: Column,
                settings: Settings = DEFAULT_SETTINGS) -> Column:
    """The clip window of a job.

    Without a requested start or length, a clip longer than the automatic
    limit gets its middle window; otherwise the requested start (or 0) and
    the requested length (or the rest of the clip). Returns
    ``struct<trim_start_seconds, trim_duration_seconds, auto_trim_applied,
    prepared_duration_seconds, empty_clip>``.
    """
    D = source_duration
    auto = (start.isNull() & duration.isNull() & ~F.coalesce(no_auto_trim, F.lit(False))
            & F.coalesce(D > settings.auto_trim_min_seconds, F.lit(False)))
    s = F.when(auto, (D - settings.auto_trim_seconds) / 2).otherwise(F.coalesce(start, F.lit(0.0)))
    rest = F.when(D.isNotNull(), F.greatest(F.lit(0.0), D - s))
    d = (F.when(auto, F.lit(settings.auto_trim_seconds))
         .when(duration.isNotNull(), duration)
         .otherwise(rest))
    prepared = F.when(D.isNull(), d).when(d.isNotNull(), F.least(d, rest))
    return F.struct(s.alias("trim_start_seconds"), d.alias("trim_duration_seconds"),
                    auto.alias("auto_trim_applied"), prepared.alias("prepared_duration_seconds"),
                    (d.isNull() | (d <= 0)).alias("empty_clip"))


def nearest_ratio(w: Column, h: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """The supported ratio closest to w/h in log space; earlier ratios win ties.

    A missing or zero side gives the first ratio.
    """
    aspect = w.cast("double") / h.cast("double")
    scored = []
    for i, name in enumerate(settings.ratios):
        a, b = (int(p) for p in name.split(":"))
        scored.append(F.struct(F.abs(F.log(aspect / F.lit(a / b))).alias("score"),
                               F.lit(i).alias("i"), F.lit(name).alias("ratio")))
    best = F.array_min(F.array(*scored))["ratio"]
    unknown = w.isNull() | h.isNull() | (w == 0) | (h == 0)
    return F.when(unknown, F.lit(settings.ratios[0])).otherwise(best)


def choose_ratio(requested: Column, w: Column, h: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """``struct<ratio, ratio_overridden, bad_ratio>`` for a job.

    A requested ratio must equal a supported name exactly; otherwise the
    nearest ratio to the video's shape is chosen.
    """
    asked = non_empty(requested)
    supported = requested.isin(*settings.ratios)
    ratio = F.when(asked & supported, requested).when(asked, F.lit(None)).otherwise(nearest_ratio(w, h, settings))
    return F.struct(ratio.alias("ratio"), (asked & supported).alias("ratio_overridden"),
                    (asked & ~supported).alias("bad_ratio"))


def warning_codes(duration: Column, video_w: Column, video_h: Column, image_w: Column, image_h: Column,
                  settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Advisory quality warnings, in their fixed order; a rule with an unknown input does not fire."""
    known_v = video_w.isNotNull() & video_h.isNotNull()
    known_i = image_w.isNotNull() & image_h.isNotNull()
    return F.array_compact(F.array(
        F.when(duration.isNotNull() & ((duration < settings.min_clip_seconds) | (duration > settings.max_clip_seconds)),
               F.lit("duration_out_of_range")),
        F.when(known_v & (video_h < video_w), F.lit("video_landscape")),
        F.when(known_i & ((image_w < settings.min_image_width) | (image_h < settings.min_image_height)),
               F.lit("image_small")),
        F.when(known_i & (F.try_divide(image_w.cast("double"), image_h.cast("double")) > settings.max_image_aspect),
               F.lit("image_wide")),
    ))


def needs_conversion(image: Column) -> Column:
    """HEIC and HEIF images are converted before they are cropped, whatever the case of the extension."""
    return extension(image).isin("heic", "heif")


def reject_reason() -> Column:
    """The first failed input check of a job, in the order the tool checks them.

    Expects the columns of :func:`plan_jobs`' intermediate rows.
    """
    c = F.col
    return (F.when(~non_empty(c("video_path")), F.lit("video_required"))
            .when(~non_empty(c("image_path")), F.lit("image_required"))
            .when(c("video_exists").isNull(), F.lit("video_missing"))
            .when(c("image_exists").isNull(), F.lit("image_missing"))
            .when(~F.coalesce(c("vp.ok"), F.lit(False)), F.lit("no_video_stream"))
            .when(~F.coalesce(c("ip.ok"), F.lit(False)), F.lit("bad_image"))
            .when(~c("start_opt.valid"), F.lit("bad_start"))
            .when(~c("duration_opt.valid"), F.lit("bad_duration"))
            .when(~c("timeout_opt.valid"), F.lit("bad_timeout"))
            .when(c("trim.empty_clip"), F.lit("empty_clip"))
            .when(c("choice.bad_ratio"), F.lit("bad_ratio")))


def plan_jobs(jobs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add every plan column to jobs joined with their asset facts.

    Input: :func:`clipyard.operators.jobs.attach_assets` output (with
    ``video_exists``, ``image_exists``, ``vp`` and ``ip``). Output adds
    ``trim``, ``choice``, ``crop`` structs, ``reject_reason``, ``accepted``,
    ``auto_crop_applied``, ``needs_conversion``, prepared sizes and
    ``warning_codes``.
    """
    c = F.col
    v_ok = F.coalesce(c("vp.ok"), F.lit(False))
    sized = jobs.withColumns({
        "image_width": c("ip.width"), "image_height": c("ip.height"), "auto_crop_applied": ~c("no_auto_crop"),
        "needs_conversion": needs_conversion(c("image")), "choice": choose_ratio(c("ratio"), c("vp.width"), c("vp.height"), settings),
        "trim": trim_window(c("start_opt.value"), c("duration_opt.value"), F.when(v_ok, c("vp.duration")), c("no_auto_trim"), settings)})
    planned = with_portrait_crop(sized, "image_width", "image_height", "crop", settings).withColumn("reject_reason", reject_reason())
    cropped = lambda side: F.when(c("auto_crop_applied"), c(f"crop.crop_{side}")).otherwise(c(f"ip.{side}"))
    planned = planned.withColumns({
        "accepted": c("reject_reason").isNull(), "prepared_image_width": cropped("width"), "prepared_image_height": cropped("height"),
        "prepared_video_width": c("vp.width"), "prepared_video_height": c("vp.height")})
    return planned.withColumn("warning_codes", warning_codes(
        c("trim.prepared_duration_seconds"), c("prepared_video_width"), c("prepared_video_height"),
        c("prepared_image_width"), c("prepared_image_height"), settings))


def timeout_ms(timeout_opt: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """The remote wait limit in whole milliseconds, rounded half up; NULL means the default."""
    minutes = F.when(timeout_opt["given"], timeout_opt["value"]).otherwise(F.lit(settings.default_timeout_minutes))
    return round_half_up(minutes * 60000.0).try_cast("bigint")

