"""Queries of the media lake: file listing, headers and probe reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.paths import extension
from clipyard.sources import probes as PR
from clipyard.sources.headers import extract_headers
from clipyard.sources.media import content_type, media_kind
from clipyard.sources.tables import Tables

c = F.col


def media_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every media file with its lower-cased extension, content type, size and time."""
    files = Tables(spark, root).media_files
    return files.select("path", extension(c("path")).alias("extension"), content_type(c("path")).alias("content_type"),
                        "length", "modification_time")


def media_header_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Format, pixel size, duration and frame rate read from each file's leading bytes."""
    return extract_headers(Tables(spark, root).media_files).drop("size_bytes")


def video_probe_parse(spark: SparkSession, root: str) -> DataFrame:
    """Latest video probe report of each path as typed metadata."""
    return PR.video_probe_table(Tables(spark, root).video_reports)


def image_probe_parse(spark: SparkSession, root: str) -> DataFrame:
    """Latest image probe report of each path as pixel size, format and file size."""
    return PR.image_probe_table(Tables(spark, root).image_reports)


def probe_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Media paths whose distinct probe reports disagree once parsed."""
    t = Tables(spark, root)
    as_text = lambda *cols: F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    videos = PR.parse_video_reports(t.video_reports.distinct()).select(
        F.lit("video").alias("kind"), "path", "probed_at", as_text(*PR.VIDEO_FIELDS).alias("tuple"))
    images = PR.parse_image_reports(t.image_reports.distinct()).select(
        F.lit("image").alias("kind"), "path", "probed_at", as_text(*PR.IMAGE_FIELDS).alias("tuple"))
    both = videos.unionByName(images)
    return (both.groupBy("kind", "path")
            .agg(F.count("*").alias("reports"), F.countDistinct("tuple").alias("versions"),
                 F.min("probed_at").alias("first_probed_at"), F.max("probed_at").alias("last_probed_at"))
            .where(c("versions") >= 2))


def unprobed_media(spark: SparkSession, root: str) -> DataFrame:
    """Media files never probed, and probe reports whose file is gone."""
    t = Tables(spark, root)
    files = t.media_files.select("path", media_kind(c("path")).alias("kind")).where(c("kind").isNotNull())
    reported = (t.video_reports.select(F.lit("video").alias("kind"), "path")
                .unionByName(t.image_reports.select(F.lit("image").alias("kind"), "path")).distinct())
    not_probed = files.join(reported, ["kind", "path"], "left_anti").withColumn("problem", F.lit("not_probed"))
    gone = reported.join(t.media_files.select("path"), "path", "left_anti").withColumn("problem", F.lit("file_missing"))
    return not_probed.select("kind", "path", "problem").unionByName(gone.select("kind", "path", "problem"))


def header_probe_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Files whose header metadata disagrees with their latest probe report."""
    t = Tables(spark, root)
    headers = extract_headers(t.media_files).where(c("readable"))
    vp = PR.video_probe_table(t.video_reports).where(c("ok")).select(
        "path", F.lit("video").alias("probe_kind"), c("width").alias("probe_width"), c("height").alias("probe_height"),
        c("duration").alias("probe_duration"))
    ip = PR.image_probe_table(t.image_reports).where(c("ok")).select(
        "path", F.lit("image").alias("probe_kind"), c("width").alias("probe_width"), c("height").alias("probe_height"),
        F.lit(None).cast("double").alias("probe_duration"))
    probes = vp.unionByName(ip)
    kind = F.when(c("format").isin("mp4", "mov"), "video").when(c("format").isin("png", "jpeg"), "image")
    joined = headers.withColumn("probe_kind", kind).join(probes, ["path", "probe_kind"])
    is_video = c("probe_kind") == "video"
    header_duration = F.when(is_video, c("duration_seconds"))
    differs = ((~c("width").eqNullSafe(c("probe_width"))) | (~c("height").eqNullSafe(c("probe_height")))
               | (is_video & c("duration_seconds").isNotNull() & c("probe_duration").isNotNull()
                  & (F.abs(c("duration_seconds") - c("probe_duration")) > 0.01)))
    return joined.where(differs).select("path", c("width").alias("header_width"), c("height").alias("header_height"),
                                        "probe_width", "probe_height", header_duration.alias("header_duration"),
                                        F.when(is_video, c("probe_duration")).alias("probe_duration"))


def media_metadata_build(spark: SparkSession, root: str) -> DataFrame:
    """One metadata row per video and image: from its latest usable probe report, else from its own header.

    Headers are read in the scan, so only the few values found there are
    shuffled. The values of one file all come from the same source.
    """
    t = Tables(spark, root)
    files = extract_headers(t.media_files.where(media_kind(c("path")).isNotNull())).withColumn("kind", media_kind(c("path")))
    videos = PR.video_probe_table(t.video_reports).where(c("ok")).select(
        "path", F.lit("video").alias("kind"), F.struct("width", "height", c("duration").alias("duration_seconds"), "frame_rate").alias("probe"))
    images = PR.image_probe_table(t.image_reports).where(c("ok")).select("path", F.lit("image").alias("kind"), F.struct(
        "width", "height", F.lit(None).cast("double").alias("duration_seconds"), F.lit(None).cast("double").alias("frame_rate")).alias("probe"))
    joined = files.join(videos.unionByName(images), ["path", "kind"], "left")
    header_kind = F.when(c("format").isin("mp4", "mov"), "video").when(c("format").isin("png", "jpeg"), "image")
    source = (F.when(c("probe").isNotNull(), "probe").when(c("readable") & (header_kind == c("kind")), "header").otherwise("none"))
    is_video = c("kind") == "video"
    header = {"width": c("width"), "height": c("height"), "duration_seconds": F.when(is_video, c("duration_seconds")),
              "frame_rate": F.when(is_video, c("frame_rate"))}
    return joined.withColumn("source", source).select(
        "path", "kind", "source", *[F.when(c("source") == "probe", c(f"probe.{x}")).when(c("source") == "header", value).alias(x)
                                    for x, value in header.items()], "size_bytes")


# Reference SQL (DuckDB) for media_file_scan over the media_files view.
MEDIA_FILE_SCAN_SQL = """
WITH f AS (
  SELECT path, length, modification_time,
         lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(?s)^.+\\.([^.]*)$', 1)) AS extension
  FROM media_files)
SELECT path, extension,
       CASE extension
         WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg' WHEN 'png' THEN 'image/png'
         WHEN 'mp4' THEN 'video/mp4' WHEN 'html' THEN 'text/html; charset=utf-8'
         WHEN 'css' THEN 'text/css; charset=utf-8' WHEN 'js' THEN 'application/javascript; charset=utf-8'
         WHEN 'json' THEN 'application/json; charset=utf-8' WHEN 'md' THEN 'text/markdown; charset=utf-8'
         ELSE 'application/octet-stream' END AS content_type,
       length, modification_time
FROM f
"""

# Reference SQL (DuckDB) for unprobed_media over media_files, video_reports and image_reports.
UNPROBED_MEDIA_SQL = """
WITH f AS (
  SELECT path, lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(?s)^.+\\.([^.]*)$', 1)) AS ext
  FROM media_files),
k AS (
  SELECT path, CASE WHEN ext IN ('mp4', 'mov') THEN 'video'
                    WHEN ext IN ('jpg', 'jpeg', 'png', 'heic', 'heif', 'webp') THEN 'image' END AS kind
  FROM f),
r AS (SELECT DISTINCT 'video' AS kind, path FROM video_reports
      UNION SELECT DISTINCT 'image' AS kind, path FROM image_reports)
SELECT kind, path, 'not_probed' AS problem FROM k
WHERE kind IS NOT NULL AND NOT EXISTS (SELECT 1 FROM r WHERE r.kind = k.kind AND r.path = k.path)
UNION ALL
SELECT kind, path, 'file_missing' AS problem FROM r
WHERE NOT EXISTS (SELECT 1 FROM media_files m WHERE m.path = r.path)
"""
