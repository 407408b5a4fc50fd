"""Typed metadata from the reports of the video and image probe tools.

A path may be probed several times; the latest report (greatest
``probed_at``, ties to the larger report text) is the one that counts. The
choice is a ``max`` over a struct, so Spark combines it map-side before the
shuffle and a path probed a million times still costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.json import vget, vint, vnum, vstr, vtype, with_json
from clipyard.functions.numbers import OPTION_NUMBER_PATTERN, trim_ws

_SIGNED_NUMBER = OPTION_NUMBER_PATTERN
_INTEGER = r"^[+-]?\d+$"


def latest_reports(reports: DataFrame, extra: tuple = ()) -> DataFrame:
    """One row per path: its latest report, with ``extra`` columns of that row."""
    fields = ["probed_at", "report", *extra]
    latest = reports.groupBy("path").agg(F.max(F.struct(*fields)).alias("r"))
    return latest.select("path", *[F.col(f"r.{f}").alias(f) for f in fields])


def _text_number(v: Column, path: str) -> Column:
    """A number written as JSON text or as a JSON number; NULL for other values."""
    s = trim_ws(vstr(v, path))
    return F.coalesce(F.when(s.rlike(_SIGNED_NUMBER), s.cast("double")), vnum(v, path))


def _text_integer(v: Column, path: str) -> Column:
    s = trim_ws(vstr(v, path))
    return F.coalesce(F.when(s.rlike(_INTEGER), s.try_cast("bigint")), vint(v, path, "bigint"))


def frame_rate(avg: Column, raw: Column) -> Column:
    """Frames per second from rate texts such as ``30000/1001``.

    The average rate is used unless it is absent or empty; ``0/0`` means
    unknown and does not fall back. A missing or non-numeric part, or a zero
    denominator, gives NULL; otherwise the quotient rounded to 3 decimals.
    """
    rate = F.when(avg.isNull() | (avg == ""), raw).otherwise(avg)
    parts = F.split(rate, "/")
    num, den = trim_ws(F.get(parts, 0)), trim_ws(F.get(parts, 1))
    num_d = F.when(num.rlike(_SIGNED_NUMBER), num.cast("double"))
    den_d = F.when(den.rlike(_SIGNED_NUMBER), den.cast("double"))
    return F.when((rate != "0/0") & (den_d != 0), F.round(num_d / den_d, 3))


def parse_video_reports(df: DataFrame, report: str = "report") -> DataFrame:
    """Add the typed fields of the video report in column ``report``.

    ``ok`` needs a JSON object whose ``streams`` array has a first element;
    otherwise every value is NULL. Size and duration come from ``format``.
    """
    df = with_json(df, report, "_vj")
    v = F.col("_vj.value")
    s0 = "$.streams[0]"
    ok = ((F.col("_vj.kind") == "object") & vtype(v, "$.streams").startswith("ARRAY")
          & vget(v, f"{s0}").isNotNull())
    df = (df.withColumn("ok", F.coalesce(ok, F.lit(False)))
          .withColumn("_avg", vstr(v, f"{s0}.avg_frame_rate"))
          .withColumn("_raw", vstr(v, f"{s0}.r_frame_rate")))
    ok = F.col("ok")
    return (df.withColumn("width", F.when(ok, vint(v, f"{s0}.width")))
            .withColumn("height", F.when(ok, vint(v, f"{s0}.height")))
            .withColumn("codec", F.when(ok, vstr(v, f"{s0}.codec_name")))
            .withColumn("duration", F.when(ok, _text_number(v, "$.format.duration")))
            .withColumn("size_bytes", F.when(ok, _text_integer(v, "$.format.size")))
            .withColumn("frame_rate", F.when(ok, frame_rate(F.col("_avg"), F.col("_raw"))))
            .drop("_vj", "_avg", "_raw"))


VIDEO_FIELDS = ("ok", "width", "height", "codec", "duration", "size_bytes", "frame_rate")
IMAGE_FIELDS = ("ok", "width", "height", "format", "size_bytes")


def _report_int(report: Column, label: str) -> Column:
    digits = F.regexp_extract(report, label + r":\s+(\d+)", 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def parse_image_reports(df: DataFrame, report: str = "report") -> DataFrame:
    """Add ``ok, width, height, format`` of the image report in column ``report``.

    Width and height are the digits after ``pixelWidth:``/``pixelHeight:``
    (NULL for ``<nil>`` or values beyond int range); the format is the rest of
    the ``format:`` line, trimmed, or ``unknown``. ``\\r`` ends a line too, so
    CRLF reports read the same.
    """
    r = F.col(report)
    fmt = F.nullif(F.regexp_extract(r, r"format:\s+([^\r\n]+)", 1), F.lit(""))
    df = (df.withColumn("width", _report_int(r, "pixelWidth"))
          .withColumn("height", _report_int(r, "pixelHeight"))
          .withColumn("format", F.coalesce(trim_ws(fmt), F.lit("unknown"))))
    return df.withColumn("ok", F.col("width").isNotNull() & F.col("height").isNotNull())


def _latest_parsed(parsed: DataFrame, fields: tuple, extra: tuple = ()) -> DataFrame:
    """Per path, the parsed fields of the latest report (greatest probed_at, ties to the larger text).

    Reports are parsed before the arg-max: filters on parsed fields (such
    as ``ok``) then stop at the aggregate instead of being pushed under the
    parse, where they would repeat it. Paths rarely hold more than one or two
    reports, so parsing them all costs little.
    """
    order = ["probed_at", "report", *extra]
    best = F.max(F.struct(*order, F.struct(*fields).alias("f")))
    return parsed.groupBy("path").agg(best.alias("r")).select(
        "path", F.col("r.probed_at").alias("probed_at"), *[F.col(f"r.f.{x}").alias(x) for x in fields])


def video_probe_table(video_reports: DataFrame) -> DataFrame:
    """Latest video report of each path as typed metadata (video_probe_parse)."""
    return _latest_parsed(parse_video_reports(video_reports), VIDEO_FIELDS)


def image_probe_table(image_reports: DataFrame) -> DataFrame:
    """Latest image report of each path as typed metadata (image_probe_parse)."""
    return _latest_parsed(parse_image_reports(image_reports), IMAGE_FIELDS, extra=("size_bytes",))
