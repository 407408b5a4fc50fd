"""Generation requests and upload receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.json import vstr, vtype, with_json

c = F.col


def request_json(model: Column, image_uri: Column, video_uri: Column, ratio: Column) -> Column:
    """Compact JSON of a generation request, members in a fixed order, NULL written as null."""
    payload = F.struct(
        model.alias("model"),
        F.struct(F.lit("image").alias("type"), image_uri.alias("uri")).alias("character"),
        F.struct(F.lit("video").alias("type"), video_uri.alias("uri")).alias("reference"),
        ratio.alias("ratio"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def with_receipt_uri(df: DataFrame, receipt: str = "receipt") -> DataFrame:
    """Add ``uri`` and ``problem`` for the upload receipt in column ``receipt``.

    A receipt yields a URI when it is a non-empty JSON string, or an object
    whose non-null ``uri`` is a non-empty string (an empty one does not fall
    back), or an object without a non-null ``uri`` whose ``serviceUri`` is a
    non-empty string. ``problem`` names why a receipt yields none.
    """
    df = with_json(df, receipt, "_rj")
    kind, v = c("_rj.kind"), c("_rj.value")
    df = (df.withColumn("_whole", F.when(kind == "string", F.try_variant_get(v, "$", "string")))
          .withColumn("_uri_t", F.when(kind == "object", vtype(v, "$.uri")))
          .withColumn("_uri_s", F.when(kind == "object", vstr(v, "$.uri")))
          .withColumn("_service", F.when(kind == "object", vstr(v, "$.serviceUri"))))
    has_uri = c("_uri_t").isNotNull() & (c("_uri_t") != "VOID")
    uri = (F.when(kind == "string", F.nullif(c("_whole"), F.lit("")))
           .when(kind == "object", F.when(has_uri, F.nullif(c("_uri_s"), F.lit("")))
                 .otherwise(F.nullif(c("_service"), F.lit("")))))
    df = df.withColumn("uri", uri)
    problem = (F.when(c("uri").isNotNull(), F.lit(None))
               .when(kind.isNull() | (kind == "null"), F.lit("missing"))
               .when(kind == "invalid", F.lit("not_json"))
               .when((kind == "string") | ((kind == "object") & has_uri), F.lit("empty_uri"))
               .when(kind == "object", F.lit("no_uri"))
               .otherwise(F.lit("other")))
    return df.withColumn("problem", problem).drop("_rj", "_whole", "_uri_t", "_uri_s", "_service")


def upload_uris(upload_receipts: DataFrame) -> DataFrame:
    """Per uploaded path: the URI of its latest usable receipt (ties to the larger URI)."""
    rows = with_receipt_uri(upload_receipts.distinct())
    best = F.max(F.when(c("uri").isNotNull(), F.struct(c("uploaded_at"), c("uri"))))
    return (rows.groupBy("path").agg(F.count("*").alias("receipts"), best.alias("best"))
            .select("path", c("best.uri").alias("uri"), c("best.uploaded_at").alias("uploaded_at"), "receipts"))


def unusable_receipts(upload_receipts: DataFrame) -> DataFrame:
    """Distinct receipt rows that yield no URI, with the reason."""
    return (with_receipt_uri(upload_receipts.distinct()).where(c("uri").isNull())
            .select("path", "uploaded_at", "receipt", "problem"))
