"""Explicit schemas of the input tables and a reader that applies them.

Schemas are declared, never inferred: a scan then reads only the columns a
query uses (Parquet column pruning) and a drifting file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipyard.session import apply_result_conf

S, TS, L, I, B = T.StringType(), T.TimestampType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    # One submitted job per row; rows equal in job_id are copies.
    "jobs": _schema(("job_id", L), ("submitted_at", TS), ("video_path", S), ("image_path", S),
                    ("output_dir", S), ("label", S), ("start", S), ("duration", S), ("ratio", S),
                    ("timeout_minutes", S), ("preflight_only", B), ("no_auto_crop", B), ("no_auto_trim", B)),
    # One file of the media lake per row, with its leading bytes.
    "media_files": _schema(("path", S), ("modification_time", TS), ("length", L), ("content", T.BinaryType())),
    # One run of the video probe tool per row: its JSON report.
    "video_reports": _schema(("path", S), ("probed_at", TS), ("report", S)),
    # One run of the image probe tool per row: its text report and the file size.
    "image_reports": _schema(("path", S), ("probed_at", TS), ("report", S), ("size_bytes", L)),
    # Probe reports of prepared files, in the same forms.
    "prepared_video_reports": _schema(("path", S), ("probed_at", TS), ("report", S)),
    "prepared_image_reports": _schema(("path", S), ("probed_at", TS), ("report", S), ("size_bytes", L)),
    # One file under the run root per row.
    "run_files": _schema(("path", S), ("modification_time", TS), ("length", L)),
    # The text of each JSON record file in a run folder.
    "sidecars": _schema(("path", S), ("modification_time", TS), ("text", S)),
    # One logged generation attempt per row.
    "attempts": _schema(("run_id", S), ("attempt_no", I), ("task_id", S), ("started_at", TS),
                        ("ended_at", TS), ("logged_at", TS), ("error_kind", S), ("error", S),
                        ("task", S), ("download_status", I)),
    # One upload of a prepared file per row, with the service's receipt.
    "upload_receipts": _schema(("path", S), ("uploaded_at", TS), ("receipt", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def row_key(name: str) -> Column:
    """Hash of a whole row of table ``name``; equal only for rows equal in every column, to the microsecond."""
    columns = [F.unix_micros(f.name).alias(f.name) if f.dataType == TS else F.col(f.name) for f in SCHEMAS[name].fields]
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail fast when a DataFrame lacks a column of the declared schema or types it differently."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = [f"{f.name}: expected {f.dataType.simpleString()}, found "
                f"{have[f.name].simpleString() if f.name in have else 'nothing'}"
                for f in SCHEMAS[name].fields if have.get(f.name) != f.dataType]
    if problems:
        raise ValueError(f"{name} does not match its schema: " + "; ".join(problems))
    return df


class Tables:
    """Lazy access to the input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        apply_result_conf(spark)
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
