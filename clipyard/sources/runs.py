"""The run lake: run folders, their files and their JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.functions.json import with_json
from clipyard.operators.jobs import RUN_STAMP_FORMAT
from clipyard.settings import DEFAULT_SETTINGS, RECORD_FILES, Settings

c = F.col


def _root_pattern(settings: Settings) -> str:
    return r"^\Q" + settings.runs_root.rstrip("/") + r"/\E"


def run_folder_scan(run_files: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Files inside run folders: ``run_id`` is the first segment below the root, ``name`` the rest.

    Files directly under the root belong to no run. Zero-byte files are kept.
    """
    m = _root_pattern(settings) + r"([^/]+)/(.+)$"
    return (run_files.where(c("path").rlike(m))
            .select(F.regexp_extract("path", m, 1).alias("run_id"), F.regexp_extract("path", m, 2).alias("name"),
                    "length", "modification_time"))


def run_ids(run_files: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The distinct runs of the run lake."""
    return run_folder_scan(run_files, settings).select("run_id").distinct()


def decode_run_id(run_id) -> F.Column:
    """``struct<name_time, label_slug>`` encoded in a generated run folder name."""
    m = r"^(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d{3}Z)(.*)$"
    stamp = F.regexp_extract(run_id, m, 1)
    rest = F.regexp_extract(run_id, m, 2)
    t = F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(RUN_STAMP_FORMAT)))
    slug = F.when(rest.startswith("-"), F.substring(rest, 2, 1 << 30)).otherwise(rest)
    return F.struct(t.alias("name_time"), F.when(t.isNotNull() & (slug != ""), slug).alias("label_slug"))


def run_id_decode(run_files: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Creation time and label slug recovered from each run folder name."""
    return run_ids(run_files, settings).select("run_id", decode_run_id(c("run_id")).alias("d")) \
        .select("run_id", "d.name_time", "d.label_slug")


def read_records(sidecars: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The four optional JSON records of every run, classified.

    Columns: ``path, run_id, kind, valid, present, modification_time, text,
    doc`` where ``doc.kind`` is the JSON type (``invalid`` for corrupt text)
    and ``doc.value`` the parsed variant. A corrupt record is a row with
    ``valid`` false; it never fails the job.
    """
    m = _root_pattern(settings) + r"([^/]+)/([^/]+)$"
    file_kind = F.create_map(*[F.lit(x) for pair in RECORD_FILES for x in pair])
    rows = (sidecars.where(c("path").rlike(m))
            .withColumn("run_id", F.regexp_extract("path", m, 1))
            .withColumn("kind", F.try_element_at(file_kind, F.regexp_extract("path", m, 2)))
            .where(c("kind").isNotNull()))
    rows = with_json(rows, "text", "doc")
    return rows.withColumn("valid", c("doc.kind") != "invalid").withColumn("present", c("doc.present"))


def sidecar_read(sidecars: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per run record: its kind and whether it is valid and present."""
    return read_records(sidecars, settings).select("run_id", "kind", "valid", "present", "modification_time")
