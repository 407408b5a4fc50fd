"""Incremental maintenance of the run catalog table.

Each update takes the files and records whose ``modification_time`` is newer
than the last committed point, recomputes the catalog rows of only the runs
they touch (from all of those runs' files and records) and writes them as the
next batch of the catalog table. A commit marker with the new point is
written last; the current catalog is, per run, the row of the latest
committed batch. An update stopped anywhere is simply run again: the
uncommitted batch is rewritten under the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import catalog as C
from clipyard.session import scratch_folder
from clipyard.sources import runs as R
from clipyard.sources.tables import Tables
from clipyard.streaming.changelog import BatchLog, latest_per_key, read_batches, write_batch

c = F.col


def update_catalog(spark: SparkSession, run_files: DataFrame, sidecars: DataFrame, state: str) -> int:
    """Merge the runs changed since the last commit into the catalog table; returns the runs rewritten."""
    log = BatchLog(spark, state)
    done = log.committed()
    point = log.meta(done[-1]).get("point") if done else None
    batch = (done[-1] + 1) if done else 0
    newer = (lambda df: df.where(c("modification_time") > F.lit(point).cast("timestamp"))) if point else (lambda df: df)
    touched = (R.run_folder_scan(newer(run_files)).select("run_id")
               .unionByName(R.read_records(newer(sidecars)).select("run_id")).distinct())
    scan = R.run_folder_scan(run_files).join(touched, "run_id", "left_semi")
    records = R.read_records(sidecars).join(touched, "run_id", "left_semi")
    rows = C.catalog_rows(scan, records).select(*C.CATALOG_COLUMNS)
    write_batch(rows, f"{state}/catalog", batch)
    written = spark.read.parquet(f"{state}/catalog/data/batch={batch}").count()
    high = (newer(run_files).select("modification_time").unionByName(newer(sidecars).select("modification_time"))
            .agg(F.max("modification_time").cast("string").alias("m")).first()["m"])
    log.commit(batch, {"point": high if high is not None else point})
    return written


def current_catalog(spark: SparkSession, state: str) -> DataFrame:
    """Per run, its row of the latest committed batch."""
    done = BatchLog(spark, state).committed()
    schema = spark.read.parquet(f"{state}/catalog/data/batch={done[0]}").schema
    return latest_per_key(read_batches(spark, f"{state}/catalog", schema, done), ["run_id"]).select(*C.CATALOG_COLUMNS)


def run_catalog_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Bring a fresh catalog table up to date with the run lake and return it."""
    state = scratch_folder(spark, "catalog-incremental")
    t = Tables(spark, root)
    update_catalog(spark, t.run_files, t.sidecars, state)
    return current_catalog(spark, state)
