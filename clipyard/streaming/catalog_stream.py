"""The run catalog maintained while run files and records arrive as streams.

Both streams are unioned and de-duplicated by (source, path). Each
micro-batch appends per-run partials of the file links and of the record
summary; the catalog merges the partials of all committed batches (every
column is a ``max``, the first file time a ``min``), so a success record
landing long after a run's first files turns it from preflight-only into
succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import catalog as C
from clipyard.session import scratch_folder
from clipyard.sources import runs as R
from clipyard.sources.tables import SCHEMAS
from clipyard.streaming.changelog import BatchLog, read_batches, write_batch
from clipyard.streaming.common import run_available, table_stream

c = F.col


def run_catalog_stream(spark: SparkSession, tables: str, state: str, files_folder: str | None = None,
                       records_folder: str | None = None, files_per_trigger: int | None = None) -> None:
    """Consume the run-file and record streams available now; resumable from ``state``."""
    log = BatchLog(spark, state)
    files = table_stream(spark, files_folder or tables, "run_files", files_per_trigger).select(
        F.lit("file").alias("source"), "path", "modification_time", "length", F.lit(None).cast("string").alias("text"))
    records = table_stream(spark, records_folder or tables, "sidecars", files_per_trigger).select(
        F.lit("record").alias("source"), "path", "modification_time", F.lit(None).cast("bigint").alias("length"), "text")
    # The partials merge by min and max, so a row that comes twice changes nothing and no state is kept.
    stream = files.unionByName(records)

    def each(batch: DataFrame, batch_id: int) -> None:
        scan = R.run_folder_scan(batch.where(c("source") == "file").select("path", "modification_time", "length"))
        recs = R.read_records(batch.where(c("source") == "record").select("path", "modification_time", "text"))
        write_batch(C.artifact_links(scan), f"{state}/links", batch_id)
        write_batch(C.record_summary(recs), f"{state}/records", batch_id)
        log.commit(batch_id)

    run_available(stream, f"{state}/checkpoint", each, "catalog_stream")


def catalog_result(spark: SparkSession, state: str) -> DataFrame:
    """The current catalog from all committed partials."""
    done = BatchLog(spark, state).committed()
    if not done:
        scan = R.run_folder_scan(spark.createDataFrame([], SCHEMAS["run_files"]))
        records = R.read_records(spark.createDataFrame([], SCHEMAS["sidecars"]))
        return C.finish_catalog(C.artifact_links(scan), C.record_summary(records)).select(*C.CATALOG_COLUMNS)
    links_schema = spark.read.parquet(f"{state}/links/data/batch={done[0]}").schema
    records_schema = spark.read.parquet(f"{state}/records/data/batch={done[0]}").schema
    links = C.merge_partials(read_batches(spark, f"{state}/links", links_schema, done).drop("batch"))
    summary = C.merge_partials(read_batches(spark, f"{state}/records", records_schema, done).drop("batch"))
    return C.finish_catalog(links, summary).select(*C.CATALOG_COLUMNS)


def catalog_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream run files and records into the catalog and return its final rows."""
    state = scratch_folder(spark, "catalog-stream")
    run_catalog_stream(spark, root, state)
    return catalog_result(spark, state)
