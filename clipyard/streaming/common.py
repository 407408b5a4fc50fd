"""Running a file-source stream to completion through an idempotent batch writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.session import apply_result_conf
from clipyard.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` in ``folder``: ``<name>*.parquet``, each a file or a folder of part files.

    Files that arrive later are picked up by later triggers. A trigger takes
    all new files, or at most ``files_per_trigger``, oldest first.
    """
    apply_result_conf(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def first_copies(stream: DataFrame, keys: list[str], remember: str) -> DataFrame:
    """Drop rows whose ``keys`` came before, within the last ``remember`` (such as ``90 days``) at least.

    Keys leave the state some time after that, so it holds no more than came in
    twice that time. The time is that of arrival: no row counts as late, however
    old the times it carries.
    """
    return (stream.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", remember)
            .dropDuplicatesWithinWatermark(keys).drop("_arrived"))


def run_available(stream: DataFrame, checkpoint: str, each_batch, name: str) -> None:
    """Process everything available now through ``each_batch`` and stop.

    The checkpoint records which files each batch covered and which batches
    finished, so a restarted run resumes after the last finished batch and
    re-runs an interrupted one with the same batch id (the writers replace
    that batch's output).
    """
    query = (stream.writeStream.queryName(name).foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
