"""Keeps a stored run catalog in line with the lake by comparing listings.

Modification times alone miss files that were removed, or that arrived late
with an old time. Each update therefore compares the whole present listing with
the one stored by the update before, rebuilds the catalog rows of added and
changed runs only and marks removed runs. A commit marker is written last, so
an update that was stopped is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import catalog as C
from clipyard.sources import runs as R
from clipyard.streaming.changelog import BatchLog, latest_per_key, read_batches, write_batch

c = F.col

LISTING = "run_id string, name string, length bigint, modification_time timestamp"


def compare_listings(before: DataFrame, now: DataFrame) -> DataFrame:
    """What changed per run between two listings of ``run_id, name, length, modification_time``.

    ``change`` is 'added', 'removed', 'changed' or 'unchanged'. Files are
    compared first, so a run with very many files is spread over the tasks.
    """
    facts = F.struct("length", "modification_time")
    both = (before.select("run_id", "name", facts.alias("old"), F.lit(None).cast("struct<length: bigint, modification_time: timestamp>").alias("new"))
            .union(now.select("run_id", "name", F.lit(None).cast("struct<length: bigint, modification_time: timestamp>").alias("old"), facts.alias("new"))))
    files = both.groupBy("run_id", "name").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    had, has = c("old").isNotNull(), c("new").isNotNull()
    runs = files.groupBy("run_id").agg(
        F.max(had).alias("had"), F.max(has).alias("has"), F.max(~c("old").eqNullSafe(c("new"))).alias("differs"),
        F.count_if(has & ~had).alias("files_added"), F.count_if(had & ~has).alias("files_removed"))
    change = F.when(~c("had"), "added").when(~c("has"), "removed").when(c("differs"), "changed").otherwise("unchanged")
    return runs.select("run_id", change.alias("change"), "files_added", "files_removed")


def stored_catalog(spark: SparkSession, state: str) -> DataFrame:
    """The catalog as of the last finished update; None before the first."""
    done = BatchLog(spark, state).committed()
    if not done:
        return None
    schema = spark.read.parquet(f"{state}/catalog/data/batch={done[0]}").schema
    rows = latest_per_key(read_batches(spark, f"{state}/catalog", schema, done), ["run_id"])
    return rows.where(~c("removed")).select(*C.CATALOG_COLUMNS)


def sync_catalog(spark: SparkSession, run_files: DataFrame, sidecars: DataFrame, state: str) -> DataFrame:
    """Bring the catalog stored in ``state`` in line with the files and records there are now.

    Returns one row per run of this or the previous listing: ``run_id, change,
    files_added, files_removed, status_before, status_now``.
    """
    log = BatchLog(spark, state)
    done = log.committed()
    batch = done[-1] + 1 if done else 0
    scan = R.run_folder_scan(run_files)
    write_batch(scan.select("run_id", "name", "length", "modification_time"), f"{state}/listing", batch)
    listing = lambda number: spark.read.schema(LISTING).parquet(f"{state}/listing/data/batch={number}")
    before = listing(done[-1]) if done else spark.createDataFrame([], LISTING)
    write_batch(compare_listings(before, listing(batch)), f"{state}/compared", batch)
    compared = spark.read.parquet(f"{state}/compared/data/batch={batch}")
    wanted = compared.where(c("change").isin("added", "changed")).select("run_id")
    rebuilt = C.catalog_rows(scan.join(wanted, "run_id", "left_semi"), R.read_records(sidecars).join(wanted, "run_id", "left_semi"))
    gone = compared.where(c("change") == "removed").select("run_id", F.lit(True).alias("removed"))
    rows = rebuilt.select(*C.CATALOG_COLUMNS, F.lit(False).alias("removed")).unionByName(gone, allowMissingColumns=True)
    write_batch(rows, f"{state}/catalog", batch)
    old = stored_catalog(spark, state)
    old = old.select("run_id", c("status").alias("status_before")) if old else spark.createDataFrame([], "run_id string, status_before string")
    new = spark.read.parquet(f"{state}/catalog/data/batch={batch}").select("run_id", c("status").alias("status_new"))
    status = F.when(c("change") == "unchanged", c("status_before")).otherwise(c("status_new"))
    changes = compared.join(old, "run_id", "left").join(new, "run_id", "left").withColumn("status_now", status).drop("status_new")
    write_batch(changes, f"{state}/changes", batch)
    log.commit(batch)
    return spark.read.parquet(f"{state}/changes/data/batch={batch}")
