"""The run listing as a stored table, read one page at a time.

The Unicode order of run folders is worked out once. Every run gets its
position in it, and the table is written in that order in blocks of fixed
length, so a page is read from one or two blocks without sorting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.plans.catalog import run_listing
from clipyard.session import scratch_folder

c = F.col

# Runs of a block; readers find the blocks of a page by it.
BLOCK = 100_000
PAGE = 50


def _number(position, size: int):
    """Number of the page or block of ``size`` runs that holds a position, from 1."""
    return (F.floor((position - 1) / size) + 1).cast("int")


def write_listing(spark: SparkSession, root: str, folder: str) -> None:
    """Write all runs, newest first, to the new table ``folder``."""
    rows = run_listing(spark, root).withColumn("block", _number(c("position"), BLOCK))
    rows.sortWithinPartitions("block", "position").write.partitionBy("block").parquet(folder)


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The whole stored listing."""
    return spark.read.schema("run_id string, position bigint, status string, block int").parquet(folder)


def listing_page(spark: SparkSession, folder: str, page: int, size: int = PAGE) -> DataFrame:
    """Page ``page`` (from 1) of a stored listing, in order; no rows behind its end."""
    first, last = (page - 1) * size + 1, page * size
    blocks = c("block").between((first - 1) // BLOCK + 1, (last - 1) // BLOCK + 1)
    return read_listing(spark, folder).where(blocks & c("position").between(first, last)).orderBy("position").drop("block")


def listing_index(listing: DataFrame, size: int = PAGE) -> DataFrame:
    """One row per page of a listing: its first and last run and how many of its runs have each status."""
    def count(status: str):
        return F.count_if(c("status") == status).alias(status)

    return listing.groupBy(_number(c("position"), size).alias("page")).agg(
        F.min_by("run_id", "position").alias("first_run"), F.max_by("run_id", "position").alias("last_run"),
        F.count("*").alias("runs"), count("succeeded"), count("failed"), count("preflight_only"))


def run_listing_index(spark: SparkSession, root: str) -> DataFrame:
    """Store the listing of all runs and return the index of its pages, by which a viewer jumps to a date."""
    folder = scratch_folder(spark, "run-listing")
    write_listing(spark, root, folder)
    return listing_index(read_listing(spark, folder))
