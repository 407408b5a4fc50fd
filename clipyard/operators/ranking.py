"""Numbering rows in a global order without funnelling them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.session import checkpointed


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    A window without ``partitionBy`` would move every row into one task.
    Instead the rows are range-partitioned on the sort key, numbered inside
    each range, and shifted by the row counts of the ranges before them. The
    ranged rows are checkpointed with their range number, because a second
    range shuffle samples anew and can cut elsewhere. Only one count per range
    (bounded by the number of partitions) is combined globally and broadcast back.
    """
    ranged = checkpointed(df.repartitionByRange(*([partitions] if partitions else []), *order).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    counts = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_range", "_local", "_offset"))
