"""Keyed tables maintained by appending versions, for upserts without a table format.

Each write of a batch lands in its own ``batch=<n>`` folder and replaces that
folder if the batch is written again, so re-running a batch after a failure
is idempotent. Readers take, per key, the row of the greatest batch, or merge
all partial rows of a key with mergeable aggregates (``max``, ``sum``). Only
committed batches are read: a batch counts once its commit marker exists.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


class BatchLog:
    """Commit markers of a folder: ``_commits/<n>.json`` holding small metadata."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def commit(self, batch: int, meta: dict | None = None) -> None:
        fs, _, jvm = _hadoop_fs(self.spark, self.root)
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/{batch:020d}.json")
        out = fs.create(path, True)
        out.write(bytearray(json.dumps(meta or {}).encode()))
        out.close()

    def committed(self) -> list[int]:
        fs, _, jvm = _hadoop_fs(self.spark, self.root)
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        if not fs.exists(folder):
            return []
        return sorted(int(st.getPath().getName().split(".")[0]) for st in fs.listStatus(folder)
                      if st.getPath().getName().endswith(".json"))

    def meta(self, batch: int) -> dict:
        fs, _, jvm = _hadoop_fs(self.spark, self.root)
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/{batch:020d}.json"))
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = reader.readLine()
        reader.close()
        return json.loads(text or "{}")


def write_batch(df: DataFrame, root: str, batch: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as batch ``batch`` of the table at ``root``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root.rstrip('/')}/data/batch={batch}")


def is_written(spark: SparkSession, root: str, batch: int) -> bool:
    """Whether batch ``batch`` of the table at ``root`` was written to its end, committed or not."""
    fs, path, _ = _hadoop_fs(spark, f"{root.rstrip('/')}/data/batch={batch}/_SUCCESS")
    return fs.exists(path)


def read_batches(spark: SparkSession, root: str, schema, batches: list[int]) -> DataFrame:
    """All rows of the given batches, with their ``batch`` number."""
    if not batches:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("int"))
    paths = [f"{root.rstrip('/')}/data/batch={b}" for b in batches]
    return (spark.read.schema(schema).option("basePath", f"{root.rstrip('/')}/data").parquet(*paths)
            .withColumn("batch", F.col("batch").cast("int")))


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the greatest batch (an arg-max that combines map-side)."""
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    best = F.max(F.struct(F.col("batch").alias("_b"), F.struct(*values).alias("_v")))
    return rows.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best._v.{v}").alias(v) for v in values])
