"""Spark session settings the operators are tuned for, and shared folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library expects. AQE re-plans joins at run time:
# it splits skewed shuffle partitions (a hot reference video can hold a large
# share of all jobs), coalesces small ones and turns joins whose measured side
# is small into broadcast joins. Timestamps are UTC instants throughout.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    # JSON records may repeat a key; like JSON.parse, the last one wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "clipyard",
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings; the number of shuffle partitions is Spark's own unless given."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Settings that results depend on: the day an instant falls on, and records that repeat a key.
RESULT_CONF = ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys")


def apply_result_conf(spark: SparkSession) -> None:
    """Give a session the settings that results depend on, so that every session returns the same rows."""
    for key in RESULT_CONF:
        spark.conf.set(key, RECOMMENDED_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and state (``spark.checkpoint.dir``).

    Streaming checkpoints, changelog tables and lineage cuts all live below it,
    so a lost executor never takes state with it. Only a local session, whose
    executors share the machine, gets a temporary folder where none is set.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that keep state")
    root = root or tempfile.mkdtemp(prefix="clipyard-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return (spark.conf.get("spark.checkpoint.dir", None) or root).rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` below the checkpoint root and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one job's state."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the SQL settings above on an existing session, where changeable."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
