"""Current outcome per run while attempts arrive as a stream, late rows included.

Repeated log rows are dropped by state keyed on a hash of the whole row, which
is forgotten after a stated time; a copy that comes later still counts as one
more attempt. Each micro-batch classifies its new rows
and appends per-run partial aggregates (count, arg-max latest attempt, last
log time); the current outcome merges the partials of all committed batches
with ``sum`` and ``max``, so a row logged weeks late updates its run exactly
as if it had arrived in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import outcomes as O
from clipyard.session import scratch_folder
from clipyard.sources.tables import SCHEMAS, row_key
from clipyard.streaming.changelog import BatchLog, read_batches, write_batch
from clipyard.streaming.common import first_copies, run_available, table_stream

c = F.col


def run_outcome_stream(spark: SparkSession, tables: str, state: str, attempts_folder: str | None = None,
                       files_per_trigger: int | None = None, remember: str = "90 days") -> None:
    """Consume the attempts stream available now; resumable from ``state``.

    Copies of a row are ignored for at least ``remember`` after it arrived.
    """
    log = BatchLog(spark, state)
    rows = table_stream(spark, attempts_folder or tables, "attempts", files_per_trigger)
    stream = first_copies(rows.withColumn("_row", row_key("attempts")), ["_row"], remember)

    def each(batch: DataFrame, batch_id: int) -> None:
        partials = O.outcome_partials(O.classify_attempts(batch.drop("_row")))
        write_batch(partials, f"{state}/partials", batch_id)
        log.commit(batch_id)

    run_available(stream, f"{state}/checkpoint", each, "outcome_stream")


def outcome_result(spark: SparkSession, state: str) -> DataFrame:
    """Current outcome per run from all committed partials."""
    done = BatchLog(spark, state).committed()
    if not done:
        empty = spark.createDataFrame([], SCHEMAS["attempts"])
        return O.current_outcomes(O.classify_attempts(empty))
    schema = spark.read.parquet(f"{state}/partials/data/batch={done[0]}").schema
    return O.finish_outcomes(read_batches(spark, f"{state}/partials", schema, done).drop("batch"))


def outcome_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the attempt log and return each run's current outcome."""
    state = scratch_folder(spark, "outcome-stream")
    run_outcome_stream(spark, root, state)
    return outcome_result(spark, state)
