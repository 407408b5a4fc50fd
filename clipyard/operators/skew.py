"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most heavy values looked for in a column.
MOST_VALUES = 2000


def heavy_values(rows: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Per column, the values that fill more than two tasks' fair share of the rows, with the number of tasks each deserves.

    One pass with a frequent-items sketch per column; nothing is shuffled. NULL
    counts like any value, since a join sends all NULL keys to one task. There
    are fewer heavy values than shuffle partitions.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top = [F.expr(f"approx_top_k(`{name}`, {min(parts, MOST_VALUES)})").alias(name) for name in columns]
    found = rows.agg(F.count("*").alias("all rows"), *top).first()
    return {name: {x["item"]: -(-x["count"] * parts // found["all rows"]) for x in found[name] or []
                   if x["count"] * parts > 2 * found["all rows"]} for name in columns}


def spread_join(left: DataFrame, right: DataFrame, key: str, heavy: dict, tie: str) -> DataFrame:
    """Left join on ``key``, with the rows of ``heavy`` values spread over several tasks by a hash of column ``tie``.

    ``right`` has one row per key; those of heavy values are repeated once per
    task. ``heavy`` is one column's entry of :func:`heavy_values`.
    """
    if not heavy:
        return left.join(right, key, "left")
    known = [F.lit(x) for value, tasks in heavy.items() if value is not None for x in (value, tasks)]

    def tasks(value: Column) -> Column:
        several = F.try_element_at(F.create_map(*known), value) if known else F.lit(None)
        return F.coalesce(several, F.when(value.isNull(), F.lit(heavy.get(None, 1))), F.lit(1)).cast("int")

    dealt = left.withColumn("task of key", F.pmod(F.xxhash64(tie), tasks(F.col(key))).cast("int"))
    copies = right.withColumn("task of key", F.explode(F.sequence(F.lit(0), tasks(F.col(key)) - 1)))
    return dealt.join(copies, [key, "task of key"], "left").drop("task of key")
