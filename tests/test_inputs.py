"""Positions, strict JSON, number text and streamed tables on cases made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from clipyard.functions.json import with_json
from clipyard.functions.numbers import js_number_text
from clipyard.operators.ranking import with_global_position
from clipyard.plans import catalog, outcomes
from clipyard.streaming import catalog_stream, outcome_stream


def test_positions_are_gapless_in_order(spark):
    df = spark.range(0, 20000, numPartitions=7).select((F.col("id") * 7919 % 20000).alias("k"), F.repeat(F.lit("x"), F.col("id").cast("int") % 50).alias("pad"))
    rows = with_global_position(df, [F.col("k").desc()], partitions=7).select("k", "position").collect()
    assert sorted((r.position, r.k) for r in rows) == [(i + 1, 19999 - i) for i in range(20000)]


@pytest.mark.parametrize("text, kind", [
    ('{"a":1}}', "invalid"), ("[1]]", "invalid"), ("[1],[2]", "invalid"), ('{"a":1}\n,{"b":2}', "invalid"), ('{"a":1} junk', "invalid"),
    ("", "invalid"), ("{", "invalid"), (' {"a":[{"b":"}]"}]}\n', "object"), ("[[],{}]", "array"), ("[]", "array"), ("{}", "object"),
    ("null", "null"), ("1e3", "number"), ('"]"', "string")])
def test_exactly_one_json_value(spark, text, kind):
    assert with_json(spark.createDataFrame([(text,)], "t string"), "t", "d").first().d.kind == kind


def test_number_text_keeps_all_digits(spark):
    numbers = {0.010000000000000009: "0.010000000000000009", 5.0: "5", 3.75: "3.75", 0.00012345678901234567: "0.00012345678901234567",
               123456789.125: "123456789.125", 1e7: "10000000", -0.5: "-0.5", 1e-7: "1e-7", 1e21: "1e+21"}
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", js_number_text(F.col("x")).alias("t")).collect()
    assert {r.x: r.t for r in rows} == numbers


def split_tables(spark, root, to, names):
    """Copy tables as folders of four part files."""
    for name in names:
        spark.read.parquet(f"{root}/{name}.parquet").repartition(4).write.parquet(f"{to}/{name}.parquet")


def same(a, b):
    return a.exceptAll(b.select(a.columns)).count() == 0 and b.select(a.columns).exceptAll(a).count() == 0


def test_streams_read_tables_of_part_files(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    split_tables(spark, root, tmp_path, ["attempts", "run_files", "sidecars"])
    assert same(outcome_stream.outcome_stream(spark, str(tmp_path)), outcomes.outcome_ingest(spark, root))
    assert same(catalog_stream.catalog_stream(spark, str(tmp_path)), catalog.run_catalog_build(spark, root))
