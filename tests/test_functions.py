"""Shared expressions: path resolution, number rules, number text and strict JSON."""

from pyspark.sql import functions as F

from clipyard.functions.json import with_json
from clipyard.functions.numbers import fixed2, js_number_text, parse_option_number
from clipyard.functions.paths import extension, resolve_path
from conftest import rows


def test_resolve_path(spark):
    cases = [("/lake/media/v/a.mp4", "/lake/media/v/a.mp4"), ("media/v/a.mp4", "/lake/media/v/a.mp4"),
             ("/lake/./media//v/../v/a.mp4", "/lake/media/v/a.mp4"), ("/lake/media/a.MP4 ", "/lake/media/a.MP4 "),
             ("../x", "/x"), ("/a/b/", "/a/b"), ("", ""), (None, None)]
    df = spark.createDataFrame([(i,) for i, _ in cases], "p string")
    got = [r[0] for r in df.select(resolve_path(F.col("p"), "/lake")).collect()]
    assert got == [o for _, o in cases]


def test_extension(spark):
    cases = [("/a/b.JPG", "jpg"), ("/a/.hidden", ""), ("/a/noext", ""), ("/a.b/c", ""), ("/a/x.tar.HEIC", "heic"),
             ("/a/..md", "md"), ("/a/b.", "")]
    df = spark.createDataFrame([(i,) for i, _ in cases], "p string")
    assert [r[0] for r in df.select(extension(F.col("p"))).collect()] == [o for _, o in cases]


def test_option_numbers(spark):
    cases = [(None, True, None), ("", True, 0.0), (" 3 ", True, 3.0), ("1.2", True, 1.2), ("1e1", True, 10.0),
             (".5", True, 0.5), ("-1", False, None), ("abc", False, None), ("0x10", False, None),
             ("Infinity", False, None), ("NaN", False, None), ("1e400", False, None), ("-0", True, 0.0)]
    df = spark.createDataFrame([(i,) for i, _, _ in cases], "t string")
    got = rows(df.select(parse_option_number(F.col("t")).alias("p")).select("p.valid", "p.value"))
    assert got == [(v, x) for _, v, x in cases]


def test_fixed_two_decimals(spark):
    cases = [(1.005, "1.00"), (0.125, "0.13"), (2.675, "2.67"), (12.5, "12.50"), (0.0, "0.00"), (3.14159, "3.14"),
             (2.5, "2.50"), (0.375, "0.38"), (1234567.891, "1234567.89")]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    assert [r[0] for r in df.select(fixed2(F.col("x"))).collect()] == [o for _, o in cases]


def test_js_number_text(spark):
    cases = [(5.0, "5"), (3.75, "3.75"), (29.97, "29.97"), (3.0757260000000004, "3.0757260000000004"),
             (1e21, "1e+21"), (1e-7, "1e-7"), (12345678.9, "12345678.9"), (0.0, "0"), (-2.5, "-2.5")]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    assert [r[0] for r in df.select(js_number_text(F.col("x"))).collect()] == [o for _, o in cases]


def test_strict_json_kinds(spark):
    cases = [('{"a":1}', "object", True), (' {"a":1} ', "object", True), ('{"a":1} x', "invalid", False),
             ('{"a":1} {"b":2}', "invalid", False), ("{", "invalid", False), ("null", "null", False),
             ("false", "false", False), ("0", "number", False), ("0.0", "number", False), ('""', "string", False),
             ('"x"', "string", True), ("{}", "object", True), ("[]", "array", True), ("1 2", "invalid", False),
             ("", "invalid", False), ('{"s":"}{"}', "object", True), ("[1,[2,3]]", "array", True),
             ("NaN", "invalid", False), ("01", "invalid", False), ('{"a":1,"a":2}', "object", True)]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
    got = rows(with_json(df, "t", "j").select("j.kind", "j.present"))
    assert got == [(k, p) for _, k, p in cases]
