"""Preparation rules: crop, trim, ratio, warnings, run ids, with edge cases and properties."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipyard.operators.jobs import run_slug, run_stamp
from clipyard.operators.planning import choose_ratio, nearest_ratio, trim_window, warning_codes, with_portrait_crop
from conftest import rows

CROPS = [((3024, 4032), (393, 222, 2238, 2798)), ((1920, 1080), (528, 0, 864, 1080)),
         ((1080, 1920), (141, 166, 799, 999)), ((1000, 1000), (130, 14, 740, 925)),
         ((1216, 1600), (158, 86, 900, 1125)), ((1215, 1600), (158, 86, 899, 1124)), ((1, 1), (0, 0, 1, 1))]


def crop_rows(spark, sizes):
    df = spark.createDataFrame(sizes, "w int, h int")
    return rows(with_portrait_crop(df, "w", "h").select("crop.crop_x", "crop.crop_y", "crop.crop_width",
                                                        "crop.crop_height"))


def test_crop_examples(spark):
    assert crop_rows(spark, [s for s, _ in CROPS]) == [b for _, b in CROPS]


def test_crop_needs_positive_sides(spark):
    assert crop_rows(spark, [(0, 10), (10, None)]) == [(None,) * 4, (None,) * 4]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 20000), st.integers(1, 20000)), min_size=1, max_size=40))
def test_crop_lies_inside_image(spark, sizes):
    for (w, h), (x, y, cw, ch) in zip(sizes, crop_rows(spark, sizes)):
        assert 0 <= x and 0 <= y and 1 <= cw and 1 <= ch and x + cw <= w and y + ch <= h


TRIMS = [  # (D, start, duration, no_auto_trim) -> (start, duration, auto, prepared, empty)
    ((12.5, None, None, False), (3.75, 5.0, True, 5.0, False)),
    ((6.0, None, None, False), (0.0, 6.0, False, 6.0, False)),
    ((6.5, None, None, False), (0.75, 5.0, True, 5.0, False)),
    ((12.5, None, None, True), (0.0, 12.5, False, 12.5, False)),
    ((12.5, 0.0, None, False), (0.0, 12.5, False, 12.5, False)),
    ((12.5, 1.2, 5.0, False), (1.2, 5.0, False, 5.0, False)),
    ((4.0, None, 40.0, False), (0.0, 40.0, False, 4.0, False)),
    ((4.0, 4.0, None, False), (4.0, 0.0, False, 0.0, True)),
    ((4.0, None, 0.0, False), (0.0, 0.0, False, 0.0, True)),
    ((None, None, None, False), (0.0, None, False, None, True)),
    ((None, None, 3.0, False), (0.0, 3.0, False, 3.0, False)),
]


def test_trim_examples(spark):
    df = spark.createDataFrame([i for i, _ in TRIMS], "src double, s double, d double, nat boolean")
    t = df.select(trim_window(F.col("s"), F.col("d"), F.col("src"), F.col("nat")).alias("t"))
    got = rows(t.select("t.trim_start_seconds", "t.trim_duration_seconds", "t.auto_trim_applied",
                        "t.prepared_duration_seconds", "t.empty_clip"))
    assert got == [o for _, o in TRIMS]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(0.01, 10000, allow_nan=False), min_size=1, max_size=30))
def test_automatic_window_inside_clip(spark, durations):
    df = spark.createDataFrame([(d,) for d in durations], "D double")
    t = rows(df.select(trim_window(F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("D"),
                                   F.lit(False)).alias("t")).select("t.trim_start_seconds", "t.trim_duration_seconds"))
    for d, (s, length) in zip(durations, t):
        assert s >= 0 and s + length <= d + 1e-9


RATIOS = [((1920, 1080, None), ("1280:720", False, False)), ((1080, 1920, None), ("720:1280", False, False)),
          ((1000, 1000, None), ("960:960", False, False)), ((1440, 1080, None), ("1104:832", False, False)),
          ((1500, 1000, None), ("1104:832", False, False)), ((1080, 1440, None), ("832:1104", False, False)),
          ((1080, 1350, None), ("832:1104", False, False)), ((2560, 1080, None), ("1584:672", False, False)),
          ((100, 0, None), ("1280:720", False, False)), ((0, 100, None), ("1280:720", False, False)),
          ((None, 100, None), ("1280:720", False, False)), ((1920, 1080, "960:960"), ("960:960", True, False)),
          ((1920, 1080, ""), ("1280:720", False, False)), ((1920, 1080, "16:9"), (None, False, True)),
          ((1920, 1080, " 720:1280"), (None, False, True))]


def test_ratio_examples(spark):
    df = spark.createDataFrame([i for i, _ in RATIOS], "w int, h int, r string")
    got = rows(df.select(choose_ratio(F.col("r"), F.col("w"), F.col("h")).alias("c"))
               .select("c.ratio", "c.ratio_overridden", "c.bad_ratio"))
    assert got == [o for _, o in RATIOS]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 8000), st.integers(0, 8000)), min_size=1, max_size=30))
def test_ratio_is_supported(spark, sizes):
    from clipyard.settings import DEFAULT_SETTINGS
    df = spark.createDataFrame(sizes, "w int, h int")
    got = [r[0] for r in df.select(nearest_ratio(F.col("w"), F.col("h"))).collect()]
    assert all(g in DEFAULT_SETTINGS.ratios for g in got)


WARNINGS = [((2.99, 1000, 1000, 900, 1100), ["duration_out_of_range"]), ((30.01, 1000, 1000, 900, 1100), ["duration_out_of_range"]),
            ((3.0, 1000, 1000, 900, 1100), []), ((30.0, 1000, 1000, 900, 1100), []),
            ((5.0, 1001, 1000, 900, 1100), ["video_landscape"]), ((5.0, 1000, 1000, 899, 1200), ["image_small"]),
            ((5.0, 1000, 1000, 900, 1099), ["image_small"]), ((5.0, 1000, 1000, 1081, 1200), ["image_wide"]),
            ((5.0, 1000, 1000, 1080, 1200), []), ((None, None, None, None, None), []),
            ((1.0, 1920, 1080, 500, 400), ["duration_out_of_range", "video_landscape", "image_small", "image_wide"])]


def test_warning_rules(spark):
    df = spark.createDataFrame([i for i, _ in WARNINGS], "d double, vw int, vh int, iw int, ih int")
    got = [r[0] for r in df.select(warning_codes(F.col("d"), F.col("vw"), F.col("vh"), F.col("iw"), F.col("ih"))).collect()]
    assert got == [o for _, o in WARNINGS]


def test_run_slug_and_stamp(spark):
    labels = [("Attempt 2: Shorter!", "attempt-2-shorter"), ("--a_b--c--", "a_b--c"), ("a - b", "a---b"),
              ("Café 1", "caf-1"), ("***", ""), ("", ""), (None, "")]
    df = spark.createDataFrame([(lab,) for lab, _ in labels], "l string")
    assert [r[0] for r in df.select(run_slug(F.col("l"))).collect()] == [o for _, o in labels]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 7, 179575),)], "t timestamp")
    assert ts.select(run_stamp(F.col("t"))).first()[0] == "2024-01-01T00-00-07-179Z"
