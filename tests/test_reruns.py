"""Retries, reusable results, viewer documents and measured media over small made-up tables."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clipyard.functions.numbers import plain_number_text
from clipyard.plans import media, preflight, reruns
from clipyard.sources.tables import SCHEMAS
from conftest import rows

NOW = dt.datetime(2026, 2, 1)
VIDEO, IMAGE = "/lake/media/a.mp4", "/lake/media/a.jpg"
JOB = {"submitted_at": NOW, "video_path": VIDEO, "image_path": IMAGE, "start": "1", "duration": "4.5", "output_dir": None}
DONE = {"taskId": "t", "outputUrl": "https://out/1"}


def record(created="2026-02-02T00:00:00Z", **changes):
    preparation = {"trimStartSeconds": 1, "trimDurationSeconds": 4.5, "autoCropApplied": True} | changes.pop("preparation", {})
    return {"createdAt": created, "sourceVideo": VIDEO, "sourceImage": IMAGE, "ratio": "720:1280", "preparation": preparation} | changes


# Records of each run folder by file name.
RUNS = {
    "old": {"preflight.json": record(), "generation-task.json": DONE},
    "new": {"preflight.json": record("2026-02-03T00:00:00Z"), "generation-task.json": DONE | {"outputUrl": "https://out/2"}},
    "before the file changed": {"preflight.json": record("2026-01-01T00:00:00Z"), "generation-task.json": DONE},
    "other ratio": {"preflight.json": record(ratio="960:960"), "generation-task.json": DONE},
    "no url": {"preflight.json": record(), "generation-task.json": {"taskId": "t"}},
    "failed": {"preflight.json": record(warnings=None, ratio=5, preparation={"autoCropApplied": False, "trimStartSeconds": 1e-7}),
               "task.failed.json": {"b": None, "a": [1, {}]}},
    "failed unrecorded": {"preflight.json": record(preparation={"trimDurationSeconds": "5"})},
    "failed without preflight": {"task.failed.json": {}},
    "failed untried": {"preflight.json": record(), "request.failed.json": {}}}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    stream = {"codec_name": "h264", "width": 720, "height": 1280, "r_frame_rate": "30/1", "avg_frame_rate": "30/1"}
    report = lambda **x: json.dumps({"streams": [stream | x], "format": {"duration": "10.0", "size": "5"}})
    size = "/a\n  pixelWidth: {}\n  pixelHeight: 1500\n  format: jpeg"
    files = [(run, name, json.dumps(text, indent=2) + "\n") for run, texts in RUNS.items() for name, text in texts.items()]
    attempt = lambda run, **x: {"run_id": run, "attempt_no": 1, "started_at": NOW, "logged_at": NOW} | x
    error = json.dumps({"name": "Error", "message": "m"})
    content = {
        "jobs": [JOB | {"job_id": i} | x for i, x in enumerate([
            {}, {"no_auto_crop": True}, {"preflight_only": True}, {"start": "2"}, {"output_dir": "/p/1"}, {"output_dir": "/p/2"}, {"output_dir": "/p/2"},
            {"ratio": "960:960", "output_dir": "/p/3"}])],
        "media_files": [{"path": p, "modification_time": dt.datetime(2026, 2, 2), "length": 9, "content": b"x"} for p in (VIDEO, IMAGE, "/lake/media/b.png")]
        + [{"path": "/lake/media/c.MP4", "modification_time": NOW, "length": 24, "content": b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR\0\0\0\5\0\0\0\6\x08\2\0\0\0"},
           {"path": "/lake/media/c.png", "modification_time": NOW, "length": 24, "content": b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR\0\0\0\5\0\0\0\6\x08\2\0\0\0"}],
        "video_reports": [{"path": VIDEO, "probed_at": NOW, "report": report()}],
        "image_reports": [{"path": IMAGE, "probed_at": NOW, "report": size.format(1000), "size_bytes": 5}],
        "prepared_video_reports": [{"path": f"/p/{i}/prepared-video.mp4", "probed_at": NOW, "report": report(width=1280, height=720)} for i in (1, 2, 3)],
        "prepared_image_reports": [{"path": f"/p/{i}/prepared-image.jpg", "probed_at": NOW, "report": size.format(x), "size_bytes": 5}
                                   for i, x in ((1, "<nil>"), (2, 1600), (3, 1600))],
        "run_files": [{"path": f"/lake/runs/{run}/{name}", "modification_time": NOW, "length": 5} for run, name, _ in files],
        "sidecars": [{"path": f"/lake/runs/{run}/{name}", "modification_time": NOW, "text": text} for run, name, text in files],
        "attempts": [attempt(run, error_kind="task_failed", error=error) for run in ("failed", "failed unrecorded", "failed without preflight", "old", "gone")]}
    for name, made in content.items():
        full = [tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in made]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_plain_numbers(spark):
    values = [5.0, -0.25, 0.0, 3.75, 1e-7, -1.5e-7, 1.25e7, 123456789.125, 1e22, 6.674880999999999, 2.5e-300, 0.001, 9999999.5]
    expected = [(format(Decimal(repr(x)), "f").removesuffix(".0"),) for x in values]
    df = spark.createDataFrame(list(enumerate(values)), "i int, x double").orderBy("i")
    assert rows(df.select(plain_number_text(F.col("x")))) == [("0",) if x == ("0.0",) else x for x in expected]


def test_retry_batch(spark, tables):
    got = {r.retry_of: r for r in reruns.retry_batch(spark, tables).collect()}
    assert set(got) == {"failed", "failed unrecorded"}
    assert tuple(got["failed"])[2:] == (VIDEO, IMAGE, "0.0000001", "4.5", None, False, True, True)
    assert tuple(got["failed unrecorded"])[2:] == (VIDEO, IMAGE, "1", None, "720:1280", False, False, True)


def test_reusable_results(spark, tables):
    got = set(rows(reruns.reusable_results(spark, tables)))
    same = {(i, "new", "https://out/2", 2) for i in (0, 4, 5, 6)}
    assert got == same | {(7, "other ratio", "https://out/1", 1)}


def test_measured_media_replace_predictions(spark, tables):
    got = {r.job_id: r for r in preflight.prepared_probe_join(spark, tables).collect()}
    values = lambda i: tuple(got[i])[1:9]
    predicted = (720, 1280, 4.5, 740, 925)
    assert values(0) == values(5) == values(6) == (False, False, *predicted, "720:1280")
    assert values(4) == (True, False, 1280, 720, 10.0, 740, 925, "1280:720")
    assert values(7) == (True, True, 1280, 720, 10.0, 1600, 1500, "960:960")
    assert got[7].warning_codes == ["video_landscape", "image_wide"]


def test_media_metadata(spark, tables):
    got = {r[0]: r[1:] for r in rows(media.media_metadata_build(spark, tables))}
    assert got == {VIDEO: ("video", "probe", 720, 1280, 10.0, 30.0, 9), IMAGE: ("image", "probe", 1000, 1500, None, None, 9),
                   "/lake/media/b.png": ("image", "none", None, None, None, None, 9), "/lake/media/c.png": ("image", "header", 5, 6, None, None, 24),
                   "/lake/media/c.MP4": ("video", "none", None, None, None, None, 24)}
