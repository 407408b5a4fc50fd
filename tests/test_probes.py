"""Probe report parsing: latest report choice, video fields, frame rates, image fields."""

import datetime as dt
import json

from pyspark.sql import functions as F

from clipyard.sources.probes import frame_rate, image_probe_table, video_probe_table
from conftest import rows

T0 = dt.datetime(2026, 1, 1)


def video_report(avg="30000/1001", raw="30/1", duration="12.500000", size="4200000", width=1080, height=1920):
    stream = {"codec_name": "h264", "width": width, "height": height, "r_frame_rate": raw}
    if avg is not None:
        stream["avg_frame_rate"] = avg
    fmt = {"duration": duration}
    if size is not None:
        fmt["size"] = size
    return json.dumps({"streams": [stream], "format": fmt}, indent=4)


def test_frame_rates(spark):
    cases = [("30000/1001", "30/1", 29.97), ("", "30/1", 30.0), (None, "30/1", 30.0), ("0/0", "30/1", None),
             ("25/0", "30/1", None), ("25", "30/1", None), ("a/b", "30/1", None), ("24/1", None, 24.0)]
    df = spark.createDataFrame([(a, r) for a, r, _ in cases], "a string, r string")
    assert [x[0] for x in df.select(frame_rate(F.col("a"), F.col("r"))).collect()] == [e for _, _, e in cases]


def test_video_reports(spark):
    data = [
        ("/v/a.mp4", T0, video_report()),
        ("/v/a.mp4", T0 + dt.timedelta(days=1), video_report(width=720, height=1280)),  # later report wins
        ("/v/b.mp4", T0, video_report(duration="N/A", size=None)),
        ("/v/c.mp4", T0, "/v/c.mp4: Invalid data found when processing input\n"),
        ("/v/d.mp4", T0, json.dumps({"streams": [], "format": {"duration": "3.0"}})),
        ("/v/e.mp4", T0, video_report(avg="0/0")),
        ("/v/f.mp4", T0, None),
    ]
    df = spark.createDataFrame(data, "path string, probed_at timestamp, report string")
    got = {r["path"]: r for r in video_probe_table(df).collect()}
    assert (got["/v/a.mp4"]["width"], got["/v/a.mp4"]["height"], got["/v/a.mp4"]["frame_rate"]) == (720, 1280, 29.97)
    assert got["/v/a.mp4"]["duration"] == 12.5 and got["/v/a.mp4"]["size_bytes"] == 4200000
    assert got["/v/b.mp4"]["ok"] and got["/v/b.mp4"]["duration"] is None and got["/v/b.mp4"]["size_bytes"] is None
    assert not got["/v/c.mp4"]["ok"] and got["/v/c.mp4"]["width"] is None
    assert not got["/v/d.mp4"]["ok"]
    assert got["/v/e.mp4"]["ok"] and got["/v/e.mp4"]["frame_rate"] is None
    assert not got["/v/f.mp4"]["ok"]


def test_latest_report_ties_to_larger_text(spark):
    data = [("/v/a.mp4", T0, video_report(width=100, height=100)), ("/v/a.mp4", T0, video_report(width=900, height=900))]
    df = spark.createDataFrame(data, "path string, probed_at timestamp, report string")
    texts = sorted(r for _, _, r in data)
    expected = json.loads(texts[-1])["streams"][0]["width"]
    assert video_probe_table(df).first()["width"] == expected


def test_image_reports(spark):
    data = [
        ("/i/a.jpg", T0, "/i/a.jpg\n  pixelWidth: 3024\n  pixelHeight: 4032\n  format: jpeg\n", 10),
        ("/i/b.heic", T0, "/i/b.heic\r\n  pixelWidth: 1200\r\n  pixelHeight: 1600\r\n  format:   heic   \r\n", 11),
        ("/i/c.webp", T0, "/i/c.webp\n  pixelWidth: <nil>\n  pixelHeight: <nil>\n  format: webp\n", 12),
        ("/i/d.png", T0, "/i/d.png\n  pixelWidth: 10\n  pixelHeight: 20\n", None),
        ("/i/e.png", T0, "/i/e.png\n  pixelWidth: 99999999999\n  pixelHeight: 20\n  format: png\n", 5),
        ("/i/f.png", T0, None, None),
    ]
    df = spark.createDataFrame(data, "path string, probed_at timestamp, report string, size_bytes bigint")
    got = rows(image_probe_table(df).orderBy("path"), "path", "ok", "width", "height", "format", "size_bytes")
    assert got == [("/i/a.jpg", True, 3024, 4032, "jpeg", 10), ("/i/b.heic", True, 1200, 1600, "heic", 11),
                   ("/i/c.webp", False, None, None, "webp", 12), ("/i/d.png", True, 10, 20, "unknown", None),
                   ("/i/e.png", False, None, 20, "png", 5), ("/i/f.png", False, None, None, "unknown", None)]
