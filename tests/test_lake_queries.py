"""Queries over one small run lake, each with its whole expected result."""

import json
from datetime import date, datetime

import pytest

from clipyard.plans import catalog as CA
from clipyard.plans import outcomes as OU
from clipyard.sources.tables import SCHEMAS
from conftest import rows

V, W = "/lake/v.mp4", "/lake/w.mp4"


def at(day, hour=10, minute=0):
    return datetime(2026, 1, day, hour, minute)


def record(run, day, hour, video, image, /, start=0, crop=True, ratio="720:1280", **more):
    return json.dumps({"createdAt": f"2026-01-{day:02}T{hour}:00:00.000Z", "sourceVideo": video, "sourceImage": image, "ratio": ratio, "warnings": [],
                       "preparedImage": f"/p/{run}.jpg", "preparedVideo": f"/p/{run}.mp4", "preflightOnly": False,
                       "preparation": {"trimStartSeconds": start, "trimDurationSeconds": 5, "autoCropApplied": crop}, **more})


MEDIA = {"video": {"source": {"width": 1080, "height": 1920, "duration": 8, "frameRate": 29.97}, "prepared": {"width": 1080, "height": 1920, "duration": 5}},
         "image": {"source": {"width": 1000, "height": 2000, "format": "png"}, "prepared": {"width": 740, "height": 925, "format": "jpeg"}}}
RECORDS = [
    ("a1/preflight.json", at(1), record("a1", 1, 10, V, "/i/1.png", **MEDIA)),
    ("a1/request.failed.json", at(1, 10, 20), '{"name": "E"}'), ("a1/generation-task.json", at(1, 10, 30), '{"taskId": "t"}'),
    ("a2/preflight.json", at(2), record("a2", 2, 10, V, "/i/2.png", ratio="960:960")),
    ("a3/preflight.json", at(2, 12), record("a3", 2, 12, V, "/i/2.png", start=1, crop=False, ratio="960:960", preflightOnly=True, warnings=["w"])),
    ("a4/preflight.json", at(3), record("a4", 3, 10, W, "/i/3.png")),
    # A record that was cut off while it was written.
    ("a5/preflight.json", at(4), '{"createdAt": "2026'),
]
ATTEMPTS = [
    ("a1", 1, "t0", at(1, 10, 5), at(1, 10, 6), at(1, 10, 6), "task_failed", '{"name": "E", "message": "m"}', None, None),
    ("a1", 2, "t", at(1, 10, 10), at(1, 10, 12), at(1, 10, 12), None, None, '{"output": ["https://x/o.mp4"]}', 200),
    ("a4", 1, "u", at(3, 10, 5), at(3, 10, 20), at(3, 10, 20), "timed_out", None, None, None),
]
JOBS = [{"job_id": 1, "submitted_at": at(1), "output_dir": "/lake/runs/a1"}, {"job_id": 2, "submitted_at": at(1), "output_dir": "/lake/runs/new"}]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    tables = {"sidecars": [(f"/lake/runs/{p}", t, text) for p, t, text in RECORDS],
              "run_files": [(f"/lake/runs/{p}", t, len(text)) for p, t, text in RECORDS],
              "attempts": ATTEMPTS + ATTEMPTS[:1],
              "upload_receipts": [(f"/p/a2.{x}", at(2, 11, i), json.dumps({"uri": f"up://{x}"})) for i, x in enumerate(("jpg", "mp4"))],
              "jobs": [tuple(job.get(f.name) for f in SCHEMAS["jobs"].fields) for job in JOBS]}
    for name, found in tables.items():
        spark.createDataFrame(found, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


WEEK = date(2025, 12, 29)
EXPECTED = {
    CA.hidden_failures: [("a1", True, False, at(1, 10, 30), at(1, 10, 20), True)],
    CA.daily_run_status: [(date(2026, 1, 1), "succeeded", 1, 0), (date(2026, 1, 2), "preflight_only", 2, 1),
                          (date(2026, 1, 3), "preflight_only", 1, 0), (date(2026, 1, 4), "preflight_only", 1, 0)],
    CA.outcome_by_source: [(V, 3, 1, 0, 2, 1.0), (W, 1, 0, 0, 1, None)],
    CA.job_run_status: [(1, "a1", "/lake/runs/a1", True, "succeeded"), (2, "new", "/lake/runs/new", False, None)],
    CA.generation_requests: [("a1", "perf_model_2", "/p/a1.jpg", "/p/a1.mp4", "720:1280", False), ("a2", "perf_model_2", "up://jpg", "up://mp4", "960:960", True),
                             ("a4", "perf_model_2", "/p/a4.jpg", "/p/a4.mp4", "720:1280", False)],
    CA.generation_backlog: [("a2", at(2), True)],
    CA.run_stage_timings: [("a1", at(1), None, at(1, 10, 5), at(1, 10, 12), at(1, 10, 30), 300.0, 1800.0), ("a2", at(2), at(2, 11), *[None] * 5),
                           ("a3", at(2, 12), *[None] * 6), ("a4", at(3), None, at(3, 10, 5), at(3, 10, 20), None, 300.0, None)],
    CA.incomplete_runs: [("a2", True, None, 0), ("a4", True, "timed_out", 1), ("a5", False, None, 0)],
    CA.experiment_groups: [("a1", "a1", 3), ("a2", "a1", 3), ("a3", "a1", 3), ("a4", "a4", 1)],
    CA.attempt_changes: [("a1", V, *[None] * 6), ("a2", V, "a1", True, False, False, True, 2), ("a3", V, "a2", False, True, True, False, 2), ("a4", W, *[None] * 6)],
    CA.preflight_audit: [("a1", 740, 925, True, "720:1280", True, ["image_small"], 0, False)],
    CA.preflight_media_lines: [("a1", "1080x1920, 8.00s, 29.97 fps", "1080x1920, 5.00s", "1000x2000, png", "740x925, jpeg")],
    OU.retry_history: [("a1", 2, ["task_failed", "succeeded"], "succeeded", at(1, 10, 5), 420.0), ("a4", 1, ["timed_out"], "timed_out", at(3, 10, 5), None)],
    OU.failure_breakdown: [(WEEK, "task_failed", "E", 1, 1), (WEEK, "timed_out", None, 1, 1)],
    OU.attempt_latency_quantiles: [("succeeded", 1, *[120.0] * 3), ("task_failed", 1, *[60.0] * 3), ("timed_out", 1, *[900.0] * 3)],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_whole_result(spark, lake, query):
    found = query(spark, lake)
    if query in (CA.preflight_audit, CA.preflight_media_lines):
        # The other records name no media sizes.
        found = found.where("run_id = 'a1'")
    assert sorted(rows(found, *found.columns[:len(EXPECTED[query][0])]), key=str) == EXPECTED[query]
