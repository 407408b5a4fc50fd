"""Queries over one small batch of jobs, each with its whole expected result."""

from datetime import date, datetime

import pytest

from clipyard.plans import preflight as PF
from conftest import rows

VIDEO, IMAGE = ("/lake/v.mp4", "/lake/i.png")
ONE = "2026-01-01T12-00-00-000Z-one"
FOLDERS = {1: f"/lake/runs/{ONE}", 2: "/lake/runs/shared", 3: "/lake/runs/shared", 4: "/lake/runs/shared", 5: "/lake/runs/empty", 6: "/lake/runs/never",
           7: "/lake/runs/never", 8: "/lake/runs/.deep/er", 9: "/lake/runs/" + "x" * 256, 10: "/other/place"}
ACCEPTED = (1, 2, 3, 4, 8, 9, 10)
noon = lambda day: datetime(2026, 1, day, 12)

EXPECTED = {
    PF.attach_probes: [(j, v, IMAGE, *((1080, 1920, "h264", 8.0, 9, 25.0) if v == VIDEO else (None,) * 6), 1000, 2000, "png", 9)
                       for j, v in ((j, {6: "/lake/gone.mp4", 7: ""}.get(j, VIDEO)) for j in FOLDERS)],
    PF.run_id_assignment: [(j, f.rpartition("/")[2], f, j in (2, 3, 4, 6, 7)) for j, f in FOLDERS.items()],
    PF.run_folder_collisions: [("/lake/runs/never", 2, [6, 7], noon(1), noon(1), True), ("/lake/runs/shared", 3, [2, 3, 4], noon(1), noon(3), True)],
    PF.image_routing: [(j, "png", False, True, IMAGE, f"{f}/prepared-image.jpg") for j, f in FOLDERS.items()],
    PF.missing_media: [(6, "video", "/lake/gone.mp4")],
    PF.job_requests: [(j, f.rpartition("/")[2], "perf_model_2", f"{f}/prepared-image.jpg", f"{f}/prepared-video.mp4", "720:1280", 900_000)
                      for j, f in FOLDERS.items() if j in ACCEPTED and j != 2],
    PF.reject_reason_counts: [(date(2026, 1, 1), "accepted", 5), (date(2026, 1, 1), "bad_start", 1), (date(2026, 1, 1), "video_missing", 1),
                              (date(2026, 1, 1), "video_required", 1), (date(2026, 1, 2), "accepted", 1), (date(2026, 1, 3), "accepted", 1)],
    PF.warning_code_counts: [("image_small", 7, 1.0)],
    PF.ratio_distribution: [("720:1280", 7, 0, 7)],
    PF.source_reuse: [("/lake/gone.mp4", 1, 1, noon(1), noon(1)), (VIDEO, 8, 1, noon(1), noon(3))],
    PF.top_source_videos: [(1, VIDEO, 8, 8 / 9), (2, "/lake/gone.mp4", 1, 1 / 9)],
    PF.distinct_sources_per_day: [(date(2026, 1, 1), 8, 2, 1), (date(2026, 1, 2), 1, 1, 1), (date(2026, 1, 3), 1, 1, 1)],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_whole_result(spark, batch, query):
    found = query(spark, batch)
    assert sorted(rows(found, *found.columns[:len(EXPECTED[query][0])])) == EXPECTED[query]
