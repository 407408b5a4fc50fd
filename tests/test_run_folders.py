"""Run folders written for a batch, and large roots listed by several tasks."""

import json
import os
from datetime import datetime

from clipyard.plans import preflight
from conftest import rows


def test_one_record_in_full(spark, batch):
    record = json.loads(preflight.preflight_record_build(spark, batch).where("job_id = 2").first().record_json)
    folder = "/lake/runs/shared"
    assert record.pop("warnings") == ["Prepared portrait is smaller than 900x1100 pixels."]
    assert record == {
        "createdAt": "2026-01-02T12:00:00.000Z", "sourceVideo": "/lake/v.mp4", "sourceImage": "/lake/i.png", "preparedImage": f"{folder}/prepared-image.jpg",
        "preparedVideo": f"{folder}/prepared-video.mp4", "preflightOnly": True, "model": "perf_model_2", "ratio": "720:1280",
        "preparation": {"autoCropApplied": True, "autoTrimApplied": True, "normalizedImageInput": "/lake/i.png", "trimStartSeconds": 1.5, "trimDurationSeconds": 5.0},
        "image": {"source": {"path": "/lake/i.png", "width": 1000, "height": 2000, "format": "png", "sizeBytes": 9},
                  "prepared": {"path": f"{folder}/prepared-image.jpg", "width": 740, "height": 925, "format": "jpeg", "sizeBytes": None}},
        "video": {"source": {"path": "/lake/v.mp4", "width": 1080, "height": 1920, "codec": "h264", "duration": 8.0, "sizeBytes": 9, "frameRate": 25.0},
                  "prepared": {"path": f"{folder}/prepared-video.mp4", "width": 1080, "height": 1920, "codec": "h264", "duration": 5.0, "sizeBytes": None,
                               "frameRate": 25.0}}}
