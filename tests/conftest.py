import json
import os
import sys
import tempfile
from datetime import datetime

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from clipyard.session import build_session
    folder = tempfile.mkdtemp(prefix="clipyard-test-")
    s = build_session("local[4]", 8, extra={"spark.checkpoint.dir": folder})
    s.sparkContext.setCheckpointDir(folder)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def batch(spark, tmp_path_factory):
    """A batch of jobs that share folders, name odd ones or are rejected."""
    from clipyard.sources.tables import SCHEMAS
    root = str(tmp_path_factory.mktemp("batch"))
    jobs = [(1, 1, "/lake/v.mp4", None, "one", {}), (2, 2, "/lake/v.mp4", "/lake/runs/shared", "", {"preflight_only": True}),
            (3, 3, "/lake/v.mp4", "/lake/runs/shared", "", {}), (4, 1, "/lake/v.mp4", "/lake/runs/shared", "", {}),
            (5, 1, "/lake/v.mp4", "/lake/runs/empty", "", {"start": "abc"}), (6, 1, "/lake/gone.mp4", "/lake/runs/never", "", {}),
            (7, 1, "", "/lake/runs/never", "", {}), (8, 1, "/lake/v.mp4", "/lake/runs/.deep/er", "", {}),
            (9, 1, "/lake/v.mp4", "/lake/runs/" + "x" * 256, "", {}), (10, 1, "/lake/v.mp4", "/other/place", "", {})]
    made = [{"job_id": j, "submitted_at": datetime(2026, 1, day, 12), "video_path": v, "image_path": "/lake/i.png", "output_dir": out, "label": label, **more}
            for j, day, v, out, label, more in jobs]
    video = json.dumps({"streams": [{"codec_name": "h264", "width": 1080, "height": 1920, "avg_frame_rate": "25/1"}], "format": {"duration": "8", "size": "9"}})
    day = datetime(2026, 1, 1)
    tables = {"jobs": made + made[:1], "media_files": [{"path": p, "modification_time": day, "length": 9, "content": b"x"} for p in ("/lake/v.mp4", "/lake/i.png")],
              "video_reports": [{"path": "/lake/v.mp4", "probed_at": day, "report": video}],
              "image_reports": [{"path": "/lake/i.png", "probed_at": day, "report": "/lake/i.png\n  pixelWidth: 1000\n  pixelHeight: 2000\n  format: png\n", "size_bytes": 9}]}
    for name, found in tables.items():
        full = [tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in found]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *cols):
    """Collected rows as plain tuples of the given columns (all columns when none are given)."""
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]
