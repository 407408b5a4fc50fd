"""Run folders: status rules, record validity, links, listing order and reports."""

import datetime as dt

from pyspark.sql import functions as F

from clipyard.operators import catalog as C
from clipyard.operators.ranking import with_global_position
from clipyard.sources import runs as R
from conftest import rows

T0 = dt.datetime(2026, 5, 1, 10, 0, 0)
PRE_STOP = '{\n  "createdAt": "2026-05-01T10:00:00.123Z",\n  "preflightOnly": true,\n  "sourceImage": "/i/a.HEIC",\n  "warnings": ["w1"]\n}\n'
PRE_GO = '{"createdAt": "2026-05-01T10:00:00.000Z", "preflightOnly": false, "ratio": "720:1280"}'
SUCCESS = '{"taskId": "t1", "outputUrl": "https://x/o.mp4", "completedTask": {}}'
FAIL = '{"name": "E", "message": "m"}'

# (run, [(file, text or None for an artifact, length)])
FOLDERS = {
    "stop": [("preflight.json", PRE_STOP, 10), ("review.md", None, 5), ("prepared-image.jpg", None, 9)],
    "not-stopped": [("preflight.json", PRE_GO, 10)],
    "ok": [("preflight.json", PRE_GO, 10), ("generation-task.json", SUCCESS, 10), ("generation-output.mp4", None, 0)],
    "req-fail": [("preflight.json", PRE_GO, 10), ("request.failed.json", FAIL, 10)],
    "task-fail": [("preflight.json", PRE_GO, 10), ("task.failed.json", FAIL, 10)],
    "both-fail": [("preflight.json", PRE_GO, 10), ("request.failed.json", FAIL, 10), ("task.failed.json", FAIL, 10)],
    "hidden": [("preflight.json", PRE_GO, 10), ("generation-task.json", SUCCESS, 10), ("request.failed.json", FAIL, 10)],
    "image-only": [("prepared-image.jpg", None, 10)],
    "null-success": [("generation-task.json", "null", 4)],
    "bad": [("preflight.json", '{"createdAt": "2026-', 10)],
    "with space": [("ql/x.png", None, 3), ("notes.txt", None, 1)],
}


def lake(spark):
    files, records = [], []
    for run, items in FOLDERS.items():
        for name, text, length in items:
            path = f"/lake/runs/{run}/{name}"
            files.append((path, T0, length))
            if text is not None:
                records.append((path, T0, text))
    files.append(("/lake/runs/stray.txt", T0, 1))
    run_files = spark.createDataFrame(files, "path string, modification_time timestamp, length bigint")
    sidecars = spark.createDataFrame(records, "path string, modification_time timestamp, text string")
    return R.run_folder_scan(run_files), R.read_records(sidecars), run_files


def test_status_table(spark):
    scan, records, _ = lake(spark)
    cat = {r["run_id"]: r for r in C.catalog_rows(scan, records).collect()}
    assert set(cat) == set(FOLDERS)
    expect = {"stop": "preflight_only", "not-stopped": "preflight_only", "ok": "succeeded", "req-fail": "failed",
              "task-fail": "failed", "both-fail": "failed", "hidden": "succeeded", "image-only": "preflight_only",
              "null-success": "preflight_only", "bad": "preflight_only", "with space": "preflight_only"}
    assert {k: v["status"] for k, v in cat.items()} == expect
    assert cat["not-stopped"]["incomplete"] and not cat["stop"]["incomplete"]
    assert cat["image-only"]["warnings"] == [] and cat["stop"]["warnings"] == ["w1"]
    assert cat["bad"]["corrupt_sidecars"] == ["preflight"]
    assert cat["ok"]["task_id"] == "t1" and cat["ok"]["link_output_video"] == "/runs/ok/generation-output.mp4"
    assert cat["with space"]["link_prepared_image"] is None
    assert cat["stop"]["link_prepared_image"] == "/runs/stop/prepared-image.jpg"
    assert cat["stop"]["created_at"] == dt.datetime(2026, 5, 1, 10, 0, 0, 123000)


def test_detail_payload_and_review(spark):
    scan, records, _ = lake(spark)
    full = C.catalog_rows(scan, records)
    detail = {r["run_id"]: r for r in C.detail_summary(full).collect()}
    assert detail["ok"]["payload_kind"] == "success"
    assert detail["both-fail"]["payload_kind"] == "request_failed"
    assert detail["task-fail"]["payload_kind"] == "task_failed"
    assert detail["null-success"]["payload_kind"] == "note"
    assert detail["image-only"]["created_text"] == "Unknown timestamp"
    assert detail["stop"]["created_text"] == "2026-05-01T10:00:00.123Z"
    assert detail["image-only"]["warnings_text"] == "No warnings." and detail["stop"]["ratio_text"] == "—"
    queue = {r["run_id"]: r for r in C.review_queue(full).collect()}
    assert set(queue) == {"stop", "ok", "hidden"}
    assert not queue["stop"]["generation_called"] and queue["ok"]["task_id"] == "t1"
    assert "- [ ]" in queue["ok"]["checklist"] and "not called" in queue["stop"]["checklist"]


def test_missing_artifacts(spark):
    scan, records, _ = lake(spark)
    got = set(rows(C.missing_artifacts(C.catalog_rows(scan, records))))
    assert ("ok", "output_video", "empty") in got
    assert ("stop", "normalized_image", "missing") in got and ("stop", "prepared_video", "missing") in got
    assert not any(r == "stop" and a == "review" for r, a, _ in got)


def test_sidecar_validity(spark):
    _, records, _ = lake(spark)
    got = {(r["run_id"], r["kind"]): (r["valid"], r["present"]) for r in records.collect()}
    assert got[("null-success", "success")] == (True, False)
    assert got[("bad", "preflight")] == (False, False)
    assert got[("ok", "success")] == (True, True)


def test_scan_skips_root_files(spark):
    scan, _, _ = lake(spark)
    names = set(rows(scan.where(F.col("run_id") == "with space"), "name"))
    assert names == {("ql/x.png",), ("notes.txt",)}
    assert scan.where(F.col("name") == "stray.txt").count() == 0


def test_listing_order(spark):
    df = spark.createDataFrame([(x,) for x in ["a", "B", "a_1", "a-1"]], "run_id string")
    order = [F.collate(F.col("run_id"), "UNICODE").desc(), F.col("run_id").desc()]
    got = rows(with_global_position(df, order, partitions=3).orderBy("position"), "run_id", "position")
    assert got == [("B", 1), ("a-1", 2), ("a_1", 3), ("a", 4)]


def test_global_position_matches_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = rows(with_global_position(df, [F.col("k").desc()], partitions=7).orderBy("position"), "k", "position")
    assert got == [(4999 - i, i + 1) for i in range(5000)]


def test_run_id_decode(spark):
    df = spark.createDataFrame([("2026-02-13T13-18-44-939Z-take_26",), ("custom take 12ab",),
                                ("2026-02-13T13-18-44-939Z",), ("2026-13-13T13-18-44-939Z-x",)], "run_id string")
    got = rows(df.select(R.decode_run_id(F.col("run_id")).alias("d")).select("d.name_time", "d.label_slug"))
    assert got == [(dt.datetime(2026, 2, 13, 13, 18, 44, 939000), "take_26"), (None, None),
                   (dt.datetime(2026, 2, 13, 13, 18, 44, 939000), None), (None, None)]
