"""A catalog kept by comparing listings equals one built from the present files."""

from datetime import datetime

from clipyard.operators import catalog as C
from clipyard.sources import runs as R
from clipyard.streaming import listing_sync
from conftest import rows

FILES = "path string, modification_time timestamp, length bigint"
RECORDS = "path string, modification_time timestamp, text string"


def lake(spark, runs):
    """Tables of files and records from ``{run: {name: (day, text)}}``."""
    found = [(f"/lake/runs/{run}/{name}", datetime(2026, 2, day), text) for run, files in runs.items() for name, (day, text) in files.items()]
    return (spark.createDataFrame([(p, t, len(x)) for p, t, x in found], FILES),
            spark.createDataFrame([x for x in found if x[0].endswith(".json")], RECORDS))


def test_removed_and_late_files(spark, tmp_path):
    pre, done = '{"preflightOnly": false, "ratio": "%s"}', '{"taskId": "t"}'
    first = {"same": {"preflight.json": (5, pre % 1)}, "gone": {"preflight.json": (5, pre % 1), "a.txt": (5, "")},
             "late": {"preflight.json": (5, pre % 1)}, "lost": {"preflight.json": (5, pre % 1), "generation-task.json": (6, done)},
             "redone": {"preflight.json": (5, pre % 1)}}
    # A success record with an old time arrives, another is removed, and a record changes within its length.
    second = {"same": first["same"], "late": first["late"] | {"generation-task.json": (1, done)}, "lost": {"preflight.json": (5, pre % 1)},
              "redone": {"preflight.json": (7, pre % 2)}, "new": {"x/deep.txt": (1, "abc")}}
    state = str(tmp_path)
    steps = [(first, {r: ("added", len(f), 0) for r, f in first.items()}),
             (second, {"same": ("unchanged", 0, 0), "gone": ("removed", 0, 2), "late": ("changed", 1, 0), "lost": ("changed", 0, 1),
                       "redone": ("changed", 0, 0), "new": ("added", 1, 0)}),
             (second, {r: ("unchanged", 0, 0) for r in second}), ({}, {r: ("removed", 0, len(f)) for r, f in second.items()}),
             (first, {r: ("added", len(f), 0) for r, f in first.items()})]
    status = {}
    for number, (runs, want) in enumerate(steps):
        files, records = lake(spark, runs)
        changes = listing_sync.sync_catalog(spark, files, records, state)
        built = C.catalog_rows(R.run_folder_scan(files), R.read_records(records)).select(*C.CATALOG_COLUMNS)
        assert sorted(map(str, rows(listing_sync.stored_catalog(spark, state)))) == sorted(map(str, rows(built)))
        now = dict(rows(built, "run_id", "status"))
        got = {r[0]: r[1:] for r in rows(changes, "run_id", "change", "files_added", "files_removed", "status_before", "status_now")}
        assert got == {r: (*x, status.get(r), now.get(r)) for r, x in want.items()}
        rebuilt = rows(spark.read.parquet(f"{state}/catalog/data/batch={number}"), "run_id")
        assert len(rebuilt) == sum(x[0] != "unchanged" for x in want.values())
        status = now


def test_update_stopped_before_its_commit_is_repeated(spark, tmp_path, monkeypatch):
    files, records = lake(spark, {"a": {"preflight.json": (1, "{}")}})
    listing_sync.sync_catalog(spark, files, records, str(tmp_path))
    more, texts = lake(spark, {"a": {"preflight.json": (1, "{}"), "task.failed.json": (1, "{}")}})
    with monkeypatch.context() as m:
        m.setattr(listing_sync.BatchLog, "commit", lambda *_: None)
        listing_sync.sync_catalog(spark, more, texts, str(tmp_path))
    assert rows(listing_sync.stored_catalog(spark, str(tmp_path)), "status") == [("preflight_only",)]
    changes = listing_sync.sync_catalog(spark, more, texts, str(tmp_path))
    assert rows(changes, "change", "status_before", "status_now") == [("changed", "preflight_only", "failed")]
