"""The run that the viewer shows first."""

from clipyard.plans import catalog
from conftest import rows
from test_listing_sync import lake


def test_requested_run_or_the_newest(spark, tmp_path):
    runs = {"2026-01-02T00-00-00-000Z": {"preflight.json": (2, "{}")}, "2026-01-01T00-00-00-000Z-b": {"preflight.json": (1, "{}"), "task.failed.json": (1, "{}")},
            "Émile": {"generation-task.json": (1, "{}")}, "delta": {"a.txt": (1, "")}}
    for name, table in zip(("run_files", "sidecars"), lake(spark, runs)):
        table.write.parquet(f"{tmp_path}/some/{name}.parquet")
        table.limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    shown = lambda folder, wanted=None: rows(catalog.preferred_run(spark, f"{tmp_path}/{folder}", wanted))
    # Names are ordered as people read them: letters follow digits, and É sorts with e.
    assert shown("some") == shown("some", "unknown") == [("Émile", "succeeded", "latest")]
    assert shown("some", "2026-01-01T00-00-00-000Z-b") == [("2026-01-01T00-00-00-000Z-b", "failed", "preferred")]
    assert shown("none") == shown("none", "delta") == []
