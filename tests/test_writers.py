"""Writer jobs: record table round trip, preflight resume and outcome upserts."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clipyard.plans import catalog as CA
from clipyard.plans import outcomes as OU
from clipyard.plans import preflight as PF
from clipyard.plans import writers as W
from clipyard.sources.tables import Tables


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_run_records_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="records-", dir="/tmp")
    W.write_run_records(spark, root, out)
    back = W.read_run_records(spark, out)
    assert same_rows(back, CA.run_record_write(spark, root))
    assert spark.read.parquet(f"{out}/corrupt").count() == CA.corrupt_records(spark, root).count()


def test_batch_preflight_resumes_without_redoing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="preflight-", dir="/tmp")
    first = W.run_batch_preflight(spark, root, out)
    second = W.run_batch_preflight(spark, root, out)
    jobs = Tables(spark, root).jobs.select("job_id").distinct().count()
    assert first["processed"] == jobs and second["processed"] == 0
    written = spark.read.parquet(f"{out}/preflight/data").select("job_id")
    assert written.count() == written.distinct().count()


def test_a_stopped_batch_goes_on_between_its_outputs(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="stopped-", dir="/tmp")
    write, written = W.write_batch, []

    def stopping(df, path, *rest):
        if len(written) == 3:
            raise InterruptedError
        written.append(os.path.basename(path))
        write(df, path, *rest)

    monkeypatch.setattr(W, "write_batch", stopping)
    with pytest.raises(InterruptedError):
        W.run_batch_preflight(spark, root, out)
    first = list(written)
    written.clear()
    monkeypatch.setattr(W, "write_batch", lambda df, path, *rest: (written.append(os.path.basename(path)), write(df, path, *rest)))
    W.run_batch_preflight(spark, root, out)
    assert first == ["planned", "collisions", "rejected"] and written == ["preflight", "requests", "review"]
    requests = spark.read.parquet(f"{out}/requests/data").drop("batch")
    assert same_rows(requests, PF.job_requests(spark, root))


def test_outcome_ingest_upserts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="outcomes-", dir="/tmp")
    attempts = Tables(spark, root).attempts
    cut = attempts.select(F.percentile_approx("logged_at", 0.5, 1000)).first()[0]
    W.ingest_outcomes(spark, attempts.where(F.col("logged_at") <= F.lit(cut)), out)
    W.ingest_outcomes(spark, attempts, out)
    W.ingest_outcomes(spark, attempts, out)
    assert same_rows(W.current_outcomes(spark, out), OU.outcome_ingest(spark, root))


def test_preflight_records_come_back(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    written = {r.job_id: r for r in W.preflight_record_write(spark, root).collect()}
    accepted = {r.job_id: r.run_id for r in PF.batch_preflight(spark, root).where("accepted").collect()}
    assert {k: r.run_id for k, r in written.items()} == accepted
    for r in written.values():
        record = json.loads(r.record)
        assert record["createdAt"][:10] == str(r.run_date) and record["createdAt"].endswith("Z")
        assert {"sizeBytes", "width"} <= set(record["image"]["prepared"]) and record["model"] == "perf_model_2"
