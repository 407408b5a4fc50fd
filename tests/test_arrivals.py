"""Jobs that wait for their media end with the rows of the batch query, in whatever order things arrive."""

import os

from pyspark.sql import functions as F

from clipyard.plans import preflight as PF
from clipyard.sources.tables import Tables
from clipyard.streaming import arrivals
from conftest import rows


def test_any_order_of_arrival_ends_like_the_batch(spark, data_dir, tmp_path, monkeypatch):
    root, source, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "lake"), str(tmp_path / "state")
    part = {name: (lambda n, name=name, key=key: getattr(Tables(spark, root), name).where(F.pmod(F.xxhash64(key), F.lit(2)) == n))
            for name, key in (("jobs", "job_id"), ("media_files", "path"), ("video_reports", "report"), ("image_reports", "report"))}
    # Reports before their files, jobs before both, and some jobs last; the first part of the jobs comes twice.
    steps = [[("jobs", 0), ("image_reports", 1)], [("media_files", 0), ("media_files", 1)], [("video_reports", 1), ("image_reports", 0)],
             [("jobs", 1), ("video_reports", 0)], [("jobs", 0)], []]
    for name in part:
        part[name](0).limit(0).write.parquet(f"{source}/{name}-start.parquet")
    planned = []
    for number, step in enumerate(steps):
        for name, n in step:
            part[name](n).write.parquet(f"{source}/{name}-{number}-{n}.parquet")
        arrivals.take_arrivals(spark, source, state)
        if number == 2:  # stopped before the commit, then repeated
            with monkeypatch.context() as m:
                m.setattr(arrivals.BatchLog, "commit", lambda *_: None)
                arrivals.plan_arrivals(spark, state)
        arrivals.plan_arrivals(spark, state)
        done = arrivals.BatchLog(spark, state).committed()
        planned.append((len(done), spark.read.parquet(f"{state}/plans/data/batch={done[-1]}").count()))
        if number == 0:
            reasons = {r for r, in rows(arrivals.arrived_plans(spark, state), "reject_reason")}
            assert reasons <= {"video_required", "image_required", "video_missing"} and "video_missing" in reasons
    want = PF.batch_preflight(spark, root)
    got = arrivals.arrived_plans(spark, state)
    assert sorted(map(str, rows(got))) == sorted(map(str, rows(want)))
    assert planned[-1] == planned[-2] and planned[2][1] < planned[1][1] <= want.count()


def test_planning_does_not_select_its_jobs_again(spark, batch, tmp_path, monkeypatch):
    given, plan = [], PF.planned_jobs
    monkeypatch.setattr(PF, "planned_jobs", lambda *args, jobs, **more: given.append(jobs) or plan(*args, jobs=jobs, **more))
    arrivals.take_arrivals(spark, batch, str(tmp_path))
    arrivals.plan_arrivals(spark, str(tmp_path))
    assert given[0].count() == 10 and "Join" not in given[0]._jdf.queryExecution().toString()
