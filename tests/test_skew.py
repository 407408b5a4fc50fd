"""Joins with heavy keys: the same result, over several tasks."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clipyard.operators import jobs as J
from clipyard.operators.skew import heavy_values, spread_join
from clipyard.sources.tables import SCHEMAS
from conftest import rows


@pytest.fixture
def separate_tasks(spark):
    """Shuffle joins whose tasks are not merged, so that each task can be seen."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def jobs_table(spark):
    """A third of the jobs names one image, a third none, half of them write into one folder, all use one video."""
    data = [(i, datetime(2026, 1, 1, 0, i // 60, i % 60), "/lake/v.mp4", [None, "/lake/hot.png", f"/lake/{i % 50}.png"][i % 3], "/lake/runs/hot" if i % 2 else None)
            for i in range(1200)]
    names = ("job_id", "submitted_at", "video_path", "image_path", "output_dir")
    full = [tuple(dict(zip(names, r)).get(f.name) for f in SCHEMAS["jobs"].fields) for r in data]
    return spark.createDataFrame(full, SCHEMAS["jobs"])


def tasks_of(df, condition):
    """Number of tasks that join the rows; the joined column is collected too, or Spark would leave out the join."""
    return len({task for task, _ in rows(df.withColumn("task", F.spark_partition_id()).where(condition), "task", df.columns[-1])})


def test_hot_values_are_joined_by_several_tasks(spark, separate_tasks):
    raw = jobs_table(spark)
    heavy = J.heavy_keys(raw)
    assert heavy == {"video": {"/lake/v.mp4": 8}, "image": {"/lake/hot.png": 3, None: 3}, "run_folder": {"/lake/runs/hot": 4}}
    jobs = J.with_run_ids(J.distinct_jobs(raw))
    paths = ["/lake/v.mp4", "/lake/hot.png", "/lake/1.png", "/lake/gone.png"]
    facts = J.role_facts(spark.createDataFrame([(p,) for p in paths], "path string"))
    for role, hot in (("image", F.col("image") == "/lake/hot.png"), ("image", F.col("image").isNull()), ("video", F.col("video") == "/lake/v.mp4")):
        joined = J.attach_role(jobs, facts, role, heavy)
        assert tasks_of(joined, hot) > 1 == tasks_of(J.attach_role(jobs, facts, role), hot)
        assert sorted(rows(joined, "job_id", f"{role}_exists")) == sorted(rows(J.attach_role(jobs, facts, role), "job_id", f"{role}_exists"))
    found, hot = J.with_collisions(jobs, heavy), F.col("run_folder") == "/lake/runs/hot"
    assert tasks_of(found, hot) > 1 == tasks_of(J.with_collisions(jobs), hot)
    assert sorted(rows(found, "job_id", "collision")) == [(i, bool(i % 2)) for i in range(1200)]


def test_shared_folders_and_their_jobs(spark):
    jobs = J.with_run_ids(J.distinct_jobs(jobs_table(spark)))
    shared = J.folder_collisions(jobs, J.heavy_keys(jobs_table(spark))).collect()
    assert [(r.run_folder, r.jobs, r.job_ids, r.custom) for r in shared] == [("/lake/runs/hot", 600, list(range(1, 1200, 2)), True)]


def test_no_rows_and_light_keys(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(40)], "id long, k string")
    assert heavy_values(df, ["k"]) == {"k": {}} == heavy_values(df.limit(0), ["k"])
    right = spark.createDataFrame([("3", 1)], "k string, found int")
    assert spread_join(df, right, "k", {None: 4}, "id").where("found = 1").count() == 1
