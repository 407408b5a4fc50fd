"""Queries compared with their reference SQL run in DuckDB over the same tables."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from clipyard.oracles import ORACLE_SQL
from clipyard.plans import catalog as CA
from clipyard.plans import media as ME

QUERIES = {"media_file_scan": ME.media_file_scan, "unprobed_media": ME.unprobed_media,
           "run_folder_scan": CA.run_folder_scan, "artifact_index": CA.artifact_index,
           "run_storage_usage": CA.run_storage_usage}
TABLES = ("media_files", "video_reports", "image_reports", "run_files", "sidecars", "jobs", "attempts",
          "upload_receipts")


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = Counter(tuple(normal(v) for v in r) for r in con.execute(ORACLE_SQL[name]).fetchall())
    df = QUERIES[name](spark, root)
    got = Counter(tuple(normal(v) for v in r) for r in df.collect())
    assert got == expected
