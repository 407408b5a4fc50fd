"""Attempt outcomes: result URLs, outcome kinds, error fields, latest attempt, receipts."""

import datetime as dt

from clipyard.operators.outcomes import classify_attempts, current_outcomes, retry_history, with_result_url
from clipyard.operators.requests import upload_uris, with_receipt_uri
from clipyard.sources.tables import SCHEMAS
from conftest import rows

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_result_urls(spark):
    cases = [('{"output": ["u"]}', "u"), ('{"output": [{"url": "u"}]}', "u"), ('{"output": "u"}', "u"),
             ('{"output": []}', None), ('{"output": [7]}', None), ('{"output": {"url": "u"}}', None), ("null", None),
             ('{"output": [""]}', None), ('{"output": [{"url": ""}]}', None), ("not json", None),
             ('{"output": ["u"]} trailing', None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "task string")
    assert [r[0] for r in with_result_url(df).select("output_url").collect()] == [u for _, u in cases]


def attempt(run, no, kind=None, error=None, task=None, status=None, start=0, logged=0, ended=60):
    return (run, no, f"t-{run}-{no}", T0 + dt.timedelta(minutes=start), T0 + dt.timedelta(minutes=ended),
            T0 + dt.timedelta(minutes=logged), kind, error, task, status)


OK_TASK = '{"output": ["https://x/out.mp4"]}'


def test_outcome_kinds(spark):
    data = [attempt("a", 1, "task_failed", '{"name": "TaskFailedError", "message": "m"}'),
            attempt("b", 1, "timed_out", '{"message": "slow"}'),
            attempt("c", 1, "denied", '{"name": "PermissionDeniedError", "message": "403", "status": 403}'),
            attempt("d", 1, "other", "socket hang up"),
            attempt("e", 1, None, None, '{"output": []}', 200),
            attempt("f", 1, None, None, OK_TASK, 404),
            attempt("g", 1, None, None, OK_TASK, 200),
            attempt("g", 1, None, None, OK_TASK, 200)]  # an exact repeat counts once
    df = spark.createDataFrame(data, SCHEMAS["attempts"])
    got = rows(classify_attempts(df).orderBy("run_id"), "run_id", "outcome", "record_kind", "resulting_status",
               "error_name", "error_message", "error_status")
    assert got == [("a", "task_failed", "task_failed", "failed", "TaskFailedError", "m", None),
                   ("b", "timed_out", None, "preflight_only", "Error", "slow", None),
                   ("c", "denied", "request_failed", "failed", "PermissionDeniedError", "403", 403),
                   ("d", "request_failed", "request_failed", "failed", "Error", "socket hang up", None),
                   ("e", "no_output_url", None, "preflight_only", None, None, None),
                   ("f", "download_failed", None, "preflight_only", None, None, None),
                   ("g", "succeeded", "success", "succeeded", None, None, None)]


def test_latest_attempt_and_history(spark):
    data = [attempt("r", 1, "denied", '{"name": "E"}', start=0, logged=10),
            attempt("r", 2, None, None, OK_TASK, 200, start=20, logged=30, ended=25),
            # logged late and out of order: attempt 3 failed after the success
            attempt("r", 3, "task_failed", '{"name": "T"}', start=40, logged=5000),
            # same order key as attempt 3 but a better outcome: it counts as the latest
            attempt("r", 3, None, None, OK_TASK, 200, start=40, logged=5000, ended=50)]
    df = spark.createDataFrame(data, SCHEMAS["attempts"])
    cur = current_outcomes(classify_attempts(df)).first()
    assert (cur["attempts"], cur["final_outcome"], cur["final_status"]) == (4, "succeeded", "succeeded")
    hist = retry_history(classify_attempts(df)).first()
    assert hist["outcomes"] == ["denied", "succeeded", "task_failed", "succeeded"]
    assert hist["seconds_to_success"] == 25 * 60.0


def test_receipts(spark):
    cases = [('"ephemeral://a"', "ephemeral://a", None), ('{"uri": "u1"}', "u1", None),
             ('{"serviceUri": "s1"}', "s1", None), ('{"uri": null, "serviceUri": "s2"}', "s2", None),
             ('{"uri": "", "serviceUri": "s3"}', None, "empty_uri"), ('""', None, "empty_uri"),
             ("{}", None, "no_uri"), ("null", None, "missing"), (None, None, "missing"), ("{bad", None, "not_json"),
             ("[1]", None, "other"), ("42", None, "other"), ('{"uri": 5}', None, "empty_uri")]
    df = spark.createDataFrame([("/p", T0, r) for r, _, _ in cases], "path string, uploaded_at timestamp, receipt string")
    assert rows(with_receipt_uri(df), "uri", "problem") == [(u, p) for _, u, p in cases]


def test_latest_usable_receipt(spark):
    data = [("/p", T0, '{"uri": "old"}'), ("/p", T0 + dt.timedelta(hours=1), '{"uri": "new"}'),
            ("/p", T0 + dt.timedelta(hours=2), "{}"), ("/p", T0 + dt.timedelta(hours=2), "{}"),
            ("/q", T0, "null")]
    df = spark.createDataFrame(data, "path string, uploaded_at timestamp, receipt string")
    got = rows(upload_uris(df).orderBy("path"), "path", "uri", "receipts")
    assert got == [("/p", "new", 3), ("/q", None, 1)]
