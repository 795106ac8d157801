"""Repeated and partial loads of a made-up log, and the relevance of made-up features."""

import pytest

from reelflow.operators.features import mutual_information
from reelflow.plans import video_log

LOG = ", ".join(f"{c} string" for c in video_log.OP_LOG_COLUMNS)


def event(uid, log_time, log_day, user="１2", duration="7"):
    return (log_time, uid, None, user, "play", None, None, None, None, "0", None, duration, log_day)


def test_loads_can_be_repeated_and_late_rows_find_their_day(spark, scratch):
    first = [event("a", "[02/Oct/2026:07:00:00 +0800]", "2026-10-02"), event("b", "[02/Oct/2026:09:00:00 +0800]", "2026-10-02"),
             event("x", "-", "2026-10-02", duration="NaN"), event("a", "[02/Oct/2026:07:00:00 +0800]", "2026-10-03")]
    second = [event("c", "[01/Oct/2026:10:00:00 +0000]", "2026-10-03"), event("x", "-", "2026-10-03", duration="NaN"),
              event("y", "[02/Oct/2026:09:00:00 +0800]", "2026-10-03", user="9" * 30), event("b", "[02/Oct/2026:09:00:00 +0800]", "2026-10-03")]
    for n, rows in enumerate([first, second, second]):
        spark.createDataFrame(rows, LOG).write.parquet(f"{scratch}/{n}/op_log.parquet")
        found = video_log.log_ingest_job(spark, f"{scratch}/{n}", f"{scratch}/out").collect()
        days = {"a": "2026-10-01", "b": "2026-10-02", "c": "2026-10-01"}
        assert sorted((r.event_uid, r.event_day, r.user_id) for r in found) == [(k, d, 12) for k, d in sorted(days.items()) if n or k != "c"]
    rejected = sorted(map(tuple, spark.read.parquet(f"{scratch}/out/rejected").selectExpr(
        "event_uid", "string(log_day)", "failed_fields", "duration_ms").collect()))
    assert rejected == [("x", "2026-10-02", ["log_time", "duration_ms"], "NaN"), ("y", "2026-10-03", ["user_id"], "7")]


def test_mutual_information(spark):
    nan = float("nan")
    rows = [("a", 1.0, 0, None, 0), ("a", nan, 0, None, 0), ("b", -0.0, 0, None, 1), ("b", 0.0, 0, None, 1)]
    df = spark.createDataFrame(rows, "whole string, part double, same int, none double, y int")
    got = {r.column_name: (r.n, r.mutual_information, r.rank) for r in mutual_information(df, df.columns[:4], "y").collect()}
    assert got == {"whole": (4, 0.693147181, 1), "part": (3, pytest.approx(0.636514168), 2), "none": (0, 0.0, 3), "same": (4, 0.0, 4)}
