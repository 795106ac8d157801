"""Visits, values as of a day and recent activity, on small rows whose answers are plain."""

import datetime as dt

from reelflow.operators.history import as_of_join, recent_activity, sessions
from reelflow.operators.logs import error_digest


def test_a_pause_longer_than_the_gap_opens_a_session(spark):
    at = lambda h, m, s=0: dt.datetime(2026, 10, 1, h, m, s)
    events = spark.createDataFrame(
        [("a", at(10, 0), "x"), ("a", at(10, 30), "x"), ("a", at(11, 1), None), ("b", at(23, 50), "x"),
         ("b", at(23, 59) + dt.timedelta(minutes=20), "y"), ("b", None, "z"), (None, at(1, 0), "z")],
        "u string, t timestamp, v string")
    got = sorted((r.u, r.session_no, r.events, r["items"]) for r in sessions(events, "u", "t", "v").collect())
    assert got == [("a", 1, 2, 1), ("a", 2, 1, 0), ("b", 1, 2, 2)]
    assert sessions(events.limit(0), "u", "t", "v").count() == 0


def test_values_as_of_a_day_never_come_from_later(spark):
    facts = spark.createDataFrame([(i, k, d) for i, (k, d) in enumerate(
        [("v", "2026-10-01"), ("v", "2026-10-03"), ("v", "2026-10-04"), (None, "2026-10-04"), ("w", "2026-10-04")])],
        "n int, k string, d string")
    history = spark.createDataFrame([("v", "2026-10-02", 5), ("v", "2026-10-04", 9), ("v", "2026-10-04", 7),
                                     (None, "2026-10-01", 1), ("w", "2026-10-01", None)], "k string, s string, x bigint")
    got = {r.n: (r.s, r.x) for r in as_of_join(facts, history, "k", "d", "s", "x").collect()}
    assert got == {0: (None, None), 1: ("2026-10-02", 5), 2: ("2026-10-04", 9), 3: (None, None), 4: (None, None)}


def test_an_item_counts_while_it_is_within_the_period(spark):
    day = lambda n: dt.date(2026, 10, n)
    events = spark.createDataFrame([("a", day(1), "x", 5), ("a", day(2), "x", None), ("a", day(2), None, 1),
                                    ("a", day(8), "y", 2), ("a", day(9), "y", 2)], "u string, d date, v string, ms bigint")
    got = [tuple(r) for r in recent_activity(events, "u", "d", "v", "ms").orderBy("d").collect()]
    assert got == [("a", day(1), 1, 1, 1, 5, True), ("a", day(2), 3, 1, 2, 6, False), ("a", day(8), 3, 2, 2, 3, True),
                   ("a", day(9), 2, 1, 2, 4, False)]


def test_error_lines_share_a_pattern(spark):
    # Log lines made up for the test.
    files = spark.createDataFrame([("/j/2026-10-02/a.log", "task 12 error 7\r\nfine\ntask 9 error 30"),
                                   ("/j/2026-10-01/b.log", "BindException\nDisk Exception"),
                                   ("/j/2026-10-03/c.log", "task 1 error 1"), ("/j/x.log", "error")], "path string, content string")
    got = sorted(tuple(r) for r in error_digest(files).collect())
    assert got == [("2026-10-01", "Disk Exception", 1, 1, True), ("2026-10-02", "task # error #", 2, 1, True),
                   ("2026-10-03", "task # error #", 1, 1, False)]
