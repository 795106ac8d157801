"""Hourly lists of the most watched videos, over several micro-batches and restarts."""

import os
import random
from collections import Counter, defaultdict

import pandas as pd

from reelflow.plans import streams
from reelflow.streaming import top_videos
from tests.conftest import assert_same_bag

COLUMNS = ["log_time", "user_id", "op_type", "video_id"]


def write_log(folder, rows, name):
    os.makedirs(folder, exist_ok=True)
    pd.DataFrame(rows, columns=COLUMNS, dtype="object").to_parquet(f"{folder}/{name}.parquet", index=False)


def expected(rows, k):
    seen = defaultdict(set)
    for time, user, op, video in rows:
        if time and user and video and (op or "").strip(" ").lower() == "play":
            seen[int(time[13:15]), video].add(user)
    hours = defaultdict(list)
    for (hour, video), users in seen.items():
        hours[hour].append((-len(users), video))
    return Counter((h, v, -n, i + 1) for h, found in hours.items() for i, (n, v) in enumerate(sorted(found)[:k]))


def run(spark, work, k):
    top_videos.start_top_videos(spark, f"{work}/log", f"{work}/lists", f"{work}/checkpoint", k, 1, state_partitions=2).awaitTermination()
    return Counter((r.hour, r.video_id, r.viewers, r["rank"]) for r in top_videos.top_videos(spark, f"{work}/lists").selectExpr(
        "hour(hour) AS hour", "video_id", "viewers", "rank").collect())


def test_late_rows_correct_their_hour_also_after_a_restart(spark, scratch):
    rng = random.Random(4)
    rows = [(f"[01/Oct/2026:{rng.randrange(3):02}:{rng.randrange(60):02}:10 +0000]", rng.choice(["a", "b", "c", "d", "e", "", None]),
             rng.choice(["play", " PLAY ", "stop", None]), rng.choice(["1", "2", "3", "4", "5", "6", None])) for _ in range(240)]
    rows += [(None, "a", "play", "1"), ("-", "a", "play", "1")]
    for i in range(3):
        write_log(f"{scratch}/log", rows[i * 40:i * 40 + 50], i)
    assert run(spark, scratch, 3) == expected(rows[:130], 3)
    write_log(f"{scratch}/log", rows[100:-1], "late")
    assert run(spark, scratch, 3) == expected(rows[:-1], 3)
    write_log(f"{scratch}/log", rows[-1:], "invalid")
    assert run(spark, scratch, 3) == expected(rows[:-1], 3)


def test_only_hours_with_new_entries_get_a_new_list(spark):
    lists = spark.createDataFrame([(1, "a", 5), (1, "b", 4), (2, "a", 9), (2, "b", 8)], "hour int, video_id string, viewers long")
    counts = spark.createDataFrame([(1, "c", 5), (2, "c", 7)], lists.schema)
    found = top_videos.changed_lists(lists, counts, 2).collect()
    assert sorted(map(tuple, found)) == [(1, "a", 5, 1), (1, "c", 5, 2)]


def test_whole_log_equals_sql(spark, tiny):
    assert_same_bag(streams.live_top_videos(spark, tiny), streams.LIVE_TOP_VIDEOS_SQL, tiny)
