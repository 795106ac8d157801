"""Streaming item state: several micro-batches, restart from a checkpoint, replay, expiry."""

import datetime as dt
import os

import pandas as pd
import pytest

from reelflow.streaming import item_state

T0 = dt.datetime(2026, 10, 1)


def write_files(folder, chunks):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(chunks):
        pdf = pd.DataFrame(rows, columns=["seq", "ts", "update_key", "rating", "n"])
        pdf = pdf.astype({"seq": "int64", "rating": "Int32", "n": "int32"})
        pdf["ts"] = pd.to_datetime(pdf["ts"]).astype("datetime64[us]")
        pdf.to_parquet(os.path.join(folder, f"part-{i:03d}-{len(os.listdir(folder))}.parquet"), index=False)


def weights(spark, sink):
    return {r.item: r.weight for r in item_state.item_weights(spark, sink).collect()}


def run_weights(spark, src, work, keep=30):
    q = item_state.start_item_weights(spark, src, f"{work}/sink", f"{work}/ckpt", keep, max_files_per_trigger=1)
    q.awaitTermination()


def test_last_30_of_32_ratings(spark, scratch):
    src = f"{scratch}/src"
    rows = [(s, T0 + dt.timedelta(minutes=s), "7", s, 1) for s in range(1, 33)]
    # Out of order across files, with a repeated delivery, a pair update and a null rating.
    write_files(src, [rows[20:], rows[:10] + [rows[5]], rows[10:20] + [(99, T0, "7_8", 5, 1), (100, T0, "7", None, 1)]])
    run_weights(spark, src, f"{scratch}/w")
    assert weights(spark, f"{scratch}/w/sink") == {"7": 525}


def test_restart_and_replay_keep_counts(spark, scratch):
    src = f"{scratch}/src"
    rows = [(s, T0 + dt.timedelta(minutes=s), str(s % 3), s % 5 + 1, 1) for s in range(1, 121)]
    write_files(src, [rows[:40], rows[40:60]])
    run_weights(spark, src, f"{scratch}/w")
    # New files arrive, including repeats of already counted deliveries; the query resumes.
    write_files(src, [rows[60:] + rows[30:45]])
    run_weights(spark, src, f"{scratch}/w")
    want = {}
    for item in "012":
        mine = sorted((r for r in rows if r[2] == item), key=lambda r: -r[0])[:30]
        want[item] = sum(r[3] for r in mine)
    assert weights(spark, f"{scratch}/w/sink") == want
    # Replay the last micro-batch: drop its commit marker and run again.
    last = max(int(c) for c in os.listdir(f"{scratch}/w/ckpt/commits") if c.isdigit())
    os.remove(f"{scratch}/w/ckpt/commits/{last}")
    if os.path.exists(f"{scratch}/w/ckpt/commits/.{last}.crc"):
        os.remove(f"{scratch}/w/ckpt/commits/.{last}.crc")
    run_weights(spark, src, f"{scratch}/w")
    assert weights(spark, f"{scratch}/w/sink") == want


def test_expiry_with_refreshing_updates(spark, scratch):
    src = f"{scratch}/src"
    ttl = dt.timedelta(hours=24)
    def h(x):
        return T0 + dt.timedelta(hours=x)
    batches = [
        [(1, h(0), "a", 1, 1), (2, h(1), "b", 1, 1), (3, h(2), "c", 1, 1)],
        [(4, h(20), "a", 1, 1), (5, h(30), "b", None, 1), (6, h(30), "d", 1, 1)],
        [(7, h(40), "x_y", 1, 1), (8, h(26), "c", 1, 1), (8, h(26), "c", 1, 1), (9, h(1), "e", 1, 1)],
    ]
    write_files(src, batches)
    q = item_state.start_expiry(spark, src, f"{scratch}/e/sink", f"{scratch}/e/ckpt", ttl, max_files_per_trigger=1)
    q.awaitTermination()
    alive = {r.item: r.last_ts for r in item_state.alive_items(spark, f"{scratch}/e/sink", h(40), ttl).collect()}
    assert alive == {"a": h(20), "c": h(26), "d": h(30)}


def test_expired_items_leave_the_state_without_python_work(spark, scratch):
    rows = [(n, T0 + dt.timedelta(days=n), f"i{n}", 1, 1) for n in range(9)]
    write_files(f"{scratch}/src", [rows])
    ttl = dt.timedelta(hours=24)
    q = item_state.start_expiry(spark, f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt", ttl)
    q.awaitTermination()
    operator = q.lastProgress["stateOperators"][0]
    assert operator["operatorName"] == "stateStoreSave" and operator["numRowsTotal"] == 2
    now = rows[-1][1]
    assert {r.item for r in item_state.alive_items(spark, f"{scratch}/sink", now, ttl).collect()} == {"i7", "i8"}
