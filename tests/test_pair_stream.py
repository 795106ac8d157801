"""Streaming pair similarity: scoring, Hoeffding pruning, and several micro-batches against a
plain-Python walk of the same per-batch rules."""

import datetime as dt
import math
import random

import pytest

from reelflow.streaming import pair_state
from tests.test_streaming import T0, write_files


def test_similarity_truncates_and_zeroes_noise(spark):
    weights = spark.createDataFrame([("i", 4), ("j", 9)], "item string, weight bigint")
    pairs = spark.createDataFrame([("i", "j", 2, 1), ("j", "i", 6, 1)], "item string, neighbor string, weight bigint, n bigint")
    got = {(r.item, r.neighbor): r.sim for r in pair_state.stream_similarity(pairs, weights).collect()}
    assert got == {("i", "j"): 0.333, ("j", "i"): 0.0}


def test_hoeffding_prune(spark):
    full = [("a", f"x{i}", 0.4 + i / 100, T0) for i in range(20)] + [("b", f"y{i}", 0.5, T0) for i in range(20)]
    lists = spark.createDataFrame(full, "item string, neighbor string, sim double, ts timestamp")
    cands = spark.createDataFrame([("a", "b", 0.3, 1), ("b", "a", 0.3, 100), ("a", "d", 0.0, 100)],
                                  "item string, neighbor string, sim double, n bigint")
    admitted = {(r.item, r.neighbor) for r in pair_state.hoeffding_prune(cands, lists, 0.95, 20).collect()}
    # Both lists full, t = 0.4: eps(1) = 0.1601 >= 0.1 admits; eps(100) = 0.0160 < 0.1 prunes.
    # A pair with an item whose list is not full has t = 0 and is admitted.
    assert admitted == {("a", "b"), ("a", "d")}


def walk(batches, keep=30, k=20, delta=0.95):
    """The per-batch rules in plain Python."""
    items, pairs, lists, seen = {}, {}, {}, set()
    for batch in batches:
        fresh, ids = [], set()
        for row in batch:
            if row[0] in seen or row[0] in ids or row[3] is None:
                continue
            ids.add(row[0])
            fresh.append(row)
        seen |= ids
        for seq, ts, key, rating, n in fresh:
            if "_" not in key:
                items.setdefault(key, {})[seq] = rating
        for it in items:
            newest = sorted(items[it], reverse=True)[:keep]
            items[it] = {s: items[it][s] for s in newest}
        weight = {it: sum(v.values()) for it, v in items.items()}
        delta_pairs = {}
        for seq, ts, key, rating, n in fresh:
            if "_" in key:
                i, j = key.split("_", 1)
                if weight.get(i, 0) > 0 and weight.get(j, 0) > 0:
                    for a, b in ((i, j), (j, i)):
                        w0, n0 = delta_pairs.get((a, b), (0, 0))
                        delta_pairs[(a, b)] = (w0 + rating, n0 + n)
        for key, (w, n) in delta_pairs.items():
            w0, n0 = pairs.get(key, (0, 0))
            pairs[key] = (w0 + w, n0 + n)
        floors = {it: min(v.values()) for it, v in lists.items() if len(v) >= k}
        updates = {}
        for key in delta_pairs:
            a, b = key
            w, n = pairs[key]
            sim = int(w / math.sqrt(weight[a] * weight[b]) * 1000) / 1000.0
            sim = sim if sim < 1 else 0.0
            if b in lists.get(a, {}):
                updates[key] = sim
                continue
            t = min(floors.get(a, 0.0), floors.get(b, 0.0))
            if not math.sqrt(math.log(1 / delta) / (2 * n)) < t - sim:
                updates[key] = sim
        for (a, b), sim in updates.items():
            lists.setdefault(a, {})[b] = sim
        lists = {a: dict(sorted(v.items(), key=lambda x: (-x[1], x[0]))[:k]) for a, v in lists.items()}
    by_item = {}
    for (a, b), v in pairs.items():
        by_item.setdefault(a, []).append((b, v))
    heaviest = {(a, b): v for a, lst in by_item.items() for b, v in sorted(lst, key=lambda x: (-x[1][0], x[0]))[:keep]}
    return heaviest, lists


def test_micro_batches_match_plain_walk(spark, scratch):
    rng = random.Random(9)
    names = [str(i) for i in range(12)]
    rows, seq = [], 0
    for _ in range(700):
        seq += 1
        if rng.random() < 0.35:
            rows.append((seq, T0 + dt.timedelta(seconds=seq), rng.choice(names), rng.randint(1, 5), 1))
        else:
            i, j = rng.sample(names, 2)
            rows.append((seq, T0 + dt.timedelta(seconds=seq), f"{i}_{j}", rng.randint(1, 10), rng.randint(1, 3)))
    rows += [rows[5], rows[100]]  # repeated deliveries
    batches = [rows[:250], rows[250:500], rows[500:]]
    write_files(f"{scratch}/src", batches)
    q = pair_state.start_pair_similarity(spark, f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt",
                                         keep=5, k=3, max_files_per_trigger=1)
    q.awaitTermination()
    want_pairs, want_lists = walk(batches, keep=5, k=3)
    got_pairs = {(r.item, r.neighbor): (r.weight, r.n) for r in pair_state.pair_weights(spark, f"{scratch}/state", 5).collect()}
    assert got_pairs == want_pairs
    got_lists = {}
    for r in pair_state.similar_items(spark, f"{scratch}/state").collect():
        got_lists.setdefault(r.item, {})[r.neighbor] = r.sim
    assert got_lists == want_lists


def test_a_neighbour_light_in_every_batch_adds_up(spark, scratch):
    row = lambda seq, key, rating: (seq, T0 + dt.timedelta(seconds=seq), key, rating, 1)
    batches = [[row(k, item, 5) for k, item in enumerate("abcd")] + [row(10, "a_b", 10), row(11, "a_c", 9), row(12, "a_d", 4)],
               [row(20, "a_d", 4)], [row(30, "a_d", 4)]]
    write_files(f"{scratch}/src", batches)
    pair_state.start_pair_similarity(spark, f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt", keep=2,
                                     max_files_per_trigger=1).awaitTermination()
    found = pair_state.pair_weights(spark, f"{scratch}/state", keep=2).filter("item = 'a'").collect()
    assert {r.neighbor: r.weight for r in found} == {"d": 12, "b": 10}


def test_old_versions_are_dropped_and_horizon_bounds_seen(spark, scratch):
    rows = [(s, T0 + dt.timedelta(hours=s), str(s % 4), 3, 1) for s in range(1, 41)]
    write_files(f"{scratch}/src", [rows[:10], rows[10:20], rows[20:30], rows[30:]])
    q = pair_state.start_pair_similarity(spark, f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt",
                                         max_files_per_trigger=1, dedupe_horizon=dt.timedelta(hours=5))
    q.awaitTermination()
    store = pair_state.VersionedState(spark, f"{scratch}/state")
    assert len(store.published()) <= 2
    seen = [r.seq for r in store.latest()["seen"].collect()]
    assert sorted(seen) == list(range(35, 41))
