"""Pair weights with a time to live, against a plain walk over all updates in order of time."""

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reelflow.streaming import live_items
from tests.test_streaming import T0, write_files

TTL = dt.timedelta(hours=24)


def expected(rows):
    rows = {r[0]: r for r in rows}.values()
    newest = max(r[1] for r in rows)
    sets, items = defaultdict(list), defaultdict(dict)
    for seq, ts, key, rating, _ in sorted(rows, key=lambda r: r[1]):
        if rating is not None and "_" in key:
            i, j = key.split("_")
            sets[i].append((ts, j, rating))
            sets[j].append((ts, i, rating))
        elif rating is not None:
            items[key][seq] = rating
    weights = {i: sum(r[s] for s in sorted(r)[-30:]) for i, r in items.items()}
    pairs = {}
    for i, updates in sets.items():
        total, last = defaultdict(int), None
        for ts, j, rating in updates:
            if last and ts - last > TTL:
                total.clear()
            total[j] += rating
            last = ts
        if newest - last <= TTL and i in weights:
            pairs |= {(i, j): (w, last) for j, w in total.items() if j in weights}
    lists = {}
    for i in {i for i, _ in pairs}:
        sims = []
        for (a, j), (w, _) in pairs.items():
            if a == i:
                square = Fraction(w * w, weights[i] * weights[j])
                sims.append((0 if square >= 1 else math.isqrt(int(square * 10**6)), j))
        lists[i] = [(j, s / 1000) for s, j in sorted(sims, key=lambda x: (-x[0], x[1]))[:20]]
    return pairs, lists


def found(spark, checkpoint):
    pairs = {(r.item, r.neighbor): (r.weight, r.last_ts) for r in live_items.live_pair_weights(spark, checkpoint, TTL).collect()}
    lists = defaultdict(list)
    for r in live_items.live_similar_items(spark, checkpoint, TTL).orderBy("item", "rank").collect():
        lists[r.item].append((r.neighbor, r.sim))
    return pairs, dict(lists)


def updates(seed, days):
    """Deliveries in order of seq, most about as old as their neighbours, some up to two days late, some twice."""
    rng = random.Random(seed)
    rows = []
    for seq in range(900):
        ts = T0 + dt.timedelta(minutes=round(seq * days * 1440 / 900)) - dt.timedelta(hours=rng.choice([0] * 9 + [rng.randint(1, 47)]))
        names = rng.sample(range(40), 2) if rng.random() < 0.9 else rng.sample(range(8), 2)
        key = str(names[0]) if seq % 3 == 0 else f"{names[0]}_{names[1]}"
        rows.append((seq, ts, key, None if rng.random() < 0.03 else rng.randint(1, 5), 1))
    return rows


def test_live_pairs_over_batches_and_a_restart(spark, scratch):
    rows = updates(5, 12)
    batches = [rows[:300] + rows[:20], rows[300:600] + rows[280:290], rows[600:] + rows[590:600]]
    for last in (2, 3):  # the second start goes on from the first one's state
        write_files(f"{scratch}/in", batches[2:] if last == 3 else batches[:2])
        live_items.start_live_items(spark, f"{scratch}/in", f"{scratch}/state", TTL, max_files_per_trigger=1,
                                    state_partitions=2).awaitTermination()
        want = expected([r for b in batches[:last] for r in b])
        assert found(spark, f"{scratch}/state") == want and len(want[0]) > 20
    sets = live_items.state_table(spark, f"{scratch}/state", "sets").select(F.explode("sets").alias("s")).select("s.*")
    newest = max(r[1] for r in rows)
    held = sets.filter(F.timestamp_micros("last") < newest - TTL - live_items.LATENESS - dt.timedelta(minutes=1))
    assert sets.count() > 0 and held.count() == 0, "sets that no update can renew leave the state"


def test_arrival_order_changes_nothing(spark, scratch):
    rows = updates(6, 1)
    random.Random(1).shuffle(rows)
    write_files(f"{scratch}/in", [rows[:450], rows[450:]])
    live_items.start_live_items(spark, f"{scratch}/in", f"{scratch}/state", TTL, max_files_per_trigger=1,
                                state_partitions=2).awaitTermination()
    assert found(spark, f"{scratch}/state") == expected(rows)


def test_many_neighbours_take_one_entry_for_each_batch(spark, scratch, monkeypatch):
    """Pieces of a set are joined once there are many, and its weights stay whole."""
    monkeypatch.setattr(live_items, "PIECES", 2)
    rows = [(n, T0 + dt.timedelta(minutes=n), f"0_{n % 7 + 1}" if n % 8 else str(n // 8 % 8), 2, 1) for n in range(80)]
    write_files(f"{scratch}/in", [rows[i:i + 20] for i in range(0, 80, 20)])
    live_items.start_live_items(spark, f"{scratch}/in", f"{scratch}/state", TTL, max_files_per_trigger=1,
                                state_partitions=1).awaitTermination()
    assert found(spark, f"{scratch}/state") == expected(rows)
    assert live_items.state_table(spark, f"{scratch}/state", "weights").filter("item = '0'").count() == 2


@pytest.mark.parametrize("hours, weight", [(20, 9), (24, 9), (30, 5)])
def test_weight_is_lost_after_an_idle_day(spark, scratch, hours, weight):
    later = T0 + dt.timedelta(hours=hours)
    write_files(f"{scratch}/in", [[(1, T0, "1_2", 4, 1), (2, later, "1_2", 5, 1), (3, T0, "1", 3, 1), (4, T0, "2", 3, 1)]])
    live_items.start_live_items(spark, f"{scratch}/in", f"{scratch}/state", TTL, state_partitions=1).awaitTermination()
    assert found(spark, f"{scratch}/state")[0] == {("1", "2"): (weight, later), ("2", "1"): (weight, later)}


def test_similarity_is_cut_exactly(spark):
    cases = [(3, 10, 40, 0.15), (1, 1, 4, 0.5), (7, 7, 7, 0.0), (2, 9, 1, 0.666), (1, 3, 3, 0.333), (1, 10**6, 1, 0.001), (5, 0, 3, 0.0)]
    rows = spark.createDataFrame(cases, "p long, a long, b long, sim double")
    assert rows.filter(live_items.similarity(F.col("p"), F.col("a"), F.col("b")) != F.col("sim")).count() == 0
