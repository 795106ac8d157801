"""Distributed ordered scans against a brute-force walk."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from reelflow.operators.scan import range_slices, running_aggregates, with_position


def test_segmented_running_aggregates_match_brute_force(spark):
    rng = random.Random(1)
    rows = sorted({(rng.choice("abc"), rng.randint(0, 60), float(rng.randint(-5, 9))) for _ in range(3000)})
    df = spark.createDataFrame(rows, "g string, o int, v double")
    ranged = range_slices(df, ["g", "o", "v"], 7)
    out = running_aggregates(ranged, ["g"], [("v", "sum", True, "s"), ("v", "min", False, "mn"),
                                             ("o", "max", False, "po")]).collect()
    expected = {}
    by_group = defaultdict(list)
    for g, o, v in rows:
        by_group[g].append((o, v))
    for g, lst in by_group.items():
        s, mn, po = 0.0, float("inf"), float("-inf")
        for o, v in lst:
            s += v
            expected[(g, o, v)] = (s, mn, po)
            mn, po = min(mn, v), max(po, o)
    assert len(out) == len(rows)
    assert all((r.s, r.mn, r.po) == expected[(r.g, r.o, r.v)] for r in out)


def test_running_aggregates_stay_in_the_jvm_and_can_follow_each_other(spark):
    """Python workers would hold batches of every slice; the second scan works on the first one's result."""
    df = spark.range(500).select((F.col("id") % 3).cast("string").alias("g"), F.col("id").cast("double").alias("v"))
    first = running_aggregates(range_slices(df, ["g", "v"], 5), ["g"], [("v", "sum", True, "s")])
    second = running_aggregates(first, ["g"], [("s", "max", False, "before")])
    assert "InPandas" not in second._jdf.queryExecution().toString()
    sums = defaultdict(lambda: float("-inf"))
    for r in second.orderBy("g", "v").collect():
        assert r.before == sums[r.g]
        sums[r.g] = max(sums[r.g], 0.0) + r.v
        assert r.s == sums[r.g]


def test_positions_follow_the_order_with_repeats(spark):
    rows = [("b", 2), ("a", 5), ("b", 1), ("a", 5), (None, 3), ("c", 0)] * 7
    df = spark.createDataFrame(rows, "k string, n int")
    out = with_position(df, [F.col("k").asc_nulls_first(), "n"], "pos", 5).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, len(rows) + 1))
    def key(t):
        return ("" if t[0] is None else "~" + t[0], t[1])
    assert [(r.k, r.n) for r in out] == sorted(rows, key=key)


def test_identical_rows_spread_over_slices(spark):
    df = spark.createDataFrame([("same", 1)] * 4000 + [("a", 2)] * 10, "k string, n int").repartition(4)
    out = with_position(df, ["k", "n"], "pos", 4)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert max(sizes) < 3000
    assert sorted(r.pos for r in out.collect()) == list(range(1, 4011))


def test_positions_keep_large_integers_and_stay_in_the_jvm(spark):
    rows = [(2**53 + 1, None), (2**53, 7), (None, 2**62 + 1)]
    out = with_position(spark.createDataFrame(rows, "k long, n long"), [F.col("k").asc_nulls_last()], "pos", 2)
    assert sorted(map(tuple, out.collect())) == [(1, 2**53, 7), (2, 2**53 + 1, None), (3, None, 2**62 + 1)]
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()
    assert "InPandas" not in out._jdf.queryExecution().executedPlan().toString()
