"""Skew-resistant joins and counts equal their plain forms."""

from collections import Counter

import pytest
from reelflow.operators.relational import broadcast_lookup, cogroup


@pytest.fixture()
def skewed(spark):
    left = [(f"e{i}", "hot") for i in range(900)] + [(f"c{i}", k) for i, k in enumerate(
        ["a_b", "a-b", "a_b", "x", None, None, "cold", "unmatched"] * 10)] + [("dup", "x"), ("dup", "x")]
    right = [("hot", "s1"), ("hot", "s2"), ("a_b", "t1"), ("a-b", "t2"), ("x", "t3"), ("x", "t3"), (None, "t4"),
             ("cold", None), ("only_right", "t5")]
    return (spark.createDataFrame(left, "event string, key string"),
            spark.createDataFrame(right, "key string, value string"))


def bag(df):
    return Counter(tuple(r) for r in df.select("event", "key", "value").collect())


def test_broadcast_lookup_one_value_per_key(spark, skewed):
    left, right = skewed
    out = Counter(tuple(r) for r in broadcast_lookup(left, right, "key", "value").select(
        "event", "key", "value").collect())
    assert out[("dup", "x", "t3")] == 2 and out[("c6", "cold", None)] == 1
    assert sum(out.values()) == 900 + 20 + 10 + 10 + 2 + 10
    assert "BroadcastHashJoin" in broadcast_lookup(left, right, "key", "value")._jdf.queryExecution().executedPlan().toString()


def test_cogroup_flattens_to_inner_join(skewed):
    left, right = skewed
    grouped = cogroup(left, right, "key", "event", "value", "events", "values").collect()
    flat = Counter((e, g["key"], v) for g in grouped for e in g["events"] for v in g["values"])
    plain = bag(left.join(right.filter("value is not null"), "key"))
    assert flat == plain
    keys = {g["key"] for g in grouped}
    assert "only_right" in keys and "unmatched" in keys and None not in keys
    assert all(list(g["events"]) == sorted(g["events"]) for g in grouped)


def test_seeded_table_is_stable(spark):
    from reelflow.operators.sampling import seeded_table, split_by_key_hash
    a = seeded_table(spark, 1000, {"a": 10, "b": 27}, 3).collect()
    b = seeded_table(spark, 1000, {"a": 10, "b": 27}, 7).collect()
    assert a == b and all(0.0 <= r.a < 1.0 for r in a) and 0.4 < sum(r.a for r in a) / 1000 < 0.6
    parts = split_by_key_hash(seeded_table(spark, 2000, {"x": 1}), ["id"], (0.6, 0.4), 11)
    counts = {r.part: r["count"] for r in parts.groupBy("part").count().collect()}
    assert sum(counts.values()) == 2000 and abs(counts["train"] - 1200) < 4 * (0.24 * 2000) ** 0.5
