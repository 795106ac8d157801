"""Ordering, ranges, keyed counts and JSON records on small literal tables."""

from pyspark.sql import functions as F

from reelflow.functions.json import json_to_rows
from reelflow.operators.aggregate import count_by_key, distinct_count_by_key
from reelflow.operators.relational import derive_columns, distinct_rows, left_join_default, union_all


def test_keyed_counts(spark):
    df = spark.createDataFrame([(k,) for k in [1, 2, 4, 3, 5, 6, 7, 1, 2]], "key int")
    assert {r.key: r.n for r in count_by_key(df, "key").collect()} == {1: 2, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1}
    names = spark.createDataFrame([("anna",), ("tom",), ("lena",), ("tina",), ("tom",)], "name string")
    initials = names.withColumn("initial", F.substring("name", 1, 1))
    assert {r.initial: r.n_distinct for r in distinct_count_by_key(initials, "initial", "name").collect()} == \
        {"a": 1, "l": 1, "t": 2}


def test_small_relational_helpers(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, v string")
    assert union_all(a, a).count() == 4 and distinct_rows(a).count() == 1
    right = spark.createDataFrame([(1, None), (1, "k")], "id int, w string")
    left = spark.createDataFrame([(1,), (2,)], "id int")
    got = sorted((r.id, r.w) for r in left_join_default(left, right, "id", "w", "none").collect())
    assert got == [(1, "k"), (1, "none"), (2, "none")]
    flag = derive_columns(spark.createDataFrame([(0.7,), (None,)], "x double"), {"f": "CASE WHEN x > 0.5 THEN 1 ELSE 0 END"})
    assert [r.f for r in flag.collect()] == [1, 0]


def test_json_to_rows(spark):
    df = spark.createDataFrame([("a", '{"n": 1, "s": "x"}'), ("b", ""), ("c", "{bad"), ("d", None)], "id string, j string")
    got = [(r.id, r.n, r.s) for r in json_to_rows(df, "j", "n int, s string", ["id"]).collect()]
    assert got == [("a", 1, "x")]
