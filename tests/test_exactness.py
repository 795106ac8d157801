"""Results that must not depend on rounding, the session's time zone, the core count or trailing text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelflow.functions.codecs import encoded_length, pack_text, unpack_text
from reelflow.functions.json import parse_whole
from reelflow.operators.features import discretize, fit_splits
from reelflow.operators.sampling import sample_rows
from reelflow.plans import exports
from reelflow.streaming.item_state import alive_items, start_expiry


@pytest.mark.parametrize(("text", "valid"), [
    ('{"a":1}', True), ("[1,2]", True), ("7", True), ('{"a":1} junk', False), ("1,2", False), ("[1] [2]", False),
    ("", False), ('1],"y":[2', False), ("{", False),
])
def test_json_must_be_the_whole_text(spark, text, valid):
    row = spark.createDataFrame([(text,)], "c string").select(parse_whole(F.col("c")).isNotNull()).first()
    assert row[0] == valid


def test_samples_do_not_depend_on_partitions(spark, scratch):
    spark.range(20_000).repartition(6).write.parquet(f"{scratch}/t")
    draw = lambda: sorted(r[0] for r in sample_rows(spark.read.parquet(f"{scratch}/t"), 0.1, 7).collect())
    first, size = draw(), spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
        assert draw() == first and 1700 < len(first) < 2300
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_split_points_are_fitted_on_all_rows(spark):
    table = spark.range(30_000).selectExpr("cast(pmod(hash(id), 5000) as double) as x", "'a' as t")
    binned, _ = discretize(table, 8)
    points = {r.threshold for r in fit_splits(table, ["x"], 8)[0].collect()}
    found = {r.x for r in binned.select("x").distinct().collect()}
    assert 2 < len(found) <= 9 and found <= points


def test_expiry_is_the_same_in_every_time_zone(spark, scratch):
    spark.sql("SELECT id AS seq, timestamp_micros(1790000000000000 + id * 3600000000) AS ts, cast(id % 50 AS string) AS "
              "update_key, 3 AS rating, 1 AS n FROM range(100)").write.parquet(f"{scratch}/updates")
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "Asia/Shanghai", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            out = f"{scratch}/{name.replace('/', '_')}"
            start_expiry(spark, f"{scratch}/updates", f"{out}/sink", f"{out}/state", dt.timedelta(hours=20)).awaitTermination()
            now = dt.datetime.fromtimestamp(1_790_000_000 + 99 * 3600)
            rows = alive_items(spark, f"{out}/sink", now, dt.timedelta(hours=20)).select("item", F.unix_micros("last_ts"))
            found.append(sorted(map(tuple, rows.collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(found[0]) == 21 and found[0] == found[1] == found[2]


def test_packing_in_another_character_set(spark):
    texts = spark.createDataFrame([("\u4efb\u52a1",), ("",), (None,), ("a \U0001f600",)], "c string")
    packed = texts.select("c", pack_text("c", "GB18030").alias("p"), encoded_length("c", "GB18030").alias("n"))
    rows = packed.select("c", unpack_text("p", "GB18030").alias("back"), "n").collect()
    assert all(r.c == r.back for r in rows) and [r.n for r in rows] == [4, 0, None, 6]


def test_svm_quality_and_split(spark, data_root):
    row = exports.svm_training_job(spark, f"{data_root}/sf0.01").first()
    total = exports.libsvm_lines(spark, f"{data_root}/sf0.01").count()
    assert row.auc >= 0.65 and row.n_train + row.n_test == total and 0.5 < row.n_train / total < 0.7
