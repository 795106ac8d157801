"""Column jobs over whole tables and the keyed train/test split."""

from reelflow.operators.columns import (add_day_keys, filter_numeric, fingerprint_columns, hex_columns,
                                        pack_payloads, parse_log_times, protect_columns)
from reelflow.operators.sampling import train_test_split


def test_column_jobs_round_trip(spark):
    df = spark.createDataFrame([("a", "x1", bytearray(b"\x01")), ("b", None, bytearray(b""))],
                               "id string, text string, raw binary")
    assert [r.text for r in pack_payloads(pack_payloads(df, ["text"]), ["text"], unpack=True).collect()] == ["x1", None]
    assert [r.raw for r in hex_columns(hex_columns(df, ["raw"]), ["raw"], decode=True).collect()] == \
        [bytearray(b"\x01"), bytearray(b"")]
    key = "0123456789abcdef0123456789abcdef"  # made-up key for the test
    back = protect_columns(protect_columns(df, ["id"], key, True), ["id"], key, decrypt_values=True)
    assert [r.id for r in back.collect()] == ["a", "b"]
    assert fingerprint_columns(df, ["id"]).first().id == "cc175b9c0f1b6a831c399e269772661"
    assert fingerprint_columns(df, ["id"]).columns == df.columns


def test_numeric_filter_and_times(spark):
    df = spark.createDataFrame([("1", "２", "[11/May/2015:03:51:37 +0800]"), ("1.5", "2", "-"), (None, "3", None)],
                               "a string, b string, t string")
    assert [r.a for r in filter_numeric(df, ["a", "b"]).collect()] == ["1"]
    out = add_day_keys(parse_log_times(df, "t"), "event_ts", 1, "2026-01-01").collect()
    assert [(r.day_dash, r.day_slash) for r in out] == [("2015-05-11", "2015/05/11"), ("2026-01-02", "2026/01/02"),
                                                        ("2026-01-02", "2026/01/02")]


def test_train_test_split_keyed_and_random(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    for parts in (train_test_split(df, (0.6, 0.4), 11, ["k"]), train_test_split(df, (0.6, 0.4), 11)):
        ids = [set(r.k for r in p.collect()) for p in parts]
        assert not (ids[0] & ids[1]) and len(ids[0] | ids[1]) == 2000 and 1100 < len(ids[0]) < 1300
