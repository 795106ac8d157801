"""Column functions: times, fingerprints, hex, packing, encryption, JSON, log audit, cells."""

import base64
import datetime as dt
import gzip
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelflow.functions.codecs import decrypt, encrypt, fingerprint, from_hex, pack_text, to_hex, unpack_text
from reelflow.functions.json import explode_json_events, json_object_fields, rows_to_json
from reelflow.functions.times import day_keys, parse_log_time
from reelflow.operators.logs import audit_logs
from reelflow.sources.cells import scan_cell_range, sum_numeric_cells


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_parse_log_time_and_day_keys(spark):
    df = one_col(spark, ["[11/May/2015:03:51:37 +0800]", "-", None, "11/May/2015:03:51:37 +0800",
                         "[01/Oct/2026:00:10:00 +0000]"])
    ts = [r.t for r in df.select(parse_log_time("c").alias("t")).collect()]
    assert ts[0] == dt.datetime(2015, 5, 10, 19, 51, 37) and ts[1:4] == [None, None, None]
    dash, slash = day_keys(parse_log_time("c"), -1, "2026-12-31")
    keys = [(r.d, r.s) for r in df.select(dash.alias("d"), slash.alias("s")).collect()]
    assert keys[0] == ("2015-05-09", "2015/05/09") and keys[1] == ("2026-12-30", "2026/12/30")
    assert keys[4] == ("2026-09-30", "2026/09/30")


def test_fingerprints(spark):
    rows = one_col(spark, ["1111111", "a"]).select(fingerprint("c").alias("d"), fingerprint("c", True).alias("p"))
    got = [(r.d, r.p) for r in rows.collect()]
    assert got[0][0] == "7fa8282ad93047a4d6fe6111c93b308a"
    assert got[1] == ("cc175b9c0f1b6a831c399e269772661", "0cc175b9c0f1b6a831c399e269772661")


def test_hex_round_trip_and_decoding(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\xff12"),), (bytearray(b""),)], "b binary")
    hexed = [r.h for r in df.select(to_hex("b").alias("h")).collect()]
    assert hexed == ["00ff3132", ""]
    decoded = [r.b for r in one_col(spark, ["0aff", "abc", "zz", "", " 0AFF "]).select(from_hex("c").alias("b")).collect()]
    assert decoded == [bytearray(b"\n\xff"), None, None, bytearray(b""), bytearray(b"\n\xff")]


def test_pack_round_trip(spark):
    texts = ["ERROR 错误 ｅｒｒｏｒ\nline two", "", None, "x" * 5000]
    df = one_col(spark, texts).select("c", pack_text("c").alias("p"))
    rows = df.select("c", "p", unpack_text("p").alias("u")).collect()
    for r in rows:
        assert r.u == r.c
        if r.c:
            assert "\n" not in r.p and gzip.decompress(base64.b64decode(r.p)).decode("utf-8") == r.c
    assert rows[1].p == "" and rows[2].p is None


def test_encryption_laws(spark):
    key = "0123456789abcdef"  # made-up key for the test
    df = one_col(spark, ["u1", "u1", "u2", ""])
    rnd = [r.t for r in df.select(encrypt("c", key).alias("t")).collect()]
    det = [r.t for r in df.select(encrypt("c", key, True).alias("t")).collect()]
    assert rnd[0] != rnd[1] and det[0] == det[1] and det[0] != det[2]
    back = df.select(encrypt("c", key, True).alias("t")).select(decrypt("t", key).alias("v"))
    assert [r.v for r in back.collect()] == ["u1", "u1", "u2", ""]
    wrong = df.select(encrypt("c", key).alias("t")).select(decrypt("t", "fedcba9876543210").alias("v"))
    assert [r.v for r in wrong.collect()] == [None] * 4


def test_explode_json_events(spark):
    df = spark.createDataFrame([
        ("e1", '[{"k":"q1","v":1},{"v":1.0,"k":"q1"},{"k": "q1", "v": 1e0},{"k":"q2"}, 3, "x"]'),
        ("e2", '{"k":"q1","v":1}'), ("e3", "[1"), ("e4", None), ("e1", '[{"k":"q1","v":2}]')],
        "id string, props string")
    got = sorted((r.id, r.k, r.v) for r in explode_json_events(df, "props", ["id"]).collect())
    assert got == [("e1", "q1", 1.0), ("e1", "q1", 2.0), ("e1", "q2", None)]


def test_equal_json_objects_give_one_row(spark):
    df = spark.createDataFrame([
        ("a", '[{"k":1e0,"v":2},{"v":2.0,"k":1}]'), ("b", '[{"x":9007199254740993},{"x":9007199254740992}]'),
        ("c", '[{"k":"1","v":0},{"k":1,"v":0},{"k":1,"v":1e-30},{"k":1,"v":-0.5},{"k":1,"v":-5e-1}]')], "id string, props string")
    counts = Counter(r.id for r in explode_json_events(df, "props", ["id"]).collect())
    assert counts == {"a": 1, "b": 2, "c": 4}


def test_json_objects_and_records(spark):
    df = spark.createDataFrame([("a", '{"os":"ios","ver":7.7}'), ("b", '{"os":'), ("c", ""), ("d", None),
                                ("e", '["os"]')], "id string, j string")
    got = [(r.id, r.os, r.ver, r.net) for r in json_object_fields(df, "j", ["id"], ["os", "ver", "net"]).collect()]
    assert got == [("a", "ios", "7.7", None)]
    rec = rows_to_json(spark.createDataFrame([("d", 'v"1', None)], "a string, b string, c string"), ["a", "b", "c"])
    assert rec.first().json == '{"a":"d","b":"v\\"1","c":null}'


def test_audit_logs(spark):
    files = spark.createDataFrame([("f1", "ok"), ("f2", "java.net.BindException"), ("f3", "bindexception"),
                                   ("f4", "an error"), ("f5", ""), ("f6", "BindExceptionException")],
                                  "path string, content string")
    got = {r.path: r.report for r in audit_logs(files).collect()}
    assert got == {"f3": "f3:\nbindexception", "f4": "f4:\nan error", "f6": "f6:\nBindExceptionException"}


def test_cell_range_and_sum(spark):
    cells = spark.createDataFrame(
        [("a", "count", "sum", bytearray(b"5")), ("b", "count", "sum", bytearray(b"x")),
         ("c", "count", "sum", bytearray(b"7")), ("c", "count", "sum", bytearray(b"7")),
         ("c", "count", "max", bytearray(b"100")), ("c2", "count", "sum", "٤٥".encode("utf-8")),
         ("c3", "count", "sum", bytearray(b"\xff1")), ("c4", "count", "sum", bytearray(b"1\n")),
         ("d", "count", "sum", bytearray(b"9"))],
        "row_key string, family string, qualifier string, cell_value binary")
    scan = scan_cell_range(cells, "a", "d", "count", "sum")
    assert scan.count() == 7
    total = sum_numeric_cells(scan).first()
    assert (total.total, total.cells) == (5 + 7 + 7 + 45, 4)
    assert tuple(sum_numeric_cells(scan_cell_range(cells, "x", "y", "count", "sum")).first()) == (0, 0)


def test_day_keys_use_the_utc_date_in_any_session_zone(spark):
    df = one_col(spark, ["[01/Oct/2026:07:30:00 +0800]", "[01/Oct/2026:23:30:00 -0300]"])
    dash, _ = day_keys(parse_log_time("c"), 0, "2026-01-01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Shanghai", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r.d for r in df.select(dash.alias("d")).collect()] == ["2026-09-30", "2026-10-02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_encryption_key_stays_out_of_plans(spark, capsys):
    key = "made-up-test-key"
    encrypt_ids = spark.range(3).select(encrypt(F.col("id").cast("string"), key, True).alias("t"))
    encrypt_ids.select(decrypt("t", key).alias("v")).explain("extended")
    assert "aes" in capsys.readouterr().out.lower()
    encrypt_ids.select(decrypt("t", key).alias("v")).explain("extended")
    assert key not in capsys.readouterr().out
