"""Readers and writers: delimited text, day folders, LibSVM and TFRecord."""

import io
import os

import pytest
from pyspark.sql import functions as F

from reelflow.sources.libsvm import read_libsvm, to_libsvm_lines
from reelflow.sources.text import day_folder, read_daily_parquet, read_delimited, write_delimited
from reelflow.sources.tfrecord import (crc32c, frames, libsvm_to_examples, masked_crcs, read_records, read_tfrecords,
                                       write_tfrecords)


def test_delimited_round_trip(spark, scratch):
    df = spark.createDataFrame([("2026-10-01", "v1", "5"), ("2026-10-02", "v2", None), ("d", "", "x")],
                               "a string, b string, c string")
    write_delimited(df, f"{scratch}/lines")
    back = read_delimited(spark, f"{scratch}/lines", [("a", 0), ("b", 1), ("c", 2)])
    assert sorted(tuple(r) for r in back.collect()) == [("2026-10-01", "v1", "5"), ("2026-10-02", "v2", ""),
                                                         ("d", "", "x")]


def test_daily_folder_read(spark, scratch):
    assert day_folder("/logs", "2026-10-02", -1, "slash") == "/logs/2026/10/01"
    for day in ("2026-10-01", "2026-10-02"):
        spark.createDataFrame([(day, 1)], "d string, n int").write.parquet(f"{scratch}/{day}")
    got = read_daily_parquet(spark, scratch, "2026-10-02").collect()
    assert [r.d for r in got] == ["2026-10-01"]


def test_libsvm_lines_and_reader(spark, scratch):
    df = spark.createDataFrame([(0, 1, 17816.27, 0.0001), (1, 0, 1e7, 0.3094), (1, None, 1.0, 1.0)],
                               "label int, a int, b double, c double")
    lines = [r.line for r in to_libsvm_lines(df, "label", ["a", "b", "c"]).collect()]
    assert lines == ["0.0 1:1.0 2:17816.27 3:1.0E-4", "1.0 1:0.0 2:1.0E7 3:0.3094"]
    to_libsvm_lines(df, "label", ["a", "b", "c"]).select(F.col("line").alias("value")).write.text(f"{scratch}/svm")
    back = read_libsvm(spark, f"{scratch}/svm", 3).orderBy("label").collect()
    assert [r.label for r in back] == [0.0, 1.0] and back[0].features.toArray().tolist() == [1.0, 17816.27, 0.0001]


def test_examples_and_tfrecord_round_trip(spark, scratch):
    assert crc32c(b"123456789") == 0xE3069283
    lines = spark.createDataFrame([("1 3:7 5:0.5 9:-3",), ("0.0 2:1 2:0.5 4:3",), ("bad 1:1",), ("1.5 1:1",)],
                                  "line string")
    ex = libsvm_to_examples(lines)
    got = sorted((r.label, dict(r.ints), dict(r.floats)) for r in ex.collect())
    assert got == [(0, {"4": 3}, {"2": 0.5}), (1, {"3": 7}, {"5": 0.5, "9": -3.0})]
    n = write_tfrecords(ex.repartition(3), f"{scratch}/tf")
    files = sorted(os.listdir(f"{scratch}/tf"))
    assert n == 2 and all(f.endswith(".tfrecord") for f in files) and not any(f.startswith("_") for f in files)
    back = sorted((r.label, dict(r.ints), dict(r.floats)) for r in read_tfrecords(spark, f"{scratch}/tf").collect())
    assert back == got


def test_tfrecords_on_a_path_with_a_scheme_by_folder(spark, scratch):
    rows = spark.createDataFrame([(i % 2, {"n": i}, {"x": 0.5}, f"2026-10-0{i % 3 + 1}") for i in range(200)],
                                 "label bigint, ints map<string,bigint>, floats map<string,float>, day string")
    assert write_tfrecords(rows, f"file://{scratch}/days", by="day") == 200
    assert sorted(os.listdir(f"{scratch}/days")) == ["day=2026-10-01", "day=2026-10-02", "day=2026-10-03"]
    assert sorted(r.ints["n"] for r in read_tfrecords(spark, f"file:{scratch}/days").collect()) == list(range(200))
    one_day = read_tfrecords(spark, f"{scratch}/days/day=2026-10-02").collect()
    assert sorted(r.ints["n"] for r in one_day) == list(range(1, 200, 3))
    assert write_tfrecords(rows.limit(0), f"{scratch}/none") == 0 and read_tfrecords(spark, f"{scratch}/none").count() == 0


def test_checksums_of_many_texts_equal_those_of_each():
    texts = [bytes([i % 251]) * (i * 7 % 90) for i in range(300)] + [b"x" * 5000]
    for text, got in zip(texts, masked_crcs(texts).tolist()):
        crc = crc32c(text)
        assert got == (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF
    damaged = bytearray(frames(texts))
    assert list(read_records(io.BytesIO(bytes(damaged)), "made-up")) == texts
    damaged[-100] ^= 1  # deliberately damaged for the test
    with pytest.raises(ValueError, match="checksum"):
        list(read_records(io.BytesIO(bytes(damaged)), "made-up"))
