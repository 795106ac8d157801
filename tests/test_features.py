"""Feature preparation: split points against the sequential rule, caps against Murmur3, correlation."""

import math
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.operators import features


def sequential_splits(values, max_bins):
    """The greedy equal-frequency walk, step by step, in exact arithmetic."""
    from fractions import Fraction
    distinct = sorted(set(values))
    if len(distinct) <= max_bins:
        return distinct
    counts = [values.count(v) for v in distinct]
    cum = np.cumsum(counts).tolist()
    n = len(values)
    stride = Fraction(n, max_bins + 1)
    target = stride
    out = []
    for i in range(1, len(distinct)):
        if abs(cum[i - 1] - target) < abs(cum[i] - target):
            out.append((distinct[i - 1] + distinct[i]) / 2)
            target += stride
    return out


def fitted(spark, values, max_bins, col="x"):
    df = spark.createDataFrame([(float(v),) for v in values], f"{col} double")
    splits, unbinned = features.fit_splits(df, [col], max_bins)
    return [r.threshold for r in splits.orderBy("idx").collect()], unbinned


def test_split_examples(spark):
    assert fitted(spark, list(range(1, 11)), 3)[0] == [3.5, 5.5, 8.5]
    assert fitted(spark, [1, 2, 3, 4] + [5] * 96, 3)[0] == [4.5]
    points, unbinned = fitted(spark, [1, 2, 3], 3)
    assert points == [1.0, 2.0, 3.0] and unbinned == ["x"]


def test_splits_match_the_sequential_walk(spark):
    rng = random.Random(5)
    for trial in range(6):
        values = [rng.choice([rng.randint(0, 40), rng.randint(0, 5)]) for _ in range(rng.randint(50, 400))]
        b = rng.choice([2, 3, 5, 8, 13])
        assert fitted(spark, values, b)[0] == [float(x) for x in sequential_splits(values, b)], (trial, b)


def test_apply_splits_examples(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)] + [(3.5,), (None,), (float("nan"),), (100.0,)],
                               "x double")
    splits, unbinned = features.fit_splits(df.filter("x <= 10 and x != 3.5"), ["x"], 3)
    out = features.apply_splits(df, splits, unbinned).collect()
    got = [r.x for r in out]
    assert got[:10] == [3.5, 3.5, 3.5, 5.5, 5.5, 8.5, 8.5, 8.5, 8.5, 8.5]
    assert got[10] == 5.5 and got[11] is None and math.isnan(got[12]) and got[13] == 8.5


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Spark's Murmur3 x86_32 over bytes (tail bytes mixed one at a time), as a signed int."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF

    def mix_k(k):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * c2) & 0xFFFFFFFF

    def mix_h(h, k):
        h ^= mix_k(k)
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        return (h * 5 + 0xE6546B64) & 0xFFFFFFFF

    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h = mix_h(h, struct.unpack("<I", data[i:i + 4])[0])
    for b in data[aligned:]:
        signed = b - 256 if b > 127 else b
        h = mix_h(h, signed & 0xFFFFFFFF)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_cap_categories_hashes_only_wide_columns(spark):
    rows = [(f"id{i}", f"city{i % 3}") for i in range(30)] + [(None, "city0")]
    df = spark.createDataFrame(rows, "id string, city string")
    out, over = features.cap_categories(df, limit=10)
    assert over == ["id"]
    for (orig, _), row in zip(rows, out.collect()):
        if orig is None:
            assert row.id == str(42 % 10)  # Spark hashes null to the seed, 42
        else:
            h = murmur3_32(orig.encode("utf-8"))
            assert row.id == str(abs(int(math.fmod(h, 10))))
    assert sorted({r.city for r in out.collect()}) == ["city0", "city1", "city2"]


def test_correlation_matrix(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=50)
    b = a * 2 + rng.normal(size=50)
    rows = [(float(x), float(y), 1.0) for x, y in zip(a, b)] + [(None, 1.0, 1.0), (float("nan"), 2.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = {r.feature: r for r in features.correlation_matrix(df, ["a", "b", "c"]).collect()}
    want = float(np.corrcoef(a, b)[0, 1])
    assert out["a"].b == pytest.approx(want, rel=1e-12) and out["b"].a == out["a"].b
    assert out["a"].a == 1.0 and out["c"].c is None and out["a"].c is None


def test_discretize_validates_bins(spark):
    df = spark.createDataFrame([(f"k{i}", float(i)) for i in range(20)], "k string, v double")
    with pytest.raises(ValueError):
        features.discretize(df, 100_001)
    with pytest.raises(ValueError):
        features.discretize(df, 10)
    out, cats = features.discretize(df, 20, limit=50, fraction=1.0)
    assert out.columns == ["k", "v"] and cats.count() == 20
    assert [r.v for r in out.orderBy("v").collect()] == [float(i) for i in range(20)]


def test_cast_and_drop_incomplete(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("b", None, 1.0), ("c", 3, float("nan"))], "s string, i int, d double")
    assert [f.dataType.simpleString() for f in features.cast_features(df).schema.fields] == ["string", "double", "double"]
    assert [r.s for r in features.drop_incomplete(df).collect()] == ["a"]
    prof = {(r.column_name, r.value): r.n_distinct for r in features.profile_categories(df).collect()}
    assert prof == {("s", "a"): 3, ("s", "b"): 3, ("s", "c"): 3}
