from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.llm import hard_negatives as hn

ROWS = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, every):
    usable = [(i, np.floor(256 * np.array(v, np.float64)).astype(np.int64), label) for i, v, label, _ in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max((len(v) for _, v, _ in usable), default=0)
    usable = [(i, np.pad(v, (0, width - len(v))), label) for i, v, label in usable]
    result = Counter()
    for at, (anchor, q, label) in enumerate(usable):
        if anchor % every:
            continue
        scored = sorted((-int(q @ v), i, other) for k, (i, v, other) in enumerate(usable) if k != at)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            for rank, (other, negative, _) in enumerate(fit, 1):
                result[anchor, positive, rank, negative, -score, -other] += 1
    return result


def mined(spark, rows, every):
    vectors = spark.createDataFrame(rows, ROWS)
    return Counter(map(tuple, hn.hard_negatives(vectors, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("bucket_rows", [hn.BUCKET_ROWS, 50])
def test_negatives_equal_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(hn, "BUCKET_ROWS", bucket_rows)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 16))
    label = rng.integers(0, 4, 900)
    vectors = (centres[label] + 0.8 * rng.normal(size=(900, 16))) * rng.uniform(0.01, 3, (900, 1))
    wrong = np.where(rng.random(900) < 0.2, (label + 1) % 4, label)
    rows = [(i, v, int(k), None) for i, (v, k) in enumerate(zip(vectors.astype(np.float32).tolist(), wrong))]
    rows += [(1000 + i, rows[50][1], k, "copy") for i, k in enumerate([0, 1, 2, 3] * 10)]  # ties
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [float("inf"), 1.0], [1.0], [2.0] * 20, [1e5] * 16]
    rows += [(2000 + 10 * i, v, i % 2, "odd") for i, v in enumerate(odd)] + [(50, rows[50][1], None, "x"), (None, [1.0], 1, "x")]
    rows += [rows[100], rows[100]]
    got, expected = mined(spark, rows, 10), brute_force(rows, 10)
    assert got == expected and len(got) > 500


def test_ranges_leave_out_rows_but_none_that_reach(spark):
    rng = np.random.default_rng(3)
    units = hn.directions(rng.normal(size=(2000, 8)))
    lists = np.argsort(units, axis=0).T
    for direction in units[:20]:
        near = hn.feasible_rows(direction, 0.8, units, lists)
        assert set(np.flatnonzero(units @ direction >= 0.8)) <= set(near.tolist()) and len(near) < 1000


def test_small_tables(spark):
    assert mined(spark, [], 1) == Counter()
    assert mined(spark, [(0, [1.0], 1, None)], 1) == Counter()
    assert mined(spark, [(0, [1.0], 1, None), (1, [1.0], 1, None), (2, [0.75], 0, None)], 5) == {(0, 1, 1, 2, 65536, 49152): 1}
