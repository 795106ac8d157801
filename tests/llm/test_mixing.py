import math
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from reelflow.llm import mixing
from tests.llm.odd_texts import odd_documents


def test_sources_reach_their_target_shares(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "repeat('x', 9) AS text",
                                          "CASE WHEN id % 10 < 7 THEN 'big' WHEN id % 10 < 9 THEN 'mid' END AS source")
    mixed = mixing.mix_sources(docs, {"big": 0.2, "mid": 0.5})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sum(counts.values()) == pytest.approx(60_000, rel=0.03)
    assert [counts[s] / 60_000 for s in ("big", "mid", None)] == pytest.approx([0.2, 0.5, 0.3], rel=0.05)
    # Copies per document follow a Poisson distribution: its variance equals its mean.
    copies = mixed.filter("source = 'mid'").groupBy("doc_id").count()
    n, total, squares = copies.selectExpr("12000", "sum(count)", "sum(count * count)").first()
    assert squares / n - (total / n) ** 2 == pytest.approx(total / n, rel=0.1)


def test_same_copies_on_any_layout_and_odd_rows(spark):
    docs = odd_documents(spark).withColumn("copy", F.lit(9))
    rows = lambda df: Counter((r.doc_id, r.text, r.copy) for r in mixing.mix_sources(df).collect())
    assert rows(docs.repartition(1)) == rows(docs.repartition(7, "text"))
    assert mixing.mix_sources(docs).columns == ["doc_id", "text", "source", "n_chars", "copy"]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_thresholds_hold_for_large_and_zero_rates(spark):
    rates = spark.createDataFrame([("a", 0.0), ("b", 2.0), ("c", 2000.0)], "source string, rate double")
    rows = {r.source: r.thresholds for r in mixing.copy_thresholds(rates).collect()}
    assert rows["a"][0] == 1.0 and rows["b"][:2] == pytest.approx([0.1353353, 0.4060058])
    assert rows["c"][-1] == pytest.approx(1.0) and sum(t < 0.5 for t in rows["c"]) == pytest.approx(2000, abs=1)


def test_unmet_weights_keep_the_other_sources(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "'text' AS text", "'only' AS source")
    assert mixing.mix_sources(docs, {"absent": 1.0}).count() > 900


def test_copies_equal_a_plain_inversion(spark):
    rows = [(i, "word " * (i % 7), "ab"[i % 5 == 0]) for i in range(500)]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text) + 1
    power = sum(size ** 0.7 for size in sizes.values())
    want = {}
    for i, text, source in rows:
        rate = sizes[source] ** 0.7 / power * sum(sizes.values()) / sizes[source]
        point = 42
        for part in (struct.pack("<i", mixing.SEED), struct.pack("<q", i), text.encode()):
            point = xxhash.xxh64_intdigest(part, seed=point)
        copies, term = 0, math.exp(-rate)
        reached = term
        while reached <= (point >> 11) / 2**53:
            copies += 1
            term *= rate / copies
            reached += term
        want[i] = copies
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert Counter(r.doc_id for r in mixing.mix_sources(docs).collect()) == Counter(want)


def test_rows_without_an_id_are_spread(spark):
    docs = spark.range(4000).selectExpr("CAST(NULL AS LONG) AS doc_id", "CAST(id AS STRING) AS text", "'s' AS source")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, False)  # these few rows would otherwise end in one partition
    try:
        parts = mixing.mix_sources(docs).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(merging, True)
    assert max(r["count"] for r in parts) < 0.6 * sum(r["count"] for r in parts)
