"""Exact AUC, linear margins, the SVM and PageRank."""

import random

import pytest

from reelflow.operators.classify import area_under_roc, linear_margins, svm_margins, train_svm
from reelflow.operators.graph import pagerank


def test_auc_example(spark):
    df = spark.createDataFrame([(0.9, 1), (0.4, 1), (0.4, 0), (-0.2, 0)], "score double, label int")
    assert area_under_roc(df).first().auc == 0.875


def test_auc_matches_pair_count(spark):
    rng = random.Random(2)
    rows = [(float(rng.randint(0, 30)), rng.randint(0, 1)) for _ in range(400)]
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    got = area_under_roc(spark.createDataFrame(rows, "score double, label int")).first().auc
    assert got == pytest.approx(want, abs=1e-15)
    only_pos = spark.createDataFrame([(1.0, 1)], "score double, label int")
    assert area_under_roc(only_pos).first().auc is None


def test_linear_margins_drop_incomplete(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0, 1), ("b", None, 1.0, 0), ("c", float("nan"), 1.0, 1)],
                               "id string, x double, y double, label int")
    rows = linear_margins(df, {"x": 0.5, "y": -1.0}, ["id"]).collect()
    assert [(r.id, r.score, r.label) for r in rows] == [("a", -1.5, 1.0)]


def test_svm_separates(spark):
    from pyspark.ml.linalg import Vectors
    rng = random.Random(4)
    rows = []
    for _ in range(200):
        label = rng.randint(0, 1)
        rows.append((float(label), Vectors.dense([rng.gauss(2 * label - 1, 0.5), rng.gauss(0, 1)])))
    df = spark.createDataFrame(rows, ["label", "features"])
    model = train_svm(df, 10)
    assert area_under_roc(svm_margins(model, df)).first().auc > 0.95


def test_pagerank_rounds(spark):
    edges = spark.createDataFrame([("A", "D"), ("B", "A"), ("C", "A"), ("C", "B"), ("D", "A"), ("D", "C")],
                                  "src string, dst string")
    one = {r.node: r.rank for r in pagerank(edges, 1).collect()}
    assert one == {"A": 2.0, "B": 0.5, "C": 0.5, "D": 1.0}
    two = {r.node: r.rank for r in pagerank(edges, 2).collect()}
    assert two == {"A": 1.25, "B": 0.25, "C": 0.5, "D": 2.0}
    many = {r.node: r.rank for r in pagerank(edges, 60, checkpoint_every=7).collect()}
    assert many["A"] == pytest.approx(16 / 11, rel=1e-3) and sum(many.values()) == pytest.approx(4.0)


def test_pagerank_drops_pages_without_inflow(spark):
    edges = spark.createDataFrame([("A", "B"), ("A", "B"), ("B", "C"), ("A", "A")], "src string, dst string")
    one = {r.node: r.rank for r in pagerank(edges, 1).collect()}
    assert one == pytest.approx({"A": 1 / 3, "B": 2 / 3, "C": 1.0})
    two = {r.node: r.rank for r in pagerank(edges, 2).collect()}
    assert two == pytest.approx({"A": 1 / 9, "B": 2 / 9, "C": 2 / 3})


def test_pagerank_with_a_heavy_source_matches_plain_rounds(spark):
    # One page links to most pages; every page links back to it and to one neighbour.
    edges = [("hub", f"p{i}") for i in range(60)] + [(f"p{i}", "hub") for i in range(60)] + \
        [(f"p{i}", f"p{(i + 1) % 60}") for i in range(60)]
    df = spark.createDataFrame(edges, "src string, dst string")
    from reelflow.operators.graph import heavy_sources
    assert heavy_sources(df, 4) == ["hub"]
    ranks = {"hub": 1.0, **{f"p{i}": 1.0 for i in range(60)}}
    outdeg = {}
    for s, _ in edges:
        outdeg[s] = outdeg.get(s, 0) + 1
    for _ in range(12):
        new = {}
        for s, d in edges:
            if s in ranks:
                new[d] = new.get(d, 0.0) + ranks[s] / outdeg[s]
        ranks = new
    got = {r.node: r.rank for r in pagerank(df, 12, checkpoint_every=5, links_per_partition=40).collect()}
    assert got == pytest.approx(ranks)
