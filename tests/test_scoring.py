"""Cross-fitted probabilities: folds, ranking quality, independence of own labels, odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from reelflow.operators.classify import area_under_roc, cross_fitted_scores
from reelflow.plans import applicants


def test_held_out_scores_rank_applicants(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    table = applicants.applicants(spark, folder).select("app_id", F.coalesce("label", F.lit(0)).alias("label"))
    rows = applicants.applicant_scoring_job(spark, folder).join(table, "app_id").cache()
    n, labels, scores = rows.agg(F.count("score"), F.avg("label"), F.avg("score")).first()
    assert n == table.count() and scores == pytest.approx(labels, abs=0.03)
    assert area_under_roc(rows).first().auc >= 0.85
    sizes = [r["count"] for r in rows.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and all(abs(size - n / 5) <= 4 * (0.16 * n) ** 0.5 for size in sizes)


def scores(df):
    return {r.id: (r.fold, r.score) for r in cross_fitted_scores(df, "id", "label", ["x"], ["kind"]).collect()}


def test_own_fold_labels_change_no_score(spark):
    df = spark.range(300).selectExpr("id", "CASE WHEN id % 9 = 0 THEN double('NaN') WHEN id % 11 > 0 THEN id % 17 END AS x",
                                     "IF(id % 5 = 0, NULL, id % 3) AS kind", "IF(id % 17 > 8, 1, NULL) AS label")
    before = scores(df)
    fold = before[7][0]
    own = [i for i, (f, _) in before.items() if f == fold]
    after = scores(df.withColumn("label", F.when(F.col("id").isin(own), 1 - F.coalesce("label", F.lit(0))).otherwise(F.col("label"))))
    assert all(after[i] == (fold, pytest.approx(before[i][1], abs=1e-9)) for i in own)
    assert any(abs(after[i][1] - before[i][1]) > 1e-3 for i in before if i not in own)


def test_one_label_few_rows_and_no_keys(spark):
    schema = "id string, x double, kind string, label int"
    rows = lambda data: [tuple(r) for r in cross_fitted_scores(spark.createDataFrame(data, schema), "id", "label", ["x"], ["kind"]).collect()]
    assert rows([]) == []
    assert [r[2] for r in rows([("a", 1.0, None, 1)])] == [0.5]
    assert {r[2] for r in rows([(None, float(i), None, 0) for i in range(40)])} == {0.0}
    assert len({r[1] for r in rows([(None, float(i), None, i % 2) for i in range(40)])}) > 1
