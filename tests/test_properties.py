"""Properties on random inputs: skew-resistant forms equal plain ones; results do not depend on
how the input is partitioned or sliced."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from reelflow.operators.classify import area_under_roc
from reelflow.operators.features import fit_splits
from reelflow.operators.scan import with_position

keys = st.one_of(st.none(), st.sampled_from(["hot", "a_b", "a-b", "x", "y", ""]))
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(values=st.lists(st.integers(-3, 12), min_size=5, max_size=200), slices=st.integers(1, 6))
def test_scans_do_not_depend_on_slicing(spark, values, slices):
    df = spark.createDataFrame([(float(v), v % 2) for v in values], "score double, label int")
    base_auc = area_under_roc(df).first().auc
    assert area_under_roc(df.repartition(slices)).first().auc == base_auc
    splits, _ = fit_splits(df.select(F.col("score").alias("x")), ["x"], 3)
    again, _ = fit_splits(df.select(F.col("score").alias("x")).repartition(slices), ["x"], 3)
    assert [r.threshold for r in splits.orderBy("idx").collect()] == [r.threshold for r in again.orderBy("idx").collect()]
    pos = with_position(df, ["score", "label"], "pos", slices).orderBy("pos").collect()
    assert [(r.score, r.label) for r in pos] == sorted((float(v), v % 2) for v in values)
