"""Linear classification: SVM training, raw margins, cross-fitted probabilities, exact area under the ROC curve."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.operators.scan import range_slices, running_aggregates
from reelflow.session import work_path


def train_svm(train: DataFrame, iterations: int = 100, reg: float = 0.01, features: str = "features",
              label: str = "label"):
    """A linear SVM (hinge loss, L2 penalty ``reg``, no intercept, unstandardised features)."""
    svm = LinearSVC(featuresCol=features, labelCol=label, maxIter=iterations, regParam=reg,
                    fitIntercept=False, standardization=False)
    return svm.fit(train)


def svm_margins(model, df: DataFrame, label: str = "label") -> DataFrame:
    """(score, label): the raw margin w.x of each row, no threshold."""
    scored = model.transform(df)
    return scored.select(vector_to_array("rawPrediction")[1].alias("score"), F.col(label).cast("double").alias("label"))


def linear_margins(df: DataFrame, weights: dict[str, float], keep: list[str], label: str = "label") -> DataFrame:
    """``keep`` columns, score = sum of weight * value (left to right) and the label as a double.

    Rows with a null or NaN in the label or any weighted column are dropped.
    """
    cols = list(weights)
    complete = F.lit(True)
    for c in [*cols, label]:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    score = None
    for c in cols:
        term = F.col(c).cast("double") * F.lit(float(weights[c]))
        score = term if score is None else score + term
    return df.filter(complete).select(*keep, score.alias("score"), F.col(label).cast("double").alias("label"))


def cross_fitted_scores(df: DataFrame, key: str, label: str, numeric: list[str], categories: list[str], folds: int = 5,
                        seed: int = 11, n_hashed: int = 1024) -> DataFrame:
    """(key, fold, score): each row's probability of label 1 by a logistic model that never saw its fold.

    A row's fold follows from its key and the seed, or from its features if it has no key. Labels other than 1
    count as 0. A missing number (null or NaN) is replaced by the mean of the folds that the model learns from and
    marked as missing; ``categories`` are hashed into ``n_hashed`` columns. Where the other folds hold one kind of label
    only, the score is that label, and 0.5 where they hold no rows.
    """
    spark = df.sparkSession
    inputs = [*numeric, *categories]
    fold = F.pmod(F.xxhash64(F.lit(seed), key, F.when(F.col(key).isNull(), F.struct(*inputs))), F.lit(folds)).cast("int")
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    path = work_path(spark, "folds")
    df.select(F.col(key).alias("key"), fold.alias("fold"), F.coalesce((F.col(label) == 1).cast("double"), F.lit(0.0)).alias("label"),
              *(number(c).alias(f"n{i}") for i, c in enumerate(numeric)),
              *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"c{i}") for i, c in enumerate(categories))
              ).write.partitionBy("fold").parquet(path)
    numbers, texts = [f"n{i}" for i in range(len(numeric))], [f"c{i}" for i in range(len(categories))]
    schema = ", ".join(["key " + dict(df.dtypes)[key], "label double", *(f"{c} double" for c in numbers),
                        *(f"{c} string" for c in texts), "fold int"])
    rows = spark.read.schema(schema).parquet(path)
    sums = rows.groupBy("fold").agg(F.count("label").alias("n"), F.sum("label").alias("ones"), *(
        f(c).alias(f"{f.__name__}_{c}") for c in numbers for f in (F.sum, F.count))).collect()

    def scored(k: int) -> DataFrame:
        total = lambda name: sum(r[name] or 0 for r in sums if r["fold"] != k)
        own, n, ones = rows.filter(F.col("fold") == k), total("n"), total("ones")
        if ones in (0, n):
            return own.select("key", "fold", F.lit(ones / n if n else 0.5).alias("score"))
        filled = rows.withColumns({f"{c}_missing": F.col(c).isNull().cast("double") for c in numbers}).withColumns(
            {c: F.coalesce(c, F.lit(total(f"sum_{c}") / max(1, total(f"count_{c}")))) for c in numbers})
        hashed = FeatureHasher(inputCols=texts, outputCol="hashed", numFeatures=n_hashed).transform(filled)
        features = VectorAssembler(inputCols=[*numbers, *(f"{c}_missing" for c in numbers), "hashed"],
                                   outputCol="features").transform(hashed)
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(features.filter(F.col("fold") != k))
        return model.transform(features.filter(F.col("fold") == k)).select(
            "key", "fold", vector_to_array("probability")[1].alias("score"))

    return reduce(DataFrame.union, map(scored, range(folds))).withColumnRenamed("key", key)


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row (auc): the exact area under the ROC curve, tied scores counting half.

    auc = (#pairs (p, q) with score(p) > score(q) + half the tied pairs) / (P * Q), null when P or Q
    is 0. Rows are first reduced to one row per distinct score; the count of negatives below each
    score is a distributed ordered scan, and the numerator is an exact integer.
    """
    per_score = scored.groupBy(score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("double").alias("neg"))
    ranged = range_slices(per_score, [score])
    below = running_aggregates(ranged, [], [("neg", "sum", False, "neg_below")])
    twice = (F.col("pos") * F.col("neg_below") * 2 + F.col("pos") * F.col("neg")).cast("bigint")
    totals = below.agg(F.sum(twice).alias("u2"), F.sum("pos").cast("bigint").alias("p"),
                       F.sum("neg").cast("bigint").alias("q"))
    return totals.select(F.when((F.col("p") > 0) & (F.col("q") > 0),
                                F.col("u2") / (F.col("p") * F.col("q") * 2)).alias("auc"))
