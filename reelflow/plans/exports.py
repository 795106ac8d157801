"""Training-data exports of the applicants table: LibSVM text, TFRecord examples, and an SVM fit."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import classify
from reelflow.operators.sampling import train_test_split
from reelflow.plans.tables import table
from reelflow.session import work_path
from reelflow.sources.libsvm import read_libsvm, to_libsvm_lines
from reelflow.sources.text import write_text
from reelflow.sources.tfrecord import libsvm_to_examples, write_tfrecords

LABEL = "label"
FEATURES = ["age", "work", "house", "credit", "income", "debt_ratio"]


def libsvm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_libsvm_lines(table(spark, data_dir, "applicants"), LABEL, FEATURES)


def _write_lines(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    output_dir = output_dir or work_path(spark, "libsvm")
    write_text(libsvm_lines(spark, data_dir).select(F.col("line").alias("value")), output_dir)
    return output_dir


def libsvm_export_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes complete applicant rows as LibSVM lines (label first); returns the written lines."""
    path = _write_lines(spark, data_dir, output_dir)
    return spark.read.text(path).select(F.col("value").alias("line"))


def tfrecord_export_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Converts the LibSVM export to typed examples and writes them as TFRecord files."""
    examples = libsvm_to_examples(libsvm_lines(spark, data_dir))
    write_tfrecords(examples, output_dir or work_path(spark, "tfrecords"))
    return examples


def svm_training_job(spark: SparkSession, data_dir: str, seed: int = 11, iterations: int = 100,
                     work_dir: str | None = None) -> DataFrame:
    """(auc, n_train, n_test): a linear SVM fitted on 60% of the LibSVM export, scored on the rest."""
    path = _write_lines(spark, data_dir, work_dir)
    data = read_libsvm(spark, path, len(FEATURES))
    # Equal lines stay together; the split does not depend on how the files are read.
    keyed = data.withColumn("_values", vector_to_array("features"))
    train, test = (part.drop("_values") for part in train_test_split(keyed, (0.6, 0.4), seed, ["label", "_values"]))
    train = train.persist()
    model = classify.train_svm(train, iterations)
    auc = classify.area_under_roc(classify.svm_margins(model, test))
    counts = F.lit(train.count()).alias("n_train"), F.lit(test.count()).alias("n_test")
    train.unpersist()
    return auc.select("auc", *counts)
