"""LibSVM text: export of feature rows and reading back as labelled sparse vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_libsvm_lines(df: DataFrame, label: str, features: list[str], name: str = "line") -> DataFrame:
    """``label idx:value ...`` lines with indices 1..k in ``features`` order, zeros included.

    Rows with a null or NaN in the label or any feature are dropped. Numbers are written as
    doubles in Spark's text form (shortest round-trip digits, ``1.0``, ``1.0E-4``, ``1.0E7``).
    """
    cols = [label, *features]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    parts = [F.col(label).cast("double").cast("string")]
    parts += [F.concat(F.lit(f"{i}:"), F.col(c).cast("double").cast("string")) for i, c in enumerate(features, 1)]
    return df.filter(complete).select(F.concat_ws(" ", *parts).alias(name))


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """(label double, features vector) from LibSVM text files."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)
