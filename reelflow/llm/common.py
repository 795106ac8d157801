"""Helpers the training-data operators share: stored intermediates, checked broadcasts, sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.session import work_path

# A lookup side is broadcast only when its measured rows stay under this size.
BROADCAST_BYTES = 8 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared working folder and read back.

    Cuts the lineage, fixes anything that depended on task order, and lets several later steps
    read the same rows without recomputing them.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_side(small: DataFrame, row_bytes: int = 64) -> DataFrame:
    """``small`` (a stored table) hinted for broadcast if its measured size allows, else unchanged.

    Size is rows times ``row_bytes`` plus the length of its text columns. A larger table is left to
    an ordinary shuffled join, whose hot keys adaptive execution can split as both sides are scans.
    """
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in small.dtypes if kind in ("string", "binary")]
    length = sum(texts, F.lit(row_bytes))
    size = small.agg(F.sum(length.cast("long"))).first()[0] or 0
    return F.broadcast(small) if size <= BROADCAST_BYTES else small


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``; only used to choose partition counts."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def task_count(spark: SparkSession) -> int:
    """Tasks for a shuffle whose cost is computation, not bytes."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
