"""Seeded sampling and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    ``df`` reads Parquet files. A row's draw is a seeded hash of its file and place in it, so the same files
    give the same rows on any number of cores, and repeated rows are separate draws.
    """
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    draw = F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.filter(draw < fraction)


def unit_hash(key_cols: list[str], seed: int):
    """A uniform number in [0, 1) from a seeded 64-bit hash of the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def split_by_key_hash(df: DataFrame, key_cols: list[str], weights: tuple[float, ...] = (0.6, 0.4), seed: int = 11,
                      names: tuple[str, ...] = ("train", "test"), name: str = "part") -> DataFrame:
    """Assigns each row to one part by a seeded hash of a unique key: disjoint, complete, stable.

    Unlike ``randomSplit`` the assignment does not depend on partitioning or task retries.
    """
    total = float(sum(weights))
    u = unit_hash(key_cols, seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    part = F.lit(names[-1])
    for bound, label in reversed(list(zip(bounds, names))):
        part = F.when(u < F.lit(bound), F.lit(label)).otherwise(part)
    return df.withColumn(name, part)


def random_split(df: DataFrame, weights: tuple[float, ...] = (0.6, 0.4), seed: int = 11) -> list[DataFrame]:
    """Disjoint random split covering the input (Spark's ``randomSplit``)."""
    return df.randomSplit(list(weights), seed)


def seeded_table(spark, n: int, columns: dict[str, int], num_partitions: int | None = None) -> DataFrame:
    """An id range 0..n-1 with one uniform [0, 1) column per (name, seed), e.g. for demo feature tables.

    Values come from a hash of (seed, id), so they do not depend on partitioning or task retries.
    """
    base = spark.range(0, n, 1, num_partitions)
    return base.select("id", *[unit_hash(["id"], seed).alias(name) for name, seed in columns.items()])


def train_test_split(df: DataFrame, weights: tuple[float, ...] = (0.6, 0.4), seed: int = 11,
                     key_cols: list[str] | None = None) -> list[DataFrame]:
    """Disjoint parts covering the input, one per weight.

    With ``key_cols`` (a unique key) each row's part comes from a seeded hash of its key, so the
    split does not depend on partitioning; otherwise Spark's ``randomSplit`` is used.
    """
    if not key_cols:
        return random_split(df, weights, seed)
    names = tuple(f"part{i}" for i in range(len(weights)))
    tagged = split_by_key_hash(df, key_cols, weights, seed, names, "_part")
    return [tagged.filter(F.col("_part") == n).drop("_part") for n in names]
