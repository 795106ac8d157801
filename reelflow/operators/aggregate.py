"""Keyed counts, sums and distinct counts (partial aggregation absorbs key skew)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str | list[str], name: str = "n", sums: dict[str, str] | None = None) -> DataFrame:
    """Rows per key, plus ``sums`` {output: column} of each key's non-null values."""
    aggs = [F.count(F.lit(1)).alias(name)] + [F.sum(c).alias(out) for out, c in (sums or {}).items()]
    return df.groupBy(key).agg(*aggs)


def distinct_count_by_key(df: DataFrame, key: str | list[str], value: str, name: str = "n_distinct") -> DataFrame:
    """Exact number of distinct non-null values per key."""
    return df.groupBy(key).agg(F.countDistinct(value).alias(name))
