"""Plain relational operators: joins with bag semantics, cogroup, lookups and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.operators.skew import heavy_keys, hot_key_join

# Broadcast a lookup side only below this many keys; larger sides take a shuffled join.
DEFAULT_BROADCAST_ROWS = 2_000_000


def inner_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Every matching pair of rows; null keys never match. Spark chooses the strategy by size."""
    return left.join(right, on, "inner")


def left_join_default(left: DataFrame, right: DataFrame, on: str | list[str], value: str, default) -> DataFrame:
    """Every left row, one output row per match; ``value`` is ``default`` on a miss or a null value."""
    joined = left.join(right, on, "left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str | None = None, right_name: str | None = None) -> DataFrame:
    """One row per non-null key on either side with both sides' values as sorted lists.

    A side with no rows for the key gives an empty list; null values are left out. Flattening
    both lists pairwise gives the inner join of the two inputs on ``key``.
    """
    left_name = left_name or f"{left_value}s"
    right_name = right_name or f"{right_value}s"
    ltype = left.schema[left_value].dataType
    rtype = right.schema[right_value].dataType
    lefts = left.filter(F.col(key).isNotNull()).select(
        key, F.col(left_value).alias("_l"), F.lit(None).cast(rtype).alias("_r"))
    rights = right.filter(F.col(key).isNotNull()).select(
        key, F.lit(None).cast(ltype).alias("_l"), F.col(right_value).alias("_r"))
    tagged = lefts.unionByName(rights)
    return tagged.groupBy(key).agg(
        F.sort_array(F.collect_list("_l")).alias(left_name),
        F.sort_array(F.collect_list("_r")).alias(right_name))


def one_value_per_key(dim: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key: the largest non-null value (null when all are null)."""
    return dim.groupBy(key).agg(F.max(value).alias(value))


def broadcast_lookup(fact: DataFrame, dim: DataFrame, key: str, value: str,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Fact rows whose key exists in ``dim``, with that key's single lookup value.

    The lookup side is reduced to one value per key and counted first; it is broadcast only when
    it has at most ``max_broadcast_rows`` keys, otherwise the join shuffles both sides and spreads the hot keys.
    """
    lookup = one_value_per_key(dim, key, value)
    if lookup.count() <= max_broadcast_rows:
        return fact.join(F.broadcast(lookup), key, "inner")
    return hot_key_join(fact, lookup, key, heavy_keys(fact, key))


def derive_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Adds SQL-expression columns, e.g. ``{"flag": "CASE WHEN x > 0.5 THEN 1 ELSE 0 END"}``."""
    return df.selectExpr("*", *[f"{e} AS `{name}`" for name, e in exprs.items()])


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional union keeping duplicates."""
    return a.union(b)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row deduplication."""
    return df.distinct()
