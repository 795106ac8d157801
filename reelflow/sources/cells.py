"""Wide-column counter cells stored as (row_key, family, qualifier, cell_value, cell_ts) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.digits import is_unicode_digits, unicode_digits_to_long


def scan_cell_range(cells: DataFrame, start: str, stop: str, family: str, qualifier: str) -> DataFrame:
    """Cells of one column (family, qualifier) with ``start <= row_key < stop`` in byte order.

    All four conditions are plain comparisons, so Spark pushes them into the Parquet scan and
    skips row groups outside the key range.
    """
    return cells.filter((F.col("row_key") >= F.lit(start)) & (F.col("row_key") < F.lit(stop))
                        & (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier)))


def cell_text(c: str = "cell_value"):
    """The cell bytes as text when they are valid UTF-8, else null."""
    text = F.col(c).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def sum_numeric_cells(cells: DataFrame, value: str = "cell_value") -> DataFrame:
    """One row (total, cells): sum and count of cells whose UTF-8 text is all decimal digits."""
    text = cell_text(value)
    number = F.when(is_unicode_digits(text), unicode_digits_to_long(text))
    counted = cells.select(number.alias("_v")).filter(F.col("_v").isNotNull())
    return counted.agg(F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("total"),
                       F.count(F.lit(1)).alias("cells"))
