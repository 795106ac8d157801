"""Market-basket mining: transactions from sparse lines or tables, frequent itemsets and rules.

Mining uses Spark MLlib's parallel FP-growth, which needs every transaction's items to be
distinct; the cleaning step drops transactions that repeat a token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A ``:count`` suffix of 1 to 10 ASCII digits at the end of a token.
COUNT_SUFFIX_PATTERN = r":[0-9]{1,10}(?= |$)"


def sparse_to_transactions(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(label,idx:count idx:count ...)`` lines -> ``items`` token arrays in line order.

    Parentheses are removed, commas become spaces, ``:count`` suffixes of 1-10 digits are
    stripped (also at the end of the line), and the text is split on runs of spaces. The leading
    label stays as a token.
    """
    text = F.translate(F.col(line_col), "()", "")
    text = F.regexp_replace(F.regexp_replace(text, ",", " "), COUNT_SUFFIX_PATTERN, "")
    tokens = F.filter(F.split(text, " +"), lambda t: t != "")
    return lines.select(tokens.alias("items"))


def filter_unique_items(tx: DataFrame, items: str = "items") -> DataFrame:
    """Drops transactions that are empty or repeat any token."""
    return tx.filter((F.size(items) > 0) & (F.size(items) == F.size(F.array_distinct(items))))


def table_to_transactions(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """One ``column:value`` item per non-null field of ``cols``, in column order."""
    keep = keep or []
    items = F.filter(F.array(*[F.concat(F.lit(f"{c}:"), F.col(c).cast("string")) for c in cols]),
                     lambda x: x.isNotNull())
    return df.select(*keep, items.alias("items"))


def fit_fpgrowth(tx: DataFrame, min_support: float = 0.2, min_confidence: float = 0.7,
                 num_partitions: int | None = None):
    """An FP-growth model over the ``items`` column (frequent means count >= ceil(support * N))."""
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    return fp.fit(tx)


def frequent_itemsets(model) -> DataFrame:
    """(items sorted ascending, freq)."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(model) -> DataFrame:
    """(antecedent sorted ascending, consequent, confidence) at or above the model's confidence."""
    rules = model.associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"),
                        F.col("consequent")[0].alias("consequent"), F.col("confidence").cast("double"))
