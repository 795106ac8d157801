"""Market-basket jobs over sparse basket lines (``basket_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import mining
from reelflow.plans.tables import table
from reelflow.session import work_path
from reelflow.sources.text import write_text


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned basket transactions (no empty transactions, no repeated tokens)."""
    return mining.filter_unique_items(mining.sparse_to_transactions(table(spark, data_dir, "basket_lines")))


def basket_clean_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     num_files: int = 100) -> DataFrame:
    """Writes the cleaned transactions as space-joined lines in ``num_files`` files; returns them read back."""
    output_dir = output_dir or work_path(spark, "baskets")
    write_text(transactions(spark, data_dir).select(F.array_join("items", " ").alias("value")), output_dir, num_files)
    return spark.read.text(output_dir).select(F.split("value", " ").alias("items"))


def _model(spark: SparkSession, data_dir: str, support: float, confidence: float):
    return mining.fit_fpgrowth(transactions(spark, data_dir), support, confidence)


def basket_itemsets_job(spark: SparkSession, data_dir: str, support: float = 0.2, confidence: float = 0.7,
                        rules_dir: str | None = None) -> DataFrame:
    """Frequent itemsets of the baskets; the association rules are written to ``rules_dir``."""
    model = _model(spark, data_dir, support, confidence)
    mining.association_rules(model).write.mode("overwrite").parquet(rules_dir or work_path(spark, "basket_rules"))
    return mining.frequent_itemsets(model)


def basket_rules(spark: SparkSession, data_dir: str, support: float = 0.2, confidence: float = 0.7) -> DataFrame:
    return mining.association_rules(_model(spark, data_dir, support, confidence))


BASKET_CLEAN_JOB_SQL = r"""WITH t AS (SELECT regexp_replace(replace(replace(replace(line, '(', ''), ')', ''), ',', ' '),
                               ':[0-9]{1,10}( |$)', '\1', 'g') AS s FROM basket_lines),
i AS (SELECT list_filter(string_split_regex(s, ' +'), lambda x: x <> '') AS items FROM t)
SELECT items FROM i WHERE len(items) > 0 AND len(items) = len(list_distinct(items))"""
