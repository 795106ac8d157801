"""Jobs over the wide-column counter table (``stat_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.codecs import to_hex
from reelflow.plans.sql_common import unicode_digits_sql, unicode_number_sql
from reelflow.plans.tables import table
from reelflow.sources.cells import scan_cell_range, sum_numeric_cells

DEFAULT_RANGE = {"start": "20261001-sum", "stop": "20261023-sum", "family": "count", "qualifier": "sum"}


def cell_range_scan(spark: SparkSession, data_dir: str, start: str = DEFAULT_RANGE["start"],
                    stop: str = DEFAULT_RANGE["stop"], family: str = DEFAULT_RANGE["family"],
                    qualifier: str = DEFAULT_RANGE["qualifier"]) -> DataFrame:
    """(row_key, cell_value, cell_ts) of one column over a half-open row-key range."""
    cells = table(spark, data_dir, "stat_cells")
    return scan_cell_range(cells, start, stop, family, qualifier).select("row_key", "cell_value", "cell_ts")


def cell_sum_job(spark: SparkSession, data_dir: str, start: str = DEFAULT_RANGE["start"],
                 stop: str = DEFAULT_RANGE["stop"], family: str = DEFAULT_RANGE["family"],
                 qualifier: str = DEFAULT_RANGE["qualifier"]) -> DataFrame:
    """(total, cells): sum of the numeric counter cells of one column over a row-key range."""
    cells = table(spark, data_dir, "stat_cells")
    return sum_numeric_cells(scan_cell_range(cells, start, stop, family, qualifier))


def hex_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell with its value as lower-case hexadecimal text."""
    cells = table(spark, data_dir, "stat_cells")
    return cells.select("row_key", "family", "qualifier", "cell_ts", to_hex("cell_value").alias("value_hex"))


_RANGE_SQL = """row_key >= '20261001-sum' AND row_key < '20261023-sum' AND family = 'count' AND qualifier = 'sum'"""

CELL_RANGE_SCAN_SQL = f"SELECT row_key, cell_value, cell_ts FROM stat_cells WHERE {_RANGE_SQL}"

CELL_SUM_JOB_SQL = f"""WITH t AS (SELECT TRY(decode(cell_value)) AS s FROM stat_cells WHERE {_RANGE_SQL}),
v AS (SELECT {unicode_number_sql('s')} AS n FROM t WHERE s IS NOT NULL AND {unicode_digits_sql('s')})
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total, count(*) AS cells FROM v WHERE n IS NOT NULL"""

HEX_CELL_VALUES_SQL = "SELECT row_key, family, qualifier, cell_ts, lower(hex(cell_value)) AS value_hex FROM stat_cells"
