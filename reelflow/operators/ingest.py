"""Loading raw events into tables stored by day, so that loads can be repeated and late rows find their day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checked_fields(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Adds failed_fields: the names of the fields whose typed value in ``checks`` is null."""
    failed = F.array(*(F.when(typed.isNull(), F.lit(name)) for name, typed in checks.items()))
    return df.withColumn("failed_fields", F.filter(failed, lambda name: name.isNotNull()))


def stored_rows(df: DataFrame, path: str) -> DataFrame | None:
    """The table under ``path`` with the columns of ``df``; None before its first load."""
    try:
        return df.sparkSession.read.schema(df.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def add_by_day(rows: DataFrame, path: str, day: str, key: str, moving: bool = False) -> None:
    """Adds ``rows``, one for each ``key``, to the Parquet table under ``path``, stored by ``day``.

    Rows whose key is stored already are left out, so loading the same rows again, or going on after a load that
    failed half-way, doubles nothing. Only the days that occur in ``rows`` are searched for them. With ``moving``, all
    days are, as repeated deliveries may come under another day. Large days are spread over several tasks and files.
    """
    known = stored_rows(rows, path)
    if known is not None:
        if not moving:
            known = known.join(F.broadcast(rows.select(day).distinct()), day, "left_semi")  # a row for each day
        rows = rows.join(known.select(key), key, "left_anti")
    rows.hint("rebalance", day).write.mode("append").partitionBy(day).parquet(path)
