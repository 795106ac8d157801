"""Delimited text, whole files and day-partitioned folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_LAYOUTS = {"dash": "%Y-%m-%d", "slash": "%Y/%m/%d"}


def read_delimited(spark: SparkSession, path: str, fields: list[tuple[str, int]], sep: str = ",") -> DataFrame:
    """Reads delimited lines with no header or quoting, picking string fields by position.

    ``fields`` lists (name, position). Missing fields read as null; empty fields as "".
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), sep if len(sep) > 1 else _escape(sep), -1)
    return lines.select(*[F.get(parts, pos).alias(name) for name, pos in fields])


def _escape(sep: str) -> str:
    return "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep


def write_delimited(df: DataFrame, path: str, sep: str = ",", num_files: int | None = None) -> None:
    """Writes rows as delimited text lines (nulls as empty fields, no header or quoting)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    write_text(df.select(line.alias("value")), path, num_files)


def write_text(df: DataFrame, path: str, num_files: int | None = None, mode: str = "overwrite") -> None:
    """Writes a one-column DataFrame as text files; ``num_files`` fixes the file count."""
    if num_files is not None:
        df = df.repartition(num_files)
    df.write.mode(mode).text(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: (path, content) with the whole text of the file."""
    df = spark.read.option("wholetext", "true").text(path)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def day_folder(root: str, as_of: dt.date | str, offset: int = -1, layout: str = "dash") -> str:
    """The folder of the day ``as_of + offset`` under ``root``, named yyyy-MM-dd or yyyy/MM/dd."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    day = as_of + dt.timedelta(days=offset)
    return f"{root.rstrip('/')}/{day.strftime(DAY_LAYOUTS[layout])}"


def read_daily_parquet(spark: SparkSession, root: str, as_of: dt.date | str | None = None, offset: int = -1,
                       layout: str = "dash", schema: T.StructType | None = None) -> DataFrame:
    """Reads one day's Parquet folder, yesterday by default; other days' folders are not listed."""
    as_of = dt.date.today() if as_of is None else as_of
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(day_folder(root, as_of, offset, layout))


def read_daily_files(spark: SparkSession, root: str, as_of: dt.date | str | None = None, offset: int = -1,
                     layout: str = "dash") -> DataFrame:
    """(path, content) of every file in one day's folder, yesterday by default."""
    as_of = dt.date.today() if as_of is None else as_of
    return read_whole_files(spark, day_folder(root, as_of, offset, layout))
