"""Job-log auditing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_KEYWORDS = ("ERROR", "EXCEPTION")
DEFAULT_IGNORED = "BindException"


def mentions(text: Column, keywords=DEFAULT_KEYWORDS, ignored: str = DEFAULT_IGNORED) -> Column:
    """Whether the upper-cased text has a keyword once ``ignored`` is removed, case-sensitively in one pass."""
    remainder = F.upper(F.replace(text, F.lit(ignored), F.lit("")))
    hit = F.lit(False)
    for word in keywords:
        hit = hit | F.contains(remainder, F.lit(word))
    return hit


def audit_logs(files: DataFrame, keywords=DEFAULT_KEYWORDS, ignored: str = DEFAULT_IGNORED,
               path: str = "path", content: str = "content") -> DataFrame:
    """(path, report) for files whose text mentions an upper-case keyword once ``ignored`` is removed.

    ``ignored`` is removed case-sensitively in one left-to-right pass; the remainder is
    upper-cased before the keyword test. The report is ``path + ":\\n" +`` the original content.
    Empty files are never reported.
    """
    reported = files.filter((F.col(content) != "") & mentions(F.col(content), keywords, ignored))
    return reported.select(F.col(path).alias("path"),
                           F.concat(F.col(path), F.lit(":\n"), F.col(content)).alias("report"))


def error_digest(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """(day, pattern, lines, files, is_new): lines that mention errors, with numbers replaced by ``#``, counted per day.

    The day is the first folder in the path named like one; files without are left out. A pattern is new on the first
    day that has it.
    """
    day = F.regexp_extract(path, "(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    lines = files.select(F.col(path).alias("path"), day.alias("day"), F.explode(F.split(content, "\r?\n")).alias("line"))
    patterns = lines.filter((F.col("day") != "") & mentions(F.col("line"))) \
        .select("path", "day", F.regexp_replace("line", "[0-9]+", "#").alias("pattern"))
    digest = patterns.groupBy("pattern", "day", "path").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("pattern", "day").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("files"))
    first_day = F.min("day").over(Window.partitionBy("pattern"))
    return digest.select("day", "pattern", "lines", "files", (F.col("day") == first_day).alias("is_new"))
