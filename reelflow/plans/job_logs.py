"""Jobs over batch-job log files: payload packing and the daily error audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.codecs import encoded_length, pack_text
from reelflow.operators.logs import audit_logs, error_digest
from reelflow.plans.tables import table
from reelflow.session import work_path
from reelflow.sources.text import DAY_LAYOUTS, read_whole_files, write_text


def pack_log_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, packed): each log file's content as single-line Base64 of gzip."""
    files = table(spark, data_dir, "job_log_files")
    return files.select("path", pack_text("content").alias("packed"))


def pack_legacy_payloads(spark: SparkSession, data_dir: str, charset: str = "GB18030") -> DataFrame:
    """(path, packed, n_bytes): contents packed in a character set that older readers expect."""
    files = table(spark, data_dir, "job_log_files")
    return files.select("path", pack_text("content", charset).alias("packed"),
                        encoded_length("content", charset).alias("n_bytes"))


def log_audit_job(spark: SparkSession, log_root: str, as_of: dt.date | str | None = None,
                  layout: str = "dash", shown_root: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Reports yesterday's job log files that mention errors or exceptions (bind exceptions aside).

    Reads only the folder ``log_root/<day>``, one row per whole file, writes the reports as text to
    ``output_dir`` and returns (path, report). Paths are shown as ``shown_root/<day>/<file>``
    (``shown_root`` defaults to ``log_root``).
    """
    as_of = dt.date.today() if as_of is None else as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    day = (as_of - dt.timedelta(days=1)).strftime(DAY_LAYOUTS[layout])
    folder = f"{log_root.rstrip('/')}/{day}"
    shown = (shown_root or log_root).rstrip("/")
    files = read_whole_files(spark, folder)
    files = files.select(
        F.concat(F.lit(f"{shown}/{day}/"), F.regexp_extract("path", r"([^/]+)$", 1)).alias("path"), "content")
    reports = audit_logs(files)
    write_text(reports.select("report"), output_dir or work_path(spark, "log_audit"))
    return reports


def error_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, pattern, lines, files, is_new): error lines of all job logs as patterns, to tell new faults from known ones."""
    return error_digest(table(spark, data_dir, "job_log_files"))


ERROR_DIGEST_JOB_SQL = r"""WITH l AS (SELECT path, regexp_extract(path, '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS day,
           unnest(regexp_split_to_array(content, '\r?\n')) AS line FROM job_log_files),
h AS (SELECT path, day, regexp_replace(line, '[0-9]+', '#', 'g') AS pattern,
             upper(replace(line, 'BindException', '')) AS rest FROM l WHERE day <> ''),
d AS (SELECT day, pattern, count(*) AS lines, count(DISTINCT path) AS files FROM h
      WHERE contains(rest, 'ERROR') OR contains(rest, 'EXCEPTION') GROUP BY day, pattern)
SELECT *, day = min(day) OVER (PARTITION BY pattern) AS is_new FROM d"""

LOG_AUDIT_JOB_SQL = r"""WITH f AS (SELECT path, content, regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS day
           FROM job_log_files),
d AS (SELECT * FROM f WHERE day = (SELECT day FROM f WHERE day <> '' GROUP BY day ORDER BY count(*) DESC, day DESC LIMIT 1))
SELECT path, path || ':' || chr(10) || content AS report FROM d
WHERE content <> '' AND (contains(upper(replace(content, 'BindException', '')), 'ERROR')
                         OR contains(upper(replace(content, 'BindException', '')), 'EXCEPTION'))"""
