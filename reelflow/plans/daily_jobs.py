"""Daily jobs over one day of the operation log: counts and statistic joins that survive hot keys.

``day`` is the log day to process (``yyyy-MM-dd``). When it is omitted the job replays the
busiest day of the stored log (most rows; the later day on a tie).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.operators.aggregate import count_by_key
from reelflow.operators.relational import broadcast_lookup
from reelflow.operators.skew import hot_key_join, hot_keys, salted_join
from reelflow.plans.tables import table
from reelflow.sources.text import read_daily_parquet

STAT_JOIN_COLUMNS = ["event_uid", "video_id", "stat_day", "stat_value"]


def busiest_day(df: DataFrame, day_col: str = "log_day") -> str:
    """The day value with the most rows (the later day on a tie); one small aggregation."""
    counts = df.groupBy(day_col).agg(F.count(F.lit(1)).alias("_n")).filter(F.col(day_col).isNotNull())
    return counts.orderBy(F.col("_n").desc(), F.col(day_col).desc()).first()[0]


def log_for_day(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Log rows with log_day = ``day``; the filter is pushed into the Parquet scan."""
    log = table(spark, data_dir, "op_log")
    day = day or busiest_day(log)
    return log.filter(F.col("log_day") == F.lit(day))


def video_stat_lookup_job(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """(event_uid, video_id, stat_value) for the day's rows whose video has statistics.

    The statistics are reduced to one value per video (largest non-null text) and broadcast after
    a size check.
    """
    log = log_for_day(spark, data_dir, day).select("event_uid", "video_id")
    stats = table(spark, data_dir, "video_stats").select("video_id", "stat_value")
    return broadcast_lookup(log, stats, "video_id", "stat_value").select("event_uid", "video_id", "stat_value")


def hot_key_join_job(spark: SparkSession, data_dir: str, day: str | None = None, fraction: float = 0.1,
                     salts: int = 100, seed: int = 7) -> DataFrame:
    """The day's rows joined to all statistic rows of their video, hottest video spread over salts."""
    log = log_for_day(spark, data_dir, day).select("event_uid", "video_id")
    stats = table(spark, data_dir, "video_stats").select("video_id", "stat_day", "stat_value")
    hot = [r[0] for r in hot_keys(log, "video_id", fraction, 1, seed).collect()]
    return hot_key_join(log, stats, "video_id", hot, salts).select(*STAT_JOIN_COLUMNS)


def salted_join_job(spark: SparkSession, data_dir: str, day: str | None = None, salts: int = 100) -> DataFrame:
    """The day's rows joined to all statistic rows of their video, every key spread over salts."""
    log = log_for_day(spark, data_dir, day).select("event_uid", "video_id")
    stats = table(spark, data_dir, "video_stats").select("video_id", "stat_day", "stat_value")
    return salted_join(log, stats, "video_id", salts).select(*STAT_JOIN_COLUMNS)


def op_type_count_job(spark: SparkSession, log_root: str, as_of: dt.date | str | None = None,
                      layout: str = "dash", schema: T.StructType | None = None) -> DataFrame:
    """(op_type, n): rows per exact operation type in one day's log folder, yesterday by default.

    Only that day's folder is listed and read. Partial aggregation combines each task's counts
    before the shuffle, so a dominant type costs one row per task, not one per log line.
    """
    day_log = read_daily_parquet(spark, log_root, as_of, -1, layout, schema)
    return count_by_key(day_log.select("op_type"), "op_type")


# ---------------------------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect), compared with the jobs by the tests.

_DAY = "(SELECT log_day FROM op_log WHERE log_day IS NOT NULL GROUP BY log_day ORDER BY count(*) DESC, log_day DESC LIMIT 1)"

VIDEO_STAT_LOOKUP_JOB_SQL = f"""WITH s AS (SELECT video_id, max(stat_value) AS stat_value FROM video_stats GROUP BY video_id)
SELECT o.event_uid, o.video_id, s.stat_value FROM op_log o JOIN s ON o.video_id = s.video_id
WHERE o.log_day = {_DAY}"""

HOT_KEY_JOIN_JOB_SQL = f"""SELECT o.event_uid, o.video_id, s.stat_day, s.stat_value
FROM op_log o JOIN video_stats s ON o.video_id = s.video_id WHERE o.log_day = {_DAY}"""

SALTED_JOIN_JOB_SQL = HOT_KEY_JOIN_JOB_SQL

OP_TYPE_COUNT_JOB_SQL = f"SELECT op_type, count(*) AS n FROM op_log WHERE log_day = {_DAY} GROUP BY op_type"
