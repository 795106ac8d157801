"""Jobs over the daily video statistics table (``video_stats``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.json import rows_to_json
from reelflow.operators.ordering import sort_with_position
from reelflow.plans.tables import table
from reelflow.sources.text import read_delimited

STAT_FIELDS = [("stat_day", 0), ("video_id", 1), ("stat_value", 2)]


def stats_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statistic row with its compact JSON record."""
    stats = table(spark, data_dir, "video_stats")
    return rows_to_json(stats, ["stat_day", "video_id", "stat_value"])


def sort_stats_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pos, stat_day, video_id, stat_value) in video, day, value order (null values first)."""
    stats = table(spark, data_dir, "video_stats")
    order = [F.col("video_id").asc_nulls_first(), F.col("stat_day").asc_nulls_first(),
             F.col("stat_value").asc_nulls_first()]
    return sort_with_position(stats, order)


def read_stat_lines(spark: SparkSession, path: str) -> DataFrame:
    """Statistic lines ``day,video,value`` read with an explicit schema of three text fields."""
    return read_delimited(spark, path, STAT_FIELDS, ",")


STATS_TO_JSON_SQL = """SELECT stat_day, video_id, stat_value,
       coalesce(CAST(json_object('stat_day', stat_day, 'video_id', video_id, 'stat_value', stat_value) AS VARCHAR), '')
         AS json FROM video_stats"""

SORT_STATS_BY_VIDEO_SQL = """SELECT row_number() OVER (ORDER BY video_id NULLS FIRST, stat_day NULLS FIRST,
       stat_value NULLS FIRST) AS pos, stat_day, video_id, stat_value FROM video_stats"""

READ_STAT_LINES_SQL = """SELECT coalesce(stat_day, '') AS stat_day, coalesce(video_id, '') AS video_id,
       coalesce(stat_value, '') AS stat_value FROM video_stats"""
