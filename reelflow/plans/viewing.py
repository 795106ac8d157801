"""Jobs about how users watch: visits, statistics as they stood when a video was watched, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.digits import is_unicode_digits
from reelflow.functions.times import parse_log_time
from reelflow.operators.history import as_of_join, recent_activity, sessions
from reelflow.plans.sql_common import unicode_digits_sql
from reelflow.plans.tables import table
from reelflow.plans.video_log import dedupe_events, op_log
from reelflow.session import require_checkpoint_dir, work_path
from reelflow.sources.tfrecord import write_tfrecords


def session_job(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """(user_id, session_no, start_ts, end_ts, events, videos): each user's visits, split by idle time."""
    log = op_log(spark, data_dir).select("event_uid", "log_day", "log_time", "user_id", "video_id")
    events = dedupe_events(log).filter(is_unicode_digits("user_id")) \
        .select("user_id", "video_id", parse_log_time("log_time").alias("event_ts"))
    return sessions(events, "user_id", "event_ts", "video_id", gap_minutes).withColumnRenamed("items", "videos")


def stat_asof_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(event_uid, log_day, video_id, stat_day, stat_value): every logged row with its video's statistic of that day.

    Later statistics never reach older rows, so the result can serve as training data.
    """
    log = op_log(spark, data_dir).select("event_uid", "log_day", "video_id")
    stats = table(spark, data_dir, "video_stats").filter(F.col("stat_value").rlike(r"\A[0-9]{1,18}\z")) \
        .select("video_id", "stat_day", F.col("stat_value").cast("bigint").alias("stat_value"))
    return as_of_join(log, stats, "video_id", "log_day", "stat_day", "stat_value").select(
        "event_uid", "log_day", "video_id", "stat_day", "stat_value")


def return_examples_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """(user_id, day, events, videos, active_days, watched_ms, label): will an active user be back the next day?

    Features cover the seven log days up to ``day``. The last day is left out, as its next day is unknown. Examples are
    also written as TFRecord files under ``output_dir``, a folder a day, on any file system that the path names.
    """
    log = op_log(spark, data_dir).select("event_uid", "log_day", "user_id", "video_id", "duration_ms")
    day = F.when(F.col("log_day").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("log_day").try_cast("date"))
    watched = F.when(F.col("duration_ms").rlike(r"\A[0-9]{1,12}\z"), F.col("duration_ms").try_cast("bigint"))
    events = dedupe_events(log).filter(is_unicode_digits("user_id")) \
        .select("user_id", "video_id", day.alias("day"), watched.alias("watched_ms")).filter("day IS NOT NULL")
    require_checkpoint_dir(spark)
    activity = recent_activity(events, "user_id", "day", "video_id", "watched_ms").checkpoint(eager=True)
    last_day = activity.agg(F.max("day")).scalar()
    rows = activity.filter(F.col("day") < last_day).select(
        "user_id", F.date_format("day", "yyyy-MM-dd").alias("day"), "events", F.col("items").alias("videos"),
        "active_days", "watched_ms", F.col("returns").cast("bigint").alias("label"))
    features = F.create_map(*[x for c in ("events", "videos", "active_days", "watched_ms") for x in (F.lit(c), F.col(c))])
    write_tfrecords(rows.select("label", features.alias("ints"), F.lit(None).cast("map<string,float>").alias("floats"), "day"),
                    output_dir or work_path(spark, "return_examples"), by="day")
    return rows


# ---------------------------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect), compared with the jobs by the tests.

SESSION_JOB_SQL = f"""WITH e AS (SELECT DISTINCT ON (event_uid) event_uid, user_id, video_id,
    try_strptime(log_time, '[%d/%b/%Y:%H:%M:%S %z]') AS ts FROM op_log ORDER BY event_uid, log_day),
o AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM e WHERE ts IS NOT NULL AND {unicode_digits_sql('user_id')} WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_uid)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, event_uid) AS session_no FROM o)
SELECT user_id, session_no::INT AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(DISTINCT video_id) AS videos FROM s GROUP BY user_id, session_no"""

STAT_ASOF_JOIN_JOB_SQL = """WITH s AS (SELECT video_id, stat_day, max(stat_value::BIGINT) AS stat_value FROM video_stats
    WHERE regexp_full_match(stat_value, '[0-9]{1,18}') GROUP BY video_id, stat_day)
SELECT o.event_uid, o.log_day, o.video_id, s.stat_day, s.stat_value
FROM op_log o ASOF LEFT JOIN s ON o.video_id = s.video_id AND o.log_day >= s.stat_day"""

RETURN_EXAMPLES_JOB_SQL = f"""WITH e AS (SELECT DISTINCT ON (event_uid) event_uid, user_id, video_id, TRY_CAST(log_day AS DATE) AS day,
    CASE WHEN regexp_full_match(duration_ms, '[0-9]{{1,12}}') THEN duration_ms::BIGINT ELSE 0 END AS ms
  FROM op_log ORDER BY event_uid, log_day),
v AS (SELECT * FROM e WHERE day IS NOT NULL AND {unicode_digits_sql('user_id')}),
u AS (SELECT DISTINCT user_id, day FROM v)
SELECT u.user_id, strftime(u.day, '%Y-%m-%d') AS day, count(*) AS events, count(DISTINCT v.video_id) AS videos,
       count(DISTINCT v.day) AS active_days, sum(v.ms)::BIGINT AS watched_ms,
       (EXISTS (SELECT 1 FROM u n WHERE n.user_id = u.user_id AND n.day = u.day + 1))::BIGINT AS label
FROM u JOIN v ON v.user_id = u.user_id AND v.day BETWEEN u.day - 6 AND u.day
WHERE u.day < (SELECT max(day) FROM v) GROUP BY u.user_id, u.day"""
