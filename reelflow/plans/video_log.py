"""Jobs over the operation log (``op_log``) and its video dimensions.

The log arrives with repeated deliveries, late rows, and free-form fields; each job below states
which rows it keeps. Video ``10000007``-style hot keys are expected: joins and aggregations rely on
partial aggregation and adaptive skew splitting, and the explicit skew operators live in
:mod:`reelflow.plans.daily_jobs`.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.codecs import encrypt, fingerprint
from reelflow.functions.digits import is_ascii_digits, is_unicode_digits, unicode_digits_to_long
from reelflow.functions.json import explode_json_events, json_object_fields
from reelflow.functions.times import day_keys, parse_log_time
from reelflow.operators.ingest import checked_fields, add_by_day
from reelflow.operators.ordering import range_partition, sort_with_position
from reelflow.operators.relational import cogroup, inner_join, left_join_default
from reelflow.operators.sampling import sample_rows
from reelflow.operators.skew import hot_keys, tag_hot
from reelflow.plans.sql_common import unicode_digits_sql, unicode_number_sql
from reelflow.plans.tables import table
from reelflow.session import require_checkpoint_dir, work_path

OP_LOG_COLUMNS = ["log_time", "event_uid", "ip", "user_id", "op_type", "client_info", "video_id", "referrer",
                  "props", "r", "platform", "duration_ms", "log_day"]


def op_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "op_log")


def dedupe_events(log: DataFrame) -> DataFrame:
    """One row per event_uid: the copy with the earliest log_day (copies differ at most in log_day).

    The minimum of a struct led by log_day picks that copy in one partially aggregated shuffle.
    """
    others = [c for c in log.columns if c not in ("event_uid", "log_day")]
    best = log.groupBy("event_uid").agg(F.min(F.struct("log_day", *others)).alias("_b"))
    return best.select(*[F.col("event_uid") if c == "event_uid" else F.col(f"_b.{c}") for c in log.columns])


def dedupe_op_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without repeated deliveries."""
    return dedupe_events(op_log(spark, data_dir))


def video_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "video_area")


def daily_video_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (log_day, video): events, distinct users and the video's normalised area code."""
    events = op_log(spark, data_dir).select("event_uid", "log_day", "video_id", "user_id")
    log = dedupe_events(events).filter(F.col("video_id").isNotNull())
    user = F.when((F.col("user_id").isNotNull()) & (F.col("user_id") != ""), F.col("user_id"))
    per_day = log.groupBy("log_day", "video_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct(user).alias("users"))
    areas = video_areas(spark, data_dir).select("video_id", F.upper(F.trim("area_code")).alias("area_code")) \
        .filter(F.col("area_code").isNotNull()).groupBy("video_id").agg(F.min("area_code").alias("area_code"))
    return left_join_default(per_day, areas, "video_id", "area_code", "unknown").select(
        "log_day", "video_id", "events", "users", "area_code")


def parse_log_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """(event_uid, log_time, event_ts): the instant of each access-log time text, null when invalid."""
    return op_log(spark, data_dir).select("event_uid", "log_time", parse_log_time("log_time").alias("event_ts"))


def add_day_keys(spark: SparkSession, data_dir: str, offset: int = 0, as_of: dt.date | str | None = None) -> DataFrame:
    """(event_uid, day_dash, day_slash): shifted UTC day keys of each event (``as_of`` when no time)."""
    dash, slash = day_keys(parse_log_time("log_time"), offset, as_of)
    return op_log(spark, data_dir).select("event_uid", dash.alias("day_dash"), slash.alias("day_slash"))


def fingerprint_users(spark: SparkSession, data_dir: str, pad: bool = False) -> DataFrame:
    """(user_id, digest) for each distinct non-null user id."""
    users = op_log(spark, data_dir).select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    return users.select("user_id", fingerprint("user_id", pad).alias("digest"))


def explode_prop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """(event_uid, log_time, k, v): one row per distinct property object of each logged row."""
    return explode_json_events(op_log(spark, data_dir), "props", ["event_uid", "log_time"])


def client_info_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(event_uid, os, ver, net) for each row whose client_info is a JSON object."""
    return json_object_fields(op_log(spark, data_dir), "client_info", ["event_uid"], ["os", "ver", "net"])


def filter_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose user_id, r and duration_ms are all non-empty Unicode decimal digits."""
    log = op_log(spark, data_dir)
    keep = is_unicode_digits("user_id") & is_unicode_digits("r") & is_unicode_digits("duration_ms")
    return log.filter(keep).select("event_uid", "user_id", "r", "duration_ms")


def log_ingest_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Loads the log into a typed table stored by event day, ``<output_dir>/events``, and returns that table.

    Events without a readable time, or whose user_id, r or duration_ms is no whole number, go to ``<output_dir>/rejected``,
    by log day, as they came and with the names of the failing fields. Both tables may hold earlier loads: an
    event is stored once, however often it is delivered or loaded.
    """
    output_dir = output_dir or work_path(spark, "event_tables")
    typed = {"log_time": parse_log_time("log_time"),
             **{c: unicode_digits_to_long(c) for c in ("user_id", "r", "duration_ms")}}
    require_checkpoint_dir(spark)
    events = checked_fields(dedupe_op_log(spark, data_dir), typed).checkpoint(eager=True)
    accepted = events.filter(F.size("failed_fields") == 0).select(
        "event_uid", typed["log_time"].alias("event_ts"), day_keys(typed["log_time"])[0].alias("event_day"),
        typed["user_id"].alias("user_id"), "op_type", "video_id", typed["r"].alias("r"), typed["duration_ms"].alias("duration_ms"))
    add_by_day(accepted, f"{output_dir}/events", "event_day", "event_uid")
    add_by_day(events.filter(F.size("failed_fields") > 0), f"{output_dir}/rejected", "log_day", "event_uid", moving=True)
    return spark.read.schema(accepted.schema).parquet(f"{output_dir}/events").select(accepted.columns)


def event_count_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """(video_id, events, duration_sum) over all rows; only ASCII-digit durations are summed."""
    log = op_log(spark, data_dir).filter(F.col("video_id").isNotNull())
    duration = F.when(is_ascii_digits("duration_ms"), F.col("duration_ms").try_cast("bigint"))
    return log.groupBy("video_id").agg(F.count(F.lit(1)).alias("events"), F.sum(duration).alias("duration_sum"))


def distinct_viewers_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """(video_id, users): exact distinct non-empty user ids per video."""
    log = op_log(spark, data_dir).filter(F.col("video_id").isNotNull())
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    return log.groupBy("video_id").agg(F.countDistinct(user).alias("users"))


def video_area_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row paired with every area row of its video."""
    log = op_log(spark, data_dir).select("event_uid", "video_id")
    return inner_join(log, video_areas(spark, data_dir), "video_id").select("event_uid", "video_id", "area_code")


def video_area_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """(video_id, event_uids, area_codes) for each video on either side, lists sorted."""
    return cogroup(op_log(spark, data_dir), video_areas(spark, data_dir), "video_id", "event_uid", "area_code")


def area_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with its video's area codes, ``unknown`` when it has none."""
    log = op_log(spark, data_dir).select("event_uid", "video_id")
    return left_join_default(log, video_areas(spark, data_dir), "video_id", "area_code", "unknown").select(
        "event_uid", "video_id", "area_code")


def hot_video_key(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """(video_id, sample_count): the most frequent video in a seeded sample of the log."""
    return hot_keys(op_log(spark, data_dir), "video_id", fraction, 1, seed)


def split_hot_rows(spark: SparkSession, data_dir: str, hot: list[str] | None = None) -> DataFrame:
    """(event_uid, video_id, is_hot) with is_hot true for the given hot videos."""
    hot = ["10000007"] if hot is None else hot
    return tag_hot(op_log(spark, data_dir).select("event_uid", "video_id"), "video_id", hot)


def sample_op_log(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A seeded Bernoulli sample of the log rows."""
    return sample_rows(op_log(spark, data_dir), fraction, seed)


def range_partition_users(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """(event_uid, user_id, range_id): n ordered user-key ranges, largest keys in range 0."""
    log = op_log(spark, data_dir).filter(F.col("user_id").isNotNull()).select("event_uid", "user_id")
    return range_partition(log, "user_id", n, ascending=False)


def secondary_sort_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pos, op_type, duration, event_uid) ordered by op_type, then duration, then event_uid."""
    log = op_log(spark, data_dir).filter(is_ascii_digits("duration_ms"))
    rows = log.select("op_type", F.col("duration_ms").try_cast("bigint").alias("duration"), "event_uid") \
        .filter(F.col("duration").isNotNull())
    return sort_with_position(rows, [F.col("op_type").asc(), F.col("duration").asc(), F.col("event_uid").asc()])


def protect_user_ids(spark: SparkSession, data_dir: str, key: str | None = None,
                     deterministic: bool = False) -> DataFrame:
    """(user_id, token): reversible encrypted tokens of each distinct non-null user id.

    The key comes from the argument or the session setting ``reelflow.protect.key``; without
    either, a random key is drawn for this run only (tokens then cannot be decrypted later).
    """
    key = key or spark.conf.get("reelflow.protect.key", None) or secrets.token_hex(16)
    users = op_log(spark, data_dir).select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    return users.select("user_id", encrypt("user_id", key, deterministic).alias("token"))


# ---------------------------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect), compared with the jobs by the tests.

_DEDUPE = """d AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_uid ORDER BY log_day) AS rn FROM op_log) WHERE rn = 1)"""

DEDUPE_OP_LOG_SQL = f"WITH {_DEDUPE} SELECT * FROM d"

DAILY_VIDEO_REPORT_SQL = f"""WITH {_DEDUPE},
a AS (SELECT video_id, min(upper(trim(area_code))) AS area_code FROM video_area
      WHERE area_code IS NOT NULL GROUP BY video_id)
SELECT d.log_day, d.video_id, count(*) AS events,
       count(DISTINCT CASE WHEN d.user_id <> '' THEN d.user_id END) AS users,
       coalesce(a.area_code, 'unknown') AS area_code
FROM d LEFT JOIN a USING (video_id) WHERE d.video_id IS NOT NULL
GROUP BY d.log_day, d.video_id, a.area_code"""

PARSE_LOG_TIMES_SQL = """SELECT event_uid, log_time,
       try_strptime(log_time, '[%d/%b/%Y:%H:%M:%S %z]') AS event_ts FROM op_log"""

FINGERPRINT_USERS_SQL = """SELECT user_id, CASE WHEN ltrim(md5(user_id), '0') = '' THEN '0'
       ELSE ltrim(md5(user_id), '0') END AS digest FROM (SELECT DISTINCT user_id FROM op_log
       WHERE user_id IS NOT NULL)"""

CLIENT_INFO_ROWS_SQL = """SELECT event_uid, client_info->>'os' AS os, client_info->>'ver' AS ver,
       client_info->>'net' AS net FROM op_log
WHERE client_info IS NOT NULL AND json_valid(client_info) AND json_type(client_info) = 'OBJECT'"""

FILTER_NUMERIC_FIELDS_SQL = f"""SELECT event_uid, user_id, r, duration_ms FROM op_log
WHERE {unicode_digits_sql('user_id')} AND {unicode_digits_sql('r')} AND {unicode_digits_sql('duration_ms')}"""

EVENT_COUNT_BY_VIDEO_SQL = """SELECT video_id, count(*) AS events,
       sum(CASE WHEN regexp_full_match(duration_ms, '[0-9]+') THEN TRY_CAST(duration_ms AS BIGINT) END)
         AS duration_sum
FROM op_log WHERE video_id IS NOT NULL GROUP BY video_id"""

DISTINCT_VIEWERS_BY_VIDEO_SQL = """SELECT video_id, count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users
FROM op_log WHERE video_id IS NOT NULL GROUP BY video_id"""

VIDEO_AREA_JOIN_SQL = """SELECT o.event_uid, o.video_id, a.area_code FROM op_log o JOIN video_area a
ON o.video_id = a.video_id"""

VIDEO_AREA_COGROUP_SQL = """WITH k AS (SELECT video_id FROM op_log WHERE video_id IS NOT NULL
           UNION SELECT video_id FROM video_area WHERE video_id IS NOT NULL),
e AS (SELECT video_id, list_sort(list(event_uid)) AS event_uids FROM op_log
      WHERE video_id IS NOT NULL AND event_uid IS NOT NULL GROUP BY video_id),
a AS (SELECT video_id, list_sort(list(area_code)) AS area_codes FROM video_area
      WHERE video_id IS NOT NULL AND area_code IS NOT NULL GROUP BY video_id)
SELECT k.video_id, coalesce(e.event_uids, []::VARCHAR[]) AS event_uids,
       coalesce(a.area_codes, []::VARCHAR[]) AS area_codes
FROM k LEFT JOIN e USING (video_id) LEFT JOIN a USING (video_id)"""

AREA_LEFT_JOIN_SQL = """SELECT o.event_uid, o.video_id, coalesce(a.area_code, 'unknown') AS area_code
FROM op_log o LEFT JOIN video_area a ON o.video_id = a.video_id"""

SPLIT_HOT_ROWS_SQL = """SELECT event_uid, video_id, coalesce(video_id IN ('10000007'), false) AS is_hot FROM op_log"""

SECONDARY_SORT_OPS_SQL = """SELECT row_number() OVER (ORDER BY op_type, duration, event_uid) AS pos,
       op_type, duration, event_uid
FROM (SELECT op_type, TRY_CAST(duration_ms AS BIGINT) AS duration, event_uid FROM op_log
      WHERE regexp_full_match(duration_ms, '[0-9]+')) WHERE duration IS NOT NULL"""

LOG_INGEST_JOB_SQL = f"""WITH e AS (SELECT DISTINCT ON (event_uid) *, try_strptime(log_time, '[%d/%b/%Y:%H:%M:%S %z]') AS event_ts,
    {unicode_number_sql('user_id')} AS u, {unicode_number_sql('r')} AS c, {unicode_number_sql('duration_ms')} AS d
  FROM op_log ORDER BY event_uid, log_day)
SELECT event_uid, event_ts, strftime(event_ts, '%Y-%m-%d') AS event_day, u AS user_id, op_type, video_id, c AS r, d AS duration_ms
FROM e WHERE event_ts IS NOT NULL AND u IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL
  AND {unicode_digits_sql('user_id')} AND {unicode_digits_sql('r')} AND {unicode_digits_sql('duration_ms')}"""
