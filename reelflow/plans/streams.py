"""Streaming jobs over the rating updates and the operation log, run to completion over what is available."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.session import work_path
from reelflow.streaming import item_state, live_items, pair_state
from reelflow.streaming import top_videos as top


def _source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/rating_updates.parquet"


def stream_item_weights(spark: SparkSession, data_dir: str, keep: int = 30, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """(item, weight): each item's sum of its ``keep`` most recent ratings, kept as stream state."""
    work = work_dir or work_path(spark, "item_weights")
    query = item_state.start_item_weights(spark, _source(data_dir), f"{work}/sink", f"{work}/checkpoint", keep,
                                          max_files_per_trigger)
    query.awaitTermination()
    return item_state.item_weights(spark, f"{work}/sink")


def expire_state(spark: SparkSession, data_dir: str, ttl_hours: float = 24.0, work_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """(item, last_ts) of items still alive at the end of the stream under a refreshed time to live."""
    work = work_dir or work_path(spark, "item_expiry")
    ttl = dt.timedelta(hours=ttl_hours)
    query = item_state.start_expiry(spark, _source(data_dir), f"{work}/sink", f"{work}/checkpoint", ttl,
                                    max_files_per_trigger)
    query.awaitTermination()
    now = spark.read.schema(item_state.UPDATE_SCHEMA).parquet(_source(data_dir)).agg(F.max("ts")).first()[0]
    return item_state.alive_items(spark, f"{work}/sink", now, ttl)


def _pair_state(spark: SparkSession, data_dir: str, work_dir: str | None, max_files_per_trigger: int | None) -> str:
    work = work_dir or work_path(spark, "pair_similarity")
    query = pair_state.start_pair_similarity(spark, _source(data_dir), f"{work}/state", f"{work}/checkpoint",
                                             max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return f"{work}/state"


def stream_pair_weights(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """(item, neighbor, weight, n): streamed pair weights, up to 30 heaviest neighbours per item."""
    return pair_state.pair_weights(spark, _pair_state(spark, data_dir, work_dir, max_files_per_trigger))


def stream_similar_items(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """(item, neighbor, sim, rank): each item's 20 most similar items, admitted by Hoeffding pruning."""
    return pair_state.similar_items(spark, _pair_state(spark, data_dir, work_dir, max_files_per_trigger))


def _live_state(spark: SparkSession, data_dir: str, ttl: dt.timedelta, work_dir: str | None,
                max_files_per_trigger: int | None) -> str:
    checkpoint = f"{work_dir or work_path(spark, 'live_items')}/checkpoint"
    live_items.start_live_items(spark, _source(data_dir), checkpoint, ttl,
                                max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return checkpoint


def live_pair_weights(spark: SparkSession, data_dir: str, ttl_hours: float = 24.0, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """(item, neighbor, weight, last_ts): pair weights of items that had a pair updated within the time to live."""
    ttl = dt.timedelta(hours=ttl_hours)
    return live_items.live_pair_weights(spark, _live_state(spark, data_dir, ttl, work_dir, max_files_per_trigger), ttl)


def live_similar_items(spark: SparkSession, data_dir: str, ttl_hours: float = 24.0, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None, output_dir: str | None = None) -> DataFrame:
    """(item, neighbor, sim, rank): each living item's 20 most similar items, as of the end of the stream.

    The lists are written to ``output_dir``, a new folder for each run, so an item that died since has none there.
    """
    ttl = dt.timedelta(hours=ttl_hours)
    lists = live_items.live_similar_items(spark, _live_state(spark, data_dir, ttl, work_dir, max_files_per_trigger), ttl)
    output_dir = output_dir or work_path(spark, "similar_items")
    lists.write.parquet(output_dir)
    return spark.read.schema(lists.schema).parquet(output_dir)


def live_top_videos(spark: SparkSession, data_dir: str, k: int = 20, work_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """(hour, video_id, viewers, rank): each hour's ``k`` most watched videos by distinct viewers, late rows included."""
    work = work_dir or work_path(spark, "top_videos")
    top.start_top_videos(spark, f"{data_dir.rstrip('/')}/op_log.parquet", f"{work}/lists", f"{work}/checkpoint", k,
                         max_files_per_trigger).awaitTermination()
    return top.top_videos(spark, f"{work}/lists")


LIVE_TOP_VIDEOS_SQL = """WITH p AS (SELECT date_trunc('hour', try_strptime(log_time, '[%d/%b/%Y:%H:%M:%S %z]')) AS hour, video_id, user_id
  FROM op_log WHERE lower(trim(op_type, ' ')) = 'play' AND video_id IS NOT NULL AND user_id <> ''),
c AS (SELECT hour, video_id, count(DISTINCT user_id) AS viewers FROM p WHERE hour IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY viewers DESC, video_id) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20"""

_ITEMS = """u AS (SELECT DISTINCT seq, ts, update_key, rating FROM rating_updates
       WHERE NOT contains(update_key, '_') AND rating IS NOT NULL)"""

STREAM_ITEM_WEIGHTS_SQL = f"""WITH {_ITEMS},
k AS (SELECT update_key AS item, rating, row_number() OVER (PARTITION BY update_key ORDER BY seq DESC) AS rn FROM u)
SELECT item, CAST(sum(rating) AS BIGINT) AS weight FROM k WHERE rn <= 30 GROUP BY item"""

EXPIRE_STATE_SQL = f"""WITH {_ITEMS},
l AS (SELECT update_key AS item, max(ts) AS last_ts FROM u GROUP BY update_key)
SELECT item, last_ts FROM l WHERE (SELECT max(ts) FROM rating_updates) - last_ts <= INTERVAL 24 HOUR"""

_LIVE_PAIRS = f"""WITH {_ITEMS},
k AS (SELECT update_key AS item, rating, row_number() OVER (PARTITION BY update_key ORDER BY seq DESC) AS rn FROM u),
w AS (SELECT item, CAST(sum(rating) AS BIGINT) AS w FROM k WHERE rn <= 30 GROUP BY item),
q AS (SELECT DISTINCT seq, ts, split_part(update_key, '_', 1) AS i, split_part(update_key, '_', 2) AS j, rating
      FROM rating_updates WHERE contains(update_key, '_') AND rating IS NOT NULL),
d AS (SELECT seq, ts, i AS item, j AS neighbor, rating FROM q UNION ALL SELECT seq, ts, j, i, rating FROM q),
g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY item ORDER BY ts) > INTERVAL 24 HOUR AS idle FROM d),
s AS (SELECT *, count(*) FILTER (WHERE idle) OVER (PARTITION BY item ORDER BY ts DESC) AS later,
             max(ts) OVER (PARTITION BY item) AS last_ts FROM g),
p AS (SELECT item, neighbor, CAST(sum(rating) AS BIGINT) AS weight, max(last_ts) AS last_ts FROM s
      WHERE later - CAST(coalesce(idle, false) AS INTEGER) = 0
        AND (SELECT max(ts) FROM rating_updates) - last_ts <= INTERVAL 24 HOUR
        AND item IN (SELECT item FROM w) AND neighbor IN (SELECT item FROM w) GROUP BY item, neighbor)"""

LIVE_PAIR_WEIGHTS_SQL = f"{_LIVE_PAIRS} SELECT * FROM p"

# The whole number of thousandths whose square reaches no further than the exact square of the similarity.
LIVE_SIMILAR_ITEMS_SQL = f"""{_LIVE_PAIRS},
x AS (SELECT p.item, p.neighbor, weight, a.w * b.w AS ab FROM p JOIN w a ON a.item = p.item JOIN w b ON b.item = p.neighbor),
t AS (SELECT item, neighbor, CASE WHEN weight * weight >= ab THEN 0
        ELSE (SELECT max(k) FROM range(1000) r(k) WHERE k * k * ab <= 1000000 * weight * weight) END AS k FROM x),
r AS (SELECT item, neighbor, k / 1000 AS sim, row_number() OVER (PARTITION BY item ORDER BY k DESC, neighbor) AS rank FROM t)
SELECT item, neighbor, sim, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 20"""
