"""Each hour's most watched videos, kept up to date while log rows arrive in any order.

Spark's state store holds every (hour, video, viewer) once and the number of viewers per hour and video. It has no
watermark: however late a row is, it still corrects its own hour. A micro-batch passes on only the counts that it
changed. As counts never fall, an hour's new list is found among its old list and those changed counts.

Lists are stored under ``<lists>/batch=<id>``, for the hours that the batch changed alone; an hour's newest list replaces
its older ones. A batch reads the lists of earlier batches only, so that one run again after a failure gives the same rows,
which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.times import parse_log_time
from reelflow.operators.ordering import top_k_per_key
from reelflow.streaming.item_state import read_update_stream, stream_session
from reelflow.streaming.live_items import ROCKSDB

LOG_SCHEMA = "log_time string, user_id string, op_type string, video_id string"
LIST_SCHEMA = "hour timestamp, video_id string, viewers bigint, rank int"


def plays(log: DataFrame) -> DataFrame:
    """(hour, video_id, user_id) of rows that show a known user playing a video at a valid time; hours are those of UTC."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(parse_log_time("log_time")) / 3600) * 3600)
    played = (F.lower(F.trim("op_type")) == "play") & F.col("video_id").isNotNull() & (F.col("user_id") != "")
    return log.filter(played).select(hour.alias("hour"), "video_id", "user_id").filter("hour IS NOT NULL")


def top_videos(spark: SparkSession, lists: str, before: int | None = None) -> DataFrame:
    """(hour, video_id, viewers, rank): each hour's newest list, or the newest from batches earlier than ``before``."""
    stored = spark.read.schema(f"{LIST_SCHEMA}, batch bigint").parquet(lists)
    if before is not None:
        stored = stored.filter(F.col("batch") < before)
    newest = stored.withColumn("_newest", F.max("batch").over(Window.partitionBy("hour"))).filter("batch = _newest")
    return newest.select("hour", "video_id", "viewers", "rank").distinct()


def changed_lists(before: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """The new lists of hours in which one of ``counts`` (hour, video_id, viewers) is among the first ``k``."""
    rows = counts.select("hour", "video_id", "viewers", F.lit(True).alias("new")).union(
        before.select("hour", "video_id", "viewers", F.lit(False)))
    latest = rows.groupBy("hour", "video_id").agg(F.max("viewers").alias("viewers"), F.max("new").alias("new"))
    ranked = top_k_per_key(latest, "hour", "viewers", "video_id", k)
    touched = ranked.withColumn("new", F.max("new").over(Window.partitionBy("hour"))).filter("new")
    return touched.select("hour", "video_id", "viewers", F.col("rank").cast("int").alias("rank"))


def start_top_videos(spark: SparkSession, source: str, lists: str, checkpoint: str, k: int = 20,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     state_partitions: int | None = None):
    """Starts the stream over a folder of log files; it resumes from ``checkpoint`` if that holds an earlier run."""
    spark = stream_session(spark, source, state_partitions)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    folder = spark._jvm.org.apache.hadoop.fs.Path(lists)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)

    def store(counts: DataFrame, batch: int) -> None:
        new = changed_lists(top_videos(counts.sparkSession, lists, batch), counts, k)
        new.coalesce(1).write.mode("append").parquet(f"{lists}/batch={batch}")

    viewers = plays(read_update_stream(spark, source, max_files_per_trigger, LOG_SCHEMA)).dropDuplicates()
    counts = viewers.groupBy("hour", "video_id").agg(F.count(F.lit(1)).alias("viewers"))
    writer = counts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
