"""Streaming item state from rating updates: last-N weights and time-to-live expiry.

Updates arrive as ``(seq, ts, update_key, rating, n)`` rows; ``update_key`` without an underscore
is an item update, ``i_j`` a pair update. Deliveries may repeat (same ``seq``), arrive out of order
or late. Both jobs keep per-item state in Spark's state store:

* weights: the item's ratings with the ``keep`` largest ``seq`` values. A repeated delivery either
  is still among them (and is recognised by its seq) or is older than all of them, so
  deduplication needs no global seq table and the result does not depend on arrival order or
  micro-batch boundaries.
* expiry: the item's newest update time in each of 24 windows to a time to live, a plain streaming aggregation.
  The watermark trails the newest event time by the time to live, so an idle item's last window is removed once it
  lies that far back, and rows that late can no longer revive an item.

Each micro-batch's changed items are written to ``<sink>/batch=<id>`` with overwrite, so a
replayed batch rewrites the same folder; the current view is each item's row from its latest
batch. Restarting with the same checkpoint folder resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from reelflow.session import child_session, ship_by_value

UPDATE_SCHEMA = "seq bigint, ts timestamp, update_key string, rating int, n int"
WEIGHT_OUTPUT = "item string, weight bigint"
WEIGHT_STATE = "seqs array<bigint>, ratings array<bigint>"
# Windows to a time to live: an expired item leaves the state at most one of them late.
EXPIRY_WINDOWS = 24
EXPIRY_OUTPUT = "item string, last_ts timestamp"


def item_updates(updates: DataFrame) -> DataFrame:
    """(item, seq, ts, rating) of item updates with a rating."""
    return updates.filter(~F.col("update_key").contains("_") & F.col("rating").isNotNull()).select(
        F.col("update_key").alias("item"), "seq", "ts", "rating")


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


# Source bytes per state partition when the partition count is derived from the backlog.
SOURCE_BYTES_PER_PARTITION = 32 * 1024 * 1024


def stream_session(spark: SparkSession, source: str, state_partitions: int | None = None) -> SparkSession:
    """A child session for one stream, with its own state-partition count.

    The count is fixed when a stream first starts. By default it follows the source's current
    size (``SOURCE_BYTES_PER_PARTITION`` each) but is at least the cluster's default parallelism,
    so the per-item state functions run on every core, and at most the caller's
    ``spark.sql.shuffle.partitions``. The caller's session settings are not changed.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if state_partitions is None:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(source)
        fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
        size = fs.getContentSummary(jpath).getLength() if fs.exists(jpath) else 0
        cores = spark.sparkContext.defaultParallelism
        state_partitions = max(1, min(configured, max(cores, -(-size // SOURCE_BYTES_PER_PARTITION))))
    child = child_session(spark)
    child.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return child


def read_update_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                       schema: str = UPDATE_SCHEMA) -> DataFrame:
    """Rows, by default rating updates, as a file stream from a folder of Parquet files (or one Parquet file)."""
    reader = spark.readStream.schema(schema)
    if _is_file(spark, source):
        # A one-file glob: the file source only treats a non-glob path as its base folder.
        source = f"{source[:-1]}[{source[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _last_n_weights(keep: int):
    def update(key, batches, state):
        if state.exists:
            seqs, ratings = state.get
            kept = dict(zip(seqs, ratings))
        else:
            kept = {}
        for pdf in batches:
            for s, r in zip(pdf["seq"].tolist(), pdf["rating"].tolist()):
                kept[int(s)] = int(r)
        newest = sorted(kept, reverse=True)[:keep]
        state.update(([*newest], [kept[s] for s in newest]))
        yield pd.DataFrame({"item": [key[0]], "weight": [sum(kept[s] for s in newest)]})
    return update


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")
    return write


def _run(query_frame: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    writer = query_frame.writeStream.foreachBatch(_batch_writer(sink)).option("checkpointLocation", checkpoint) \
        .outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_item_weights(spark: SparkSession, source: str, sink: str, checkpoint: str, keep: int = 30,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       state_partitions: int | None = None):
    """Starts the weights stream; each item's weight is the sum of its ``keep`` newest ratings."""
    spark = stream_session(spark, source, state_partitions)
    updates = item_updates(read_update_stream(spark, source, max_files_per_trigger))
    stateful = updates.groupBy("item").applyInPandasWithState(
        _last_n_weights(keep), WEIGHT_OUTPUT, WEIGHT_STATE, "update", GroupStateTimeout.NoTimeout)
    return _run(stateful, sink, checkpoint, available_now)


def start_expiry(spark: SparkSession, source: str, sink: str, checkpoint: str, ttl: dt.timedelta,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 state_partitions: int | None = None):
    """Starts the expiry stream: per item its newest update time, removed after ``ttl`` idle."""
    spark = stream_session(spark, source, state_partitions)
    delay_ms = int(ttl / dt.timedelta(milliseconds=1)) + 1
    raw = read_update_stream(spark, source, max_files_per_trigger).withWatermark("ts", f"{delay_ms} milliseconds")
    span = F.window("ts", f"{max(1, ttl // dt.timedelta(microseconds=EXPIRY_WINDOWS))} microseconds")
    newest = item_updates(raw).groupBy("item", span).agg(F.max("ts").alias("last_ts"))
    return _run(newest.select("item", "last_ts"), sink, checkpoint, available_now)


def current_view(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Each item's row from the latest micro-batch that changed it."""
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(sink)
    cols = [c.split()[0] for c in schema.split(",")]
    latest = rows.groupBy("item").agg(F.max_by(F.struct(*cols), "batch").alias("_r"))
    return latest.select("_r.*")


def item_weights(spark: SparkSession, sink: str) -> DataFrame:
    """(item, weight) as of the last processed micro-batch."""
    return current_view(spark, sink, WEIGHT_OUTPUT)


def alive_items(spark: SparkSession, sink: str, now: dt.datetime, ttl: dt.timedelta) -> DataFrame:
    """(item, last_ts) of items whose newest update is at most ``ttl`` before ``now``."""
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(secs=F.lit(ttl.total_seconds()))
    seen = spark.read.schema(EXPIRY_OUTPUT).parquet(sink).filter(F.col("last_ts") >= cutoff)
    return seen.groupBy("item").agg(F.max("last_ts").alias("last_ts"))


ship_by_value(__name__)
