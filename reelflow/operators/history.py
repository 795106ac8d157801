"""Operators over each key's history: visits, values as of a day, and activity over the last days.

A key may hold a large share of all rows. Windows therefore run only over rows already aggregated to one per key and
period, whose number is bounded by the time the data cover, not by how busy the key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.skew import heavy_keys, hot_key_join
from reelflow.session import require_checkpoint_dir


def sessions(events: DataFrame, user: str, ts: str, item: str, gap_minutes: int = 30) -> DataFrame:
    """Cuts each user's events into sessions; an event more than the gap after the one before opens a new one.

    Events within one clock slot as long as the gap always share a session, so sessions are found from one row per user
    and slot. Output: ``user``, session_no (from 1), start_ts, end_ts, events, and the number of distinct non-null
    ``item`` values as items. Events without a user or time are left out.
    """
    gap = gap_minutes * 60_000_000
    require_checkpoint_dir(events.sparkSession)
    micros = F.unix_micros(ts)
    slotted = events.filter(F.col(user).isNotNull() & F.col(ts).isNotNull()) \
        .groupBy(F.col(user).alias("user"), F.floor(micros / gap).alias("slot"), F.col(item).alias("item")) \
        .agg(F.min(micros).alias("first"), F.max(micros).alias("last"), F.count(F.lit(1)).alias("n")) \
        .checkpoint(eager=True)
    by_time = Window.partitionBy("user").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(by_time) > gap, F.lit(True))
    slots = slotted.groupBy("user", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")) \
        .withColumn("opens", opens.cast("int")) \
        .withColumn("session_no", F.sum("opens").over(by_time).cast("int"))
    totals = slots.groupBy("user", "session_no").agg(
        F.timestamp_micros(F.min("first")).alias("start_ts"), F.timestamp_micros(F.max("last")).alias("end_ts"),
        F.sum("n").alias("events"), F.lit(0).cast("bigint").alias("items"))
    seen = slotted.filter("item IS NOT NULL").select("user", "slot", "item") \
        .join(slots.select("user", "slot", "session_no"), ["user", "slot"]) \
        .groupBy("user", "session_no").agg(F.countDistinct("item").alias("items"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in totals.dtypes[2:5]]
    both = totals.unionByName(seen.select("user", "session_no", *nothing, "items"))
    return both.groupBy(F.col("user").alias(user), "session_no").agg(
        F.max("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.max("events").alias("events"),
        F.max("items").alias("items"))


def as_of_join(facts: DataFrame, history: DataFrame, key: str, day: str, since: str, value: str) -> DataFrame:
    """Every fact row with the latest ``history`` row of its key whose ``since`` is not after the fact's ``day``.

    Adds ``since`` and ``value``, both null without such a row; of several on that day the largest value counts. The
    answer is found once for each distinct key and day, then joined back with the rows of hot keys spread.
    """
    known = history.filter(F.col(key).isNotNull() & F.col(since).isNotNull() & F.col(value).isNotNull()) \
        .groupBy(key, F.col(since).alias(day)).agg(F.max(value).alias("value"))
    known = known.select(key, day, F.struct(F.col(day).alias("since"), "value").alias("state"), F.lit(False).alias("asked"))
    asked = facts.filter(F.col(key).isNotNull() & F.col(day).isNotNull()).select(key, day).distinct() \
        .select(key, day, F.lit(None).cast(known.schema["state"].dataType).alias("state"), F.lit(True).alias("asked"))
    up_to_day = Window.partitionBy(key).orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answers = known.unionByName(asked).withColumn("state", F.max("state").over(up_to_day)) \
        .filter("asked AND state IS NOT NULL") \
        .select(key, day, F.col("state.since").alias(since), F.col("state.value").alias(value))
    return hot_key_join(facts, answers, key, heavy_keys(facts, key), how="left", also_on=(day,))


def recent_activity(events: DataFrame, user: str, day: str, item: str, amount: str, days: int = 7) -> DataFrame:
    """What each user did in the ``days`` days up to each day (a date) on which the user was active.

    Output: ``user``, ``day``, events, items (distinct non-null), active_days, amount (sum, null as 0), and returns:
    whether the user is active on the next day too. An item counts from each day it was seen until it is seen again or
    leaves the period, so distinct items are a running sum of arrivals and departures.
    """
    daily = events.groupBy(F.col(user).alias("user"), F.datediff(day, F.lit("1970-01-01")).alias("d"),
                           F.col(item).alias("item")).agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum(amount), F.lit(0)).alias("amount"))
    seen_next = F.lead("d").over(Window.partitionBy("user", "item").orderBy("d"))
    leaves = F.least(F.col("d") + days, seen_next)
    change = F.when(F.col("item").isNotNull(), 1).otherwise(0)
    steps = daily.withColumn("leaves", leaves).select("user", F.inline(F.array(
        F.struct("d", "events", "amount", change.alias("items"), F.lit(1).alias("active")),
        F.struct(F.col("leaves").alias("d"), F.lit(0).cast("bigint").alias("events"),
                 F.lit(0).cast("bigint").alias("amount"), (-change).alias("items"), F.lit(0).alias("active")))))
    per_day = steps.groupBy("user", "d").agg(F.sum("events").alias("events"), F.sum("amount").alias("amount"),
                                             F.sum("items").alias("items"), F.max("active").alias("active"))
    by_day = Window.partitionBy("user").orderBy("d")
    period = by_day.rangeBetween(1 - days, 0)
    rolled = per_day.select(
        "user", "d", "active", F.sum("events").over(period).alias("events"), F.sum("amount").over(period).alias("amount"),
        F.sum("active").over(period).alias("active_days"),
        F.sum("items").over(by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("items"),
        F.coalesce(F.max("active").over(by_day.rangeBetween(1, 1)) == 1, F.lit(False)).alias("returns"))
    return rolled.filter("active = 1").select(
        F.col("user").alias(user), F.date_add(F.lit("1970-01-01").cast("date"), F.col("d")).alias(day), "events", "items",
        "active_days", F.col("amount").alias(amount), "returns")
