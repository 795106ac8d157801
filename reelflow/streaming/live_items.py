"""Item pairs that are forgotten once an item stays idle, kept as keyed state of one stream.

Updates are those of :mod:`reelflow.streaming.item_state`. An item's neighbours form a set that every update of one of
its pairs renews. Sets live in event time: updates that follow each other within the time to live belong
to one set, whatever order they arrive in. A late update can therefore join two sets that were apart before.

Each item has three state variables:

* ``recent``: its last ratings, whose sum is the item's weight;
* ``sets``: the sets that late updates may still reach, each with the numbers under which its weights are stored;
* ``weights``: the neighbours' weights, in pieces. A micro-batch adds a piece to each set that it renews, in one call to the
  state store however many neighbours it has, and a neighbour's weight is the sum over the set's pieces.

Joining two sets only joins their numbers. A set with many pieces gets one instead. Once the watermark has passed a set's last update by more than the time to live,
no update can renew it, and a timer removes it. Results are read from the state itself, so a batch costs no more
than the items that it touches, and nothing is left out of a result for having been light before.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from reelflow.operators.ordering import top_k_per_key
from reelflow.session import ship_by_value
from reelflow.streaming.item_state import read_update_stream, stream_session

ship_by_value(__name__)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# How long rows may trail behind an earlier micro-batch.
LATENESS = dt.timedelta(days=3)
# Pieces of a set after which they are joined.
PIECES = 16
RECENT = "seqs array<bigint>, ratings array<bigint>"
SETS = "sets array<struct<numbers: array<bigint>, first: bigint, last: bigint>>, next_number bigint, latest bigint"


def micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


class LiveItems(StatefulProcessor):
    """Times are microseconds since the epoch."""

    def __init__(self, ttl_us: int, keep: int):
        self.ttl, self.keep = ttl_us, keep

    def init(self, handle) -> None:
        self.handle = handle
        self.recent = handle.getValueState("recent", RECENT)
        self.sets = handle.getValueState("sets", SETS)
        self.weights = handle.getMapState("weights", "number bigint", "neighbors array<string>, weights array<bigint>")

    def handleInputRows(self, key, rows, timerValues):
        sets, number, latest = self.sets.get() or ([], 0, 0)
        sets, timed = [(*s, Counter()) for s in sets], bool(sets)
        oldest, own = latest - micros(LATENESS), {}
        for chunk in rows:
            pairs = []
            for us, seq, neighbor, rating in zip(*(chunk[c].tolist() for c in ("us", "seq", "neighbor", "rating"))):
                latest = max(latest, us)
                if rating is None or rating != rating:
                    continue
                if not isinstance(neighbor, str):
                    own[seq] = int(rating)
                elif us >= oldest:
                    pairs.append((us, neighbor, int(rating)))
            sets = self._add(sets, sorted(pairs))
            if len(own) > self.keep:
                own = {seq: own[seq] for seq in sorted(own, reverse=True)[:self.keep]}
        if own:
            self._remember(own)
        # Updates that could still renew the others would trail this micro-batch too far.
        sets = [s for s in sets if s[0] or s[2] >= latest - micros(LATENESS) - self.ttl]
        held = []
        for numbers, first, last, added in sets:
            if added:
                numbers, number = self._store(numbers, number, added), number + 1
            held.append((numbers, first, last))
        if held and not timed:
            self._set_timer(held)
        self.sets.update((held, number, latest))
        return iter([])

    def _remember(self, own: dict) -> None:
        kept = dict(zip(*(self.recent.get() or ([], [])))) | own
        newest = sorted(kept, reverse=True)[:self.keep]
        self.recent.update((newest, [kept[seq] for seq in newest]))

    def _add(self, sets: list, pairs: list) -> list:
        """``sets`` with updates in order of time. Those that belong together may reach several sets and so join them."""
        start = 0
        for end in range(1, len(pairs) + 1):
            if end < len(pairs) and pairs[end][0] - pairs[end - 1][0] <= self.ttl:
                continue
            first, last = pairs[start][0], pairs[end - 1][0]
            reached = [s for s in sets if s[1] - self.ttl <= last and first <= s[2] + self.ttl]
            added = reached[0][3] if reached else Counter()
            for s in reached[1:]:
                added.update(s[3])
            for _, neighbor, rating in pairs[start:end]:
                added[neighbor] += rating
            joined = ([n for s in reached for n in s[0]], min([first, *(s[1] for s in reached)]),
                      max([last, *(s[2] for s in reached)]), added)
            sets, start = [s for s in sets if s not in reached] + [joined], end
        return sets

    def _store(self, numbers: list, number: int, added: Counter) -> list:
        """Stores a piece under ``number`` and returns the numbers of its set's pieces."""
        if len(numbers) >= PIECES:
            for old in numbers:
                for neighbor, weight in zip(*self.weights.getValue((old,))):
                    added[neighbor] += weight
                self.weights.removeKey((old,))
            numbers = []
        self.weights.updateValue((number,), (list(added), list(added.values())))
        return [*numbers, number]

    def _set_timer(self, sets: list) -> None:
        self.handle.registerTimer((min(s[2] for s in sets) + self.ttl) // 1000 + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        sets, number, latest = self.sets.get()
        closed = timerValues.getCurrentWatermarkInMs() * 1000 - self.ttl
        living = [tuple(s) for s in sets if s[2] >= closed]
        if living:
            for dead in [n for s in sets if s[2] < closed for n in s[0]]:
                self.weights.removeKey((dead,))
            self._set_timer(living)
        elif sets:
            self.weights.clear()
        self.sets.update((living, number, latest))
        return iter([])

    def close(self) -> None:
        pass


def item_rows(updates: DataFrame) -> DataFrame:
    """(item, neighbor, seq, us, rating): a pair's update goes to both items, any other to its item with no neighbour."""
    names = F.split("update_key", "_", 2)
    one, other = names[0], F.get(names, F.lit(1))
    row = lambda item, neighbor: F.struct(item.alias("item"), neighbor.alias("neighbor"))
    rows = F.when(other.isNull(), F.array(row(one, other))).otherwise(F.array(row(one, other), row(other, one)))
    return updates.select(F.explode(rows).alias("r"), "seq", F.unix_micros("ts").alias("us"), "rating").select(
        "r.*", "seq", "us", F.col("rating").cast("double"))


def start_live_items(spark: SparkSession, source: str, checkpoint: str, ttl: dt.timedelta, keep: int = 30,
                     max_files_per_trigger: int | None = None, available_now: bool = True, state_partitions: int | None = None):
    """Starts the stream. Its only output is its state under ``checkpoint``, from which it also resumes.

    A delivery is counted once by its seq and time. Rows that trail an earlier micro-batch by more than three days are dropped.
    """
    spark = stream_session(spark, source, state_partitions)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    updates = read_update_stream(spark, source, max_files_per_trigger).withWatermark("ts", f"{LATENESS.days} days")
    rows = item_rows(updates.dropDuplicates(["seq", "ts"]))
    state = rows.groupBy("item").transformWithStateInPandas(LiveItems(micros(ttl), keep), "item string", "Append", "EventTime")
    writer = state.writeStream.format("noop").outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def state_table(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """A state variable as of the last committed micro-batch."""
    table = spark.read.format("statestore").option("stateVarName", name).load(checkpoint)
    return table.select(F.col("key.item").alias("item"), *(f"{c}.*" for c in table.columns if "value" in c or "map_key" in c))


def live_item_weights(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(item, weight): the sum of each item's last ratings."""
    recent = state_table(spark, checkpoint, "recent")
    return recent.select("item", F.aggregate("ratings", F.lit(0).cast("long"), lambda total, r: total + r).alias("weight"))


def live_pair_weights(spark: SparkSession, checkpoint: str, ttl: dt.timedelta) -> DataFrame:
    """(item, neighbor, weight, last_ts) of living sets, where both items have a weight of their own.

    A set lives if its last update is at most ``ttl`` older than the newest of all updates.
    """
    sets = state_table(spark, checkpoint, "sets")
    now = sets.agg(F.max("latest")).first()[0] or 0
    living = sets.select("item", F.explode("sets").alias("s")).filter(F.col("s.last") >= now - micros(ttl)).select(
        "item", F.explode("s.numbers").alias("number"), F.timestamp_micros("s.last").alias("last_ts"))
    pieces = state_table(spark, checkpoint, "weights").join(living, ["item", "number"])
    pairs = pieces.select("item", "last_ts", F.inline(F.arrays_zip("neighbors", "weights")).alias("neighbor", "weight")).groupBy(
        "item", "neighbor").agg(F.sum("weight").alias("weight"), F.max("last_ts").alias("last_ts"))
    rated = live_item_weights(spark, checkpoint).select("item")
    both = pairs.join(rated, "item", "left_semi").join(rated.select(F.col("item").alias("neighbor")), "neighbor", "left_semi")
    return both.select("item", "neighbor", "weight", "last_ts")


def similarity(pair: Column, one: Column, other: Column) -> Column:
    """pair / sqrt(one * other) cut to 3 decimals, 0 from 1 on; exact while one * other is below 9e9.

    The root may be off by one in the last decimal; products of whole numbers tell on which side the result lies.
    """
    pair, product = pair.cast("double"), one.cast("double") * other
    guess = F.floor(F.try_divide(1000 * pair, F.sqrt(product)))
    reaches = lambda thousandths: thousandths * thousandths * product <= 1_000_000 * pair * pair
    exact = F.when(reaches(guess + 1), guess + 1).when(reaches(guess), guess).otherwise(guess - 1)
    return F.when(pair * pair < product, exact / 1000).otherwise(F.lit(0.0))


def live_similar_items(spark: SparkSession, checkpoint: str, ttl: dt.timedelta, k: int = 20) -> DataFrame:
    """(item, neighbor, sim, rank): the ``k`` most similar of all living neighbours of each item."""
    weights = live_item_weights(spark, checkpoint)
    side = lambda name: weights.select(F.col("item").alias(name), F.col("weight").alias(f"{name}_weight"))
    scored = live_pair_weights(spark, checkpoint, ttl).join(side("item"), "item").join(side("neighbor"), "neighbor").select(
        "item", "neighbor", similarity(F.col("weight"), F.col("item_weight"), F.col("neighbor_weight")).alias("sim"))
    return top_k_per_key(scored, "item", "sim", "neighbor", k).select("item", "neighbor", "sim", F.col("rank").cast("int"))
