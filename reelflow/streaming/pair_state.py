"""Streaming item-pair similarity with Hoeffding-bound pruning.

Each micro-batch of rating updates (see :mod:`reelflow.streaming.item_state` for the row shape)
updates four state tables:

* ``items``  - per item, its ``keep`` newest ratings (by seq); the item weight is their sum;
* ``pairs``  - per item, all its neighbours with an accumulated pair weight and pair count;
* ``lists``  - per item, up to ``k`` similar items with their similarity;
* ``seen``   - the seqs of counted deliveries, so a repeated delivery is never counted twice.

Within a batch, in order: repeated deliveries are dropped; item updates refresh the item weights;
a pair update ``i_j`` adds its rating to both pair weights (i, j) and (j, i) and its ``n`` to both
pair counts, provided both item weights are positive. Totals of all pairs are kept, so that a neighbour which is
light in every batch can still become heavy; :func:`pair_weights` takes the heaviest when the state is read. Every
touched pair is scored in both directions with :func:`stream_similarity`; a pair already listed takes its new similarity, and an unlisted pair is
added when :func:`hoeffding_prune` admits it. Each list keeps its ``k`` most similar items.

State is versioned by micro-batch: batch ``b`` reads the newest published version below ``b`` and
writes ``<root>/v=<b>/``, publishing it with a marker only after all four tables are written. A
replayed batch therefore rewrites the same version from the same input. Tables are rewritten per
batch. Per item, ``items`` is bounded by ``keep`` ratings and ``lists`` by ``k`` entries; ``pairs`` has as many rows
as there are different pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.streaming.item_state import read_update_stream, stream_session

ITEMS_SCHEMA = "item string, seq bigint, rating bigint, ts timestamp"
PAIRS_SCHEMA = "item string, neighbor string, weight bigint, n bigint, ts timestamp"
LISTS_SCHEMA = "item string, neighbor string, sim double, ts timestamp"
SEEN_SCHEMA = "seq bigint, ts timestamp"
TABLES = {"items": ITEMS_SCHEMA, "pairs": PAIRS_SCHEMA, "lists": LISTS_SCHEMA, "seen": SEEN_SCHEMA}
PUBLISHED = "_PUBLISHED"


def stream_similarity(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """(item, neighbor, sim, n): trunc3(pair weight / sqrt(weight(item) * weight(neighbor))).

    A result of 1 or more is treated as noise and becomes 0. ``pairs`` has (item, neighbor,
    weight, n); ``weights`` has (item, weight).
    """
    wi = weights.select(F.col("item"), F.col("weight").alias("_wi"))
    wj = weights.select(F.col("item").alias("neighbor"), F.col("weight").alias("_wj"))
    raw = F.try_divide(F.col("weight"), F.sqrt(F.col("_wi") * F.col("_wj")))
    sim = (raw * 1000).cast("bigint") / F.lit(1000.0)
    scored = pairs.join(wi, "item").join(wj, "neighbor")
    return scored.select("item", "neighbor", F.coalesce(F.when(sim < 1, sim), F.lit(0.0)).alias("sim"), "n")


def hoeffding_epsilon(n: str = "n", delta: float = 0.95):
    """sqrt(ln(1/delta) / 2n): the Hoeffding bound on a mean of n observations in [0, 1].

    With no observations (n of 0 or null) the bound is infinite.
    """
    bound = F.sqrt(F.try_divide(F.lit(math.log(1.0 / delta)), F.col(n).cast("double") * 2))
    return F.coalesce(bound, F.lit(float("inf")))


def list_floor(lists: DataFrame, k: int = 20) -> DataFrame:
    """(item, floor): the smallest similarity of each full list (``k`` entries); absent otherwise."""
    sized = lists.groupBy("item").agg(F.count(F.lit(1)).alias("_size"), F.min("sim").alias("floor"))
    return sized.filter(F.col("_size") >= k).select("item", "floor")


def hoeffding_prune(candidates: DataFrame, lists: DataFrame, delta: float = 0.95, k: int = 20) -> DataFrame:
    """Admitted candidates: (item, neighbor, sim) rows whose gap below the lists cannot be trusted.

    t is the smaller of the two items' list floors (0 for a list that is not full). A candidate is
    pruned when eps < t - sim, i.e. when with probability about delta its similarity stays below
    both lists' weakest entries; every other candidate is admitted.
    """
    floors = list_floor(lists, k)
    fi = floors.select("item", F.col("floor").alias("_fi"))
    fj = floors.select(F.col("item").alias("neighbor"), F.col("floor").alias("_fj"))
    joined = candidates.join(fi, "item", "left").join(fj, "neighbor", "left")
    t = F.least(F.coalesce("_fi", F.lit(0.0)), F.coalesce("_fj", F.lit(0.0)))
    eps = hoeffding_epsilon("n", delta)
    return joined.filter(~(eps < t - F.col("sim"))).select("item", "neighbor", "sim", *(
        [c for c in candidates.columns if c not in ("item", "neighbor", "sim", "n")]))


def _top(df: DataFrame, key: str, order: list, k: int) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def apply_batch(state: dict[str, DataFrame], batch: DataFrame, keep: int = 30, k: int = 20,
                delta: float = 0.95, materialize=None, dedupe_horizon=None) -> dict[str, DataFrame]:
    """The next state tables from the previous ones and one micro-batch of updates.

    ``materialize(name, df)`` may store a table and return it read back, so later steps build on
    the stored table instead of recomputing it. With ``dedupe_horizon`` (a timedelta) the seen
    deliveries older than the newest time minus the horizon are forgotten, bounding that table;
    a repeated delivery arriving later than that would then count again.
    """
    materialize = materialize or (lambda name, df: df)
    fresh = batch.dropDuplicates(["seq"]).join(state["seen"].select("seq"), "seq", "left_anti")
    fresh = fresh.filter(F.col("rating").isNotNull())

    # Items: keep the newest ratings by seq.
    new_items = fresh.filter(~F.col("update_key").contains("_")).select(
        F.col("update_key").alias("item"), "seq", F.col("rating").cast("bigint").alias("rating"), "ts")
    items = materialize("items", _top(state["items"].unionByName(new_items), "item", [F.col("seq").desc()], keep))
    weights = items.groupBy("item").agg(F.sum("rating").alias("weight"))

    # Pairs: both directions, when both item weights are positive.
    parts = F.split("update_key", "_", 2)
    pair_rows = fresh.filter(F.col("update_key").contains("_")).select(
        F.get(parts, 0).alias("i"), F.get(parts, 1).alias("j"), F.col("rating").cast("bigint").alias("rating"),
        F.col("n").cast("bigint").alias("n"), "ts")
    positive = weights.filter(F.col("weight") > 0).select("item")
    pair_rows = (pair_rows.join(positive.withColumnRenamed("item", "i"), "i", "left_semi")
                 .join(positive.withColumnRenamed("item", "j"), "j", "left_semi"))
    both = pair_rows.select(F.col("i").alias("item"), F.col("j").alias("neighbor"), "rating", "n", "ts").unionByName(
        pair_rows.select(F.col("j").alias("item"), F.col("i").alias("neighbor"), "rating", "n", "ts"))
    delta_pairs = both.groupBy("item", "neighbor").agg(
        F.sum("rating").alias("weight"), F.sum("n").alias("n"), F.max("ts").alias("ts"))
    pairs = materialize("pairs", state["pairs"].unionByName(delta_pairs).groupBy("item", "neighbor").agg(
        F.sum("weight").alias("weight"), F.sum("n").alias("n"), F.max("ts").alias("ts")))

    # Score the touched pairs, rescore listed ones, admit the rest through the Hoeffding test.
    touched = pairs.join(delta_pairs.select("item", "neighbor"), ["item", "neighbor"], "left_semi")
    scored = stream_similarity(touched, weights).join(touched.select("item", "neighbor", "ts"), ["item", "neighbor"])
    listed = state["lists"].select("item", "neighbor")
    rescored = scored.join(listed, ["item", "neighbor"], "left_semi").select("item", "neighbor", "sim", "ts")
    admitted = hoeffding_prune(scored.join(listed, ["item", "neighbor"], "left_anti"), state["lists"], delta, k)
    updated = rescored.unionByName(admitted.select("item", "neighbor", "sim", "ts"))
    kept = state["lists"].join(updated.select("item", "neighbor"), ["item", "neighbor"], "left_anti")
    lists = materialize("lists", _top(kept.unionByName(updated), "item", [F.col("sim").desc(),
                                                                          F.col("neighbor").asc()], k))

    seen = state["seen"].unionByName(fresh.select("seq", "ts")).dropDuplicates(["seq"])
    if dedupe_horizon is not None:
        newest = seen.agg(F.max("ts")).first()[0]
        if newest is not None:
            seen = seen.filter(F.col("ts") >= F.lit(newest - dedupe_horizon))
    seen = materialize("seen", seen)
    return {"items": items, "pairs": pairs, "lists": lists, "seen": seen}


class VersionedState:
    """State tables stored as ``<root>/v=<batch>/<table>`` with a publish marker per version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def published(self) -> list[int]:
        root = self._path(self.root)
        if not self.fs.exists(root):
            return []
        out = []
        for status in self.fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and self.fs.exists(self._path(f"{self.root}/{name}/{PUBLISHED}")):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self, version: int | None) -> dict[str, DataFrame]:
        out = {}
        for name, schema in TABLES.items():
            if version is None:
                out[name] = self.spark.createDataFrame([], schema)
            else:
                out[name] = self.spark.read.schema(schema).parquet(f"{self.root}/v={version}/{name}")
        return out

    def before(self, batch_id: int) -> int | None:
        older = [v for v in self.published() if v < batch_id]
        return older[-1] if older else None

    def begin(self, batch_id: int):
        """Unpublishes version ``batch_id`` (a replay) and returns its table writer."""
        base = f"{self.root}/v={batch_id}"
        marker = self._path(f"{base}/{PUBLISHED}")
        if self.fs.exists(marker):
            self.fs.delete(marker, False)

        def materialize(name: str, df: DataFrame) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{base}/{name}")
            return self.spark.read.schema(TABLES[name]).parquet(f"{base}/{name}")
        return materialize

    def publish(self, batch_id: int) -> None:
        self.fs.create(self._path(f"{self.root}/v={batch_id}/{PUBLISHED}"), True).close()

    def drop(self, batch_id: int) -> None:
        """Deletes one version folder (only called for versions written by the same run)."""
        path = self._path(f"{self.root}/v={batch_id}")
        if self.fs.exists(path):
            self.fs.delete(path, True)

    def latest(self) -> dict[str, DataFrame]:
        versions = self.published()
        return self.read(versions[-1] if versions else None)


def start_pair_similarity(spark: SparkSession, source: str, state_root: str, checkpoint: str, keep: int = 30,
                          k: int = 20, delta: float = 0.95, max_files_per_trigger: int | None = None,
                          dedupe_horizon=None, state_partitions: int | None = None):
    """Starts the pair-similarity stream over what is available; returns the streaming query.

    When batch ``b`` starts, every earlier batch is committed, so versions this run wrote below
    the one ``b`` reads are deleted: at most two versions from the run stay on disk.
    """
    spark = stream_session(spark, source, state_partitions)
    store = VersionedState(spark, state_root)
    written: list[int] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        base = store.before(batch_id)
        for old in [v for v in written if base is not None and v < base]:
            store.drop(old)
            written.remove(old)
        batch = batch.persist()
        apply_batch(store.read(base), batch, keep, k, delta, store.begin(batch_id), dedupe_horizon)
        store.publish(batch_id)
        if batch_id not in written:
            written.append(batch_id)
        batch.unpersist()

    updates = read_update_stream(spark, source, max_files_per_trigger)
    return (updates.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def pair_weights(spark: SparkSession, state_root: str, keep: int = 30) -> DataFrame:
    """(item, neighbor, weight, n) of each item's ``keep`` heaviest neighbours in the latest published state.

    Of equally heavy neighbours the smaller ones come first.
    """
    pairs = VersionedState(spark, state_root).latest()["pairs"].select("item", "neighbor", "weight", "n")
    return _top(pairs, "item", [F.col("weight").desc(), F.col("neighbor").asc()], keep)


def similar_items(spark: SparkSession, state_root: str) -> DataFrame:
    """(item, neighbor, sim, rank) of the latest published lists, rank 1 the most similar."""
    lists = VersionedState(spark, state_root).latest()["lists"]
    w = Window.partitionBy("item").orderBy(F.col("sim").desc(), F.col("neighbor").asc())
    return lists.select("item", "neighbor", "sim", F.row_number().over(w).alias("rank"))
