"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of vectors scaled to whole numbers, so they are exact. All rows are searched for each anchor,
in buckets of rows of like length, longest first. A bucket keeps, for each coordinate, its rows sorted by
that coordinate of their direction. A row that still can score enough must have an angle to the anchor, and so
coordinates, in a certain range; the ranges for the anchor's largest coordinates are looked up in the lists, and
only rows in all of them are scored. The better the rows found so far, the narrower the ranges.

A task compares a bounded number of anchors with a bounded number of buckets and keeps the best few for each anchor.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.common import stored, task_count
from reelflow.operators.scan import with_position
from reelflow.session import ship_by_value

ship_by_value(__name__)

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# Rows of a bucket, buckets that a task searches, and the most and the fewest anchors it searches them for.
BUCKET_ROWS, TASK_BUCKETS, MOST_ANCHORS, FEWEST_ANCHORS = 2048, 8, 1024, 64
# Coordinates of an anchor whose ranges are looked up.
FOCUS = 4
# What rounding may add to a coordinate or a cosine.
SLACK = 1e-9
# Scaled vectors are shorter than this, so that every score fits 64 bits.
LENGTH_LIMIT = 2.0**31
BUCKET = "bucket long, longest double, width int, kind string, ids binary, places binary, labels binary, vectors binary, lists binary"
BEST = "anchor long, goal int, id long, score long, place long"


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    column = column.combine_chunks()
    size = column.value_lengths().to_numpy()
    width = max(width, size.max(initial=0))
    rows = np.zeros((len(size), width), np.int64)
    rows[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
    return rows


def directions(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros(vectors.shape), where=length > 0)


def pack_bucket(rows: pa.Table) -> pa.Table:
    """One row with a bucket's vectors and, for each coordinate, the list of its rows sorted by it."""
    vectors = matrix(rows["vector"])
    lists = np.argsort(directions(vectors), axis=0).T.astype(np.uint16)
    largest = np.abs(vectors).max(initial=0)
    kind = np.dtype(np.int16 if largest < 2**15 else np.int32)
    plain = lambda name: np.ascontiguousarray(rows[name].to_numpy()).tobytes()
    return pa.table({
        "bucket": rows["bucket"][:1], "longest": [max(rows["length"].to_pylist())],
        "width": pa.array([vectors.shape[1]], pa.int32()), "kind": [kind.str], "ids": [plain("id")],
        "places": [plain("place")], "labels": [plain("label")], "vectors": [vectors.astype(kind).tobytes()],
        "lists": [np.ascontiguousarray(lists).tobytes()]})


def feasible_rows(direction: np.ndarray, cosine: float, units: np.ndarray, lists: np.ndarray) -> np.ndarray | slice:
    """Rows of a bucket whose cosine with ``direction`` may reach ``cosine``."""
    if cosine <= 0:
        return slice(None)
    focus = np.argsort(-np.abs(direction))[:FOCUS]
    angle, reach = np.arccos(np.clip(direction[focus], -1, 1)), math.acos(min(cosine, 1.0))
    low = np.cos(np.minimum(np.pi, angle + reach)) - SLACK
    high = np.cos(np.maximum(0, angle - reach)) + SLACK
    ranges = []
    for at, least, most in zip(focus, low, high):
        values = units[:, at]
        ranges.append((np.searchsorted(values, least, "left", sorter=lists[at]),
                       np.searchsorted(values, most, "right", sorter=lists[at])))
    shortest = min(range(len(ranges)), key=lambda k: ranges[k][1] - ranges[k][0])
    rows = lists[focus[shortest]][slice(*ranges[shortest])]
    for k, at in enumerate(focus):
        if k != shortest:
            values = units[rows, at]
            rows = rows[(values >= low[k]) & (values <= high[k])]
    return rows


def search(anchors: pa.Table, buckets: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The ``k`` best rows of these buckets for each goal, a range of scores, of each anchor."""
    vectors = matrix(anchors["vector"]) if len(anchors) else np.zeros((0, 0))
    units, lengths = directions(vectors), np.linalg.norm(vectors, axis=1)
    goals = [[[goal["low"], goal["high"], np.empty((3, 0), np.int64)] for goal in own] for own in anchors["goals"].to_pylist()]
    owners = list(zip(anchors["place"].to_pylist(), anchors["label"].to_pylist()))
    for packed in sorted(buckets.to_pylist(), key=lambda b: b["bucket"]):
        ids, places = (np.frombuffer(packed[name], np.int64) for name in ("ids", "places"))
        labels = np.frombuffer(packed["labels"], np.int32)
        width = max(packed["width"], vectors.shape[1])
        pad = lambda rows: np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
        rows = pad(np.frombuffer(packed["vectors"], packed["kind"]).reshape(len(ids), packed["width"]))
        lists = np.frombuffer(packed["lists"], np.uint16).reshape(packed["width"], len(ids))
        lists = np.concatenate([lists, np.tile(np.arange(len(ids), dtype=np.uint16), (width - len(lists), 1))])
        exact = np.float64 if packed["longest"] * lengths.max(initial=0) < 2**52 else np.int64
        row_units, rows, wanted, wanted_units = directions(rows), rows.astype(exact), pad(vectors).astype(exact), pad(units)
        for i, (own_place, own_label) in enumerate(owners):
            if not goals[i]:
                continue
            reach = lengths[i] * packed["longest"]
            cosine = min(goal[0] for goal in goals[i]) / reach if reach else 0.0
            if cosine > 1 + SLACK:
                continue
            near = feasible_rows(wanted_units[i], cosine - SLACK, row_units, lists)
            scores = (rows[near] @ wanted[i]).astype(np.int64)
            fits = ((labels[near] == own_label) == same_label) & (places[near] != own_place)
            for goal in goals[i]:
                low, high, found = goal
                new = np.flatnonzero(fits & (scores >= low) & (scores <= high))
                if len(new):
                    found = np.concatenate([found, [scores[new], ids[near][new], places[near][new]]], axis=1)
                    goal[2] = found[:, np.lexsort((found[2], found[1], -found[0]))[:k]]
                    if goal[2].shape[1] == k:
                        goal[0] = int(goal[2][0, -1])
    best = [(owners[i][0], number, row_id, score, place) for i, own in enumerate(goals) for number, goal in enumerate(own)
            for score, row_id, place in goal[2].T.tolist()]
    columns = list(zip(*best)) or [[]] * 5
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["anchor", "goal", "id", "score", "place"])


def best_rows(anchors: DataFrame, buckets: DataFrame, n_buckets: int, same_label: bool, k: int) -> DataFrame:
    """(anchor, goal, id, score, place, rank): the ``k`` best rows for each goal of each anchor, among all buckets.

    ``anchors`` is a stored table with ``goals``, a short list of (low, high): the range in which scores must lie.
    """
    n_stripes = -(-n_buckets // TASK_BUCKETS)
    n_anchors = anchors.count()
    spread = min(n_anchors / FEWEST_ANCHORS, task_count(anchors.sparkSession) / max(n_stripes, 1))
    n_packs = max(1, math.ceil(max(n_anchors / MOST_ANCHORS, spread)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("pack", F.pmod(F.xxhash64("place"), F.lit(n_packs)).cast("int")).withColumn(
        "stripe", every(max(n_stripes, 1)))
    right = buckets.withColumn("stripe", F.pmod("bucket", F.lit(max(n_stripes, 1))).cast("int")).withColumn("pack", every(n_packs))
    tasks = min(n_packs * max(n_stripes, 1), 2 * task_count(anchors.sparkSession))
    cells = lambda side: side.repartition(tasks, "pack", "stripe").groupBy("pack", "stripe")
    found = cells(left).cogroup(cells(right)).applyInArrow(lambda a, b: search(a, b, same_label, k), BEST)
    place = F.row_number().over(Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id", "place"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` best-scoring other rows of its label. For each, the best ``negatives``
    rows of other labels with 50% to 95% of its score are returned. Equal scores are ordered by key.

    Rows without a key, label or vector, or with a null or non-finite component, take no part; nor do vectors whose
    scaled length is 2**31 or more. Components that a shorter vector lacks count as 0. Rows that share a key are rows of
    their own. A positive with a score below 0 has no negatives.
    """
    value = F.col(vector_col)
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * SCALE))
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.filter(F.col(key).isNotNull() & F.col(label_col).isNotNull() & value.isNotNull() & ~bad).select(
        F.col(key).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"), whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    scaled = usable.withColumn("length", length).filter(F.col("length") < LENGTH_LIMIT)
    placed = with_position(scaled, [F.desc("length"), F.asc("id")], "place")

    rows = placed.withColumn("bucket", F.expr(f"(place - 1) div {BUCKET_ROWS}"))
    buckets = stored(rows.drop("is_anchor").groupBy("bucket").applyInArrow(pack_bucket, BUCKET), "vector_buckets")
    n_buckets = buckets.count()
    any_score = F.array(F.struct(F.lit(-2**62).cast("long").alias("low"), F.lit(2**62).cast("long").alias("high")))
    anchors = stored(placed.filter("is_anchor").select("id", "place", "label", "vector", any_score.alias("goals")), "anchors")

    alike = stored(best_rows(anchors, buckets, n_buckets, True, positives).filter("score >= 0"), "positives")
    low, high = F.expr("(score + 1) div 2"), F.expr("score - (score + 19) div 20")
    goals = alike.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.struct(low.alias("low"), high.alias("high")).alias("goal")))).alias("ranked"))
    aimed = anchors.drop("goals").join(goals, F.col("place") == F.col("anchor")).select(
        "id", "place", "label", "vector", F.transform("ranked", lambda r: r["goal"]).alias("goals"))
    unlike = best_rows(stored(aimed, "anchors"), buckets, n_buckets, False, negatives)

    pairs = alike.join(anchors.select(F.col("place").alias("anchor"), F.col("id").alias("anchor_id")), "anchor").select(
        "anchor", "anchor_id", (F.col("rank") - 1).alias("goal"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return unlike.join(pairs, ["anchor", "goal"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
