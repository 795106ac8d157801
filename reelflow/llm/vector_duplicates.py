"""Near-duplicate vectors by a pivot-permutation index.

A sample of the vectors serves as pivots. Each vector is described by its nearest pivots in order of
how rare they are, and listed under the rarest ones. Two vectors that share enough pivots always meet in such a list;
there shared pivots are counted and the cosine of what remains is checked in double precision. A pair is
checked only in the first list both are in. Long lists are compared block by block, and a task reports sums
and one link per vector, never pairs. Equal vectors are one entry with a count.

The number of pivots grows with the square root of the number of vectors, so lists do too. No two pivots lie
within twice the link angle of each other. A dense group thus has few of them, which all its members share; with many,
each member would have other nearest ones, and most of the group's links would be lost.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.common import lookup_side, read_table, stored, task_count
from reelflow.llm.components import components
from reelflow.session import ship_by_value

ship_by_value(__name__)

THRESHOLD = 0.95
PIVOTS_PER_ROOT = 3
MAX_PIVOTS = 16_384
NEAREST, SHARED = 12, 3
BLOCK_ROWS = 2_000


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of unit length, in double precision; shorter ones are extended by zeros."""
    offsets = np.asarray(column.offsets)
    values = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = np.zeros((len(column), width))
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(column)), lengths)
    matrix[row, np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1], lengths)] = values[offsets[0]:offsets[-1]]
    largest = np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= largest
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def far_apart(pivots: np.ndarray, threshold: float) -> np.ndarray:
    """Those of ``pivots`` that are farther than twice the link angle from all earlier ones chosen."""
    closest = 2 * threshold**2 - 1
    chosen = pivots[:0]
    for start in range(0, len(pivots), BLOCK_ROWS):
        block = pivots[start:start + BLOCK_ROWS]
        block = block[~(block @ chosen.T > closest).any(axis=1)]
        close = block @ block.T > closest
        free = np.ones(len(block), bool)
        for row in range(len(block)):
            if free[row]:
                free[row + 1:] &= ~close[row, row + 1:]
        chosen = np.concatenate([chosen, block[free]])
    return chosen


def describe(vectors: DataFrame, pivots: np.ndarray, width: int) -> DataFrame:
    """Stored ``vectors`` (id, copies, vector) with ``near``, the numbers of their nearest pivots."""
    nearest = min(NEAREST, len(pivots))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, BLOCK_ROWS) for k in range(0, len(batch), BLOCK_ROWS)):
                close = as_matrix(pa.concat_arrays([part.column("vector")]), width) @ pivots.T
                near = np.argsort(-close, axis=1, kind="stable")[:, :nearest].astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(near), pa.list_(pa.int32()))],
                                                 names=[*part.schema.names, "near"])

    schema = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return stored(vectors.mapInArrow(rank, f"{schema}, near array<int>"), "described_vectors")


def compare(cells: pa.Table, width: int, shared: int, listed: int, threshold: float) -> pa.Table:
    """Links between two blocks of one pivot's list: (id, n_links, low) for each vector with any.

    ``n_links`` counts copies of linked vectors; ``low`` is the smallest vector reachable within the two blocks.
    """
    pivot, i, j = (cells[c][0].as_py() for c in ("pivot", "i", "j"))
    cells = cells.combine_chunks()
    unit = as_matrix(cells["vector"].chunk(0), width)
    near = np.array(cells["near"].to_pylist())
    copies, ids = np.asarray(cells["copies"]), np.asarray(cells["id"])
    block = np.asarray(cells["block"])
    places, local = np.unique(near, return_inverse=True)
    has = np.zeros((len(near), len(places)), np.float32)
    np.put_along_axis(has, local.reshape(near.shape), 1, axis=1)
    # ``near`` is in order of rarity, so a list's own number splits it into earlier and later lists.
    earlier = np.zeros_like(has)
    np.put_along_axis(earlier, local.reshape(near.shape)[:, :listed], 1, axis=1)
    earlier[:, places >= pivot] = 0
    a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
    linked = (has[a] @ has[b].T >= shared) & (earlier[a] @ earlier[b].T == 0) & (unit[a] @ unit[b].T >= threshold)
    if i == j:
        np.fill_diagonal(linked, False)
    n_links = np.zeros(len(ids), np.int64)
    n_links[a] = linked @ copies[b]
    if i != j:
        n_links[b] = copies[a] @ linked
    low = ids.copy()
    far = np.iinfo(np.int64).max
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    a, b, linked = a[rows], b[columns], linked[rows][:, columns]
    while len(a):
        before = low.copy()
        low[a] = np.minimum(low[a], np.where(linked, low[b], far).min(axis=1))
        low[b] = np.minimum(low[b], np.where(linked, low[a][:, None], far).min(axis=0))
        if (before == low).all():
            break
    some = n_links > 0
    return pa.table({"id": ids[some], "n_links": n_links[some], "low": low[some]})


def vector_links(vectors: DataFrame, width: int, threshold: float) -> DataFrame:
    """Stored results of all list comparisons, as :func:`compare` gives them."""
    spark = vectors.sparkSession
    n_pivots = int(min(MAX_PIVOTS, max(1, PIVOTS_PER_ROOT * vectors.count() ** 0.5)))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(n_pivots).select("vector").collect()
    if not sample:
        return spark.createDataFrame([], "id long, n_links long, low long")
    pivots = far_apart(as_matrix(pa.array([r.vector for r in sample], pa.list_(pa.float64())), width), threshold)
    described = describe(vectors, pivots, width)
    counts = {r.pivot: r["count"] for r in described.select(F.explode("near").alias("pivot")).groupBy("pivot").count()
              .collect()}
    by_size = sorted(range(len(pivots)), key=lambda p: (counts.get(p, 0), p))
    place = np.argsort(by_size)
    blocks = [-(-counts.get(p, 0) // BLOCK_ROWS) for p in by_size]
    nearest = min(NEAREST, len(pivots))
    shared = min(SHARED, nearest)
    # Of two sets with this many members in common, the rarest ``listed`` members have one in common.
    listed = nearest - shared + 1

    constant = lambda values: F.from_json(F.lit(json.dumps([int(v) for v in values])), "array<int>")
    ordered = described.withColumn("near", F.sort_array(F.transform("near", lambda p: F.get(constant(place), p))))
    entries = ordered.select("*", F.explode(F.slice("near", 1, listed)).alias("pivot"))
    entries = entries.withColumn("_n", F.get(constant(blocks), F.col("pivot"))).withColumn(
        "block", F.pmod(F.xxhash64("id", "pivot"), F.col("_n")).cast("int"))
    pair = F.struct(F.least("block", F.col("_other")).alias("i"), F.greatest("block", F.col("_other")).alias("j"))
    cells = entries.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1))).withColumn("_cell", pair)
    cells = cells.select("id", "copies", "vector", "near", "pivot", "block", "_cell.i", "_cell.j")
    spread = cells.repartition(2 * task_count(spark), "pivot", "i", "j").groupBy("pivot", "i", "j")
    found = spread.applyInArrow(lambda table: compare(table, width, shared, listed, threshold),
                                "id long, n_links long, low long")
    return stored(found, "vector_links")


def duplicate_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding",
                      threshold: float = THRESHOLD) -> DataFrame:
    """Per input row: key, n_links, component_id (the smallest key reachable by links) and kept.

    Null and zero vectors, those with null or non-finite components and those without a key link with nothing and
    are kept. Rows that repeat a key count as different vectors.
    """
    wide = F.col(vector).cast("array<double>")
    usable = F.coalesce(~F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
                        & F.exists(wide, lambda x: x != 0) & F.col(key).isNotNull(), F.lit(False))
    rows = table.select(F.col(key).alias("id"), F.when(usable, F.col(vector)).alias("vector"))
    digest = [F.xxhash64("vector").alias("digest_a"), F.xxhash64(F.lit(1), "vector").alias("digest_b")]
    rows = rows.select("id", "vector", *digest)
    same = ["digest_a", "digest_b"]
    vectors = stored(rows.filter("vector IS NOT NULL").groupBy(*same).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    links = vector_links(vectors.select("id", "copies", "vector"), width, threshold)
    groups = components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    totals = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    known = vectors.select("id", "copies", *same).join(totals, "id", "left").join(
        groups.withColumnRenamed("node", "id"), "id", "left")
    known = stored(known.select(*same, (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                F.coalesce("component", "id").alias("component_id")), "vector_groups")
    valid = rows.select("id", *(F.when(F.col("vector").isNotNull(), F.col(c)).alias(c) for c in same))
    component = F.coalesce("component_id", "id")
    return valid.join(lookup_side(known), same, "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def group_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return duplicate_vectors(read_table(spark, data_dir, "embeddings"))
