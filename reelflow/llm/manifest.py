"""Merkle manifest of a dataset: one digest vouches for every row, and a short proof ties each row to it.

Each row is a leaf. The leaves of one group (a source), in key order, form a tree; the roots of all groups, in
group order, form one more tree on top. A level is built by equijoins of its nodes with their siblings, whose numbers
follow from a node's own; the first node of each run of siblings then emits their parent. Proofs are handed down
the same way, from a parent to its children. So every join is on unique keys, and a group of any size is spread
evenly over the tasks.

Digests are lower-case hexadecimal SHA-256 of their inputs' text, one after another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.common import lookup_side, stored
from reelflow.operators.scan import with_position

# Children of a node.
FANOUT = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(columns) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds the digests of each node's siblings, joined to one text before (``left``) and one after it (``right``)."""
    slot = F.col("node") % FANOUT
    joined, siblings = nodes, []
    for step in range(1, FANOUT):
        other, name = (slot + step) % FANOUT, f"_digest{step}"
        side = nodes.select("tree", F.col("node").alias("_sibling"), F.col("digest").alias(name))
        joined = joined.withColumn("_sibling", F.col("node") - slot + other).join(side, ["tree", "_sibling"], "left")
        siblings.append(F.struct(other.alias("slot"), F.col(name).alias("digest")))
    known = F.array_sort(F.filter(F.array(*siblings), lambda s: s["digest"].isNotNull()))
    text = lambda side: F.array_join(F.transform(F.filter(known, side), lambda s: s["digest"]), "")
    return joined.select(*nodes.columns, text(lambda s: s["slot"] < slot).alias("left"),
                         text(lambda s: s["slot"] > slot).alias("right"))


def grow(leaves: DataFrame, largest: int) -> tuple[DataFrame, list[DataFrame]]:
    """The roots of all trees (tree, row, digest, height), and the stored levels below them.

    ``leaves`` is a stored table of (tree, node, size, row, digest): a leaf's number in its tree from 0, the tree's
    number of leaves, at most ``largest``, and anything that belongs to the leaf.
    """
    levels, roots, nodes = [], [], leaves
    while True:
        roots.append(nodes.filter("size = 1").select("tree", "row", "digest", F.lit(len(levels)).alias("height")))
        if largest <= 1:
            return reduce(DataFrame.unionByName, roots), levels
        level = stored(with_siblings(nodes.filter("size > 1")), "tree_level")
        levels.append(level)
        nodes = level.filter(F.col("node") % FANOUT == 0).select(
            "tree", F.expr(f"node div {FANOUT}").alias("node"), F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"),
            F.lit(None).cast(leaves.schema["row"].dataType).alias("row"), digest(F.col("digest"), F.col("right")).alias("digest"))
        largest = -(-largest // FANOUT)


def with_paths(roots: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(row, digest, subroot, path) of every leaf: its tree's root and the siblings on the way up, level by level.

    ``roots`` names each tree's subroot and the path that leads on from there.
    """
    kept = ["tree", "node", "row", "digest", "subroot", "path"]
    below = roots.withColumn("node", F.lit(0).cast("long"))
    found = below.filter(F.col("height") == len(levels)).select(kept)
    for height in reversed(range(len(levels))):
        parents = found.select("tree", F.col("node").alias("_run"), "subroot", F.col("path").alias("_path"))
        children = levels[height].withColumn("_run", F.expr(f"node div {FANOUT}")).join(parents, ["tree", "_run"])
        step = F.array(F.struct("left", "right"))
        found = children.withColumn("path", F.concat(step, "_path")).select(kept).unionByName(
            below.filter(F.col("height") == height).select(kept))
    return found.select("row", "digest", "subroot", "path")


def copied_leaves(leaves: DataFrame, copy: DataFrame) -> DataFrame:
    """Adds ``copied``: the leaf of the copy's row with the same key, null without one.

    Where rows share a key, an equal row is taken if there is one, else the one with the smallest digest.
    """
    same = copy.select(F.col("key").alias("_key"), F.col("digest").alias("_equal")).distinct()
    least = copy.groupBy(F.col("key").alias("_key")).agg(F.min("digest").alias("_least"))
    equal = leaves.join(same, F.col("key").eqNullSafe(F.col("_key")) & (F.col("digest") == F.col("_equal")), "left")
    either = equal.drop("_key").join(least, F.col("key").eqNullSafe(F.col("_key")), "left")
    return either.withColumn("copied", F.coalesce("_equal", "_least")).drop("_key", "_equal", "_least")


def manifest(docs: DataFrame, copy: DataFrame | None = None, key: str = "doc_id", group: str = "source",
             columns=LEAF_COLUMNS) -> DataFrame:
    """Per row: key, leaf, subroot (its group's root), root and proof_sha256 (digest of its siblings up to the root).

    Given a ``copy`` of the dataset, also folded_root, computed from the copy's row with the same key and the
    original siblings, and verified: whether that is the root. A row that the copy lacks has no folded_root and is not
    verified; rows that only the copy has are not reported.

    Rows without a group form one, which comes first; rows without a key come first in their group. Equal keys
    are ordered by leaf. An empty table has an empty manifest.
    """
    leaves = lambda rows: rows.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf_digest(columns).alias("digest"))
    own = leaves(docs)
    if copy is not None:
        own = copied_leaves(own, stored(leaves(copy).drop("group"), "copied_leaves"))
    else:
        own = own.withColumn("copied", F.lit(None).cast("string"))
    order = [F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.asc("digest")]
    placed = stored(with_position(stored(own, "leaves"), order, "place"), "placed_leaves")

    groups = placed.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = stored(with_position(groups, [F.asc_nulls_first("group")], "tree"), "groups")
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    side = lookup_side(groups).withColumnRenamed("group", "_group")
    nodes = placed.join(side, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("place") - F.col("first")).alias("node"), "size", F.struct("key", "copied").alias("row"), "digest")
    subroots, levels = grow(stored(nodes, "tree_leaves"), largest)

    subroots = stored(subroots, "subroots")
    top = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("node"),
                          F.lit(n_groups).cast("long").alias("size"), F.struct("tree", "row", "height").alias("row"), "digest")
    roots, top_levels = grow(top, n_groups)
    roots = stored(roots, "root")
    no_siblings = F.array().cast("array<struct<left:string,right:string>>")
    onward = with_paths(roots.withColumn("subroot", F.col("digest")).withColumn("path", no_siblings), top_levels)
    onward = stored(onward.select("row.*", "digest", F.col("digest").alias("root_of_group"), "subroot", "path"), "group_paths")

    root = F.lit(next((r.digest for r in roots.collect()), None)).cast("string")  # one row
    proven = with_paths(onward.withColumn("subroot", F.col("root_of_group")), levels)
    siblings = F.flatten(F.transform("path", lambda step: F.array(step["left"], step["right"])))
    found = proven.select(F.col("row.key").alias(key), F.col("digest").alias("leaf"), "subroot", root.alias("root"),
                          F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), "row.copied", "path")
    if copy is None:
        return found.drop("copied", "path")
    folded = F.aggregate("path", F.col("copied"), lambda below, step: digest(step["left"], below, step["right"]))
    return found.withColumn("folded_root", folded).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("copied", "path")
