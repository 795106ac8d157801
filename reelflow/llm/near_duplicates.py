"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Texts are sets of five-word shingles. Documents with equal sets are one class at once, so thousands of copies cost
no more than one. Each class has two signatures, one with equal weights and one with shingles weighted by a dampened
count. Both are cut into bands; classes that agree on a whole band share a bucket. In each bucket all are compared with one member, then with eight times as
many in each round, until all pairs are compared or links join the bucket together. Members with most
bucket mates lead first: the original of many edited copies is closer to each than they are to one
another. So no group is split, and a bucket of alike texts costs few comparisons for each. Where too many of a
pair's registers with equal weights differ, which four bits of each register show, it goes no further. Others are a link if the exact
Jaccard similarity of the two shingle sets is high enough. Groups are the connected components of the links.

The weighted signature only brings further pairs together; every pair must pass the registers with equal weights.
Those agree as often as the exact similarity says, also where one text repeats what the
other lacks. With 30 bands of 6 such registers a pair at the threshold of 0.8 meets in a bucket with probability 0.9999. It is lost by
its differing registers with a probability below 0.00001.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.common import lookup_side, read_table, stored, task_count
from reelflow.llm.components import components
from reelflow.llm.prob_minhash import mix, signatures
from reelflow.session import ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_REGISTERS = 30, 6
# Bits kept of each register, and the 64-bit numbers that hold one bit of all registers.
PLANES, PLANE_LONGS = 4, -(-BANDS * BAND_REGISTERS // 64)
# Standard deviations by which a pair's differing registers may exceed those expected at the threshold.
TOLERANCE = 5
# Shingles that one call of the signature step takes; a longer text goes alone.
SHINGLES_AT_ONCE = 1_000_000
# Members, and shingles of theirs, in one of the two blocks that a task compares at a time.
BLOCK_ROWS, BLOCK_SHINGLES = 256, 500_000
# How many times more members of a bucket lead comparisons in each round.
LEADERS = 8
# ASCII characters that are in no word.
BREAKS = r"[\x00-/:-@\[-`{-\x7f]+"


def word_hashes(docs: DataFrame, key: str, text_col: str) -> DataFrame:
    """(id, words): hashes of each text's lower-case words, empty for a null text."""
    words = F.filter(F.split(F.lower(F.coalesce(text_col, F.lit(""))), BREAKS), lambda w: w != "")
    return docs.select(F.col(key).alias("id"), F.transform(words, lambda w: F.xxhash64(w)).alias("words"))


def shingle_sets(column: pa.ListArray, size: int = SHINGLE_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(distinct shingles, counts) of each text. A text of fewer words is one shingle; one of none has none."""
    offsets = column.offsets.to_numpy()
    words = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        own = words[start:end]
        n = max(1, len(own) - size + 1) if len(own) else 0
        shingle = np.zeros(n, np.uint64)
        for k in range(min(size, len(own))):
            shingle = mix(shingle + own[k:k + n] + np.uint64(k + 1))
        yield np.unique(shingle, return_counts=True)


def sketches(docs: DataFrame, key: str, text_col: str) -> DataFrame:
    """(id, set_a, set_b, bands, planes) of each text with a word.

    These are a 128-bit digest of its shingle set, the band keys of its registers with equal weights and then of those
    weighted by count, and the lowest bits of the former registers.
    """
    schema = f"id {dict(docs.dtypes)[key]}, set_a long, set_b long, bands array<long>, planes array<long>"

    def registers(sets: list, weigh) -> np.ndarray:
        owner = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
        weight = weigh(np.concatenate([c for _, c in sets]))
        return signatures(owner, np.concatenate([s for s, _ in sets]), weight, len(sets), BANDS * BAND_REGISTERS)

    def band_keys(found: np.ndarray) -> np.ndarray:
        cut = found.reshape(len(found), BANDS, BAND_REGISTERS)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(found), BANDS)).copy()
        for k in range(BAND_REGISTERS):
            bands = mix(bands + cut[:, :, k])
        return bands

    def sketch(sets: list) -> tuple[np.ndarray, np.ndarray]:
        found = registers(sets, lambda count: np.ones(len(count)))
        weighted = found.copy()
        repeats = [row for row, (_, count) in enumerate(sets) if count.max() > 1]  # for others, both are the same
        if repeats:
            weighted[repeats] = registers([sets[row] for row in repeats], lambda count: 1 + np.log(count))
        bands = np.concatenate([band_keys(found), band_keys(weighted)], axis=1)
        bits = np.zeros((len(sets), PLANES, 64 * PLANE_LONGS), np.uint8)
        for k in range(PLANES):
            bits[:, k, :found.shape[1]] = (found >> np.uint64(k)) & np.uint64(1)
        return bands.view(np.int64), np.packbits(bits, axis=2).view(np.int64)

    def lists(rows: np.ndarray) -> pa.ListArray:
        ends = np.linspace(0, rows.size, len(rows) + 1).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows, sets):
            bands, planes = sketch(sets)
            digest = lambda salt: np.array([mix(s ^ np.uint64(salt)).sum() for s, _ in sets], np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows)), pa.array(digest(1)), pa.array(digest(2)), lists(bands), lists(planes)],
                names=["id", "set_a", "set_b", "bands", "planes"])

        for batch in batches:
            ids, rows, sets, size = batch.column("id"), [], [], 0
            for row, found in enumerate(shingle_sets(batch.column("words"))):
                if not len(found[0]):
                    continue
                if sets and size + len(found[0]) > SHINGLES_AT_ONCE:
                    yield flush(rows, sets)
                    rows, sets, size = [], [], 0
                rows.append(row)
                sets.append(found)
                size += len(found[0])
            if sets:
                yield flush(rows, sets)

    return word_hashes(docs, key, text_col).mapInArrow(build, schema)


def stored_sets(docs: DataFrame, ids: DataFrame, key: str, text_col: str) -> DataFrame:
    """Stored (id, shingles) of the documents named by ``ids``, the only ones whose sets are compared."""
    wanted = docs.join(lookup_side(ids).withColumnRenamed("id", key), key, "left_semi")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s, _ in shingle_sets(batch.column("words"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["id", "shingles"])

    sets = word_hashes(wanted, key, text_col).mapInArrow(build, f"id {dict(docs.dtypes)[key]}, shingles array<long>")
    return stored(sets, "shingle_sets")


def most_differing(threshold: float) -> float:
    """How many registers of two similar texts may differ in the bits kept."""
    registers, chance = BANDS * BAND_REGISTERS, (1 - threshold) * (1 - 0.5**PLANES)
    return registers * chance + TOLERANCE * math.sqrt(registers * chance * (1 - chance))


def may_be_similar(a: str, b: str, threshold: float) -> Column:
    """Whether the registers of two texts, given as planes, differ no more often than those of similar texts do."""
    differ = F.lit(0)
    for k in range(PLANE_LONGS):
        bits = [F.get(a, F.lit(at)).bitwiseXOR(F.get(b, F.lit(at))) for at in range(k, PLANES * PLANE_LONGS, PLANE_LONGS)]
        differ += F.bit_count(reduce(Column.bitwiseOR, bits))
    return differ <= most_differing(threshold)


def jaccard(a: str, b: str) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def similar_to_first(rows: DataFrame, leaders: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) of bucket members to their bucket's one leader.

    There is at most a pair for each member, and most pairs meet in many buckets, so pairs are made distinct before
    their sets are joined to them.
    """
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    pairs = rows.join(lookup_side(leaders, 192), "band").filter("component != other").filter(
        may_be_similar("planes", "leader_planes", threshold)).select(
        F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    joined = pairs.join(side("b"), "b").join(side("a"), "a")
    return joined.filter(jaccard("a_set", "b_set") >= threshold).select("a", "b")


def first_common_band(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest band key that the texts of each row share, whichever of their two signatures it comes from."""
    first = np.full(len(a), np.iinfo(np.int64).max)
    for x in np.split(a, 2, axis=1):
        for y in np.split(b, 2, axis=1):
            first = np.minimum(first, np.where(x == y, x, np.iinfo(np.int64).max).min(axis=1))
    return first


def similar_members(cells: pa.Table, threshold: float) -> pa.Table:
    """Links (a, b) between a block of one bucket's leading members and a block of all its members.

    Of all buckets a pair meets in, that of its first common band judges it.
    """
    band = cells["band"][0].as_py()
    column = {name: cells[name].combine_chunks() for name in cells.column_names}
    bands, planes = (column[name].flatten().to_numpy().reshape(len(cells), -1) for name in ("bands", "planes"))
    planes = planes.view(np.uint64).reshape(len(cells), PLANES, PLANE_LONGS)  # NumPy counts bits of absolute values
    leads, component = (column[name].to_numpy(zero_copy_only=False) for name in ("leads", "component"))

    first, second = np.flatnonzero(leads), np.flatnonzero(~leads)
    differ = np.bitwise_or.reduce(planes[first][:, None] ^ planes[second][None], axis=2)
    a, b = np.nonzero(np.bitwise_count(differ).sum(axis=2) <= most_differing(threshold))
    a, b = first[a], second[b]
    judged = (component[a] != component[b]) & (first_common_band(bands[a], bands[b]) == band)
    a, b = a[judged], b[judged]

    shingle = np.unique(column["shingles"].flatten().to_numpy(), return_inverse=True)[1]
    size = column["shingles"].value_lengths().to_numpy()
    ends = np.cumsum(size)
    linked = np.zeros(len(a), bool)
    for row in np.unique(a):
        held = np.zeros(len(shingle), bool)
        held[shingle[ends[row] - size[row]:ends[row]]] = True
        common = np.add.reduceat(held[shingle], ends - size, dtype=np.int64)
        own = slice(*np.searchsorted(a, [row, row + 1]))
        shared = common[b[own]]
        linked[own] = shared / (size[row] + size[b[own]] - shared) >= threshold
    return pa.table({"a": column["id"].take(pa.array(a[linked])), "b": column["id"].take(pa.array(b[linked]))})


def similar_to_any(rows: DataFrame, leaders: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) of bucket members to the ``leaders`` of their bucket.

    Members and leaders are cut into blocks of bounded size, and a task compares one of each, so that only links leave
    it. Few members lead at first, so they are what is copied to each block.
    """
    def blocks(members: DataFrame, name: str) -> DataFrame:
        return members.groupBy("band").agg(F.ceil(F.greatest(
            F.count(F.lit(1)) / BLOCK_ROWS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias(name))

    counts = lookup_side(stored(blocks(rows, "all_blocks").join(blocks(leaders, "lead_blocks"), "band"), "bucket_blocks"))

    def cells(members: DataFrame, own: str, other: str, leads: bool) -> DataFrame:
        copied = members.join(counts, "band").withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        block = F.pmod(F.xxhash64("id", "band"), own).cast("int")
        i, j = (block, F.col("other")) if leads else (F.col("other"), block)
        return copied.select("band", i.alias("i"), j.alias("j"), "id", "component", "planes", F.lit(leads).alias("leads"))

    met = cells(leaders, "lead_blocks", "all_blocks", True).unionByName(cells(rows, "all_blocks", "lead_blocks", False))
    schema = ", ".join(f"{name} {dict(rows.dtypes)['id']}" for name in ("a", "b"))
    # A text's set is looked up once, however many blocks it goes to.
    texts = met.groupBy("id", "component", "planes").agg(F.collect_list(F.struct("band", "i", "j", "leads")).alias("cells"))
    spread = texts.join(sets, "id").select("*", F.inline("cells")).drop("cells").repartition(task_count(rows.sparkSession), "band", "i", "j").groupBy("band", "i", "j")
    found = spread.applyInArrow(lambda table: similar_members(table, threshold), schema)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_classes(classes: DataFrame, docs: DataFrame, key: str, text_col: str, threshold: float) -> DataFrame:
    """Links (a, b) between classes, each named by its smallest document; ``classes`` has (id, bands, planes)."""
    rows = classes.select("id", F.explode(F.array_distinct("bands")).alias("band"))
    buckets = stored(rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "buckets")
    shared = rows.join(lookup_side(buckets), "band").groupBy("id")
    mates = stored(shared.agg(F.sum("n").alias("mates"), F.collect_list(F.struct("band", "n")).alias("buckets")), "compared_ids")
    sets = stored_sets(docs, mates.select("id"), key, text_col)
    # A row for each class, with its few buckets, so that finding its component costs the same however many it shares.
    compared_classes = stored(classes.select("id", "planes").join(lookup_side(mates, 64 + 2 * BANDS * 16), "id").join(
        sets.groupBy("id").agg(F.sum(F.size("shingles")).alias("size")), "id"), "compared_classes")

    place = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("mates"), "id"))
    links = docs.sparkSession.createDataFrame([], sets.select(F.col("id").alias("a"), F.col("id").alias("b")).schema)
    compared, limit = 0, 1
    while True:
        groups = lookup_side(components(links)).withColumnRenamed("node", "id")
        rows = compared_classes.join(groups, "id", "left").select(
            "id", F.coalesce("component", "id").alias("component"), "planes", "size", "mates", F.inline("buckets")).filter(
            F.col("n") > compared + 1)
        mixed = rows.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
        rows = stored(rows.join(lookup_side(stored(mixed.select("band"), "mixed_buckets")), "band"), "mixed_rows")
        if rows.isEmpty():
            return links
        # Each task keeps only what may lead before a bucket's members meet to be ranked.
        ranked = rows.withColumn("place", place).filter(F.col("place") <= limit).filter(F.col("place") > compared)
        leaders = stored(ranked.select("band", "id", "component", "planes", "size"), "leaders")
        if compared:
            found = similar_to_any(rows, leaders, sets.join(classes.select("id", "bands"), "id"), threshold)
        else:
            leaders = leaders.drop("size").toDF("band", "leader", "other", "leader_planes")
            found = similar_to_first(rows, leaders, sets, threshold)
        links = stored(links.union(found), "class_links")
        compared, limit = limit, limit * LEADERS


def near_duplicates(docs: DataFrame, key: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Per input row: key, group_id (the smallest key in its group) and kept (whether it is that one).

    Texts without a word are in no group but their own. Rows that share a key are kept or dropped together; those
    without one are in no group and kept.
    """
    docs = docs.select(key, text_col)
    found = stored(sketches(docs, key, text_col), "sketches")
    digest = ["set_a", "set_b"]
    classes = stored(found.groupBy(*digest).agg(F.min(F.struct("id", "bands", "planes")).alias("c"), F.count(F.lit(1)).alias("n"))
                     .select(*digest, "c.id", "c.bands", "c.planes", "n"), "text_classes")
    groups = components(similar_classes(classes, docs, key, text_col, threshold))
    # Only classes of several documents, or with a link, have anything to say.
    named = classes.join(lookup_side(groups), F.col("id") == F.col("node"), "left").filter(
        "n > 1 OR component IS NOT NULL").select(*digest, F.coalesce("component", "id").alias("group_id"))
    named = stored(named, "group_names")
    members = found.select("id", *digest).join(lookup_side(named), digest).select(F.col("id").alias(key), "group_id")
    members = stored(members.distinct(), "group_members").groupBy(key).agg(F.min("group_id").alias("group_id"))
    group = F.coalesce("group_id", key)
    return docs.select(key).join(members, key, "left").select(key, group.alias("group_id"), F.coalesce(group == F.col(key), F.lit(True)).alias("kept"))


def group_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
