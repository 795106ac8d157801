"""Mixing sources to target weights by Poisson replication.

A source's documents are repeated at the mean rate that gives the source its target share of the
characters. How often one document appears is Poisson distributed with that mean: a hash of the document and a
seed picks a point of the distribution, whose inverse is the number of copies. No count depends on
any other document, so there is no quota to keep and a repeated run gives the same mixture. The copies are
spread over all partitions and ordered by another hash. Only column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.common import lookup_side, read_table, stored

SEED = 17
# Without given weights, a source's share follows its size to this power: small sources gain, large ones lose.
SIZE_EXPONENT = 0.7


def target_rates(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source",
                 text_col: str = "text", exponent: float = SIZE_EXPONENT) -> DataFrame:
    """Stored table of each source's size, target share and mean number of copies (``rate``).

    ``weights`` are shares of the whole for the sources they name. The other sources divide the rest in
    proportion to size ** ``exponent``. Size is characters, plus one per document. The mixture is as
    large as the input if every share can be met; a weight for an absent source goes to the others.
    """
    length = F.coalesce(F.length(text_col), F.lit(0)).cast("long") + 1
    sizes = stored(docs.groupBy(source).agg(F.sum(length).alias("size")), "source_sizes")
    given = [(name, float(share)) for name, share in (weights or {}).items()]
    named = docs.sparkSession.createDataFrame(given, "_name string, _share double")
    joined = sizes.join(named, F.col(source) == F.col("_name"), "left")
    power = F.when(F.col("_share").isNull(), F.pow("size", F.lit(exponent)))
    total = joined.agg(F.sum("size").alias("size"), F.sum("_share").alias("given"), F.sum(power).alias("power")).first()
    given_share = total["given"] or 0.0
    rest = max(0.0, 1.0 - given_share) if total["power"] else 0.0
    scale = given_share + rest or 1.0
    share = F.coalesce(F.col("_share"), power / F.lit(total["power"] or 1.0) * rest) / scale
    return joined.select(source, "size", share.alias("share"), (share * (total["size"] or 0) / F.col("size")).alias("rate"))


def copy_thresholds(rates: DataFrame, source: str = "source") -> DataFrame:
    """Per source the Poisson distribution function at 0, 1, 2 ...: a document whose point lies at or above
    k of these thresholds appears k times.

    The list ends ten standard deviations above the mean, so its length follows the rate, not the data.
    """
    top = F.ceil(F.col("rate") + 10 * F.sqrt("rate") + 10).cast("int")
    terms = rates.select(source, "rate", F.explode(F.sequence(F.lit(0), top)).alias("k"))
    up_to = Window.partitionBy(source).orderBy("k")
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)))).over(up_to)
    log_rate = F.when(F.col("k") > 0, F.col("k") * F.log(F.greatest("rate", F.lit(1e-300)))).otherwise(F.lit(0.0))
    chance = terms.withColumn("chance", F.exp(log_rate - F.col("rate") - log_factorial))
    reached = chance.select(source, F.sum("chance").over(up_to).alias("reached"))
    return reached.groupBy(source).agg(F.sort_array(F.collect_list("reached")).alias("thresholds"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, key: str = "doc_id",
                source: str = "source", text_col: str = "text", seed: int = SEED,
                exponent: float = SIZE_EXPONENT) -> DataFrame:
    """``docs`` with each row repeated 0, 1, 2 ... times so that sources reach their target shares.

    Adds ``copy`` (1, 2, ...) and replaces a column of that name. Rows come in a random global order. Rows
    without a source form a source of their own. Rows with equal key and text get equal counts.
    """
    docs = docs.drop("copy")
    rates = target_rates(docs, weights, source, text_col, exponent)
    table = stored(copy_thresholds(rates, source), "copy_thresholds").withColumnRenamed(source, "_source")
    # A point in [0, 1) from 53 bits of the hash.
    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, text_col), 11) / F.lit(float(1 << 53))
    joined = docs.withColumn("_point", point).join(
        lookup_side(table, 1024), F.col(source).eqNullSafe(F.col("_source")))
    copies = F.size(F.filter("thresholds", lambda t: t <= F.col("_point")))
    repeated = joined.withColumn("_copies", copies).filter("_copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    order = F.xxhash64(F.lit(seed + 1), key, text_col, "copy")
    shuffled = repeated.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order")
    return shuffled.select(*docs.columns, "copy")


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed so that large sources weigh less and small ones more."""
    return mix_sources(read_table(spark, data_dir, "documents"))
