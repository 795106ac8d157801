"""PageRank without damping, as repeated join + aggregate rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.operators.skew import heavy_keys
from reelflow.session import child_session, require_checkpoint_dir, work_path


def heavy_sources(links: DataFrame, num_partitions: int) -> list:
    """Sources holding more than one partition's average share of the link rows (a bounded list)."""
    return heavy_keys(links, "src", num_partitions)


# Link rows per partition the iteration aims for; small graphs then use few tasks per round.
LINKS_PER_PARTITION = 500_000


def _delete(spark, path: str) -> None:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        fs.delete(jpath, True)


def pagerank(edges: DataFrame, iterations: int = 100, src: str = "src", dst: str = "dst",
             checkpoint_every: int = 10, links_per_partition: int = LINKS_PER_PARTITION) -> DataFrame:
    """(node, rank) after ``iterations`` rounds of undamped PageRank.

    Every page with an out-link starts at 1.0. Each round a page u sends rank(u) / outdeg(u) along
    every link row (repeated links count repeatedly, self links included) and a page's new rank is
    what it receives. Pages that receive nothing drop out; rank reaching a page without out-links
    is lost in the next round. No damping or normalisation.

    Repeated links are merged first into one weighted link (same linear map, fewer rows) and
    written as a table to the checkpoint folder. The rounds run in a child session whose shuffle
    partition count equals the link table's hash partitioning (about ``links_per_partition``
    links each, at most ``spark.sql.shuffle.partitions``) and whose adaptive re-planning is off,
    so each round's aggregation output is already partitioned like the cached links and a round
    costs one shuffle of partial sums; the caller's session settings are not changed. Sources with
    more than a partition's share of the links are spread over salted partitions and their rank is
    replicated to every salt. The plan is cut with a reliable checkpoint every ``checkpoint_every``
    rounds, and the final ranks are written and read back in the caller's session.
    """
    spark = edges.sparkSession
    require_checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    links = (e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
             .join(outdeg, "src").select("src", "dst", (F.col("mult") / F.col("deg")).alias("w")))
    links_path = work_path(spark, "pagerank-links")
    links.write.parquet(links_path)
    stored = spark.read.parquet(links_path)
    n_links = stored.count()
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = max(1, min(configured, -(-n_links // links_per_partition)))
    heavy = heavy_sources(stored, n) if n > 1 else []

    loop = child_session(spark)
    loop.conf.set("spark.sql.adaptive.enabled", "false")
    loop.conf.set("spark.sql.shuffle.partitions", str(n))
    cached = loop.read.parquet(links_path)
    if heavy:
        cached = cached.withColumn("_salt", F.when(F.col("src").isin(heavy), F.pmod(F.xxhash64("dst"), F.lit(n)))
                                   .otherwise(F.lit(0)))
        cached = cached.repartition(n, "src", "_salt").persist()
    else:
        cached = cached.repartition(n, "src").persist()
    ranks = cached.select(F.col("src").alias("node")).distinct().select("node", F.lit(1.0).alias("rank"))
    for i in range(1, iterations + 1):
        if heavy:
            spread = F.when(F.col("node").isin(heavy), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))
            r = ranks.withColumn("_salt", F.explode(spread)).hint("shuffle_hash")
            cond = (cached["src"] == r["node"]) & (cached["_salt"] == r["_salt"])
        else:
            r = ranks.hint("shuffle_hash")
            cond = cached["src"] == r["node"]
        sent = cached.join(r, cond).select("dst", (F.col("w") * F.col("rank")).alias("c"))
        ranks = sent.groupBy(F.col("dst").alias("node")).agg(F.sum("c").alias("rank"))
        if i % checkpoint_every == 0 and i < iterations:
            ranks = ranks.checkpoint(eager=True)
    ranks_path = work_path(spark, "pagerank-ranks")
    ranks.write.parquet(ranks_path)
    cached.unpersist()
    _delete(spark, links_path)
    return spark.read.parquet(ranks_path)
