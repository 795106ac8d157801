"""From raw documents to token ids: quality rules, near-duplicate removal, source mixing, encoding.

Each stage works on all documents the one before it kept. :func:`run` writes every stage's result as Parquet to
the session's working folder and reads it back for the next. Documents are judged by a key of their row, as ids may
repeat or be missing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.byte_bpe import RANKS_FILE, load_ranks, round_trip
from reelflow.llm.common import lookup_side, read_table, stored
from reelflow.llm.mixing import mix_sources
from reelflow.llm.near_duplicates import near_duplicates
from reelflow.llm.quality_rules import judge


ROW = "_row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a key of each row's own."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed_documents")


def without_rejected(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``rows`` except those whose verdict is not to keep them, without their keys. Only the rejected keys are joined."""
    rejected = stored(verdicts.filter("NOT kept").select(ROW), "rejected_rows")
    return rows.join(lookup_side(rejected, 16), ROW, "left_anti").select([c for c in rows.columns if c != ROW])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, given their host's record."""
    rows = with_row_keys(docs)
    return without_rejected(rows, judge(rows, ROW))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    rows = with_row_keys(docs)
    groups = near_duplicates(rows, ROW).select(ROW, "group_id")
    members = stored(groups.join(rows.select(ROW, "doc_id"), ROW), "grouped_rows")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    chosen = stored(members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"), first.alias("first")).filter("n > 1"),
                    "chosen_rows")
    return without_rejected(rows, members.join(lookup_side(chosen), "group_id").select(
        ROW, (F.col(ROW) == F.col("first")).alias("kept")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares, in random order."""
    return mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, per document of the mixture."""
    return round_trip(docs, load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("source mixing", mix),
    ("byte BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
