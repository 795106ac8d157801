"""Chat formatting of logged conversations, with earlier snapshots of a conversation left out.

Services often log a conversation again after every turn, each time from its beginning. Such a snapshot is a
prefix of a longer conversation. Every turn gets a hash of the conversation up to it; a conversation whose
last hash is also a hash inside a longer one is a snapshot, and an anti-join removes it. Of equal
conversations the one with the smallest id stays. The rest is rendered with role marks. Only column
expressions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.common import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


PREFIX = ["n_turns", "hash_a", "hash_b"]


def clean_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, key, text): a null text is empty, a null role is ``unknown``; ``key`` hashes both.

    Turns without a conversation id are left out, as nothing tells which of them belong together.
    """
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    named = turns.filter("conv_id IS NOT NULL")
    return named.select("conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("key"), text.alias("text"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """One row per conversation and prefix: (conv_id, n_turns, hash_a, hash_b, whole).

    A prefix's hash adds up the hashes of its turns, each taken with its place, so the next one follows from
    the last; two sums of 32-bit halves make it 64 bits. Only numbers are shuffled and sorted here.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "key")
    numbers = clean_turns(turns).drop("text")
    same = F.struct("turn", "role", "key").eqNullSafe(F.lag(F.struct("turn", "role", "key")).over(order))
    single = numbers.withColumn("_same", same).filter(~F.col("_same"))
    placed = single.withColumn("n_turns", F.row_number().over(order))
    placed = placed.withColumn("_hash", F.xxhash64("n_turns", "key")).withColumn(
        "whole", F.lead("n_turns").over(order).isNull())
    half_a, half_b = F.col("_hash").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("_hash", 32)
    return placed.select("conv_id", "n_turns", F.sum(half_a).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(
        "hash_a"), F.sum(half_b).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("hash_b"), "whole")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_equal): conversations that no longer one begins with, one for each set of equal ones."""
    prefixes = prefix_hashes(turns)
    whole = prefixes.filter("whole").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"),
                                                          F.count(F.lit(1)).alias("n_equal"))
    inner = prefixes.filter("NOT whole").select(*PREFIX).distinct()
    return whole.join(inner, PREFIX, "left_anti").select("conv_id", "n_turns", "n_equal")


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_equal, text) of every maximal conversation, its turns in order with role marks.

    Turns with the same number are ordered by role and content; exact repeats of a turn count once. A
    conversation becomes one text, so it has to fit into a row as any document does. Role marks inside a
    message lose their inner bars, so that no message can open or close a turn.
    """
    safe = F.replace(F.replace("text", F.lit(TURN_START), F.lit("<im_start>")), F.lit(TURN_END), F.lit("<im_end>"))
    line = F.struct("turn", "role", "key", F.concat(F.lit(TURN_START), "role", F.lit("\n"), safe,
                                                   F.lit(TURN_END + "\n")).alias("line"))
    kept = maximal_conversations(turns)
    rendered = clean_turns(turns).join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id").agg(
        F.sort_array(F.collect_set(line)).alias("lines"))
    text = F.array_join(F.transform("lines", lambda x: x.line), "")
    return rendered.join(kept, "conv_id").select("conv_id", "n_turns", "n_equal", text.alias("text"))


def format_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged conversations as chat texts, without snapshots."""
    return format_chats(read_table(spark, data_dir, "conversations"))
