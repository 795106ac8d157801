"""Quality rules per document, with verdicts on hosts from their documents' failures.

Each document is measured and tested alone. Failures are then counted per host (the ``source``), and a
beta distribution fitted to the hosts' failure rates is the prior that pulls the rates of hosts with few
documents towards the common one. On a host whose shrunk rate is too high, documents must also pass
stricter rules. Only column expressions are used.

Words are runs of characters other than space, tab and line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.common import lookup_side, read_table, stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A document fails a soft rule beyond these shares of its words, characters or lines.
SOFT_SYMBOL_SHARE = 0.1
SOFT_REPEATED_SHARE = 0.3
SOFT_DUPLICATE_LINES = 5
MIN_CHARS_PER_WORD, MAX_CHARS_PER_WORD = 2, 20
# Share of failing documents, after shrinking, from which a host is distrusted.
MAX_HOST_RATE = 0.5
# Bits of a window's 64-bit sort key that its position may take from the hash.
MAX_POSITION_BITS = 16
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_window_words(words: Column) -> Column:
    """How many words lie in 3-word windows that occur at least twice in ``words``.

    Windows are sorted as numbers, a hash above the position, so equal windows become neighbours in one
    sort of primitive values. The position takes as many bits as the text needs; for a text of 1,000
    words the hash has 54, so that two different windows practically never count as equal. Where the position
    needs more than ``MAX_POSITION_BITS``, pairs of the whole hash and the position are sorted instead.
    """
    shift_left = lambda value, bits: F.call_function("shiftleft", value, bits)
    shift_right = lambda value, bits: F.call_function("shiftright", value, bits)
    zero, one, three = (F.lit(n).cast("long") for n in (0, 1, 3))

    def covered(starts: Column) -> Column:
        """Words in the windows that begin at the sorted positions ``starts``."""
        own = F.transform(starts, lambda at, i: F.least(three, F.coalesce(F.get(starts, i + 1) - at, three)))
        return F.aggregate(own, zero, lambda total, n: total + n)

    def repeated(keys: Column, window, position) -> Column:
        same = lambda key, i: F.coalesce(window(key) == window(F.get(keys, i)), F.lit(False))
        found = F.filter(keys, lambda key, i: same(key, i - 1) | same(key, i + 1))
        return let(F.sort_array(F.transform(found, position)), covered)

    def count(hashes: Column) -> Column:
        def sorted_keys(bits: Column) -> Column:
            keys = F.transform(hashes, lambda h, i: shift_left(h, bits).bitwiseOR(i.cast("long")))
            return let(F.sort_array(keys), lambda k: repeated(
                k, lambda key: shift_right(key, bits), lambda key: key.bitwiseAND(shift_left(one, bits) - 1)))

        def sorted_pairs() -> Column:
            pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("window"), i.cast("long").alias("position")))
            return let(F.sort_array(pairs), lambda k: repeated(k, lambda key: key["window"], lambda key: key["position"]))

        distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(distinct, zero).otherwise(let(F.length(F.bin(F.size(hashes))), lambda bits: F.when(
            bits > MAX_POSITION_BITS, sorted_pairs()).otherwise(sorted_keys(bits))))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    return F.when(F.size(words) > 3, let(windows(words), count)).otherwise(zero)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replaces the text by n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier one) and n_repeat_words (words in 3-word windows found twice or more)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    values = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).alias("n_repeat_words")))
    counted = docs.drop(*(c for c in MEASURES if c != text_col)).withColumn("_words", values).withColumn(
        "n_symbols", (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")).withColumn(
        "n_dup_lines", let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")))
    others = [c for c in docs.columns if c not in (*MEASURES, text_col)]
    return counted.select(*others, "_words.n_words", "_words.word_chars", "n_symbols", "n_dup_lines",
                          "_words.n_repeat_words")


def with_rules(measured: DataFrame) -> DataFrame:
    """Adds base_failed (too short or mostly repetition) and soft_failed (a stricter rule fails)."""
    words = F.greatest("n_words", F.lit(1))
    per_word = F.col("word_chars") / words
    soft = ((F.col("n_symbols") > SOFT_SYMBOL_SHARE * F.col("word_chars"))
            | (F.col("n_repeat_words") > SOFT_REPEATED_SHARE * F.col("n_words"))
            | (F.col("n_dup_lines") > SOFT_DUPLICATE_LINES)
            | ~per_word.between(MIN_CHARS_PER_WORD, MAX_CHARS_PER_WORD))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", base).withColumn("soft_failed", soft)


def host_rates(ruled: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by the fitted beta prior.

    The prior has the mean and variance of the hosts' rates (method of moments). Its strength is
    between 1 and 1,000 documents, so a few hosts or equal rates still give a proper prior.
    """
    failed = (F.col("base_failed") | F.col("soft_failed")).cast("long")
    hosts = stored(ruled.groupBy(host).agg(F.count(F.lit(1)).alias("n_docs"), F.sum(failed).alias("n_failed")),
                   "host_failures")
    rate = F.col("n_failed") / F.col("n_docs")
    fitted = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread")).first()
    mean, spread = fitted["mean"] or 0.0, fitted["spread"] or 0.0
    strength = min(1000.0, max(1.0, mean * (1 - mean) / spread - 1)) if spread else 1000.0
    return hosts.withColumn("host_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge(docs: DataFrame, key: str = "doc_id", host: str = "source", text_col: str = "text") -> DataFrame:
    """Per input row: key, the five measures, base_failed, soft_failed, host_rate and kept.

    A document is kept unless it fails a base rule, or a soft rule on a distrusted host. A null text has no words.
    Documents without a host share one. Texts are read once; what is joined has numbers only.
    """
    ruled = stored(with_rules(measure(docs.select(key, host, text_col), text_col)), "measured_documents")
    rates = host_rates(ruled, host).select(F.col(host).alias("_host"), "host_rate")
    joined = ruled.join(lookup_side(rates), F.col(host).eqNullSafe(F.col("_host")), "left")
    distrusted = F.coalesce(F.col("host_rate") > MAX_HOST_RATE, F.lit(False))
    kept = ~(F.col("base_failed") | (F.col("soft_failed") & distrusted))
    return joined.select(key, *MEASURES, "base_failed", "soft_failed", "host_rate", kept.alias("kept"))


def judge_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of every document."""
    return judge(read_table(spark, data_dir, "documents"))
