import re
from collections import Counter

from pyspark.sql import functions as F

from reelflow.llm import quality_rules
from tests.llm.odd_texts import odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_equal_a_plain_count(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text", "source").union(
        odd_documents(spark).select("doc_id", "text", "source")).union(
        spark.createDataFrame([(900, "a b a b a b a", "x"), (901, "a b c d a b c a b c\na b c\n\na b c", "x")],
                              "doc_id long, text string, source string"))
    got = Counter(tuple(r)[:7] for r in quality_rules.judge(docs.withColumn("n_words", F.lit("clash"))).collect())
    assert got == Counter((r.doc_id, *measured(r.text)) for r in docs.collect())
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_small_hosts_are_pulled_to_the_common_rate(spark):
    clean, junk = " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i} ###############" for i in range(60))
    rows = [(i, clean if i % 10 else junk, f"good{i % 5}") for i in range(200)]
    rows += [(1000 + i, junk if i else clean, "bad") for i in range(50)] + [(2000, junk, "new"), (2001, junk, None)]
    verdicts = {r.doc_id: r for r in quality_rules.judge(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(verdicts) == len(rows)
    assert 0 < verdicts[2000].host_rate < 1 and verdicts[1001].host_rate > quality_rules.MAX_HOST_RATE
    assert all(verdicts[i].kept for i in range(200)) and verdicts[1000].kept and not verdicts[1001].kept


def test_texts_are_measured_without_python_or_a_shuffle(spark, tiny):
    plan = quality_rules.measure(spark.read.parquet(f"{tiny}/documents.parquet"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_windows_of_a_very_long_text_are_told_apart_by_their_whole_hash(spark):
    # Made-up text: the hashes of the windows that begin with x377808 and x4675808 have their lowest 44 bits in common.
    words = [*(f"w{i}" for i in range(530_000)), *"x377808 y z a b c d x4675808 y z e a b c".split()]
    docs = spark.createDataFrame([(1, " ".join(words), "host")], "doc_id long, text string, source string")
    assert quality_rules.judge(docs).first().n_repeat_words == 6
