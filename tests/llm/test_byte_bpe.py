import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from reelflow.llm import byte_bpe
from tests.llm.odd_texts import odd_documents


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


def expected(rows, ranks):
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = Counter()
    for doc_id, text in rows:
        ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        out[(doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
             hashlib.sha256((text or "").encode()).hexdigest())] += 1
    return out


def test_odd_texts_equal_the_library(spark, ranks):
    docs = odd_documents(spark).withColumn("ids", F.lit("clash"))
    got = Counter(tuple(r) for r in byte_bpe.round_trip(docs, ranks).collect())
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], ranks)


def test_other_columns_stay_and_an_empty_table_works(spark, ranks):
    docs = odd_documents(spark).withColumn("block", F.lit("clash"))
    encoded = byte_bpe.encode_documents(docs, ranks)
    assert encoded.columns == ["doc_id", "source", "n_chars", "block", "ids"]
    assert encoded.filter("block = 'clash'").count() == docs.count()
    assert byte_bpe.round_trip(docs.limit(0), ranks).count() == 0


def test_corpus_round_trip(spark, tiny, ranks):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    got = Counter(tuple(r) for r in byte_bpe.encode_corpus(spark, tiny).collect())
    assert got == expected([tuple(r) for r in docs.collect()], ranks)
