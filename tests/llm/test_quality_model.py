import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.llm import quality_model as qm
from tests.llm.odd_texts import ODD_TEXTS, odd_documents


def test_word_counts_equal_a_plain_count(monkeypatch):
    texts = [(t or "").encode() for t in ODD_TEXTS]
    plain = [Counter(re.findall(rb"[A-Za-z0-9\x80-\xff]+", t.lower())) for t in texts]
    for piece in (qm.PIECE_BYTES, 64):
        monkeypatch.setattr(qm, "PIECE_BYTES", piece)
        keys, counts, sums = qm.word_counts(texts)
        for row, text in enumerate(texts):
            if len(text) < piece:
                assert sorted(counts[keys >> qm.HASH_BITS == row]) == sorted(plain[row].values())
            assert sums[row, qm.CAPITALS] == len(re.findall(rb"[A-Z]", text)) and sums[row, qm.LINES] == text.count(b"\n")


def test_margins_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    model = qm.Model(0.3, rng.normal(size=50), rng.normal(size=(50, 4)), np.zeros(1), np.ones(1))
    owner = np.repeat([0, 1, 2], [5, 1, 9])
    found = qm.Features(owner, np.concatenate([rng.permutation(50)[:n] for n in (5, 1, 9)]), rng.normal(size=15))
    for doc, score in enumerate(qm.margins(model, found)[0]):
        own = [(i, x) for o, i, x in zip(*found) if o == doc]
        pairs = sum(model.vectors[i] @ model.vectors[j] * x * y for n, (i, x) in enumerate(own) for j, y in own[:n])
        assert score == pytest.approx(0.3 + sum(model.weights[i] * x for i, x in own) + pairs)


def test_held_out_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = qm.score_corpus(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    unseen = [r for r in scored if r.held_out]
    assert len(scored) > 3 * len(unseen) > 0 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scored)
    right = {label: np.mean([r.predicted == label for r in unseen if r.quality == label]) for label in (0, 1)}
    assert right[1] >= 0.98 and right[0] >= 0.93, right


def test_odd_rows_and_unusable_labels(spark):
    docs = odd_documents(spark).withColumn("score", F.lit("clash")).withColumn("id", F.lit(1)).withColumn("label", F.lit(2))
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (3, 7), (None, 1)], "doc_id long, quality int")
    nothing = qm.quality_scores(docs, labels).collect()
    assert Counter(r.doc_id for r in nothing) == Counter(r.doc_id for r in docs.collect()) and {r.score for r in nothing} == {0.5}
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int")
    some = qm.quality_scores(docs, labels).collect()
    assert len(some) == len(ODD_TEXTS) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in some)
    assert qm.quality_scores(docs.limit(0), labels).count() == 0
