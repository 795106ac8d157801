import math
import os
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest

from reelflow.llm import lm_scoring
from reelflow.llm.piece_lattice import Lattice, Trie, batches
from tests.llm.odd_texts import odd_documents

PIECES = ["▁", "a", "b", "ab", "ba", "▁a", "bab", "▁aba", "é"]


def marginal(word: str, log_p: dict[str, float], byte: float) -> float:
    """Sum over all segmentations by plain recursion."""
    text = "▁" + word

    @cache
    def rest(i: int) -> float:
        if i == len(text):
            return 1.0
        total = sum(math.exp(v) * rest(i + len(p)) for p, v in log_p.items() if text.startswith(p, i))
        return total if text[i] in log_p else total + math.exp(byte * len(text[i].encode())) * rest(i + 1)

    return math.log(rest(0))


def test_lattice_sums_all_segmentations():
    words = ["abab", "a", "", "bababa", "xéa", "\U0001f600b"]
    log_p = np.log(np.linspace(0.02, 0.18, len(PIECES) + 2))
    lattice = Lattice(words, Trie.of(PIECES))
    table = dict(zip(PIECES, log_p))
    assert np.allclose(lattice.forward(log_p)[0], [marginal(w, table, log_p[len(PIECES)]) for w in words])
    uses = lattice.expected_uses(log_p, np.ones(len(words)))
    step = 1e-6
    for i in range(len(PIECES) + 1):  # expected uses are the gradient of the total log probability
        moved = log_p.copy()
        moved[i] += step
        slope = (lattice.forward(moved)[0] - lattice.forward(log_p)[0]).sum() / step
        assert uses[i] == pytest.approx(slope, abs=1e-3)


def check_base(rows, texts):
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    train = Counter(w for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in own)
    n, v = sum(train.values()), len(train)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in train for w in own), n)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2)
        assert r.base_score == pytest.approx(sum(math.log10((train[w] + 1) / (n + v + 1)) for w in own))
        assert r.score < 0


def test_corpus_scores(spark, tiny):
    rows = lm_scoring.score_corpus(spark, tiny).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    check_base(rows, texts)


def test_fitting_raises_the_probability_of_held_out_texts(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").selectExpr("doc_id", "text", "doc_id % 7 = 2 AS held_out")
    scores = lm_scoring.vocabulary_scores(os.path.join(os.environ["TOKENIZER_DIR"], lm_scoring.VOCABULARY_FILE))
    totals = [lm_scoring.score_documents(docs, scores, rounds=n).filter("held_out").agg({"score": "sum"}).first()[0]
              for n in (0, 2)]
    assert totals[1] > 0.75 * totals[0]


def test_odd_rows_and_an_empty_table(spark, tmp_path):
    docs = odd_documents(spark).filter("doc_id != 6")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    check_base(lm_scoring.score_corpus(spark, str(tmp_path)).collect(), {r.doc_id: r.text for r in docs.collect()})
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert lm_scoring.score_corpus(spark, f"{tmp_path}/none").count() == 0


def test_lattice_batches_are_bounded_by_bytes():
    words = [b"x" * n for n in (900_000, 3, 2_000_000, 400_000, 0)] + [b"y" * 300] * 4000
    found = list(batches(words))
    assert sorted(i for own, _ in found for i in own.tolist()) == list(range(len(words)))
    assert all(len(own) == 1 or sum(map(len, texts)) <= 1_000_000 for own, texts in found)
    assert all(texts == [words[i].decode() for i in own] for own, texts in found)
