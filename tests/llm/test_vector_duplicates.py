import numpy as np
import pytest

from reelflow.llm import vector_duplicates as vd
from tests.llm.test_near_duplicates import roots


def brute_force(rows):
    ids = [i for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    vectors = {i: np.array(v, np.float64) for i, v in rows if i in set(ids)}
    width = max(map(len, vectors.values()), default=0)
    unit = np.array([np.pad(vectors[i], (0, width - len(vectors[i]))) for i in ids]).reshape(len(ids), width)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(close))]
    count = dict(zip(ids, close.sum(axis=1).tolist()))
    return {i: (count.get(i, 0), c) for i, c in roots([i for i, _ in rows], links).items()}


def found(spark, rows):
    out = vd.duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, near long")).collect()
    assert all(r.kept == (r.component_id == r.vec_id) for r in out) and len(out) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in out}


@pytest.mark.parametrize("block_rows", [vd.BLOCK_ROWS, 40])
def test_groups_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vd, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=32)
    vectors = [*rng.normal(size=(300, 32)), *(centre + 0.1 * rng.normal(size=(150, 32))), *([centre] * 30)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None, 1.0], [float("inf"), 1.0], [1e-30] * 32, [1.0] * 32, [2.0] * 32]
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], 0)
            for i, v in enumerate([*vectors, *odd])]
    assert found(spark, rows) == brute_force([r[:2] for r in rows])


@pytest.mark.parametrize("alike", [0.95, 0.93])
def test_links_of_a_large_noisy_group_are_found(spark, alike):
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    group = alike**0.5 * unit(rng.normal(size=64)) + (1 - alike)**0.5 * unit(rng.normal(size=(4_000, 64)))
    vectors = np.concatenate([group, unit(rng.normal(size=(8_000, 64)))]).astype(np.float32)
    close = unit(vectors[:4_000].astype(np.float64))
    expected = (close @ close.T >= 0.95).sum(axis=1) - 1
    links = found(spark, [(i, v, 0) for i, v in enumerate(vectors.tolist())])
    counts = np.array([links[i][0] for i in range(4_000)])
    assert (counts <= expected).all() and counts.sum() >= 0.98 * expected.sum(), counts.sum() / expected.sum()


def test_corpus_recall(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").collect()]
    expected = brute_force(rows)
    links = {r.vec_id: r.n_links for r in vd.group_vectors(spark, f"{data_root}/sf0.01").collect()}
    assert all(links[i] <= n for i, (n, _) in expected.items())
    assert sum(links.values()) >= 0.98 * sum(n for n, _ in expected.values())


def test_empty_tables(spark):
    assert found(spark, []) == {}
    assert found(spark, [(1, None, 0)]) == {1: (0, 1)}


def test_vectors_without_a_key_link_with_nothing(spark):
    rows = [(None, [1.0, 0.0]), (None, [0.0, 1.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01])]
    found = vd.duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True), (None, 0, None, True)]
