import random
import re
from collections import defaultdict

import numpy as np
import pytest

from reelflow.llm import near_duplicates as nd
from reelflow.llm.components import components
from reelflow.llm.prob_minhash import signatures
from tests.llm.odd_texts import odd_documents


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def shingles(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets, holders, links = {i: shingles(t) for i, t in rows}, defaultdict(list), set()
    for i, own in sets.items():
        common = defaultdict(int)
        for s in own:
            for other in holders[s]:
                common[other] += 1
            holders[s].append(i)
        links |= {(i, o) for o, n in common.items() if n >= 0.8 * (len(own) + len(sets[o]) - n)}
    return roots(sets, links)


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    expected = {n: c for n, c in roots(range(400), links).items() if n != c}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == expected


def test_registers_agree_as_often_as_the_probability_jaccard_similarity():
    weights = {1: {i: 1.0 for i in range(100, 400)}, 2: {i: 1.0 + (i % 3) for i in range(200, 450)}, 3: {5: 2.0}}
    owner = np.concatenate([np.full(len(w), k - 1) for k, w in weights.items()])
    element = np.array([i * 0x12345678ABCDEF1 % 2**64 for w in weights.values() for i in w], np.uint64)
    found = signatures(owner, element, np.array([v for w in weights.values() for v in w.values()]), 3, 4096)
    x, y = weights[1], weights[2]
    total = {*x, *y}
    expected = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in total) for i in {*x} & {*y})
    assert (found[0] == found[1]).mean() == pytest.approx(expected, abs=0.03)
    assert (found[2] == found[2][0]).all()


def made_rows():
    """Texts made for the test: a large group of near copies, a chain of edits, a shared passage, odd texts."""
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(10_000)}" for _ in range(n)]
    base, passage = text(200), text(60)
    rows = []
    for _ in range(60):
        copy = list(base)
        copy[rng.randrange(200)] = "edited"
        rows.append(" ".join(copy))
    chain = text(200)
    for k in range(12):
        chain = [*chain[:k * 12], *text(3), *chain[k * 12 + 3:]]
        rows.append(" ".join(chain))
    rows += [" ".join(text(50) + passage + text(50)) for _ in range(40)] + [rows[0]] * 20
    return list(enumerate(rows, 1000))


def test_groups_equal_brute_force(spark, tiny):
    odd = [(r.doc_id, r.text) for r in odd_documents(spark).filter("doc_id != 6").collect()]
    corpus = [(r.doc_id + 5000, r.text) for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    rows = made_rows() + odd + corpus
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = nd.near_duplicates(docs).collect()
    assert {r.doc_id: r.group_id for r in found} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.group_id) for r in found) and len(found) == len(rows)


def test_buckets_of_alike_texts_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_ROWS", 16)
    rng = random.Random(8)
    base = [f"w{rng.randrange(10_000)}" for _ in range(200)]
    rows = []
    for key in range(150):  # most pairs of these made-up texts are 65% to 85% alike
        copy = list(base)
        for place in rng.sample(range(200), rng.choice([3, 4, 5])):
            copy[place] = f"edit{rng.randrange(10_000)}"
        rows.append((key, " ".join(copy)))
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in found} == brute_force(rows)


def test_a_passage_repeated_in_one_of_two_near_copies(spark):
    rng = random.Random(9)
    rows = []
    for key in range(0, 60, 2):  # made-up texts, each with a copy that ends in a menu repeated 40 times
        text, menu = ([f"w{rng.randrange(10_000)}" for _ in range(n)] for n in (104, 18))
        rows += [(key, " ".join(text)), (key + 1, " ".join(text + 40 * menu))]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = brute_force(rows)
    assert all(expected[key + 1] == key for key in range(0, 60, 2))
    assert {r.doc_id: r.group_id for r in found} == expected


def test_repeated_keys_and_an_empty_table(spark):
    docs = odd_documents(spark)
    assert nd.near_duplicates(docs).count() == docs.count()
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_a_text_meets_its_component_once_however_many_buckets_it_shares(spark, monkeypatch):
    kept, store = {}, nd.stored
    monkeypatch.setattr(nd, "stored", lambda df, name: kept.setdefault(name, []).append(store(df, name)) or kept[name][-1])
    words = [f"w{n}" for n in range(200)]
    docs = spark.createDataFrame([(n, " ".join([*words, f"end{n}"])) for n in range(12)], "doc_id long, text string")
    assert {r.group_id for r in nd.near_duplicates(docs).collect()} == {0}
    (classes,) = kept["compared_classes"]
    assert classes.count() == 12 and classes.filter("size(buckets) > 1").count() == 12
