import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reelflow.llm.manifest import manifest
from tests.llm.odd_texts import odd_documents

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """The root, and for each leaf its (left, right) siblings on the way there."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(at):
            run = place - place % 3
            paths[i].append(("".join(leaves[run:place]), "".join(leaves[place + 1:run + 3])))
            at[i] = place // 3
        leaves = [sha(*leaves[i:i + 3]) for i in range(0, len(leaves), 3)]
    return leaves[0], paths


def expected(rows, copies):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    ordered = {g: sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in names}
    trees = {g: tree([leaf(r) for r in ordered[g]]) for g in names}
    root, onward = tree([trees[g][0] for g in names])
    result = Counter()
    for g, above in zip(names, onward):
        for row, path in zip(ordered[g], trees[g][1]):
            own = [leaf(c) for c in copies if c[0] == row[0]]
            folded = leaf(row) if leaf(row) in own else min(own, default=None)
            for left, right in path + above:
                folded = folded and sha(left, folded, right)
            proof = sha(*(text for step in path + above for text in step))
            result[row[0], leaf(row), trees[g][0], root, proof, folded, folded == root] += 1
    return result


def test_manifest_equals_a_plain_tree(spark):
    # Made-up rows: a group of many rows, lone rows, no group, no key, repeated keys and rows, odd texts.
    rows = [(i, "big", "en", i, f"text {i}\n") for i in range(100)]
    rows += [(7, "big", "en", 7, "other"), (7, "big", "en", 7, "other"), (None, "big", None, None, None),
             (500, "lone", "en", 1, "x"), (501, "ünder", "de", 1, "é\n"), (502, None, None, None, ""), (503, None, "en", 3, "a\nb")]
    rows += [tuple(r) for r in odd_documents(spark).select("doc_id", "source", F.lit("en"), "n_chars", "text").collect()]
    copies = [(*r[:4], r[4] and r[4].replace("\n", "")) if (r[0] or 0) % 2 else r for r in rows if r[0] != 40]
    docs, copy = spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(copies, COLUMNS)
    clashing = docs.withColumn("digest", F.lit("mine")).withColumn("tree", F.lit(1)).withColumn("key", F.lit(2))
    got = Counter(map(tuple, manifest(clashing, copy.repartition(3)).collect()))
    assert got == expected(rows, copies)
    assert {r[-1] for r in got} == {True, False}


def test_one_changed_row_changes_the_root_and_small_tables_work(spark):
    docs = spark.range(10).selectExpr("id AS doc_id", "'a' AS source", "'en' AS lang", "id AS n_chars", "'t' AS text")
    root = lambda rows: {r.root for r in manifest(rows).collect()}
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 9, "T").otherwise(F.col("text")))
    assert len(root(docs) | root(changed)) == 2
    lone = manifest(docs.limit(1)).first()
    assert lone.leaf == lone.subroot == lone.root and lone.proof_sha256 == sha()
    assert manifest(docs.limit(0), docs).count() == 0
