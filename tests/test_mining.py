"""Basket cleaning and FP-growth on the 15-row loan table and hand-made baskets."""

from itertools import combinations

from pyspark.sql import functions as F

from reelflow.operators import mining

# The 15 loan rows (age, work, house, credit, label), one digit per field.
LOAN_ROWS = "00000 00010 01101 01101 00000 10000 10010 11111 10121 10121 20121 20111 21011 21021 20000".split()


def loan_tx(spark):
    df = spark.createDataFrame([tuple(int(c) for c in r) for r in LOAN_ROWS],
                               "age int, work int, house int, credit int, label int")
    return mining.table_to_transactions(df, ["age", "work", "house", "credit", "label"])


def test_loan_itemsets_and_rules(spark):
    model = mining.fit_fpgrowth(loan_tx(spark), 0.2, 0.7)
    sets = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(model).collect()}
    sizes = [sum(1 for s in sets if len(s) == k) for k in (1, 2, 3, 4)]
    assert len(sets) == 55 and sizes == [12, 27, 13, 3]
    rules = {(tuple(r.antecedent), r.consequent): r.confidence for r in mining.association_rules(model).collect()}
    assert len(rules) == 51
    assert rules[(("house:1",), "label:1")] == 1.0 and rules[(("house:0",), "label:0")] == 0.75


def test_itemsets_match_subset_enumeration(spark):
    tx = [tuple(f"{c}:{v}" for c, v in zip(["age", "work", "house", "credit", "label"], r)) for r in LOAN_ROWS]
    counts = {}
    for t in tx:
        for k in range(1, len(t) + 1):
            for s in combinations(sorted(t), k):
                counts[s] = counts.get(s, 0) + 1
    want = {s: c for s, c in counts.items() if c >= 3}
    model = mining.fit_fpgrowth(loan_tx(spark), 0.2, 0.7)
    assert {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(model).collect()} == want


def test_basket_cleaning(spark):
    lines = ["(2,5:10 7:3)", "(5,5:1 8:2)", "(1,3:12345678901 4:2)", "", "(7)", "2,9:1  4:1", "(0,1:1,2:2)"]
    tx = mining.filter_unique_items(mining.sparse_to_transactions(
        spark.createDataFrame([(x,) for x in lines], "line string")))
    assert sorted(tuple(r["items"]) for r in tx.collect()) == sorted(
        [("2", "5", "7"), ("1", "3:12345678901", "4"), ("7",), ("2", "9", "4"), ("0", "1", "2")])


def test_null_fields_give_no_item(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    assert mining.table_to_transactions(df, ["a", "b"]).first()["items"] == ["a:1"]
