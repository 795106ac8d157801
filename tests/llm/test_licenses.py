import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelflow.llm import licenses
from tests.llm.odd_texts import odd_documents

NOTICES = [
    "Licensed under CC BY-NC 4.0. All rights reserved.\nCC-BY cc by",
    "GNU General\nPublic LICENSE, version 3; general public licenses",
    "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0\ncode",
    "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 */ all rights reserved",
    "all rights é reserved allrights reserved",
    "SPDX-License-Identifier:",
]


@pytest.mark.parametrize(("text", "postfix", "restriction"), [
    ("MIT", "MIT", 0.1),
    ("MIT OR GPL-2.0", "MIT GPL-2.0 or", 0.1),
    ("MIT AND GPL-2.0 or Apache-2.0", "MIT GPL-2.0 and Apache-2.0 or", 0.1),
    ("MIT AND (GPL-2.0 OR AGPL-3.0)", "MIT GPL-2.0 AGPL-3.0 or and", 0.6),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", "GPL-2.0 Classpath-exception-2.0 with MIT and", 0.3),
    ("MIT -->", "MIT", 0.1),
    ("MIT AND", "MIT", 0.1),
    ("(MIT OR (", "MIT", 0.1),
    ("(MIT) )", "MIT", 0.1),
    ("MIT and more words", "MIT", 0.1), ("MIT or later versions", "MIT", 0.1), ("see below", "", None),
    ("mit or apache-2.0", "mit apache-2.0 or", 0.1),
    ("OR MIT", "", None), ("()", "", None), ("", "", None),
])
def test_expressions(text, postfix, restriction):
    found = licenses.to_postfix(text)
    value = licenses.evaluate(found)
    assert " ".join(found) == postfix and (value.restriction if value else None) == restriction


def base_rows(rows):
    out = Counter()
    for doc_id, text in rows:
        lowered = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        found = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        out[(doc_id, len(words), len(found), min(starts, default=None), max(starts, default=None),
             ",".join(sorted({label for _, label in found})))] += 1
    return out


def test_base_phrases_equal_a_plain_search(spark, tiny):
    made = spark.createDataFrame([(100 + i, t) for i, t in enumerate(NOTICES)], "doc_id long, text string")
    docs = odd_documents(spark).select("doc_id", "text").union(made).union(
        spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text"))
    rows = licenses.license_report(docs.withColumn("matches", F.lit(1))).collect()
    assert Counter(tuple(r)[:6] for r in rows) == base_rows([tuple(r) for r in docs.collect()])
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)
    assert licenses.license_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("text", "labels", "score"), [
    ("Creative Commons Attribution-NonCommercial 4.0", "cc-by,cc-by-nc", 0.8), ("License: MIT", "mit", 0.1),
    ("Creative Commons\nAttribution-ShareAlike", "cc-by,cc-by-sa", 0.5), ("a driving license, admit", "", 0.0),
])
def test_common_notices(spark, text, labels, score):
    row = licenses.license_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.score) == (labels, score)


def test_labels_and_scores(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    rows = {r.doc_id: (r.labels, r.score) for r in licenses.license_report(docs).collect()}
    assert rows == {0: ("cc-by,cc-by-nc,reserved", 1.0), 1: ("gpl", 0.6), 2: ("apache,gpl,mit", 0.1),
                    3: ("gpl,reserved", 1.0), 4: ("", 0.0), 5: ("", 0.0)}
