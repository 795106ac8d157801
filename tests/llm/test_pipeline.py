import corpus_pipeline
from tests.llm.odd_texts import odd_documents


def test_stages_keep_the_columns_and_take_effect(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tiny)
        assert after.columns == docs.columns and {*after.select("doc_id").collect()} <= {*docs.select("doc_id").collect()}
        counts.append(after.count())
        docs = corpus_pipeline.stored(after, "stage")
    assert counts[0] > counts[1] > counts[2] > 0 and counts[3] > 0
    assert corpus_pipeline.run(spark, tiny).count() == counts[3]


def test_odd_and_empty_tables_pass_every_stage(spark):
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, "").count() <= 2 * len(docs.collect())


def test_rows_are_judged_apart_where_ids_repeat_or_are_missing(spark):
    prose = lambda name: " ".join(f"{name}{i}" for i in range(80))  # made-up texts
    frame = lambda rows: spark.createDataFrame([(*r, "host") for r in rows], "doc_id long, text string, source string")
    left = lambda stage, rows: sorted(((r.doc_id, r.text) for r in stage(spark, frame(rows), "").collect()), key=str)
    good = [(1, prose("a")), (None, prose("b"))]
    assert left(corpus_pipeline.keep_good, [*good, (1, "short"), (None, "short")]) == sorted(good, key=str)
    rows = [(None, prose("d")), (7, prose("d")), (2, prose("d")), (1, prose("c")), (1, prose("c")), (1, prose("e"))]
    assert left(corpus_pipeline.keep_distinct, rows) == [(1, prose("c")), (1, prose("e")), (2, prose("d"))]
