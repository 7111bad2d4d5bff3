"""Stages of the corpus pipeline, on texts made up for the tests."""

from collections import Counter

import corpus_pipeline


def test_content_of_many_copies_stays_once(spark, table):
    clean = "\n".join(f"line {i} of a clean text that was copied often" for i in range(20))
    docs = table([(i, clean, "s") for i in range(100, 115)] + [(i, f"a text of its own, number {i}", "s") for i in range(5)])
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_copies):
        docs = stage(spark, docs, "")
    texts = Counter(r.text for r in docs.collect())
    assert texts[clean] == 1 and sum(n for text, n in texts.items() if text) == 6


def _write(df, root, name):
    df.write.parquet(f"{root}/{name}.parquet")


def test_whole_run_on_odd_and_empty_tables(spark, table, odd, workdir):
    labels = spark.createDataFrame([(1, 0), (4, 0), (5, 1), (None, 1)], "doc_id long, toxic int")
    for name, docs, marks in (("odd", table(odd), labels), ("empty", table(odd).where("false"), labels.where("false"))):
        _write(docs.withColumnsRenamed({"key": "score", "size": "_row"}), f"{workdir}/{name}", "documents")
        _write(marks, f"{workdir}/{name}", "labels")
    pieces = corpus_pipeline.run(spark, f"{workdir}/odd")
    assert pieces.where("doc_id = 8").count() > 0 and {"sequence_id", "length"} <= set(pieces.columns)
    assert corpus_pipeline.run(spark, f"{workdir}/empty").collect() == []


def test_toxicity_stage_keeps_columns(spark, table, workdir):
    docs = table([(i, "you are a worthless idiot, friend" if i % 2 else f"a quiet text number {i}", "s") for i in range(200)]).withColumnRenamed("key", "score")
    _write(docs.selectExpr("doc_id", "doc_id % 2 as toxic"), workdir, "labels")
    kept = corpus_pipeline.drop_toxic(spark, docs, workdir).collect()
    assert {r.doc_id for r in kept} == set(range(0, 200, 2)) and {r.score for r in kept} == {"k"}
