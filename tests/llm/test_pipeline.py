"""The corpus pipeline on the small tables, and on tables with nulls and repeats."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_takes_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, sf0001))
        assert docs.columns[: len(before.columns)] == before.columns, name
        counts.append(docs.count())
        assert docs.join(before, "doc_id", "left_anti").count() == 0
    assert counts[0] > counts[1] and counts[3] < counts[2] and counts[4] < counts[3] and counts[5] > 0


def test_pipeline_takes_nulls_and_repeats(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_pipeline_takes_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001))
    assert docs.count() == 0


def test_documents_left_without_words_by_line_dedup_go(spark, sf0001):
    line = "a line that is long enough to be a window of its own"
    rows = [(1, f"{line}\nRegards"), (2, f"\n{line}\nRegards"), (3, "\n"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_repeated_lines(spark, docs, sf0001).collect()) == [1, 3, 4]
