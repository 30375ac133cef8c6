"""The near-duplicate stage of the corpus pipeline keeps one document of each group."""

from __future__ import annotations

import corpus_pipeline

ONE = "a river runs past the old mill and turns its wheel all day"
TWO = "ships wait in the harbour until the morning tide lifts them again"
THREE = "seven bakers knead their dough long before anybody else is awake"


def test_one_document_of_each_group_stays(spark):
    rows = [(5, ONE, "x"), (5, TWO, "x"), (7, ONE, "y"), (3, TWO, "y"), (None, THREE, "z"), (None, THREE, "z"), (None, ONE, "z"), (9, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(5, ONE, "x"), (3, TWO, "y"), (None, THREE, "z"), (9, None, "z")}
    assert kept.count() == 4
