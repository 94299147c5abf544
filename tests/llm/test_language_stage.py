"""Which documents the pipeline's language stage keeps."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def _kept(spark, rows: list[tuple]) -> set[int]:
    return {r.doc_id for r in corpus_pipeline.readable_languages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}


def test_documents_with_letters_stay_when_no_language_is_known(spark):
    assert _kept(spark, [(1, "the river", None), (2, "語", None), (3, "12 !?", None), (4, None, None)]) == {1, 2}


def test_documents_go_when_the_model_cannot_tell_their_language(spark):
    # Both languages have the same letters and as many of them, so that "zzz" speaks for neither.
    rows = [(1, "abab abab", "xx"), (2, "cdcd cdcd", "yy"), (3, "abab", None), (4, "zzz", None)]
    assert _kept(spark, rows) == {1, 2, 3}


def test_documents_without_a_language_get_the_one_found(spark):
    rows = [(1, "abab abab", "xx"), (2, "cdcd cdcd", "yy"), (3, "abab", None), (4, "cdcd", "xx")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id: r.lang for r in corpus_pipeline.readable_languages(spark, docs, "").collect()} == {1: "xx", 2: "yy", 3: "xx", 4: "xx"}
