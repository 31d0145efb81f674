"""Stages of the corpus pipeline on documents made up for the tests."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_without_any_known_language(spark):
    rows = [(1, "some text", None, "s", 9), (2, None, None, None, None), (3, "", None, "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, corpus_pipeline.known_language(spark, docs, "").collect())) == rows


def test_language_stage_fills_languages_and_rejects_texts_without_letters(spark):
    known = [(i, "the thing with the hat and the coat", "en", "s", 35) for i in range(9)]
    known += [(i, "der hut und nicht der mantel", "de", "s", 28) for i in range(10, 19)]
    new = [(20, "the coat with the hat", None, "s", 21), (21, "1234 !", None, "s", 6), (22, None, "en", "s", 0)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(known + new, SCHEMA), "")
    assert sorted(map(tuple, kept.collect())) == known + [(20, "the coat with the hat", "en", "s", 21)]
