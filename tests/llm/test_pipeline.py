"""Stages of the corpus pipeline on documents made up for the test."""

import hashlib
import random

import corpus_pipeline


def test_documents_stay_where_no_language_is_labelled(spark):
    rows = [(1, "A clean text.", None), (2, "12 !?", None), (3, None, None), (4, "漢字", None), (None, "No id", None), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {"A clean text.", "漢字", "No id"}


def test_long_texts_in_no_labelled_language_go(spark):
    draw = random.Random(8)
    some = lambda words: " ".join(draw.choices(words, k=80))
    rows = [(i, some(["tolo", "mira", "sela", "nomi"]), "aa") for i in range(200)]
    # Letters in an order that no language has; made up for the test.
    rows += [(900, some(["xqzw", "kjvx", "wqkz"]), None), (901, "xqzw", None), (902, some(["tolo", "sela"]), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(200), 901, 902}


def test_encoded_texts_are_decoded_again(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in corpus_pipeline.encode_texts(spark, docs, "").collect()}
    assert {i: r.decoded_sha256 for i, r in rows.items()} == {i: hashlib.sha256(t).hexdigest() for i, t in ((1, b"one two three"), (2, b""))}
    assert len(rows[1].ids) > 2 and len(rows[2].ids) == 2


def test_rejected_documents_go_whatever_the_columns_are_called(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 2), (2, "a b c d e f", 1), (3, None, 3)], "doc_id long, text string, rejected_id long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3}
