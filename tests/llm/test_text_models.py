"""Tokenizers against their libraries, and both classifiers on texts made up for the test."""

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from branchwise.llm import language_id, sentence_pieces, token_counts, toxicity
from branchwise.llm.corpus import stored
from branchwise.llm.held_out import held_out

ODD = ["", " ", "  a  b", " \n\n b", "I'll we're 'r", "x<|endoftext|>y", "!<|endoftext|><|endoftext|>", "漢½² é\t😀", "a" * 500 + " " * 90]


def _random_texts(letters, n, longest):
    draw = random.Random(3)
    return ["".join(draw.choices(letters, k=draw.randint(1, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def test_every_prefix_has_the_librarys_token_count(vocabularies):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library, table = Tokenizer.from_file(path), token_counts.PrefixCounts(path)
    for text in ODD + _random_texts("aabe  thsslvre'\n\t漢½😀_-.!12", 400, 30):
        prefixes = [text[: i + 1] for i in range(len(text))]
        assert list(table.of(text)) == [len(e.ids) for e in library.encode_batch(prefixes, add_special_tokens=False)]


def test_merge_rounds_give_the_librarys_ids(vocabularies):
    encoder = sentence_pieces.PieceEncoder(os.path.join(vocabularies, "piece_bpe_32k.model"))
    texts = ODD + _random_texts("abanana  the  \n漢▁", 400, 60) + ["an" * 900 + "a" * 901]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        expected = encoder.library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert encoder.decode(ids) == encoder.library.decode(expected)


def test_token_queries_take_nulls_and_budgets(spark, vocabularies):
    docs = spark.createDataFrame([(1, None, "x"), (2, "one two three", "y")], "doc_id long, text string, n_tokens string")
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, path, limit=2).collect()}
    assert (rows[1].n_tokens, rows[1].n_bytes, rows[1].over_limit) == (0, 0, False)
    assert (rows[2].n_tokens, rows[2].over_limit, rows[2].fit_chars) == (3, True, len("one two"))
    model = os.path.join(vocabularies, "piece_bpe_32k.model")
    decoded = sentence_pieces.decode_documents(sentence_pieces.encode_documents(docs, model), model)
    assert {r.doc_id: r.text for r in decoded.collect()} == {1: "", 2: "one two three"}


def test_languages_are_told_apart_on_held_out_texts(spark):
    kinds = {"aa": ["tolo", "mira", "sela"], "bb": ["krug", "wesch", "tronk"]}
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(kinds[lang], k=9)), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (200, None, "aa"), (201, "12 !?", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.learn_prototypes(docs)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[200].lang_pred == found[201].lang_pred == "und"
    assert language_id.identify(docs, {}).where("lang_pred != 'und'").isEmpty()


def test_languages_are_learned_from_every_text(spark):
    # One word each, so a prototype depends on how many texts have it.
    docs = spark.range(13_000).selectExpr("id AS doc_id", "if(id % 2 = 0, 'tolo', 'krug') AS text", "'aa' AS lang")
    learned = docs.where(~held_out())
    counts = {r.text: r["count"] for r in learned.groupBy("text").count().collect()}
    total = sum(n * language_id.profiles([text])[0].astype(float) for text, n in counts.items())
    prototypes = language_id.learn_prototypes(docs)
    assert np.allclose(prototypes["aa"], total / np.linalg.norm(total), atol=1e-7)


def test_least_scores_come_from_every_held_out_text(spark):
    draw = random.Random(4)
    usual, rare = (" ".join(draw.choices(words, k=80)) for words in (["tolo", "mira", "sela"], ["krug", "wesch", "tronk"]))
    rows = []
    for n in range(8):
        ids = [r.id for r in spark.range(n * 12_000, (n + 1) * 12_000).where(held_out("id")).collect()]
        # Just over one text in a hundred is unlike the others; a part of the texts need not show it.
        unlike = len(ids) // 100 + 2
        rows += [(i, rare if k < unlike else usual, f"language {n}") for k, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    own = language_id.profiles([usual])[0]
    lowest = max(float(language_id.profiles([rare])[0] @ own), 0)
    found = language_id.least_scores(docs, {f"language {n}": own for n in range(8)})
    assert found == {f"language {n}": pytest.approx(lowest / 2, abs=1e-6) for n in range(8)}


def test_toxic_words_are_learned(spark):
    draw = random.Random(2)
    words = ["river", "stone", "cloud", "meadow", "window", "garden", "letter", "summer"]
    # "grobble" stands for a toxic word; it is made up for the test.
    rows = [(i, " ".join([*draw.choices(words, k=20), *["grobble"] * (i % 4 == 0)]), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(900, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert all(scored[i].predicted == toxic for i, _, toxic in rows)
    assert 0 <= scored[900].score < 0.5
    assert toxicity.learn_toxicity(docs, labels.limit(0)).score("any text") < 0.5


def test_python_gets_few_texts_at_a_time_when_a_table_is_stored(spark):
    size = F.pandas_udf(lambda batch: pd.Series([len(batch)] * len(batch)), "long")
    rows = spark.range(0, 5000, 1, 1)
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert stored(rows.select(size("id").alias("n")), "batches").agg(F.max("n")).first()[0] == 1000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual
