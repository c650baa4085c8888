"""A training corpus from raw documents, in five stages.

Each stage is a function of (spark, docs, folder) that takes the documents its
predecessor kept and returns the ones it keeps, with the same columns; the last
returns token ids and a digest of what they decode to. ``folder`` holds the ``benchmark`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.corpus import read_documents, stored
from branchwise.llm.decontamination import contaminated
from branchwise.llm.language_id import in_known_languages
from branchwise.llm.line_dedup import delete_runs, repeated_runs
from branchwise.llm.near_dedup import near_duplicates
from branchwise.llm.sentence_pieces import encode_and_decode
from branchwise.sources.layers import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not in ``rejected``."""
    ids = stored(rejected.select("doc_id").distinct(), "rejected")
    return docs.alias("d").join(ids.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and long ones in none of the labelled languages.

    Where no language is labelled, all documents with letters stay.
    """
    return in_known_languages(docs).where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of line runs; documents that are copies throughout go."""
    return delete_runs(docs, stored(repeated_runs(docs), "repeated-runs"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item of five words or more.

    Fewer words following each other are ordinary text in most documents.
    """
    return _without(docs, contaminated(docs, read_table(spark, folder, "benchmark"), least_words=5))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, the SentencePiece ids of the text with begin and end ids, and the digest of the text decoded from them."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", delete_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; each stage's result is written and read again."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
