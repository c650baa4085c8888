"""Exact duplicates: documents whose texts are equal byte for byte.

Rows are grouped by a 128-bit digest of the text and, inside a digest, by
the text itself, so two texts that share a digest never merge. Copies
collapse in each map task before the shuffle, which keeps a text that
makes up a third of the corpus as cheap as any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.corpus import read_documents, texts


def md5_digest(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(
    docs: DataFrame, keep: str = "smallest", digest: Callable[[Column], Column] = md5_digest
) -> DataFrame:
    """One row per document with the document that stays for its text.

    ``keep`` says which ``doc_id`` of equal texts stays: ``smallest`` or
    ``largest``. Columns: ``doc_id``, ``keep_id``, ``group_size`` (rows with
    that text), ``kept``, ``text_sha256``. A null text counts as empty, and
    empty texts are equal to each other. Rows repeated with one ``doc_id``
    share its fate. A null ``doc_id`` stays only if no row of its text has
    an id. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    pick = F.min if keep == "smallest" else F.max
    rows = texts(docs).withColumn("digest", digest(F.col("text")))
    sha = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    groups = (
        rows.groupBy("digest", "text")
        .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", sha, "keep_id", "group_size")
    )
    return (
        rows.select("doc_id", "digest", sha)
        .join(groups, ["digest", "text_sha256"])
        .select(
            "doc_id", "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
        )
    )


def exact_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of all documents; the newest (largest) ``doc_id`` of each text stays."""
    return exact_duplicates(read_documents(spark, folder), keep="largest")
