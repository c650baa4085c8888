"""Reading a corpus and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.session import fresh_dir
from branchwise.sources.layers import read_table

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows that a Python worker gets at one time. Texts are long, so Spark's 10,000 would take hundreds of MB.
TEXTS_PER_BATCH = 1000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with a null text read as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a
    recomputation. Spark also learns the table's true size, so it
    broadcasts a side of a later join only when it is small. The shuffle
    files of the written query go at once, as nothing will read them again.
    Python functions in it get ``TEXTS_PER_BATCH`` rows at a time.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    settings = {SHUFFLE_CLEANUP: "true", BATCH_ROWS: str(TEXTS_PER_BATCH)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)
