"""CSV at the edges: indexed exports and seed files.

Exports carry a leading unnamed column with a 0-based position, as
spreadsheet users of the exports expect. Fields are quoted RFC 4180
style (a quote doubles itself) so commas, quotes and line ends survive,
and surrounding spaces are never trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchwise.operators.ordinal import with_row_index

INDEX_COLUMN = "row_index"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def export_with_index(df: DataFrame, out_dir: str) -> int:
    """Write ``df`` as a headed CSV data set with a leading unnamed 0-based index.

    Returns the rows written, counted during the write.

    ``df`` must be materialised (a table scan or a checkpoint), so the
    positions are computed over the same partitions that are written.
    Positions are unique over the whole data set, across part files.
    """
    indexed = with_row_index(df, INDEX_COLUMN).withColumnRenamed(INDEX_COLUMN, "")
    seen = Observation()
    indexed.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**_COMMON).csv(out_dir)
    return int(seen.get["rows"])


def read_indexed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema; the index becomes ``row_index``."""
    full = T.StructType([T.StructField(INDEX_COLUMN, T.LongType())] + list(schema.fields))
    return spark.read.schema(full).options(**_COMMON).option("multiLine", "true").csv(path)


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_seed_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a seed CSV (UTF-8, optional byte-order mark, CRLF, header) as text columns.

    The schema is declared, never inferred: ``columns`` name the fields in
    file order (lower case), so the header line, and the byte-order mark
    at its start, are skipped rather than parsed. Spaces are kept and
    empty fields are null.
    """
    return (
        spark.read.schema(text_schema(columns))
        .options(**_COMMON)
        .option("encoding", "UTF-8")
        .option("multiLine", "true")
        .csv(path)
    )
