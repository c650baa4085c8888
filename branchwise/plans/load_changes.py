"""What a load adds, drops or alters compared with the load before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.operators.relational import row_digest
from branchwise.tables import SPECS

# A record is named by the first of these columns that its table has.
RECORD_IDS = ("transaction_id", "response_id", "complaint_id", "investment_id", "account_id", "employee_id", "branch_id")


def record_id(table: str) -> str:
    return next(c for c in RECORD_IDS if c in SPECS[table].columns)


def changed_rows(earlier: DataFrame, later: DataFrame, record: str) -> DataFrame:
    """Rows without a match in the other load: ``record_id``, ``rows_added``, ``rows_removed``.

    Both loads are stacked and each distinct row is counted once, +1 for the later load and -1 for the
    earlier, so no join is needed and rows that stay cancel out. Rows are compared by a digest of all
    their values, so only that and the record's id are shuffled. Nulls equal each other, and a column that one load lacks counts as null there. An altered
    row is one removed and one added.
    """
    stacked = later.select(F.struct("*").alias("row"), F.lit(1).alias("sign"))
    if earlier.columns != later.columns:
        names = list(dict.fromkeys([*earlier.columns, *later.columns]))
        empty = earlier.limit(0).unionByName(later.limit(0), allowMissingColumns=True).select(*[F.col(f"`{c}`") for c in names])
        earlier, later = (empty.unionByName(df, allowMissingColumns=True) for df in (earlier, later))
        stacked = later.select(F.struct("*").alias("row"), F.lit(1).alias("sign"))
    stacked = stacked.union(earlier.select(F.struct("*").alias("row"), F.lit(-1).alias("sign")))
    row = F.col("row")
    digests = stacked.select(row[record].alias("record"), row_digest(row, later.columns).alias("digest"), "sign")
    surplus = digests.groupBy("record", "digest").agg(F.sum("sign").alias("n")).where("n != 0")
    return surplus.groupBy(F.col("record").cast("string").alias("record_id")).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("rows_removed"))


def changes_between(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """The changed records of all tables that both loads have, with their ``table_name``."""
    parts = [
        changed_rows(earlier[t], later[t], record_id(t)).select(F.lit(t).alias("table_name"), "*")
        for t in earlier if t in later
    ]
    return reduce(DataFrame.unionByName, parts)
