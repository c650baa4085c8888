"""Loads raw tables although some of their values are unreadable.

The strict daily run stops at a number it cannot cast and loses dates it cannot parse.
This load sets every row with such a value aside, whole and as raw text, and types all others.
Each raw row ends up in exactly one of the two tables, so nothing is lost or counted twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise import DEFAULT_RUN_TS
from branchwise.functions.dates import parse_short_date
from branchwise.functions.numbers import is_decimal_text, is_whole_text
from branchwise.operators.relational import MissingColumnsError
from branchwise.plans.audits import missing_required, read_raw_tables
from branchwise.plans.jobs import RunFolders, published_attempt, run_root, run_steps
from branchwise.plans.silver import duck_readable, type_table
from branchwise.session import fresh_dir
from branchwise.sources.erasures import erased_customers, without_customers
from branchwise.sources.layers import RunLog, read_table, replace_table
from branchwise.tables import ALL_TABLES, TableSpec

# A quarantined row is named by the first of these columns that its table has.
RECORD_IDS = ("transaction_id", "response_id", "complaint_id", "investment_id", "account_id", "branch_id")


def record_id(spec: TableSpec) -> str:
    return next(c for c in RECORD_IDS if c in spec.columns)


def unreadable(spec: TableSpec) -> dict[str, Column]:
    """For each typed column, whether silver typing would fail on its raw value or lose it.

    Null or blank dates and null decimals are readable; a missing whole number is not.
    """
    found = {}
    for c in spec.dates:
        found[c] = F.col(c).isNotNull() & (F.trim(c) != "") & parse_short_date(c).isNull()
    for c in spec.doubles:
        found[c] = F.col(c).isNotNull() & ~is_decimal_text(c)
    for c in spec.longs:
        found[c] = ~F.coalesce(is_whole_text(c), F.lit(False))
    return found


QUARANTINED = tuple(s for s in ALL_TABLES if s.dates or s.doubles or s.longs)


def split_readable(raw: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """The rows silver can type, and the others; both with their raw columns."""
    if spec not in QUARANTINED:
        return raw, raw.limit(0)
    bad = reduce(Column.__or__, unreadable(spec).values())
    return raw.where(~bad), raw.where(bad)


def unreadable_values(quarantined: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per unreadable value: ``table_name``, ``record_id``, ``column_name``, ``raw_value``."""
    values = [F.when(bad, F.struct(
        F.lit(spec.name).alias("table_name"), F.col(record_id(spec)).cast("string").alias("record_id"),
        F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value"),
    )) for c, bad in unreadable(spec).items()]
    return quarantined.select(F.inline(F.array_compact(F.array(*values))))


def quarantine_report(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """The unreadable values of a finished load, from its quarantine tables."""
    return reduce(DataFrame.unionByName, [
        unreadable_values(read_table(spark, folders.quarantine, s.name), s) for s in QUARANTINED])


def load_with_quarantine(spark: SparkSession, bronze_dir: str, out_root: str, run_ts=DEFAULT_RUN_TS,
                         resume: bool = False, writers: int = 4) -> DataFrame:
    """Write the silver tables without unreadable rows, and those rows into quarantine.

    Both appear together below ``run_root(out_root, run_ts)`` once all tables are written, so a
    rerun replaces both or neither. ``resume`` finishes an attempt that stopped. Only a missing
    column stops the load. Returns the unreadable values. To release rows, correct them in the
    raw tables and run the load again. Customers once erased from ``out_root`` are left out of both.
    """
    raw = read_raw_tables(spark, bronze_dir)
    missing = missing_required(raw)
    if missing:
        raise MissingColumnsError("raw tables lack required columns: " + ", ".join(missing))

    erased = erased_customers(spark, out_root)

    def work(folders: RunFolders) -> DataFrame:
        log = RunLog(spark, folders.root, run_ts)
        steps = []
        for spec in ALL_TABLES:
            good, bad = split_readable(without_customers(raw[spec.name], erased), spec)
            typed = type_table(good, spec, run_ts)
            steps.append((f"silver.{spec.name}", lambda df=typed, t=spec.name: replace_table(df, folders.silver, t)))
            if spec in QUARANTINED:
                steps.append((f"quarantine.{spec.name}", lambda df=bad, t=spec.name: replace_table(df, folders.quarantine, t)))
        run_steps(spark, log, log.done() if resume else {}, steps, writers)
        return quarantine_report(spark, folders)

    return published_attempt(spark, run_root(out_root, run_ts), resume, work)


def quarantine_load(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Load the raw tables into new silver and quarantine tables; return the unreadable values."""
    return load_with_quarantine(spark, bronze_dir, fresh_dir(spark, "quarantine"), run_ts)


# ---------------------------------------------------------------- reference SQL

REFERENCE_SQL = {
    "quarantine_load": " UNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, CAST({record_id(s)} AS VARCHAR) AS record_id, "
        f"'{c}' AS column_name, CAST({c} AS VARCHAR) AS raw_value FROM {s.name} WHERE NOT ({duck_readable(s, c)})"
        for s in QUARANTINED for c in (*s.dates, *s.doubles, *s.longs)),
}
