"""Bronze to silver: type, stamp and replace each raw table.

Dates parse leniently (bad text becomes null), numbers strictly (bad
text fails the run). Before anything is written the number columns are
checked in one aggregation, so a bad value stops the run before any
silver table is replaced. Columns the spec does not name pass through
untouched, so new source columns survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise import DEFAULT_RUN_TS
from branchwise.functions.dates import parse_short_date
from branchwise.functions.numbers import is_decimal_text, is_whole_text, strict_double, strict_long
from branchwise.operators.relational import drop_columns, require_columns
from branchwise.session import fresh_dir
from branchwise.sources.layers import read_table, replace_table, stamp_literal
from branchwise.tables import (
    BRANCH_EMPLOYEE,
    COMPLAINT,
    CUSTOMER_ACCOUNT,
    CUSTOMER_TRANSACTION,
    DIM_DATE,
    FEEDBACK,
    FINANCIAL_STATEMENT,
    RISK_WEIGHTED_ASSET,
    SPECS,
    STAMP_COLUMN,
    TableSpec,
)


class CastFailure(ValueError):
    """Raw number text that silver typing cannot cast."""


def type_table(raw: DataFrame, spec: TableSpec, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Typed silver rows for one raw table (lazy; casts raise when evaluated)."""
    require_columns(raw, spec.required, spec.name)
    exprs = {}
    for c in spec.dates:
        exprs[c] = parse_short_date(c)
    for c in spec.doubles:
        exprs[c] = strict_double(c, f"{spec.name}.{c}")
    for c in spec.longs:
        exprs[c] = strict_long(c, f"{spec.name}.{c}")
    out = raw.withColumns(exprs) if exprs else raw
    if spec.dropped:
        out = drop_columns(out, spec.dropped, spec.name)
    if spec.stamped:
        out = out.withColumn(STAMP_COLUMN, stamp_literal(run_ts))
    return out


def failing_casts(raw: DataFrame, spec: TableSpec) -> DataFrame | None:
    """One row per cast column: (table, column, rows that would fail typing).

    A single aggregation over the table; None when nothing is cast.
    """
    aggs = []
    for c in spec.doubles:
        bad = F.col(c).isNotNull() & ~is_decimal_text(c)
        aggs.append(F.count(F.when(bad, 1)).alias(c))
    for c in spec.longs:
        bad = F.col(c).isNull() | ~F.coalesce(is_whole_text(c), F.lit(False))
        aggs.append(F.count(F.when(bad, 1)).alias(c))
    if not aggs:
        return None
    cols = list(spec.doubles) + list(spec.longs)
    g = raw.agg(*aggs)
    return g.select(F.explode(F.array(*[
        F.struct(F.lit(spec.name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).alias("failing")) for c in cols
    ])).alias("_f")).select("_f.*")


def assert_all_castable(raws: dict[str, DataFrame], specs) -> None:
    """Check every cast column of every table in one Spark job; raise on any failure."""
    parts = []
    for spec in specs:
        require_columns(raws[spec.name], spec.required, spec.name)
        f = failing_casts(raws[spec.name], spec)
        if f is not None:
            parts.append(f)
    if not parts:
        return
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    bad = report.where(F.col("failing") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name}: {r.failing} rows" for r in bad)
        raise CastFailure(f"values silver typing cannot cast ({detail})")


def assert_castable(raw: DataFrame, spec: TableSpec) -> None:
    assert_all_castable({spec.name: raw}, [spec])


def typed(spark: SparkSession, bronze_dir: str, table: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Read a raw table and type it by its silver spec."""
    return type_table(read_table(spark, bronze_dir, table), SPECS[table], run_ts)


def write_silver_table(
    spark: SparkSession, bronze_dir: str, silver_dir: str, table: str, run_ts=DEFAULT_RUN_TS
) -> DataFrame:
    """Validate, type and replace one silver table; returns the written table."""
    spec = SPECS[table]
    raw = read_table(spark, bronze_dir, table)
    assert_castable(raw, spec)
    replace_table(type_table(raw, spec, run_ts), silver_dir, table)
    return read_table(spark, silver_dir, table)


def _silver_query(spark, bronze_dir, table, run_ts):
    return write_silver_table(spark, bronze_dir, fresh_dir(spark, "silver"), table, run_ts)


def silver_branch_employee(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Raw branch-employee rows with a load stamp, written to silver."""
    return _silver_query(spark, bronze_dir, BRANCH_EMPLOYEE.name, run_ts)


def silver_customer_account(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Typed account rows (dates, balance, age, income) without the source audit columns."""
    return _silver_query(spark, bronze_dir, CUSTOMER_ACCOUNT.name, run_ts)


def silver_financial_statement(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Typed branch statements: date and the eight money columns."""
    return _silver_query(spark, bronze_dir, FINANCIAL_STATEMENT.name, run_ts)


def silver_risk_weighted_asset(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Typed investments: date, amount and integer risk weight."""
    return _silver_query(spark, bronze_dir, RISK_WEIGHTED_ASSET.name, run_ts)


def silver_feedback(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Typed survey responses: date, ten scores and NPS as integers."""
    return _silver_query(spark, bronze_dir, FEEDBACK.name, run_ts)


def silver_complaint(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Typed complaints: date and integer resolution time."""
    return _silver_query(spark, bronze_dir, COMPLAINT.name, run_ts)


def silver_customer_transaction(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Typed transactions: date, amount, charges, age and income."""
    return _silver_query(spark, bronze_dir, CUSTOMER_TRANSACTION.name, run_ts)


def silver_dim_date(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The calendar copied to silver unchanged and unstamped."""
    return _silver_query(spark, bronze_dir, DIM_DATE.name, run_ts)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL that types the raw tables by the same rules, used by the tests
# as an independent statement of what silver holds. Raw tables are views
# named after the tables; the typed forms are CTEs named ``s_<short name>``.

_DUCK_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({c}, '%d-%m-%y') AS DATE) END"
)
_DUCK_DOUBLE = (
    "CASE WHEN {c} IS NULL THEN NULL "
    "WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "THEN CAST(trim({c}) AS DOUBLE) ELSE error('bad number in {c}') END"
)
_DUCK_LONG = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
    "THEN CAST(trim({c}) AS BIGINT) ELSE error('bad integer in {c}') END"
)
REFERENCE_RUN_TS_SQL = "CAST(TIMESTAMP '2025-01-01 00:00:00' AS TIMESTAMP)"

TYPED_CTE_NAMES = {
    "tb_branch_employee": "s_employee",
    "tb_customer_account": "s_account",
    "tb_branch_financial_statement": "s_statement",
    "tb_risk_weighted_asset": "s_investment",
    "tb_feedback": "s_feedback",
    "tb_complaint": "s_complaint",
    "tb_customer_transaction": "s_transaction",
    "tb_dim_date": "s_dim_date",
}


def duck_typed_expr(spec: TableSpec, c: str) -> str:
    """DuckDB expression typing raw column ``c`` of ``spec`` (the column itself if untyped)."""
    if c in spec.dates:
        return _DUCK_DATE.format(c=c)
    if c in spec.doubles:
        return _DUCK_DOUBLE.format(c=c)
    if c in spec.longs:
        return _DUCK_LONG.format(c=c)
    return c


def duck_readable(spec: TableSpec, c: str) -> str:
    """DuckDB condition: typing raw column ``c`` neither fails nor loses a date."""
    if c in spec.dates:
        return f"{c} IS NULL OR trim({c}) = '' OR ({_DUCK_DATE.format(c=c)}) IS NOT NULL"
    if c in spec.doubles:
        return f"{c} IS NULL OR regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
    return f"coalesce(regexp_full_match(trim({c}), '[+-]?[0-9]+') AND try_cast(trim({c}) AS BIGINT) IS NOT NULL, false)"


def _typed_select(spec: TableSpec) -> str:
    if not spec.columns:
        return f"SELECT * FROM {spec.name}"
    cols = []
    for c in spec.columns:
        if c in spec.dropped:
            continue
        if c in spec.dates:
            cols.append(_DUCK_DATE.format(c=c) + f" AS {c}")
        elif c in spec.doubles:
            cols.append(_DUCK_DOUBLE.format(c=c) + f" AS {c}")
        elif c in spec.longs:
            cols.append(_DUCK_LONG.format(c=c) + f" AS {c}")
        else:
            cols.append(c)
    if spec.stamped:
        cols.append(f"{REFERENCE_RUN_TS_SQL} AS {STAMP_COLUMN}")
    return f"SELECT {', '.join(cols)} FROM {spec.name}"


# Typed silver tables in DuckDB SQL, keyed by raw table name.
TYPED_TABLE_SQL = {name: _typed_select(spec) for name, spec in SPECS.items()}


def with_typed_tables(body: str) -> str:
    """Prefix a DuckDB query with CTEs for the typed tables it names.

    ``body`` may start with its own ``WITH``; its CTEs follow the typed ones.
    """
    ctes = [f"{cte} AS ({TYPED_TABLE_SQL[t]})" for t, cte in TYPED_CTE_NAMES.items() if cte in body]
    text = body.strip()
    if not ctes:
        return text
    if text[:4].upper() == "WITH":
        return "WITH " + ", ".join(ctes) + ", " + text[4:].lstrip()
    return ("WITH " + ", ".join(ctes) + " " + text) if ctes else text


REFERENCE_SQL = {
    "silver_branch_employee": "SELECT * FROM s_employee",
    "silver_customer_account": "SELECT * FROM s_account",
    "silver_financial_statement": "SELECT * FROM s_statement",
    "silver_risk_weighted_asset": "SELECT * FROM s_investment",
    "silver_feedback": "SELECT * FROM s_feedback",
    "silver_complaint": "SELECT * FROM s_complaint",
    "silver_customer_transaction": "SELECT * FROM s_transaction",
    "silver_dim_date": "SELECT * FROM s_dim_date",
}
