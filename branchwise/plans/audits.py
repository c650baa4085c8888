"""Checks on the raw load, run before (or beside) the daily jobs.

Each audit is one aggregation per raw table, unioned into a single
report, so a whole audit is one Spark job whatever the number of tables.
Counting per value before any join (orphans, duplicates) keeps a hot
value, such as the head-office branch, to one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchwise import DEFAULT_RUN_TS
from branchwise.functions.dates import parse_short_date
from branchwise.functions.numbers import is_decimal_text, is_whole_text
from branchwise.operators.relational import row_digest
from branchwise.plans.dimensions import customer_first_row
from branchwise.plans.silver import typed
from branchwise.sources.layers import read_table
from branchwise.tables import ALL_TABLES, SPECS, TEXT_TABLES

BRANCH_ATTRIBUTES = ("branch_name", "city", "region", "division")

# (checked table, column, table that defines the value, its column)
REFERENCE_CHECKS = (
    ("tb_customer_transaction", "account_id", "tb_customer_account", "account_id"),
    ("tb_customer_transaction", "customer_id", "tb_customer_account", "customer_id"),
    ("tb_feedback", "customer_id", "tb_customer_account", "customer_id"),
    ("tb_complaint", "customer_id", "tb_customer_account", "customer_id"),
    ("tb_customer_account", "employee_id", "tb_branch_employee", "employee_id"),
    ("tb_customer_account", "branch_id", "tb_branch_employee", "branch_id"),
    ("tb_customer_transaction", "branch_id", "tb_branch_employee", "branch_id"),
    ("tb_feedback", "branch_id", "tb_branch_employee", "branch_id"),
    ("tb_complaint", "branch_id", "tb_branch_employee", "branch_id"),
    ("tb_risk_weighted_asset", "branch_id", "tb_branch_employee", "branch_id"),
    ("tb_branch_financial_statement", "branch_id", "tb_branch_employee", "branch_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _one_row_each(totals: DataFrame, columns: list[Column]) -> DataFrame:
    """The one row of ``totals`` as one row per struct, so all of them share its scan."""
    return totals.select(F.inline(F.array(*columns)))


def date_parse_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw date column: rows, null text, blank text, unparsable text, parsed."""
    parts = []
    for spec in TEXT_TABLES:
        if not spec.dates:
            continue
        df = raw[spec.name]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in spec.dates:
            text = F.col(c)
            blank = text.isNotNull() & (F.trim(text) == "")
            unparsed = text.isNotNull() & ~blank & parse_short_date(text).isNull()
            aggs += [
                F.count(F.when(text.isNull(), 1)).alias(f"{c}__null"),
                F.count(F.when(blank, 1)).alias(f"{c}__blank"),
                F.count(F.when(unparsed, 1)).alias(f"{c}__bad"),
            ]
        parts.append(_one_row_each(df.agg(*aggs), [
            F.struct(
                F.lit(spec.name).alias("table_name"), F.lit(c).alias("column_name"),
                F.col("rows"), F.col(f"{c}__null").alias("null_text"),
                F.col(f"{c}__blank").alias("blank_text"), F.col(f"{c}__bad").alias("unparsed"),
                (F.col("rows") - F.col(f"{c}__null") - F.col(f"{c}__blank") - F.col(f"{c}__bad")).alias("parsed"),
            ) for c in spec.dates]))
    return _union(parts)


def number_parse_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per column silver casts: nulls, bad values and rows that would abort typing."""
    parts = []
    for spec in TEXT_TABLES:
        casts = [(c, "double") for c in spec.doubles] + [(c, "bigint") for c in spec.longs]
        if not casts:
            continue
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c, kind in casts:
            ok = is_decimal_text(c) if kind == "double" else is_whole_text(c)
            aggs += [
                F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"),
                F.count(F.when(F.col(c).isNotNull() & ~ok, 1)).alias(f"{c}__bad"),
            ]
        parts.append(_one_row_each(raw[spec.name].agg(*aggs), [
            F.struct(
                F.lit(spec.name).alias("table_name"), F.lit(c).alias("column_name"),
                F.lit(kind).alias("target_type"), F.col("rows"),
                F.col(f"{c}__null").alias("nulls"), F.col(f"{c}__bad").alias("bad"),
                (F.col(f"{c}__bad") + (F.col(f"{c}__null") if kind == "bigint" else F.lit(0)))
                .cast("bigint").alias("failing_rows"),
            ) for c, kind in casts]))
    return _union(parts)


def attribute_conflicts(branch_employee: DataFrame) -> DataFrame:
    """Branches whose repeated attributes disagree, per attribute.

    Distinct counts run over ``struct(value)`` so a null counts as one value.
    """
    long = branch_employee.select(
        "branch_id",
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in BRANCH_ATTRIBUTES
        ])).alias("_a"),
    ).select("branch_id", "_a.attribute", "_a.value")
    g = long.groupBy("branch_id", "attribute").agg(
        F.count_distinct(F.struct("value")).alias("variants"),
        F.count_distinct(F.struct(F.lower(F.trim("value")).alias("v"))).alias("trimmed_variants"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.where(F.col("variants") > 1)


def orphan_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows whose id has no match in the table that defines it, per reference."""
    parts = []
    for table, col, ref_table, ref_col in REFERENCE_CHECKS:
        per_value = raw[table].groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        known = raw[ref_table].select(F.col(ref_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        j = per_value.join(known.withColumn("_known", F.lit(True)), "_v", "left")
        orphan = F.col("_v").isNotNull() & F.col("_known").isNull()
        parts.append(j.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.when(orphan, 1)).alias("orphan_values"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                 F.lit(ref_table).alias("ref_table"), "rows", "orphan_rows", "orphan_values", "null_rows"))
    return _union(parts)


def duplicate_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated values of the first column, per table.

    Rows are grouped once, by the first column and a digest of all columns,
    so the texts themselves stay where they are read. The key statistics
    then run over the distinct rows, grouped by the first column.
    """
    parts = []
    for spec in ALL_TABLES:
        df = raw[spec.name]
        key = df.columns[0]
        row = F.col("row")
        digests = df.select(F.struct("*").alias("row")).select(row[key].alias("key"), row_digest(row, df.columns).alias("digest"))
        per_row = digests.groupBy("key", "digest").agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy("key").agg(F.sum("_n").alias("_k"), F.count(F.lit(1)).alias("_d"))
        has_key = F.col("key").isNotNull()
        g = per_key.agg(
            F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.when(has_key, 1)).alias("distinct_keys"),
            F.count(F.when(has_key & (F.col("_k") > 1), 1)).alias("keys_with_several_rows"),
        )
        parts.append(g.select(
            F.lit(spec.name).alias("table_name"), "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            F.lit(key).alias("key_column"), "distinct_keys", "keys_with_several_rows",
        ))
    return _union(parts)


SCHEMA_REPORT_TYPE = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("required", T.BooleanType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("data_type", T.StringType()),
])


def schema_rows(raw: dict[str, DataFrame]) -> list[tuple]:
    """(table, column, required, present, type) for each table's columns and required ones."""
    out = []
    for spec in ALL_TABLES:
        fields = {f.name: f.dataType.simpleString() for f in raw[spec.name].schema.fields}
        names = list(fields) + [c for c in spec.required if c not in fields]
        for c in names:
            out.append((spec.name, c, c in spec.required, c in fields, fields.get(c)))
    return out


def missing_required(raw: dict[str, DataFrame]) -> list[str]:
    return [f"{t}.{c}" for t, c, req, present, _ in schema_rows(raw) if req and not present]


def customer_drift(accounts: DataFrame) -> DataFrame:
    """Customers whose rows carry several branch or employee ids, with the kept values."""
    g = accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("branch_id")).alias("branches"),
        F.count_distinct(F.struct("employee_id")).alias("employees"),
        customer_first_row().alias("_first"),
    )
    return g.where((F.col("branches") > 1) | (F.col("employees") > 1)).select(
        "customer_id", "rows", "branches", "employees",
        F.col("_first.branch_id").alias("kept_branch_id"),
        F.col("_first.employee_id").alias("kept_employee_id"),
    )


# ------------------------------------------------------- runnable queries


def read_raw_tables(spark: SparkSession, bronze_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, bronze_dir, name) for name in SPECS}


def date_parse_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """How many raw date texts silver typing turns into null, per table and column."""
    return date_parse_report(read_raw_tables(spark, bronze_dir))


def number_parse_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Raw number values that would fail silver's casts, per table and column."""
    return number_parse_report(read_raw_tables(spark, bronze_dir))


def branch_attribute_conflicts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Branches whose employee rows disagree on name, city, region or division."""
    return attribute_conflicts(read_table(spark, bronze_dir, "tb_branch_employee"))


def orphan_references(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Counts of ids that the defining table does not know, per reference."""
    return orphan_report(read_raw_tables(spark, bronze_dir))


def duplicate_row_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated keys per raw table."""
    return duplicate_report(read_raw_tables(spark, bronze_dir))


def validate_bronze_schemas(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Each raw table's columns against the columns the jobs need."""
    return spark.createDataFrame(schema_rows(read_raw_tables(spark, bronze_dir)), SCHEMA_REPORT_TYPE)


def customer_attribute_drift(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Customers with differing branch or employee ids across their account rows."""
    return customer_drift(typed(spark, bronze_dir, "tb_customer_account", run_ts))


# ---------------------------------------------------------------- reference SQL


def _date_audit_sql() -> str:
    parts = []
    for spec in TEXT_TABLES:
        for c in spec.dates:
            parses = (f"regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}') "
                      f"AND try_strptime({c}, '%d-%m-%y') IS NOT NULL")
            parts.append(f"""
SELECT '{spec.name}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS null_text,
       count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) = '') AS blank_text,
       count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) <> '' AND NOT coalesce({parses}, false)) AS unparsed,
       count(*) FILTER (WHERE coalesce({parses}, false)) AS parsed
FROM {spec.name}""")
    return " UNION ALL ".join(parts)


def _number_audit_sql() -> str:
    parts = []
    for spec in TEXT_TABLES:
        for c, kind, pat in ([(c, "double", "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)") for c in spec.doubles]
                             + [(c, "bigint", "[+-]?[0-9]+") for c in spec.longs]):
            ok = f"regexp_full_match(trim({c}), '{pat}')"
            if kind == "bigint":
                ok += f" AND try_cast(trim({c}) AS BIGINT) IS NOT NULL"
            bad = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({ok}))"
            nulls = f"count(*) FILTER (WHERE {c} IS NULL)"
            failing = f"{bad} + {nulls}" if kind == "bigint" else bad
            parts.append(f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, '{kind}' AS target_type, "
                         f"count(*) AS rows, {nulls} AS nulls, {bad} AS bad, {failing} AS failing_rows "
                         f"FROM {spec.name}")
    return " UNION ALL ".join(parts)


def _orphan_sql() -> str:
    parts = []
    for table, col, ref_table, ref_col in REFERENCE_CHECKS:
        parts.append(f"""
SELECT '{table}' AS table_name, '{col}' AS column_name, '{ref_table}' AS ref_table, count(*) AS rows,
       count(*) FILTER (WHERE t.{col} IS NOT NULL AND r.v IS NULL) AS orphan_rows,
       count(DISTINCT t.{col}) FILTER (WHERE t.{col} IS NOT NULL AND r.v IS NULL) AS orphan_values,
       count(*) FILTER (WHERE t.{col} IS NULL) AS null_rows
FROM {table} t LEFT JOIN (SELECT DISTINCT {ref_col} AS v FROM {ref_table}) r ON t.{col} = r.v""")
    return " UNION ALL ".join(parts)


def _duplicate_sql() -> str:
    parts = []
    for spec in ALL_TABLES:
        t, k = spec.name, (spec.columns[0] if spec.columns else spec.key)
        parts.append(f"""
SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       '{k}' AS key_column, (SELECT count(DISTINCT {k}) FROM {t}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1))
         AS keys_with_several_rows""")
    return " UNION ALL ".join(parts)


DATE_PARSE_AUDIT_SQL = _date_audit_sql()
NUMBER_PARSE_AUDIT_SQL = _number_audit_sql()
ORPHAN_REFERENCES_SQL = _orphan_sql()
DUPLICATE_ROW_AUDIT_SQL = _duplicate_sql()

BRANCH_ATTRIBUTE_CONFLICTS_SQL = " UNION ALL ".join(f"""
SELECT branch_id, '{a}' AS attribute, count(DISTINCT coalesce({a}, chr(0) || 'null')) AS variants,
       count(DISTINCT coalesce(lower(trim({a})), chr(0) || 'null')) AS trimmed_variants, count(*) AS rows
FROM tb_branch_employee GROUP BY branch_id
HAVING count(DISTINCT coalesce({a}, chr(0) || 'null')) > 1""" for a in BRANCH_ATTRIBUTES)

CUSTOMER_DRIFT_SQL = f"""
WITH g AS (
  SELECT customer_id, count(*) AS rows,
         count(DISTINCT coalesce(branch_id, chr(0))) AS branches,
         count(DISTINCT coalesce(employee_id, chr(0))) AS employees,
         min(struct_pack(a := account_id, {', '.join(f'{c} := {c}' for c in (
             'customer_skey', 'branch_id', 'employee_id', 'age', 'age_level', 'occupation', 'income',
             'income_level'))})) AS f
  FROM s_account GROUP BY customer_id
)
SELECT customer_id, rows, branches, employees, f.branch_id AS kept_branch_id, f.employee_id AS kept_employee_id
FROM g WHERE branches > 1 OR employees > 1
"""

REFERENCE_SQL = {
    "date_parse_audit": DATE_PARSE_AUDIT_SQL,
    "number_parse_audit": NUMBER_PARSE_AUDIT_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "duplicate_row_audit": DUPLICATE_ROW_AUDIT_SQL,
    "branch_attribute_conflicts": BRANCH_ATTRIBUTE_CONFLICTS_SQL,
    "customer_attribute_drift": CUSTOMER_DRIFT_SQL,
}
