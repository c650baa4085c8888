"""Customers who asked to be erased, remembered beside a lake's runs.

The list only grows. Every run under the same output root leaves these customers out,
although the raw tables still hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchwise.sources.layers import if_present


def _path(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/erased_customers"


def erased_customers(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The ``customer_id`` of everyone erased from the lake at ``out_root``, or None if nobody asked yet."""
    return if_present(lambda: spark.read.schema("customer_id string").parquet(_path(out_root)))


def remember_erasure(spark: SparkSession, out_root: str, customers: DataFrame) -> DataFrame:
    """Add the ids in ``customers`` to the list, null ones aside; returns the whole list."""
    ids = customers.select("customer_id").where("customer_id IS NOT NULL").distinct()
    known = erased_customers(spark, out_root)
    if known is not None:
        ids = ids.join(known, "customer_id", "left_anti")
    ids.write.mode("append").parquet(_path(out_root))
    return erased_customers(spark, out_root)


def without_customers(df: DataFrame, erased: DataFrame | None) -> DataFrame:
    """``df`` without the rows of ``erased`` customers; tables without a ``customer_id`` stay as they are."""
    if erased is None or "customer_id" not in df.columns:
        return df
    return df.join(erased, "customer_id", "left_anti").select(*df.columns)
