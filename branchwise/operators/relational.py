"""Relational operators: strict projections, keep-first, null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a task folds in about 200 MB of memory.
ROWS_PER_TASK = 250_000


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs."""


def require_columns(df: DataFrame, columns: Sequence[str], table: str = "table") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, columns: Sequence[str], table: str = "table") -> DataFrame:
    """Drop columns, failing when one is absent (Spark's drop ignores unknown names)."""
    require_columns(df, columns, table)
    return df.drop(*columns)


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending sort, nulls last; text compares in binary (code point) order."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the ``values`` of the row that is smallest in ``order``.

    Runs as one aggregation over ``min(struct(order..., values...))``, so
    Spark combines map-side before the shuffle: a key holding a third of
    the rows costs no more than any other, and the choice is
    deterministic (ties on ``order`` fall back to the smallest values).
    Null order values sort first, as in ``min`` over structs.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(v) for v in values]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[v].alias(v) for v in values])


def row_digest(row: Column, columns: Sequence[str]) -> Column:
    """32 bytes that are the same for equal rows alone: the SHA-256 of all ``columns`` of the struct ``row``.

    Grouping by it moves and holds far less than grouping by wide rows. Values are compared as
    text, exactly, and nulls equal each other. Columns may not be nested.
    """
    texts = [row[c].cast("string") for c in columns]
    # With its length before it, no text can be taken for parts of two.
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*marked).cast("binary"), 256))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to tasks that get about ``ROWS_PER_TASK`` rows each, however large it is.

    Grouping by these keys, alone or with others, then needs no further shuffle. This suits rows that
    seldom repeat. Combined where they are read, they would fill memory and still all be shuffled.
    Adaptive execution would also merge the shares by their compressed size, and in memory they
    take many times that. The rows are counted first: of a stored table, Parquet knows their number.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-df.count() // ROWS_PER_TASK)), *keys)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join where null keys match each other, with one copy of each key.

    ``how`` is ``inner`` or ``left``; the key columns come from the left side.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key value; null keys are left out."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
