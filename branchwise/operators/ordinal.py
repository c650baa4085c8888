"""Positions in a global row order, computed without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one
task. Instead the order is split into buckets that are a prefix of it
(a branch and year, say): rows are counted per bucket, a running sum
over that small bucket table gives each bucket's offset, and a row's
position is its bucket offset plus its rank inside the bucket. The only
unpartitioned window runs over one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_offsets(
    df: DataFrame, bucket: Sequence[str], bucket_order: Sequence[Column], name: str = "_offset"
) -> DataFrame:
    """Add the count of rows in all buckets before each row's bucket.

    ``bucket_order`` orders the bucket table (one row per bucket). Bucket
    keys may be null; they match null-safely.
    """
    counts = df.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *[F.col(b).alias(f"_b_{b}") for b in bucket],
        F.coalesce(
            F.sum("_n").over(Window.orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(name),
    )
    cond = None
    for b in bucket:
        c = df[b].eqNullSafe(offsets[f"_b_{b}"])
        cond = c if cond is None else cond & c
    return df.join(offsets, cond, "inner").drop(*[f"_b_{b}" for b in bucket])


def global_positions(
    df: DataFrame,
    bucket: Sequence[str],
    bucket_order: Sequence[Column],
    within_order: Sequence[Column],
    name: str = "pos",
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the global order.

    The global order is ``bucket_order`` then ``within_order``; the buckets
    must be a prefix of it. Ties inside a bucket get distinct positions in
    an arbitrary order.
    """
    with_off = attach_offsets(df, bucket, bucket_order)
    rank = F.row_number().over(Window.partitionBy(*bucket).orderBy(*within_order))
    return with_off.withColumn(name, F.col("_offset") + rank - 1).drop("_offset")


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Add a dense 0..n-1 index in the DataFrame's partition order.

    Call it on data that is already materialised (read from files or
    checkpointed) so that recomputation sees the same partitions. Rows
    are counted per partition; the offsets table has one row per
    partition, so broadcasting it is bounded by the partition count.
    """
    tagged = df.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    indexed = tagged.join(F.broadcast(offsets), "_pid")
    # monotonically_increasing_id is (partition index << 33) + row number in partition.
    idx = F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return indexed.select(idx.alias(name), *[F.col(c) for c in df.columns])
