"""Tables of keyed rows that a merge changes in place, bucket by bucket.

Rows lie in buckets by the hash of their key. A merge reads the buckets its keys fall in, writes only
those that end up different, and then switches all of them at once by one record. So a small load costs
what its buckets hold, not what the table holds, and a merge that stops changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.sources.batches import BatchTables

BUCKET = "_bucket"


class BucketedTable:
    """A table below ``root`` with one row or more per ``key``; one writer at a time.

    ``buckets`` holds from the first merge on. Choose it so that one bucket suits one task.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 32):
        self.tables = BatchTables(spark, root)
        self.key = key
        self.buckets = buckets

    def version(self) -> int:
        """Number of merges that changed the table."""
        return self.tables.progress().batch + 1

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The rows of the given buckets, or of all; None if nothing was ever stored there."""
        stored = self.tables.progress().tables
        parts = [p for b, own in stored.items() if buckets is None or int(b) in buckets for p in own]
        return self.tables.read(parts) if parts else None

    def merge(self, incoming: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Store ``combine(stored rows, incoming rows)``, which sees whole keys; returns the version now current.

        A merge that brings nothing new writes nothing. ``combine`` may add and replace rows, but a key
        keeps one at least, and its result has the columns of ``incoming``.
        """
        before = self.tables.progress()
        count = int(before.latest or self.buckets)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")

        def merged(buckets: set[int]) -> DataFrame:
            old = self.read(buckets)
            return combine(incoming.limit(0) if old is None else old, incoming.where(bucket.isin(*buckets)))

        touched = _distinct(incoming, bucket)
        old = self.read(touched)
        changed = _distinct(merged(touched).subtract(old), bucket) if old is not None and touched else touched
        if not changed:
            return before.batch + 1
        part = self.tables.write(merged(changed).withColumn(BUCKET, bucket).repartition(BUCKET), partition=BUCKET)
        now = before.tables | {str(b): [f"{part}/{BUCKET}={b}"] for b in changed}
        self.tables.finish(before.batch + 1, now, str(count))
        return before.batch + 2


def _distinct(rows: DataFrame, bucket: Column) -> set[int]:
    # At most one row per bucket reaches the driver.
    return {r[0] for r in rows.select(bucket).distinct().collect()}
