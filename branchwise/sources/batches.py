"""Tables that a stream writes batch by batch, each batch exactly once.

Every batch writes new part folders and then one small record that lists the parts now making up each
table. A batch that stops before its record changes nothing, and one that is replayed after its record
is skipped. Parts can be merged in the same way, so readers never open more than a few of them.
No file is ever overwritten; parts that no record names any more stay until your retention removes them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from branchwise.sources.layers import if_present

_RECORD = "tables map<string, array<string>>, latest string"


@dataclass(frozen=True)
class Progress:
    """The parts of each table after ``batch``; ``latest`` is a text the writer keeps with them."""

    batch: int = -1
    tables: dict[str, list[str]] = field(default_factory=dict)
    latest: str | None = None


class BatchTables:
    """Tables below ``root``, written by one stream whose checkpoint belongs to them."""

    def __init__(self, spark: SparkSession, root: str, most_parts: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.most_parts = most_parts

    def progress(self) -> Progress:
        """What the newest finished batch recorded. The records are listed, but only one is read."""
        records = if_present(lambda: self.spark.read.schema(_RECORD).json(f"{self.root}/_batches"))
        numbers = [int(re.search(r"/batch=(\d+)/", f)[1]) for f in records.inputFiles()] if records is not None else []
        if not numbers:
            return Progress()
        row = self.spark.read.schema(_RECORD).json(f"{self.root}/_batches/batch={max(numbers)}").first()
        return Progress(max(numbers), row["tables"], row["latest"])

    def write(self, df: DataFrame, partition: str | None = None) -> str:
        """Write ``df`` as a new part, which no reader sees yet."""
        part = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/parts/{part}", partitionBy=partition)
        return part

    def read(self, parts: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/parts/{part}" for part in parts])

    def table(self, name: str) -> DataFrame:
        parts = self.progress().tables.get(name)
        if not parts:
            raise FileNotFoundError(f"no finished batch of {name} at {self.root}")
        return self.read(parts)

    def with_part(self, parts: list[str], part: str, merge: Callable[[DataFrame], DataFrame]) -> list[str]:
        """``parts`` and ``part``, or one new part that ``merge`` makes of them once they are too many."""
        parts = [*parts, part]
        return parts if len(parts) <= self.most_parts else [self.write(merge(self.read(parts)))]

    def finish(self, batch: int, tables: dict[str, list[str]], latest: str | None = None) -> None:
        """Make ``tables`` current: the last step of a batch."""
        row = self.spark.createDataFrame([(tables, latest)], _RECORD)
        row.coalesce(1).write.mode("append").json(f"{self.root}/_batches/batch={batch}")
