"""Layer folders: one Parquet data set per table, ``<folder>/<table>.parquet``.

A layer (bronze, silver, gold) is a folder; jobs take folder paths as
arguments. An overwrite removes the old files before the new ones exist,
so nothing that readers use is ever overwritten: ``Versions`` gives each
rewrite a new folder and switches readers to it by a small record
written last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` opens, or None if its path does not exist; any other fault is raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data set at ``path``, or None if there is no such path."""
    return if_present(lambda: spark.read.parquet(path))


class Versions:
    """Numbered folders ``root/version=<n>``, of which readers use the newest published one.

    ``begin`` hands out a new folder and ``publish`` makes it current with
    one small record, written after all else. Whatever stops in between
    leaves the published folder as it was. One writer at a time per root.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def newest(self, published: bool = True) -> int | None:
        """The newest published version, or with ``published=False`` the newest one begun."""
        records = if_present(lambda: self.spark.read.schema("version long, published boolean").json(self._records))
        if records is None:
            return None
        return records.where("published" if published else "true").agg(F.max("version")).first()[0]

    def begin(self) -> int:
        version = (self.newest(published=False) or 0) + 1
        self._record(version, False)
        return version

    def publish(self, version: int) -> None:
        self._record(version, True)

    @property
    def _records(self) -> str:
        return f"{self.root}/_versions"

    def _record(self, version: int, published: bool) -> None:
        row = self.spark.createDataFrame([(version, published)], "version long, published boolean")
        row.coalesce(1).write.mode("append").json(self._records)


def replace_table(df: DataFrame, folder: str, table: str) -> int:
    """Write ``df`` as the whole content of ``table`` in ``folder``; returns its row count.

    Use it in a folder that is not published yet: a failed write leaves no table.
    The count is observed while the rows are written, so it costs no
    second pass over the data.
    """
    path = table_path(folder, table)
    seen = Observation(f"rows_{table}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def run_token(run_ts) -> str:
    """A folder-safe token for a load timestamp."""
    if isinstance(run_ts, dt.datetime):
        run_ts = run_ts.isoformat(sep=" ")
    return "".join(ch if ch.isalnum() else "_" for ch in str(run_ts))


_LOG_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


class RunLog:
    """Completed steps of one run (one ``run_ts``), kept beside its outputs.

    A step is recorded only after its table has been written, so a run
    that stopped part-way can be resumed by skipping recorded steps. Each
    step is a one-row JSON data set in its own folder, so steps finishing
    at the same time never share a commit directory, and recording a
    step twice just replaces it.
    """

    def __init__(self, spark: SparkSession, folder: str, run_ts):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/_runs/{run_token(run_ts)}"

    def done(self) -> dict[str, int]:
        rows = if_present(lambda: self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true")
                          .json(self.path))
        return {} if rows is None else {r["step"]: r["row_count"] for r in rows.collect()}

    def record(self, step: str, row_count: int) -> None:
        row = self.spark.createDataFrame([(step, int(row_count))], _LOG_SCHEMA)
        row.coalesce(1).write.mode("overwrite").json(f"{self.path}/{run_token(step)}")


def stamp_literal(run_ts):
    """The load timestamp as a ``timestamp_ntz`` literal (zone-less wall clock)."""
    if isinstance(run_ts, dt.datetime):
        run_ts = run_ts.isoformat(sep=" ")
    return F.lit(str(run_ts)).cast("timestamp_ntz")
