"""Streams that write batch by batch: alerts once each, merged totals, stops in between."""

import functools
import glob
import random
from unittest import mock

import pytest

from branchwise.sources.batches import BatchTables
from branchwise.streaming import complaints, transactions
from branchwise.streaming.complaints import RAW_COMPLAINT_SCHEMA, read_alerts, start_alert_stream
from branchwise.streaming.transactions import read_daily_totals, start_daily_totals_stream
from tests.test_streaming import BATCHES, drop_file, raw_tx


def complaint(i, day, days="0", status="Open"):
    # Made-up raw complaints.
    return (i, f"C_{i}", "B_1", day, "Fees", "Mail", None, days, status)


FILES = [
    [complaint(1, "01-01-24"), complaint(2, "02-01-24", "30", "Resolved"), complaint(3, "02-01-24", "31", "Resolved")],
    [complaint(4, "31-01-24"), complaint(1, "01-01-24")],  # the first is due on this day, not before it
    [complaint(5, "01-02-24", "5", "Escalated")],
    [complaint(6, "05-12-23"), complaint(7, None), complaint(3, "02-01-24", "31", "Resolved")],  # a late arrival
    [complaint(8, "03-02-24", "0", "Resolved")],
]


def alerts(spark, scratch, stop_after=None):
    """Start the stream over all files so far; returns the complaint ids with an alert."""
    stream = functools.partial(start_alert_stream, spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    if stop_after is None:
        stream().awaitTermination()
    else:
        finish = BatchTables.finish

        def stop(self, batch, *args):
            if batch == stop_after:
                raise RuntimeError("stopped")
            finish(self, batch, *args)

        with mock.patch.object(complaints.BatchTables, "finish", stop), pytest.raises(Exception, match="stopped"):
            stream().awaitTermination()
    return sorted(r.complaint_id for r in read_alerts(spark, f"{scratch}/out").collect())


def test_each_alert_once_as_soon_as_it_is_due(spark, scratch):
    given = []
    for n, rows in enumerate(FILES):
        drop_file(spark, rows, f"{scratch}/in", f"f{n}", scratch, RAW_COMPLAINT_SCHEMA)
        given.append(alerts(spark, scratch))
    assert given == [[], [], [1], [1, 6], [1, 3, 6]]
    assert alerts(spark, scratch) == given[-1]


def test_a_stop_neither_loses_nor_repeats_an_alert(spark, scratch):
    files = list(enumerate(FILES))
    random.Random(1).shuffle(files)
    for n, rows in files:
        drop_file(spark, rows, f"{scratch}/in", f"f{n}", scratch, RAW_COMPLAINT_SCHEMA)
    assert set(alerts(spark, scratch, stop_after=3)) < {1, 3, 6}
    assert alerts(spark, scratch) == [1, 3, 6]


def test_totals_are_merged_and_survive_a_stop(spark, scratch, monkeypatch):
    monkeypatch.setattr(transactions, "BatchTables", functools.partial(BatchTables, most_parts=2))
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    for n, rows in enumerate([*BATCHES, [raw_tx(8, "01-01-24", "3")], [raw_tx(9, "05-01-24", "4")]]):
        drop_file(spark, rows, src, f"f{n}", scratch)
    finish, parts = BatchTables.finish, []

    def watched(self, batch, tables, *args):
        parts.append(len(tables["totals"]))
        if len(parts) == 3:  # the first merge is written but not recorded
            raise RuntimeError("stopped")
        finish(self, batch, tables, *args)

    with mock.patch.object(BatchTables, "finish", watched):
        with pytest.raises(Exception, match="stopped"):
            start_daily_totals_stream(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
        start_daily_totals_stream(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    assert parts == [1, 2, 1, 1, 2, 1]
    got = {(r.branch_id, str(r.transaction_date)): (r.transactions, r.amount_total) for r in read_daily_totals(spark, out).collect()}
    assert got == {("B_1", "2024-01-01"): (4, 20.5), ("B_1", "2024-01-02"): (1, 0.0), ("B_1", "2023-12-31"): (1, 1.25),
                   ("B_2", "2024-01-02"): (1, 10.0), ("B_1", "2024-01-05"): (1, 4.0)}
    assert len(glob.glob(f"{out}/_batches/batch=*")) == 5


def test_replayed_batches_are_skipped(spark, scratch):
    tables = BatchTables(spark, scratch)
    assert tables.progress().batch == -1
    part = tables.write(spark.range(3))
    tables.finish(0, {"a": [part]}, "x")
    assert tables.progress().batch == 0 and tables.progress().latest == "x" and tables.table("a").count() == 3
    with pytest.raises(FileNotFoundError, match="of b"):
        tables.table("b")
