"""Comparing two loads row by row, repeats included."""

from collections import Counter

from branchwise.plans.load_changes import changed_rows, changes_between

SCHEMA = "complaint_id long, status string, note string"
# Made-up loads.
EARLIER = [(1, "Open", "a"), (2, "Open", None), (2, "Open", None), (3, "Open", "a"), (4, None, None), (5, "Open", " "), (None, "Open", "x")]
LATER = [(1, "Open", "a"), (2, "Open", None), (3, "Closed", "a"), (4, None, None), (4, None, None), (5, "Open", ""), (6, "Open", "b")]


def found(df):
    rows = df.collect()
    assert len({r.record_id for r in rows}) == len(rows)
    return {r.record_id: (r.rows_added, r.rows_removed) for r in rows}


def test_unmatched_rows_are_counted_on_both_sides(spark):
    earlier, later = spark.createDataFrame(EARLIER, SCHEMA), spark.createDataFrame(LATER, SCHEMA)
    a, b = Counter(EARLIER), Counter(LATER)
    expected = {}
    for load, side in ((b - a, 0), (a - b, 1)):
        for row, n in load.items():
            expected.setdefault(None if row[0] is None else str(row[0]), [0, 0])[side] += n
    expected = {i: tuple(n) for i, n in expected.items()}
    assert expected["3"] == (1, 1) and expected["4"] == (1, 0) and expected["2"] == (0, 1)
    assert found(changed_rows(earlier, later, "complaint_id")) == expected
    assert found(changed_rows(later, earlier, "complaint_id")) == {i: n[::-1] for i, n in expected.items()}
    assert found(changed_rows(earlier, earlier, "complaint_id")) == {}


def test_column_order_does_not_matter_and_new_columns_are_changes(spark):
    load = spark.createDataFrame(LATER, SCHEMA)
    assert found(changed_rows(load, load.select("note", "complaint_id", "status"), "complaint_id")) == {}
    wider = load.selectExpr("*", "CASE WHEN complaint_id = 6 THEN 'new' END AS `own.column`")
    assert found(changed_rows(load, wider, "complaint_id")) == {"6": (1, 1)}


def test_tables_of_both_loads_are_reported_by_name(spark):
    load = spark.createDataFrame(LATER, SCHEMA)
    rows = changes_between({"tb_complaint": load.limit(0)}, {"tb_complaint": load, "tb_feedback": load}).collect()
    assert {r.table_name for r in rows} == {"tb_complaint"} and sum(r.rows_added for r in rows) == len(LATER)
