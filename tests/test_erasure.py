"""Erasing customers: only their rows go, later runs leave them out, repeats change nothing."""
from branchwise.plans import quarantine
from branchwise.sources.erasures import erased_customers, remember_erasure, without_customers

CUSTOMER_TABLES = {
    ("silver", "tb_customer_account"), ("silver", "tb_customer_transaction"), ("silver", "tb_feedback"),
    ("silver", "tb_complaint"), ("gold", "tb_customer"), ("gold", "tb_account"),
    ("gold", "vw_customer_transaction"), ("gold", "vw_feedback"), ("gold", "vw_complaint"),
}


def sorted_rows(frame):
    return sorted(map(repr, frame.itertuples(index=False, name=None)))


def test_rows_are_matched_by_exact_id(spark, scratch):
    assert erased_customers(spark, scratch + "/lake") is None
    ids = spark.createDataFrame([("C_1",), ("C_1",), (None,), ("C_9",)], "customer_id string")
    remember_erasure(spark, scratch + "/lake", ids)
    erased = remember_erasure(spark, scratch + "/lake", ids)
    assert sorted(r.customer_id for r in erased.collect()) == ["C_1", "C_9"]
    rows = spark.createDataFrame([(1, "C_1"), (2, "c_1"), (3, "C_1 "), (4, None), (5, "C_10"), (5, "C_10")], "n int, customer_id string")
    left = without_customers(rows, erased)
    assert left.columns == ["n", "customer_id"]
    assert sorted(r.n for r in left.collect()) == [2, 3, 4, 5, 5]
    assert without_customers(rows.drop("customer_id"), erased).count() == 6
