"""The bank's eight source tables and how silver types them.

Raw (bronze) tables hold dates and numbers as text. Each spec names the
columns silver parses as dates, casts strictly to double or bigint, and
drops; every other column passes through unchanged, so extra columns in a
source survive. ``stamped`` says whether silver adds the load time
column ``record_created_date_time``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

STAMP_COLUMN = "record_created_date_time"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[str, ...]  # columns the jobs read, in source order
    dates: tuple[str, ...] = ()
    doubles: tuple[str, ...] = ()
    longs: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    stamped: bool = True
    key: str | None = None  # id whose equal values mark copies of one row
    extra: dict = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        return self.columns


SCORE_COLUMNS = (
    "customer_service",
    "banking_products",
    "transaction_process",
    "digital_banking",
    "atm_services",
    "complaints_and_resolution",
    "financial_advice",
    "security_and_privacy",
    "account_management",
    "fees_and_pricing",
)

STATEMENT_MONEY = (
    "cash_balance",
    "deposits",
    "loans",
    "interest_income",
    "interest_expense",
    "net_profit",
    "asset",
    "liabilites",
)

BRANCH_EMPLOYEE = TableSpec(
    "tb_branch_employee",
    ("employee_id", "branch_id", "name", "branch_name", "city", "region", "division"),
    key="employee_id",
)

CUSTOMER_ACCOUNT = TableSpec(
    "tb_customer_account",
    (
        "customer_skey", "customer_id", "branch_id", "employee_id", "age", "age_level",
        "occupation", "income", "income_level", "account_skey", "account_id", "account_type",
        "balance", "account_open_date", "account_end_date", "status",
        "record_created_datetime", "record_modifed_datetime",
    ),
    dates=("account_open_date", "account_end_date"),
    doubles=("balance",),
    longs=("age", "income"),
    dropped=("record_created_datetime", "record_modifed_datetime"),
)

FINANCIAL_STATEMENT = TableSpec(
    "tb_branch_financial_statement",
    ("branch_id", "date") + STATEMENT_MONEY,
    dates=("date",),
    doubles=STATEMENT_MONEY,
)

RISK_WEIGHTED_ASSET = TableSpec(
    "tb_risk_weighted_asset",
    ("investment_id", "branch_id", "investment_type", "investment_date", "investment_amount",
     "risk_weight_percent"),
    dates=("investment_date",),
    doubles=("investment_amount",),
    longs=("risk_weight_percent",),
    key="investment_id",
)

FEEDBACK = TableSpec(
    "tb_feedback",
    ("response_id", "customer_id", "branch_id", "response_date") + SCORE_COLUMNS + ("nps", "comments"),
    dates=("response_date",),
    longs=SCORE_COLUMNS + ("nps",),
    key="response_id",
)

COMPLAINT = TableSpec(
    "tb_complaint",
    ("complaint_id", "customer_id", "branch_id", "complaint_date", "category", "channel",
     "description", "resolution_time", "status"),
    dates=("complaint_date",),
    longs=("resolution_time",),
    key="complaint_id",
)

CUSTOMER_TRANSACTION = TableSpec(
    "tb_customer_transaction",
    ("transaction_id", "account_id", "customer_id", "branch_id", "transaction_date",
     "transaction_type", "channel", "amount", "charges", "age", "income", "description"),
    dates=("transaction_date",),
    doubles=("amount", "charges"),
    longs=("age", "income"),
    key="transaction_id",
)

DIM_DATE = TableSpec(
    "tb_dim_date",
    (),
    stamped=False,
    key="date_key",
)

# Silver load order: the typed tables first, the calendar copy last.
ALL_TABLES = (
    BRANCH_EMPLOYEE,
    FINANCIAL_STATEMENT,
    COMPLAINT,
    CUSTOMER_ACCOUNT,
    CUSTOMER_TRANSACTION,
    FEEDBACK,
    RISK_WEIGHTED_ASSET,
    DIM_DATE,
)
SPECS = {s.name: s for s in ALL_TABLES}
TEXT_TABLES = tuple(s for s in ALL_TABLES if s is not DIM_DATE)
