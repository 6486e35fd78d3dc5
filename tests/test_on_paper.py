"""Check full reports against hand-computed results on synthetic data with nulls, ties and gaps."""

from datetime import date, datetime

import pytest
from chargebook.reports import (
    categories,
    geography,
    members,
    payments,
    providers,
)
from tests.compare import collect_sorted_rows
from tests.ledgers import make_records, write_tables

JAN_23 = date(2023, 1, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
APR = date(2024, 4, 1)
at = datetime.fromisoformat

TABLES = {
    "regions": make_records("region_no", 1, 2),
    "categories": make_records(
        "category_no category_desc", (1, "food"), (2, "fuel"), (3, "toys")
    ),
    "corporations": make_records("corp_no region_no", (1, 1)),
    "providers": make_records(
        "provider_no provider_name region_no issue_dt expr_dt",
        (1, "Shop", 1, "2023-01-01", "2024-03-31"),
        (2, "Shop", 2, "2024-01-15", "2030-01-01"),
        (3, "Idle", 9, "2023-01-01", "2030-01-01"),
    ),
    "members": make_records(
        "member_no lastname region_no corp_no issue_dt expr_dt curr_balance",
        (1, "Ames", 1, 1, "2023-01-10", "2024-02-10", 60),
        (2, "Bell", 1, None, "2023-01-31", None, 50),
        (3, "Cole", 2, 7, "2024-02-01", "2030-01-01", None),
        (4, "Dunn", None, 1, None, None, 0),
    ),
    "charges": make_records(
        "charge_no member_no provider_no category_no charge_amt charge_dt statement_no",
        (1, 1, 1, 1, 20, "2023-01-10", 1),
        (2, 1, 1, 1, 30, "2024-01-15", 2),
        (3, 1, 2, 2, None, "2024-02-10", None),
        (4, 1, 1, 1, 50, "2024-04-01", None),
        (5, 2, 2, 1, 60, "2024-01-14", 99),
        (6, 3, 2, 2, 90, "2024-01-20", None),
        (7, 3, 2, 1, 10, None, None),
        (8, 9, 5, None, -5, "2024-02-01", None),
        (9, None, None, 2, 7, "2024-02-29 23:59:59", None),
    ),
    "payments": make_records(
        "payment_no member_no payment_amt payment_dt statement_no",
        (1, 1, 10, "2024-01-15", 2),
        (2, 1, 30, "2024-02-05", 1),
        (3, 1, None, "2024-02-05", None),
        (4, 3, 40, "2024-04-02", 2),
        (5, 3, 70, None, None),
        (6, 8, 20, "2023-01-03", None),
        *[(payment_no, None, None, None, None) for payment_no in (7, 8, 9)],
    ),
    "statements": make_records(
        "statement_no member_no statement_amt statement_dt",
        *[
            (1, 1, 20, "2023-01-31"),
            (2, 1, 30, "2024-01-31"),
            (3, 1, None, "2024-01-31"),
        ],
        *[(4, None, -4, None), (5, 7, 0, "2024-01-31"), (6, 7, None, "2024-04-30")],
    ),
    "member_calls": make_records("seq member_no", (1, 1), (2, None)),
    "posting_calls": make_records(
        "seq kind entry_no member_no provider_no category_no amount",
        *[(3, "charge", 20, 4, 1, 1, "0.5")] * 2,
        (4, "payment", 20, 4, None, None, "0.5"),
        (5, "payment", 21, 2, None, None, "50.5"),
        (6, "charge", 1, 2, 1, 1, 5),
        (7, "charge", 22, 1, 1, 1, None),
        (8, "charge", 20, 4, 1, 1, 9),
    ),
}


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("paper"), **TABLES)


def test_recent_window_excludes_90_day_old_payment(spark, ledger):
    assert collect_sorted_rows(
        members.recent_payment_activity(spark, ledger, date(2024, 4, 14))
    ) == [
        (1, 3, at("2024-02-05"), None, 69, 2, 30, 1, 10),
        (2, None, None, None, None, 0, 0, 0, 0),
        (3, 4, at("2024-04-02"), 40, 12, 1, 40, 0, 0),
        (4, None, None, None, None, 0, 0, 0, 0),
    ]


def test_correlation_detects_one_month_lag_and_skips_missing_months(spark, tmp_path):
    def make_monthly_records(kind, amounts):
        rows = [
            (month, 1, amount, f"2024-0{month}-15") for month, amount in amounts.items()
        ]
        return make_records(f"{kind}_no member_no {kind}_amt {kind}_dt", *rows)

    ledger = write_tables(
        tmp_path,
        regions=make_records("region_no", 1, 2),
        members=make_records("member_no region_no", (1, 1)),
        charges=make_monthly_records("charge", {1: 10, 2: 30, 3: 20, 4: None, 5: 10}),
        payments=make_monthly_records("payment", {2: 1, 3: 3, 4: 2, 5: 2}),
    )
    assert collect_sorted_rows(geography.payment_charge_correlation(spark, ledger)) == [
        (1, 0, 3, pytest.approx(-0.5)),
        (1, 1, 3, pytest.approx(1)),
        (1, 2, 3, pytest.approx(-(3**0.5) / 2)),
        (1, 3, 2, None),
        *[(2, lag, 0, None) for lag in range(4)],
    ]
