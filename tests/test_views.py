"""Test the denormalized table, views and audit report against hand-calculated values."""

import re
from datetime import date, datetime

import pytest
from chargebook.plans.posting import post_charges
from chargebook.reports import audits, overview
from chargebook.session import ROWS_PER_TASK
from tests.compare import collect_sorted_rows
from tests.conditions import configured
from tests.ledgers import make_records

LAST_CHARGE = datetime(2024, 11, 20)
LAST_PAYMENT = datetime(2024, 12, 1)
MEMBER_BALANCES = [
    (1, 600, LAST_CHARGE, LAST_PAYMENT, 8, 600, 4, 400, 4, 0.5),
    (2, 40, datetime(2024, 11, 5), None, 1, 40, 0, 0, None, None),
]


@pytest.mark.parametrize("threshold", ["100000", "1"])
def test_denormalized_payment_info_regardless_of_rows_per_task(
    spark, hand_worked_ledger, threshold
):
    with configured(spark, {ROWS_PER_TASK: threshold}):
        denormalized_df = overview.denormalized_payment_info(spark, hand_worked_ledger)
    assert len(denormalized_df.columns) == 41
    assert collect_sorted_rows(
        denormalized_df.groupBy("member_no", "operation_type").count()
    ) == [
        *[(1, "payment", 12), (2, "charge", 1)],
        *[(3, "charge", 1), (4, "charge", 1)],
    ]


def test_member_balance(spark, hand_worked_ledger):
    assert (
        collect_sorted_rows(overview.member_balance(spark, hand_worked_ledger))
        == MEMBER_BALANCES
    )
    true_totals_rows = collect_sorted_rows(
        overview.member_balance_true_totals(spark, hand_worked_ledger)
    )
    assert true_totals_rows[0] == (
        1,
        150,
        LAST_CHARGE,
        LAST_PAYMENT,
        2,
        150,
        1,
        100,
        1,
        0.5,
    )


def test_category_analysis(spark, hand_worked_ledger):
    analysis_df = overview.category_analysis(spark, hand_worked_ledger).drop(
        "category_desc"
    )
    assert collect_sorted_rows(analysis_df) == [
        (1, 4, 147, 36.75),
        (2, 2, 130, 65),
        (3, 0, 0, 0),
    ]


def test_region_summary_returns_sorted_rows(spark, hand_worked_ledger):
    summary_df = overview.region_summary(spark, hand_worked_ledger).drop("region_name")
    assert summary_df.collect() == [(1, 2, 540, 360), (2, 2, -20, 0), (3, 0, 0, 0)]
    true_totals_df = overview.region_summary_true_totals(
        spark, hand_worked_ledger
    ).drop("region_name")
    assert true_totals_df.collect() == [
        (1, 2, 0.5, 290, 120),
        (2, 2, 0.5, -20, 0),
        (3, 0, 0, 0, 0),
    ]


def test_consistency_report(spark, hand_worked_ledger):
    assert collect_sorted_rows(
        audits.consistency_report(spark, hand_worked_ledger)
    ) == [
        (1, 1, "Balance inconsistency found for 1 members."),
        (2, 1, "Orphaned records found in charge table: 1"),
        (3, 1, "Orphaned records found in payment table: 1"),
        (4, 1, "Orphaned records found in statement table: 1"),
        (5, 4, "Data consistency check completed with 4 inconsistencies found."),
    ]
