"""Check report boundary cases against hand-computed results."""

from datetime import date
from decimal import Decimal

from chargebook.reports import (
    audits,
    geography,
    overview,
    payments,
    providers,
    receivables,
)
from tests.compare import collect_sorted_rows
from tests.ledgers import make_records, write_tables


def test_counts_key_and_column_constraint_violations(spark, tmp_path):
    rows = [(1, "ok  "), (1, "bad"), (1, None), (None, ""), (None, ""), (2, "")]
    ledger = write_tables(
        tmp_path, categories=make_records("category_no category_code", *rows)
    )
    key_audit = audits.check_stored_keys(spark, ledger).where("row_count > 0")
    assert collect_sorted_rows(key_audit) == [("categories", 6, 2, 1)]
    column_audit = audits.check_column_constraints(spark, ledger).where(
        "violation_count > 0"
    )
    assert collect_sorted_rows(
        column_audit, "column_name", "null_count", "violation_count"
    ) == [
        ("category_code", 1, 2),
        ("category_no", 2, 2),
    ]


def test_repeated_charges_are_grouped_until_gap_exceeds_ten_minutes(spark, tmp_path):
    times = ["10:00:00", "10:10:00", "10:10:00", "10:20:01", "10:20:02.900"]
    charges = [
        (n, 1, 1, 5, f"2024-01-01 {time}") for n, time in enumerate(times, start=1)
    ]
    columns = "charge_no member_no provider_no charge_amt charge_dt"
    ledger = write_tables(tmp_path, charges=make_records(columns, *charges))
    repeats = audits.repeated_charges(spark, ledger).drop(
        "member_no", "provider_no", "charge_amt"
    )
    assert collect_sorted_rows(repeats) == [(2, 1, 600, 1), (3, 2, 0, 1), (5, 4, 1, 4)]


def test_allocates_payments_to_oldest_statements_first(spark, tmp_path):
    def make_daily_records(kind, amounts):
        rows = [
            (n, 1, amount, f"2024-01-0{n}") for n, amount in enumerate(amounts, start=1)
        ]
        return make_records(f"{kind}_no member_no {kind}_amt {kind}_dt", *rows)

    ledger = write_tables(
        tmp_path,
        members=make_records("member_no", 1),
        statements=make_daily_records("statement", [100, -5, 50, 30]),
        payments=make_daily_records("payment", [40, 60, 500, 7]),
    )
    assert collect_sorted_rows(
        receivables.allocate_payments(spark, ledger).drop("member_no")
    ) == [
        (1, 1, 40, 60),
        (2, 1, 60, 0),
        (3, 3, 50, 0),
        (3, 4, 30, 0),
    ]


def test_payment_by_end_of_due_date_is_on_time(spark, tmp_path):
    statements = [
        (n, amount, "2024-03-01") for n, amount in enumerate([10, 10, 10, 10, 0])
    ]
    ledger = write_tables(
        tmp_path,
        statements=make_records("statement_no statement_amt due_dt", *statements),
        payments=make_records(
            "payment_no statement_no payment_amt payment_dt",
            (1, 0, 10, "2024-03-01 23:59:59"),
            (2, 1, 10, "2024-03-02"),
            (3, 2, "9.9999", "2024-02-01"),
            (4, 3, 10, "2024-02-01"),
            (5, 3, -10, "2024-04-01"),
        ),
    )
    statuses = collect_sorted_rows(
        receivables.statement_settlement(spark, ledger), "statement_no", "settlement"
    )
    assert statuses == list(
        enumerate(["on_time", "late", "partial", "unpaid", "nothing_due"])
    )


def test_aging_bucket_upper_bounds_are_inclusive(spark, tmp_path):
    due_dates = [
        None,
        "2024-04-01",
        "2024-03-31",
        "2024-03-02",
        "2024-03-01",
        "2024-01-01",
    ]
    statements = [
        (n, 1, 10, "2023-12-01", due_date) for n, due_date in enumerate(due_dates)
    ]
    columns = "statement_no member_no statement_amt statement_dt due_dt"
    ledger = write_tables(
        tmp_path,
        members=make_records("member_no", 1),
        statements=make_records(columns, *statements),
    )
    aging = receivables.receivables_aging(spark, ledger, date(2024, 4, 1))
    counts = dict(collect_sorted_rows(aging, "bucket", "statement_count"))
    assert counts == {"not_due": 2, "1_30": 2, "31_60": 1, "over_90": 1}


def test_tier_ends_exactly_at_cumulative_share_threshold(spark, tmp_path):
    charges = [(n, n, amount) for n, amount in enumerate([80, 15, 5, -9])]
    ledger = write_tables(
        tmp_path,
        providers=make_records("provider_no", *range(4)),
        charges=make_records("charge_no provider_no charge_amt", *charges),
    )
    tiers = providers.provider_concentration(spark, ledger)
    assert collect_sorted_rows(tiers, "cumulative_share", "tier") == [
        (0.8, "A"),
        (0.95, "B"),
        (1.0, "C"),
    ]


def test_corporation_performance_computes_tied_ranks_and_medians(spark, tmp_path):
    ledger = write_tables(
        tmp_path,
        corporations=make_records("corp_no", 1, 2, 3),
        members=make_records(
            "member_no corp_no", (1, 1), (2, 1), (3, 2), (4, 2), (5, 2)
        ),
        charges=make_records(
            "charge_no member_no charge_amt", (1, 1, 9), (2, 3, 2), (3, 4, 7)
        ),
    )
    scorecards = geography.corporation_performance(spark, ledger)
    assert collect_sorted_rows(
        scorecards, "corp_no", "median_member_charges", "region_rank"
    ) == [
        (1, 4.5, 1),
        (2, 2.0, 1),
        (3, None, 3),
    ]


def test_peak_detection_uses_28_day_lookback(spark, tmp_path):
    days = [*["2024-01-01"] * 14, "2024-01-02", "2024-01-29", "2024-01-30"]
    ledger = write_tables(
        tmp_path, payments=make_records("payment_no payment_dt", *enumerate(days))
    )
    peaks = collect_sorted_rows(
        payments.peak_payment_days(spark, ledger), "day", "prior_count", "is_peak"
    )
    assert [row[1:] for row in peaks] == [
        (0, False),
        (14, True),
        (15, False),
        (2, True),
    ]


def test_mean_rounds_half_away_from_zero(spark, tmp_path):
    charges = [(n, 1, "-0.0001" if n == 0 else 0) for n in range(32)]
    ledger = write_tables(
        tmp_path,
        categories=make_records("category_no", 1),
        charges=make_records("charge_no category_no charge_amt", *charges),
    )
    analysis = overview.category_analysis(spark, ledger)
    assert collect_sorted_rows(analysis, "avg_charge_amt") == [
        (Decimal("-0.00000313"),)
    ]
