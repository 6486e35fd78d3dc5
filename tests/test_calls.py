"""Tests for the output and idempotency of the enrolment, contact and posting jobs."""

import pytest

from chargebook import Ledger
from chargebook.operators.outcomes import NO_MEMBER
from chargebook.plans.posting import (
    post_charges,
    post_payments,
    post_with_exact_balances,
    replay_ledger_calls,
)
from chargebook.reports.audits import consistency_report
from tests.by_hand import HandLedger
from tests.compare import collect_sorted_rows
from tests.conditions import stopped_before_publishing
from tests.ledgers import read_tables, make_records, write_tables


def assert_matches_reference(spark, ledger_dir, source_dir):
    expected = HandLedger(read_tables(source_dir)).apply_calls()
    ledger = Ledger.open(spark, ledger_dir)
    for name in ("members", "charges", "payments"):
        assert collect_sorted_rows(ledger.table(name)) == expected.table(name), name
    for call_type in ("member", "contact", "posting"):
        rejected = ledger.table(f"rejected_{call_type}_calls")
        assert (
            collect_sorted_rows(rejected, "seq", "message")
            == expected.refusals[call_type]
        )


@pytest.fixture
def new_account(tmp_path):
    """Write calls that open, charge and pay off an account, then pay for an unknown member."""
    return write_tables(
        tmp_path / "ledger",
        regions=make_records("region_no", 1),
        corporations=make_records("corp_no", 1),
        providers=make_records("provider_no", 28),
        categories=make_records("category_no", 7),
        member_calls=make_records(
            "seq member_no corp_no region_no curr_balance", (1, 10001, 1, 1, 0)
        ),
        posting_calls=make_records(
            "seq kind entry_no member_no provider_no category_no amount",
            (2, "charge", 2000001, 10001, 28, 7, "2000.37"),
            (3, "payment", 15556, 10001, None, None, "2000.37"),
            (4, "payment", 15556, 10002, None, None, "2000.37"),
        ),
    )


def test_stored_exact_balances_are_updated_by_later_postings(
    spark, hand_worked_ledger, tmp_path
):
    def write_payment_call(seq):
        payment = make_records(
            "seq kind entry_no member_no amount", (seq, "payment", seq, 2, 0.25)
        )
        return write_tables(tmp_path / str(seq), posting_calls=payment)

    ledger_dir = hand_worked_ledger
    post_with_exact_balances(spark, ledger_dir, write_payment_call(8), ledger_dir)
    post_payments(spark, ledger_dir, write_payment_call(9), ledger_dir)
    balances = collect_sorted_rows(
        Ledger.open(spark, ledger_dir).members, "curr_balance", "exact_balance"
    )
    assert balances == [(None, None), (0, 0), (5, 4.5), (130, 130)]


def test_replay_applies_calls_exactly_once_after_failure_and_rerun(
    spark, awkward_ledger, output
):
    with stopped_before_publishing():
        replay_ledger_calls(spark, awkward_ledger, output_dir=output)
    assert Ledger.open(spark, output).table_names == []

    replay_ledger_calls(spark, awkward_ledger, output_dir=output)
    replay_ledger_calls(spark, output, awkward_ledger, output)
    assert_matches_reference(spark, output, awkward_ledger)
    audit = Ledger.open(spark, output).table("audit_messages")
    assert collect_sorted_rows(audit) == collect_sorted_rows(
        consistency_report(spark, output)
    )


def test_incremental_replay_matches_reference(spark, awkward_ledger, tmp_path, output):
    logs = {
        name: rows
        for name, rows in read_tables(awkward_ledger).items()
        if "calls" in name
    }
    for ledger_dir, seqs in [(awkward_ledger, range(400)), (output, range(400, 1000))]:
        batch = {
            name: [row for row in rows if row["seq"] in seqs]
            for name, rows in logs.items()
        }
        calls_dir = write_tables(tmp_path / f"calls-{seqs.start}", **batch)
        replay_ledger_calls(spark, ledger_dir, calls_dir, output)
    assert_matches_reference(spark, output, awkward_ledger)


def test_calls_apply_only_at_or_after_member_enrolment(spark, tmp_path):
    ledger_dir = write_tables(
        tmp_path,
        regions=make_records("region_no", 1),
        corporations=make_records("corp_no", 1),
        member_calls=make_records(
            "seq member_no corp_no region_no", (5, 1, 1, 1), (6, 2, 1, 1)
        ),
        contact_calls=make_records(
            "seq member_no street", (4, 2, "too early"), (5, 1, "just in time")
        ),
        posting_calls=make_records(
            "seq kind entry_no member_no amount",
            (4, "payment", 1, 1, 3),
            (5, "payment", 1, 1, 20),
        ),
    )
    members = replay_ledger_calls(spark, ledger_dir)
    assert collect_sorted_rows(
        members, "member_no", "is_new", "street", "curr_balance", "total_payments"
    ) == [
        (1, True, "just in time", None, 20),
        (2, True, None, None, 0),
    ]
