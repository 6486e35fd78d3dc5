"""Test that writers sharing a directory preserve each other's changes or fail before publishing."""

import pytest

from chargebook import Ledger
from chargebook.plans.posting import post_charges, post_payments
from chargebook.reports.members import member_financial_summary
from chargebook.schemas import POSTING_CALLS
from chargebook.sources.ledger import ConcurrentUpdateError, Draft
from tests.ledgers import make_records, write_tables


def postings(*entries):
    rows = [(entry_no, kind, entry_no, 1, 1, 1, 5) for kind, entry_no in entries]
    return make_records(
        "seq kind entry_no member_no provider_no category_no amount", *rows
    )


def test_job_can_rerun_but_cannot_overwrite_other_jobs_changes(
    spark, hand_worked_ledger, tmp_path, output
):
    calls = write_tables(
        tmp_path / "a", posting_calls=postings(("charge", 7), ("payment", 8))
    )
    later_calls = write_tables(tmp_path / "b", posting_calls=postings(("charge", 9)))
    for _ in range(2):
        post_charges(spark, hand_worked_ledger, calls, output)
    with pytest.raises(ConcurrentUpdateError, match="members"):
        post_payments(spark, hand_worked_ledger, calls, output)
    with pytest.raises(ConcurrentUpdateError, match="charges"):
        post_charges(spark, hand_worked_ledger, later_calls, output)
    ledger = Ledger.open(spark, output)
    assert (ledger.version, ledger.charges.count(), ledger.payments.count()) == (
        2,
        7,
        3,
    )


def test_concurrent_writes_to_different_tables_do_not_conflict(
    spark, hand_worked_ledger
):
    slow_draft, fast_draft = (
        Draft.of_folder(spark, hand_worked_ledger) for _ in range(2)
    )
    slow_draft.replace("regions", slow_draft.regions.limit(1))
    fast_draft.replace("payments", fast_draft.payments.limit(2))
    fast_draft.notes["batch"] = 3
    fast_draft.publish()
    ledger = slow_draft.publish()
    assert (ledger.regions.count(), ledger.payments.count(), ledger.notes) == (
        1,
        2,
        {"batch": 3},
    )
