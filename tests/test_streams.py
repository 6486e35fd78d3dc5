"""Compare streaming and batch results, with restarts before and after a batch is published."""

import os
from datetime import date, datetime

import pytest

from chargebook import Ledger
from chargebook.operators.outcomes import NO_MEMBER
from chargebook.reports import overview_sql
from chargebook.schemas import CHARGES, CONTACT_CALLS, MEMBER_CALLS, POSTING_CALLS
from chargebook.session import BYTES_PER_BATCH
from chargebook.streaming import views
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.conditions import configured, wait_until
from tests.feeds import FileStreamHarness
from tests.ledgers import read_tables, make_records


def test_charge_backlog_is_published_in_micro_batches(spark, awkward_ledger, tmp_path):
    charges = read_tables(awkward_ledger)["charges"]
    feed = FileStreamHarness(
        spark, views.keep_category_analysis, CHARGES, awkward_ledger, tmp_path
    )
    feed.deliver(charges[:100]).run_but_lose_progress()
    with configured(spark, {BYTES_PER_BATCH: "1"}):
        ledger = feed.deliver(charges[100:200]).deliver(charges[200:]).run()
    assert ledger.version == 3
    analysis = ledger.table(views.CATEGORY_ANALYSIS)
    assert_matches_sql(analysis, overview_sql.CATEGORY_ANALYSIS, awkward_ledger)


def test_daily_payments_include_late_data_and_skip_duplicates(
    spark, hand_worked_ledger, tmp_path
):
    def make_payments(*rows):
        columns = "seq member_no amount entry_dt called_at kind"
        return make_records(columns, *[(*row, "payment") for row in rows])

    # Daylight saving time starts between these two timestamps in the session time zone.
    on_time = (1, 1, 10, "2024-03-09 12:00:00", "2024-03-10 12:00:00")
    just_late = (2, 2, None, "2024-03-09 12:00:00", "2024-03-10 12:00:01")
    years_late = (3, 1, 20, "2024-03-09", "2026-01-01")
    other_day = (4, 1, 1, "2024-04-01", "2024-04-01")
    unknown_member = (5, 9, 1, *on_time[3:])
    feed = FileStreamHarness(
        spark, views.keep_daily_payments, POSTING_CALLS, hand_worked_ledger, tmp_path
    )
    feed.deliver(make_payments(on_time, just_late, other_day)).run_but_lose_progress()
    ledger = feed.deliver(make_payments(years_late, on_time, unknown_member)).run()
    assert collect_sorted_rows(
        ledger.table(views.DAILY_PAYMENTS).drop("amount_count")
    ) == [
        (date(2024, 3, 9), 3, 30, 15.0, 2),
        (date(2024, 4, 1), 1, 1, 1.0, 0),
    ]


def test_late_arriving_charge_also_updates_next_month(
    spark, hand_worked_ledger, tmp_path
):
    columns = "charge_no member_no charge_amt charge_dt"
    feed = FileStreamHarness(
        spark, views.keep_member_months, CHARGES, hand_worked_ledger, tmp_path
    )
    initial_rows = [
        (1, 1, 50, "2024-01-05"),
        (2, 1, 9, "2024-03-01"),
        (3, 9, 1, "2024-01-05"),
    ]
    feed.deliver(make_records(columns, *initial_rows)).run_but_lose_progress()
    late_rows = [(4, 1, 20, "2023-12-31"), (5, 1, None, "2023-12-01"), (6, 1, 1, None)]
    ledger = feed.deliver(make_records(columns, *late_rows)).run()
    assert collect_sorted_rows(ledger.table(views.MEMBER_MONTHS)) == [
        (1, date(2023, 12, 1), 2, 20, datetime(2023, 12, 31), None, None),
        (1, date(2024, 1, 1), 1, 50, datetime(2024, 1, 5), -1, 30),
        (1, date(2024, 3, 1), 1, 9, datetime(2024, 3, 1), None, None),
    ]


def test_stream_with_trigger_interval_polls_for_new_files(
    spark, hand_worked_ledger, tmp_path
):
    feed = FileStreamHarness(
        spark, views.keep_member_months, CHARGES, hand_worked_ledger, tmp_path
    )
    feed.landing.mkdir()
    query = feed.stream(
        spark, str(feed.landing), feed.ledger, feed.output, interval="1 second"
    )
    try:
        for charge_no in (1, 2):
            feed.deliver(
                make_records(
                    "charge_no member_no charge_dt", (charge_no, 1, "2024-01-05")
                )
            )
            wait_until(
                lambda: Ledger.open(spark, feed.output).version == feed.deliveries
            )
    finally:
        query.stop()
    member_months = Ledger.open(spark, feed.output).table(views.MEMBER_MONTHS)
    assert collect_sorted_rows(member_months, "charge_count") == [(2,)]


@pytest.mark.parametrize("batch", [7, -1], ids=["ahead", "behind"])
def test_stream_fails_on_ledger_batch_id_mismatch(
    spark, hand_worked_ledger, tmp_path, batch
):
    feed = FileStreamHarness(
        spark, views.keep_member_months, CHARGES, hand_worked_ledger, tmp_path
    )
    draft = feed.deliver([]).run().draft(feed.output)
    draft.notes.update(dict.fromkeys(draft.notes, batch))
    draft.publish()
    with pytest.raises(Exception, match=f"is at batch 1, but {batch} is published"):
        feed.deliver([]).run()
