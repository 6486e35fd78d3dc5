"""Test streams and jobs that share a ledger, using synthetic, deliberately malformed exports."""

from functools import partial
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from chargebook import Ledger
from chargebook.operators import calls as call_rules
from chargebook.plans import steps
from chargebook.plans.retries import retry_refused_calls
from chargebook.schemas import CATEGORIES, POSTING_CALLS, PROVIDERS, SchemaError
from chargebook.sources.ledger import Draft, read_table
from chargebook.streaming.dimensions import get_dimension_lineage, keep_dimension
from tests.compare import collect_sorted_rows
from tests.conditions import override_split_threshold
from tests.feeds import FileStreamHarness
from tests.ledgers import make_records, write_rows


def export(path, table, *lines):
    header = ";".join(f'"{name}"' for name in table.columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines, ""]))


def provider(provider_no, name, region_no):
    timestamp = "2024-01-01 00:00:00"
    return f'{provider_no};"{name}";"";"";"";"";"";"";{timestamp};{timestamp};{region_no};""'


def test_keeps_latest_valid_record_regardless_of_arrival_order(
    spark, hand_worked_ledger, tmp_path
):
    draft = Ledger.open(spark, hand_worked_ledger).draft(hand_worked_ledger)
    draft.replace("categories", draft.categories.withColumn("remark", lit("kept")))
    draft.publish()
    stream = partial(keep_dimension, table_name="categories")
    feed = FileStreamHarness(spark, stream, None, hand_worked_ledger, tmp_path)
    export(
        feed.landing / "3" / "a.csv",
        CATEGORIES,
        '1;"first";""',
        '0;"stray',
        '1;"a\nb";""',
    )
    export(
        feed.landing / "2" / "a.csv",
        CATEGORIES,
        '1;"older";""',
        '9;"new\n";""',
        '2;"";"wide"',
    )
    export(feed.landing / "4" / "a.csv", PROVIDERS, '1;"wrong file";""')
    feed.run_but_lose_progress()
    export(feed.landing / "1" / "a.csv", CATEGORIES, '1;"late";""', '2;"late";""')
    ledger = feed.run()

    lineage = get_dimension_lineage(ledger, CATEGORIES).dropna(subset="line_no")
    assert collect_sorted_rows(
        lineage, "category_no", "category_desc", "remark", "line_no"
    ) == [*[(1, "a\nb", "kept", 4), (2, "late", "kept", 3), (9, "new\n", None, 3)]]
    assert ledger.categories.count() == 4
    assert ledger.table("refused_categories_exports").count() == 1
    rejection_reasons = collect_sorted_rows(
        ledger.table("rejected_categories_changes"), "problem"
    )
    assert rejection_reasons == [("form",), ("width",), ("wrong header",)]

    export(feed.landing / "5" / "a.csv", CATEGORIES, '2;"late";""')
    assert feed.run().folders("categories") == ledger.folders("categories")


def test_keep_dimension_rejects_non_dimension_table(spark, tmp_path, output):
    with pytest.raises(SchemaError, match="none of the dimensions"):
        keep_dimension(spark, str(tmp_path), output, output, "payments")


def test_repeatedly_replacing_same_groups_does_not_trigger_rebuild(spark, output):
    draft = Draft.of_folder(spark, output)
    draft.replace("rows", spark.range(20).withColumn("batch", lit(0)))
    ledger = draft.publish()
    keys = spark.range(3)
    rebuild = mock.Mock()
    with override_split_threshold(spark, 1):
        for batch in range(1, 9):
            draft = ledger.draft(output, incremental=True)
            draft.replace_groups(
                "rows", keys, keys.withColumn("batch", lit(batch)), rebuild
            )
            ledger = draft.publish()
    assert not rebuild.called
    assert collect_sorted_rows(ledger.table("rows")) == [
        (key, 8 if key < 3 else 0) for key in range(20)
    ]


def test_small_batch_looks_up_only_referenced_providers(
    spark, hand_worked_ledger, tmp_path
):
    charges = make_records(
        "seq kind entry_no provider_no category_no", (1, "charge", 11, 2, 1)
    )
    write_rows(tmp_path / "posting_calls.parquet", POSTING_CALLS, charges)
    calls = read_table(spark, tmp_path, POSTING_CALLS)
    ledger = Ledger.open(spark, hand_worked_ledger)
    patcher = mock.patch.object(
        call_rules, "judge_charges", wraps=call_rules.judge_charges
    )
    with override_split_threshold(spark, 1), patcher as spy:
        assert collect_sorted_rows(
            steps.validate_postings(ledger, calls), "outcome"
        ) == [("accepted",)]
    assert collect_sorted_rows(spy.call_args.args[2]) == [(2,)]
