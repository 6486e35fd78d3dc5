import pytest

from chargebook import Ledger
from chargebook.cli import main
from chargebook.schemas import CHARGES
from tests.compare import collect_sorted_rows
from tests.ledgers import make_records, write_rows


def test_prints_report_to_stdout(spark, hand_worked_ledger, capsys):
    main(["consistency_report", "--ledger-dir", hand_worked_ledger], spark)
    assert "completed with 4 inconsistencies" in capsys.readouterr().out


def test_writes_report_to_parquet(spark, hand_worked_ledger, output):
    options = [
        "--ledger-dir",
        hand_worked_ledger,
        "--as-of",
        "2024-10-02",
        "--report-dir",
        output,
    ]
    main(["member_balance", *options], spark)
    assert collect_sorted_rows(spark.read.parquet(output), "member_no") == [(1,), (3,)]


def test_awaits_streaming_query_termination(
    spark, hand_worked_ledger, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    write_rows(
        landing_dir / "1.parquet",
        CHARGES,
        make_records("charge_no category_no", (1, 3)),
    )
    options = ["--ledger-dir", hand_worked_ledger, "--output-dir", output]
    main(["keep_category_analysis", "--source-dir", str(landing_dir), *options], spark)
    analysis = Ledger.open(spark, output).table("category_analysis")
    assert collect_sorted_rows(analysis, "category_no", "charge_count") == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]
