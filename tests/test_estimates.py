"""Compare the approximate reports with exact results from DuckDB."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from chargebook import Ledger
from chargebook.reports import estimates
from tests.compare import connect_duckdb, get_physical_plan, collect_sorted_rows
from tests.conditions import configured
from tests.ledgers import make_records, write_tables


@pytest.fixture(scope="module")
def crowded_ledger(tmp_path_factory):
    """Write a ledger with enough members and providers to put every sketch in estimation mode."""
    ids = range(1, 90_001)
    charges = [
        (
            n,
            n,
            int(90_000 / n) if n % 2 else n,
            1,
            n * 7919 % 10_007,
            f"2024-0{1 + n % 3}-05",
        )
        for n in ids
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        regions=make_records("region_no", 1),
        categories=make_records("category_no", 1),
        providers=make_records("provider_no", *range(1, 50)),
        members=make_records("member_no region_no", *[(n, 1) for n in ids]),
        charges=make_records(
            "charge_no member_no provider_no category_no charge_amt charge_dt", *charges
        ),
    )


@pytest.fixture(
    params=["sample_ledger", "awkward_ledger", "crowded_ledger", "empty_ledger"]
)
def ledger(request):
    return request.getfixturevalue(request.param)


def exact(ledger, sql):
    with connect_duckdb(ledger) as conn:
        return conn.sql(f"FROM ({sql}) ORDER BY ALL NULLS FIRST").fetchall()


def assert_last_column_close(actual, expected, share, slack):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    for (*group, estimate), (*_, true_value) in zip(actual, expected):
        assert estimate >= 1 and abs(estimate - true_value) <= max(
            share * true_value, slack
        ), group


def test_active_members(spark, ledger):
    expected = exact(
        ledger,
        """SELECT CASE WHEN region_no IS NULL THEN if(month IS NULL, 'all', 'month')
                       ELSE if(month IS NULL, 'region', 'region_month') END,
                  region_no, month, count(*), count(DISTINCT member_no)
           FROM (SELECT member_no, date_trunc('month', charge_dt)::DATE AS month FROM charges)
           JOIN members USING (member_no) JOIN regions USING (region_no)
           WHERE month IS NOT NULL GROUP BY CUBE (region_no, month) HAVING count(*) > 0""",
    )
    actual = collect_sorted_rows(estimates.approx_active_members(spark, ledger))
    assert_last_column_close(actual, expected, share=0.05, slack=2)


def test_active_member_estimates_ignore_repeat_charges(spark, crowded_ledger, output):
    draft = Ledger.open(spark, crowded_ledger).draft(output)
    repeats = draft.charges.where("charge_amt < 5000").withColumn(
        "charge_no", -col("charge_no")
    )
    draft.append("charges", repeats)
    baseline, with_repeats = (
        collect_sorted_rows(
            estimates.approx_active_members(spark, path).drop("charge_count")
        )
        for path in (crowded_ledger, draft.publish().folder)
    )
    assert baseline == with_repeats


def test_provider_reach(spark, ledger):
    expected = exact(
        ledger,
        """WITH visits AS (
               SELECT provider_no, member_no, date_trunc('month', charge_dt)::DATE AS month
               FROM charges JOIN providers USING (provider_no)
               WHERE member_no IS NOT NULL AND charge_dt IS NOT NULL)
           SELECT provider_no, month, count(*),
                  (SELECT count(DISTINCT member_no) FROM visits WHERE provider_no = v.provider_no
                   AND month BETWEEN v.month - INTERVAL 2 MONTH AND v.month)
           FROM visits v GROUP BY provider_no, month""",
    )
    actual = collect_sorted_rows(estimates.approx_provider_reach(spark, ledger))
    assert_last_column_close(actual, expected, share=0.08, slack=3)


def test_charge_quantiles(spark, ledger):
    sql = """SELECT category_no, list(charge_amt ORDER BY charge_amt)
             FROM charges JOIN categories USING (category_no)
             WHERE charge_amt IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted_rows(estimates.approx_charge_quantiles(spark, ledger))
    for (category, amounts), row in zip(exact(ledger, sql), actual, strict=True):
        count = len(amounts)
        assert (*row[:3], row[-1]) == (category, count, amounts[0], amounts[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:6]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tol = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= quantile * count <= max_rank + tol
            )


def test_quantiles_preserve_19_digit_precision(spark, tmp_path):
    max_amount = Decimal("999999999999999.9999")
    step = Decimal("0.0001")
    charges = [(n, 1, max_amount - n * step) for n in range(100)] + [
        (100, 2, -max_amount)
    ]
    ledger = write_tables(
        tmp_path,
        categories=make_records("category_no", 1, 2),
        charges=make_records("charge_no category_no charge_amt", *charges),
    )
    assert collect_sorted_rows(estimates.approx_charge_quantiles(spark, ledger)) == [
        (1, 100, *[max_amount - offset * step for offset in (99, 50, 10, 1, 0)]),
        (2, 1, *[-max_amount] * 5),
    ]


@pytest.mark.parametrize("groups", [1024, 2])
def test_partition_sketches_are_merged_in_two_stages(
    spark, crowded_ledger, monkeypatch, groups
):
    monkeypatch.setattr(estimates, "_MERGE_GROUPS", groups)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        plan = get_physical_plan(
            estimates.approx_busiest_providers(spark, crowded_ledger)
        )
        assert plan.count(") Exchange") == 2
        test_busiest_providers(spark, crowded_ledger)
        test_charge_quantiles(spark, crowded_ledger)


def test_busiest_providers(spark, ledger):
    sql = "SELECT provider_no, count(*) FROM charges WHERE provider_no IS NOT NULL GROUP BY ALL"
    counts = dict(exact(ledger, sql))
    total = sum(counts.values())
    actual = collect_sorted_rows(estimates.approx_busiest_providers(spark, ledger))
    assert {row[0] for row in actual} >= {
        key for key in counts if counts[key] >= 0.005 * total
    }
    for provider, estimate, reported_total in actual:
        assert reported_total == total and counts[provider] >= 0.004 * total
        assert abs(estimate - counts[provider]) <= 0.001 * total
