"""Reports on billing, statement settlement and accounts receivable."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    to_date,
    when,
)

from chargebook import defaults
from chargebook.functions.dates import start_of_day, truncate_to_month
from chargebook.functions.money import round_to_cents, mean, coalesce_zero, total
from chargebook.operators.billing import is_billable, unbilled_totals
from chargebook.operators.outcomes import flag_known
from chargebook.operators.settlement import allocate_oldest_first, with_payment_totals
from chargebook.operators.totals import union_ledger_entries
from chargebook.schemas import TOTAL_TYPE
from chargebook.sources.ledger import Ledger, publish_table

# Maximum days overdue (inclusive) for each aging bucket.
_AGING_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}


def monthly_statements_summary(
    spark: SparkSession, ledger_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the statement count, members billed and amounts billed per month."""
    ledger = Ledger.open(spark, ledger_dir)
    summary = ledger.statements.groupBy(
        truncate_to_month("statement_dt").alias("month")
    ).agg(
        count("*").alias("statement_count"),
        count_distinct("member_no").alias("members_billed"),
        total("statement_amt").alias("total_amt"),
        mean("statement_amt").alias("avg_amt"),
    )
    return publish_table("monthly_statements_summary", summary, output_dir)


def monthly_financial_performance(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return monthly charged, billed and paid totals with closing unbilled amount and balance."""
    ledger = Ledger.open(spark, ledger_dir)
    statements = ledger.statements.select(
        col("statement_dt").alias("entry_dt"), "statement_amt"
    )
    monthly = (
        union_ledger_entries(ledger.charges, ledger.payments)
        .unionByName(statements, allowMissingColumns=True)
        .where(col("entry_dt").isNotNull())
        .groupBy(truncate_to_month("entry_dt").alias("month"))
        .agg(
            total("charge_amt").alias("total_charges"),
            total("statement_amt").alias("total_billed"),
            total("payment_amt").alias("total_payments"),
        )
    )

    def compute_running_balance(deduction_col: str) -> Column:
        # An unpartitioned window is safe here: the input has one row per month.
        return F.sum(col("total_charges") - col(deduction_col)).over(
            Window.orderBy("month")
        )

    return monthly.select(
        "*",
        compute_running_balance("total_billed")
        .cast(TOTAL_TYPE)
        .alias("closing_unbilled"),
        compute_running_balance("total_payments")
        .cast(TOTAL_TYPE)
        .alias("closing_balance"),
    )


def unbilled_charge_summary(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Summarize unbilled charges by status: billable in the next run, or the exclusion reason."""
    ledger = Ledger.open(spark, ledger_dir)
    status = (
        when(~col("is_member"), "unknown_member")
        .when(is_billable("amount"), "billable")
        .when(round_to_cents("amount") > 0, "too_large")
        .otherwise("nothing_owed")
    )
    return (
        flag_known(
            unbilled_totals(ledger.charges), ledger.members, "member_no", "is_member"
        )
        .groupBy(status.alias("status"))
        .agg(
            count("member_no").alias("member_count"),
            F.sum("charge_count").alias("charge_count"),
            total("amount").alias("unbilled_amt"),
        )
    )


def statement_settlement(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Classify each statement as paid on time, paid late, partially paid, unpaid or nothing due."""
    ledger = Ledger.open(spark, ledger_dir)
    billed = col("statement_amt")
    paid = col("paid_amt")
    settlement = (
        when(coalesce_zero(billed) <= 0, "nothing_due")
        .when(paid <= 0, "unpaid")
        .when(paid < billed, "partial")
        .when(col("due_dt").isNull() | (col("paid_by_due") >= billed), "on_time")
        .otherwise("late")
    )
    return with_payment_totals(ledger.statements, ledger.payments).select(
        "statement_no",
        "member_no",
        "statement_amt",
        "payment_count",
        "paid_amt",
        "paid_by_due",
        "last_payment_dt",
        settlement.alias("settlement"),
    )


def receivables_aging(
    spark: SparkSession, ledger_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return open statement amounts per region and aging bucket at the end of the `as_of` date."""
    ledger = Ledger.open(spark, ledger_dir)
    end_of_day = start_of_day(as_of + timedelta(days=1))
    payment_totals = (
        ledger.payments.where(col("payment_dt") < end_of_day)
        .groupBy("statement_no")
        .agg(F.sum("payment_amt").alias("paid"))
    )
    open_amt = col("statement_amt") - coalesce_zero("paid")
    days_overdue = coalesce_zero(datediff(lit(as_of), to_date("due_dt")))
    buckets = [
        when(days_overdue <= max_days, name)
        for name, max_days in _AGING_BUCKETS.items()
    ]
    return (
        ledger.statements.where(col("statement_dt") < end_of_day)
        .join(payment_totals, "statement_no", "left")
        .where(open_amt > 0)
        .groupBy("member_no", coalesce(*buckets, lit("over_90")).alias("bucket"))
        .agg(count("*").alias("statements"), F.sum(open_amt).alias("amount"))
        .join(ledger.members, "member_no")
        .groupBy("region_no", "bucket")
        .agg(
            F.sum("statements").alias("statement_count"),
            count("*").alias("member_count"),
            total("amount").alias("open_amt"),
        )
    )


def allocate_payments(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Allocate each member's payments to their statements, oldest first (FIFO)."""
    ledger = Ledger.open(spark, ledger_dir)
    return allocate_oldest_first(ledger.members, ledger.statements, ledger.payments)
