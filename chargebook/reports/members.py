"""Reports on member charges, payments and balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    struct,
    to_date,
    when,
)

from chargebook import defaults
from chargebook.functions.dates import month_index, truncate_to_month
from chargebook.functions.money import coalesce_zero, safe_divide, total
from chargebook.operators.accounts import members_with_totals
from chargebook.operators.ordered import OrderedGroups, get_top_n, with_row_number
from chargebook.operators.totals import union_ledger_entries, member_months
from chargebook.schemas import TOTAL_TYPE
from chargebook.sources.ledger import Ledger, publish_table


def member_financial_summary(
    spark: SparkSession, ledger_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each member's total charges, payments, outstanding balance and last payment date."""
    ledger = Ledger.open(spark, ledger_dir)
    summary = members_with_totals(ledger).select(
        "member_no",
        "total_charges",
        "total_payments",
        "outstanding_balance",
        "last_payment_dt",
    )
    return publish_table("member_financial_summary", summary, output_dir)


def top_outstanding_members(
    spark: SparkSession, ledger_dir: str, count: int = 100
) -> DataFrame:
    """Return the top members by outstanding balance, using ledger entries, not stored balances."""
    ledger = Ledger.open(spark, ledger_dir)
    balances = members_with_totals(ledger).select(
        "member_no", "lastname", "firstname", "outstanding_balance"
    )
    return get_top_n(balances, count, [desc("outstanding_balance"), "member_no"])


def member_balance_trend(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return charges, payments and the running balance per member and active month."""
    ledger = Ledger.open(spark, ledger_dir)
    monthly = member_months(ledger.charges, ledger.payments).where(
        col("month").isNotNull()
    )
    running_window = Window.partitionBy("member_no").orderBy("month")
    balance = F.sum(col("total_charges") - col("total_payments")).over(running_window)
    matched = monthly.join(ledger.members.select("member_no"), "member_no")
    return matched.withColumn("running_balance", balance.cast(TOTAL_TYPE))


def member_running_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return each member's charges and payments with a chronological running balance.

    Charges sort before payments with the same timestamp.
    """
    ledger = Ledger.open(spark, ledger_dir)
    entries = (
        union_ledger_entries(ledger.charges, ledger.payments)
        .where(col("member_no").isNotNull() & col("entry_dt").isNotNull())
        .withColumn("signed_amt", coalesce("charge_amt", -col("payment_amt")))
        .drop("charge_amt", "payment_amt")
    )
    history = (
        OrderedGroups.of(entries, ["member_no"], ["entry_dt", "entry_type", "entry_no"])
        .with_running_sums(entry_index=lit(1), running_balance=col("signed_amt"))
        .only_those_in(ledger.members)
        .rows()
    )
    return history.select(
        *entries.columns, "entry_index", col("running_balance").cast(TOTAL_TYPE)
    )


def member_lifetime_value(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Rank all members by lifetime charges and assign value deciles."""
    ledger = Ledger.open(spark, ledger_dir)
    lifetime = (
        member_months(ledger.charges, ledger.payments)
        .groupBy("member_no")
        .agg(
            total("total_charges").alias("total_charges"),
            total("total_payments").alias("total_payments"),
            F.count("month").alias("active_months"),
        )
    )
    members = ledger.members.select("member_no").join(lifetime, "member_no", "left")
    members = members.withColumns(
        {name: coalesce_zero(name) for name in lifetime.columns[1:]}
    )
    charged = col("total_charges")
    paid = col("total_payments")
    ranked = with_row_number(members, "value_rank", [-charged, -paid, "member_no"])
    return ranked.withColumn(
        "all_members", ledger.members.agg(F.count("*")).scalar()
    ).select(
        *members.columns,
        when(charged > 0, safe_divide(paid, charged)).alias("repaid_share"),
        "value_rank",
        expr("1 + 10 * (value_rank - 1) div all_members")
        .cast("int")
        .alias("value_decile"),
    )


def member_cohort_value(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return monthly active members and cumulative charges per card issue month cohort."""
    ledger = Ledger.open(spark, ledger_dir)
    cohorts = ledger.members.select(
        "member_no", truncate_to_month("issue_dt").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    month_offset = month_index("month") - month_index("cohort_month")
    activity = (
        ledger.charges.groupBy(
            "member_no", truncate_to_month("charge_dt").alias("month")
        )
        .agg(F.sum("charge_amt").alias("amount"))
        .join(cohorts, "member_no")
        .where(month_offset >= 0)
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            F.count("*").alias("active_members"), total("amount").alias("total_charges")
        )
    )
    running_total = F.sum("total_charges").over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_members",
        "total_charges",
        running_total.cast(TOTAL_TYPE).alias("cumulative_charges"),
        safe_divide(running_total, col("cohort_size")).alias("value_per_member"),
    )


def recent_payment_activity(
    spark: SparkSession, ledger_dir: str, as_of: date = defaults.AS_OF, days: int = 90
) -> DataFrame:
    """Return each member's latest payment and totals for the last `days` and the prior period."""
    ledger = Ledger.open(spark, ledger_dir)
    age = col("age")
    periods = {"recent": age < days, "earlier": age.between(days, 2 * days - 1)}
    metrics = {}
    for name, in_period in periods.items():
        metrics[f"{name}_count"] = count_if(in_period)
        metrics[f"{name}_amt"] = F.sum(when(in_period, col("payment_amt")))
    latest = F.max(struct("payment_dt", "payment_no", "payment_amt", "age")).alias(
        "latest"
    )
    activity = (
        ledger.payments.withColumn("age", datediff(lit(as_of), to_date("payment_dt")))
        .where(age >= 0)
        .groupBy("member_no")
        .agg(latest, *[metric.alias(name) for name, metric in metrics.items()])
    )
    return ledger.members.join(activity, "member_no", "left").select(
        "member_no",
        col("latest.payment_no").alias("last_payment_no"),
        col("latest.payment_dt").alias("last_payment_dt"),
        col("latest.payment_amt").alias("last_payment_amt"),
        col("latest.age").alias("days_since_payment"),
        *[coalesce_zero(name).alias(name) for name in metrics],
    )
