"""Streaming jobs that maintain materialized views as rows arrive in `source_dir`, in any order.

The ledger accepts entries of any age, so there is no watermark: a late row updates the aggregate
for its own day or month.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from chargebook.functions.dates import truncate_to_month, lag_months
from chargebook.functions.money import safe_divide, total
from chargebook.operators.calls import PAYMENT, filter_by_kind, unseen
from chargebook.operators.probing import KeySet
from chargebook.operators.views import category_sums, describe_categories
from chargebook.schemas import CHARGES, POSTING_CALLS, TOTAL_TYPE
from chargebook.sources.ledger import Draft
from chargebook.sources.scratch import materialize
from chargebook.streaming.runner import read_arrivals, start_publishing

CATEGORY_ANALYSIS = "category_analysis"
DAILY_PAYMENTS = "daily_payments"
MEMBER_MONTHS = "member_months"

_COUNTED_CALLS = "counted_payment_calls"


def keep_category_analysis(
    spark: SparkSession,
    source_dir: str,
    ledger_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the count, total and mean of incoming charges by category in `category_analysis`."""

    def refresh_view(draft: Draft, totals_df: DataFrame) -> None:
        draft.replace(
            CATEGORY_ANALYSIS,
            describe_categories(draft.categories, materialize(totals_df)),
        )

    return start_publishing(
        category_sums(read_arrivals(spark, source_dir, CHARGES)),
        refresh_view,
        name=CATEGORY_ANALYSIS,
        ledger_dir=ledger_dir,
        output_dir=output_dir,
        interval=interval,
        output_mode="complete",
    )


def keep_daily_payments(
    spark: SparkSession,
    source_dir: str,
    ledger_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the totals of incoming payment calls by payment date in `daily_payments`.

    Calls are deduplicated and limited to known members. A call counts as late if it was made more
    than 24 hours after the payment.
    """
    calls_df = filter_by_kind(read_arrivals(spark, source_dir, POSTING_CALLS), PAYMENT)
    return start_publishing(
        calls_df.where(col("entry_dt").isNotNull()),
        _upsert_daily_payments,
        name=DAILY_PAYMENTS,
        ledger_dir=ledger_dir,
        output_dir=output_dir,
        interval=interval,
    )


def keep_member_months(
    spark: SparkSession,
    source_dir: str,
    ledger_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each member's monthly charges and month-over-month changes in `member_months`."""
    return start_publishing(
        read_arrivals(spark, source_dir, CHARGES).where(col("charge_dt").isNotNull()),
        _upsert_member_months,
        name=MEMBER_MONTHS,
        ledger_dir=ledger_dir,
        output_dir=output_dir,
        interval=interval,
    )


def _upsert_daily_payments(draft: Draft, delivered: DataFrame) -> None:
    # Deduplicate against a table: redelivery has no time limit, so streaming state is unsuitable.
    calls_df = unseen(delivered, draft.get(_COUNTED_CALLS))
    draft.append(_COUNTED_CALLS, calls_df.select("seq"))

    is_late = col("called_at") > col("entry_dt") + expr("INTERVAL 24 HOURS")
    metrics = {
        "payment_count": count("*"),
        "amount_count": count("amount"),
        "total_payments": total("amount"),
        "late_count": count_if(is_late),
    }
    sum_exprs = [F.sum(name).alias(name) for name in metrics]
    daily_df = materialize(
        calls_df.groupBy("member_no", to_date("entry_dt").alias("day"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(
            draft.look_up("members", KeySet.of(calls_df, "member_no")),
            "member_no",
            "left_semi",
        )
        .groupBy("day")
        .agg(*sum_exprs)
    )
    if (existing_df := draft.get(DAILY_PAYMENTS)) is not None:
        matched_df = existing_df.join(daily_df, "day", "left_semi").select(
            *daily_df.columns
        )
        daily_df = matched_df.unionByName(daily_df).groupBy("day").agg(*sum_exprs)
    changes_df = daily_df.select(
        "day",
        "payment_count",
        col("total_payments").cast(TOTAL_TYPE),
        safe_divide(col("total_payments"), col("amount_count")).alias(
            "avg_payment_amt"
        ),
        "late_count",
        "amount_count",
    )
    draft.upsert(DAILY_PAYMENTS, changes_df, ["day"])


def _upsert_member_months(draft: Draft, charges: DataFrame) -> None:
    key_cols = ["member_no", "month"]
    member_keys = KeySet.of(charges, "member_no")
    batch_totals_df = materialize(
        charges.groupBy("member_no", truncate_to_month("charge_dt").alias("month"))
        .agg(
            count("*").alias("charge_count"),
            total("charge_amt").alias("total_charges"),
            F.max("charge_dt").alias("last_charge_dt"),
        )
        .join(draft.look_up("members", member_keys), "member_no", "left_semi")
    )
    monthly_df = batch_totals_df.withColumn("has_arrivals", lit(True))
    if MEMBER_MONTHS in draft.table_names:
        existing_df = draft.look_up(MEMBER_MONTHS, member_keys)
        monthly_df = existing_df.select(*batch_totals_df.columns).unionByName(
            monthly_df, allowMissingColumns=True
        )
    merged_df = monthly_df.groupBy(*key_cols).agg(
        F.sum("charge_count").alias("charge_count"),
        total("total_charges").alias("total_charges"),
        F.max("last_charge_dt").alias("last_charge_dt"),
        F.max("has_arrivals").alias("has_arrivals"),
    )

    def lag_one_month(column: str) -> Column:
        return lag_months(column, 1, per=["member_no"])

    deltas_df = merged_df.select(
        *batch_totals_df.columns,
        (col("charge_count") - lag_one_month("charge_count")).alias("count_change"),
        (col("total_charges") - lag_one_month("total_charges"))
        .cast(TOTAL_TYPE)
        .alias("total_change"),
        (col("has_arrivals") | lag_one_month("has_arrivals")).alias("is_changed"),
    )
    draft.upsert(
        MEMBER_MONTHS, deltas_df.where("is_changed").drop("is_changed"), key_cols
    )
