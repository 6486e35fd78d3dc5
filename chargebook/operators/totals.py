"""Per-member totals. Tables are aggregated before joining, so a high-volume account is one row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from chargebook.functions.dates import truncate_to_month
from chargebook.functions.money import coalesce_zero, total
from chargebook.schemas import TOTAL_TYPE


def with_member_totals(
    members_df: DataFrame, charges_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Add lifetime metrics per member, counting each row once. Counts and totals default to 0.

    Adds `charge_count`, `total_charges`, `payment_count`, `total_payments`,
    `outstanding_balance` and `last_payment_dt`. Spark prunes any that are unused.
    """
    charge_totals_df = charges_df.groupBy("member_no").agg(
        count("*").alias("charge_count"), F.sum("charge_amt").alias("total_charges")
    )
    payment_totals_df = payments_df.groupBy("member_no").agg(
        count("*").alias("payment_count"),
        F.sum("payment_amt").alias("total_payments"),
        F.max("payment_dt").alias("last_payment_dt"),
    )
    metric_cols = ["charge_count", "total_charges", "payment_count", "total_payments"]
    outstanding = (col("total_charges") - col("total_payments")).cast(TOTAL_TYPE)
    return (
        members_df.join(charge_totals_df, "member_no", "left")
        .join(payment_totals_df, "member_no", "left")
        .withColumns({name: coalesce_zero(name) for name in metric_cols})
        .withColumn("outstanding_balance", outstanding)
    )


def union_ledger_entries(charges_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Union charges and payments, keeping each amount in `charge_amt` or `payment_amt`."""

    def normalize_entries(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            lit(kind).alias("entry_type"),
            col(f"{kind}_no").alias("entry_no"),
            "member_no",
            col(f"{kind}_dt").alias("entry_dt"),
            f"{kind}_amt",
        )

    payment_entries_df = normalize_entries(payments_df, "payment")
    return normalize_entries(charges_df, "charge").unionByName(
        payment_entries_df, allowMissingColumns=True
    )


def member_months(charges_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Return `total_charges` and `total_payments` per `member_no` and `month` (null if undated)."""
    return (
        union_ledger_entries(charges_df, payments_df)
        .groupBy("member_no", truncate_to_month("entry_dt").alias("month"))
        .agg(
            total("charge_amt").alias("total_charges"),
            total("payment_amt").alias("total_payments"),
        )
    )


def join_fan_out(count_col: str) -> Column:
    """Return a row's outer join fan-out: its match count, or 1 if it has no matches."""
    return greatest(col(count_col), lit(1))
