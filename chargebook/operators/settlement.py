"""Matching of payments to statements, by statement number or by FIFO allocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    to_date,
    when,
)

from chargebook.functions.money import coalesce_zero, total
from chargebook.operators.ordered import OrderedGroups
from chargebook.schemas import AMOUNT_TYPE
from chargebook.sources.scratch import materialize


def with_payment_totals(statements_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Add `payment_count`, `paid_amt`, `paid_by_due` and `last_payment_dt` to each statement.

    A payment is on time through the end of the due date. Payments are pre-aggregated by day, which
    limits the join fan-out to one row per statement per day.
    """
    daily_totals_df = payments_df.groupBy(
        "statement_no", to_date("payment_dt").alias("day")
    ).agg(
        count("*").alias("payments"),
        F.sum("payment_amt").alias("amount"),
        F.max("payment_dt").alias("latest"),
    )
    is_on_time = col("day") <= to_date("due_dt")
    return (
        statements_df.join(daily_totals_df, "statement_no", "left")
        .groupBy(*statements_df.columns)
        .agg(
            coalesce_zero(F.sum("payments")).alias("payment_count"),
            total("amount").alias("paid_amt"),
            total(when(is_on_time, col("amount"))).alias("paid_by_due"),
            F.max("latest").alias("last_payment_dt"),
        )
    )


def allocate_oldest_first(
    members_df: DataFrame, statements_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Allocate each member's dated, positive payments to its statements in FIFO order.

    Running totals map a member's statements and payments to two sequences of intervals, and each
    payment is allocated to the statements it overlaps. Every overlap ends where one of its two
    intervals ends, so each row only needs the next row of the other type, avoiding a range join.
    """

    def normalize_entries(df: DataFrame, kind: str) -> DataFrame:
        selected_df = df.select(
            "member_no", lit(kind), f"{kind}_dt", f"{kind}_no", f"{kind}_amt"
        )
        return selected_df.toDF("member_no", "kind", "dated", "number", "amount")

    entries_df = normalize_entries(statements_df, "statement").unionByName(
        normalize_entries(payments_df, "payment")
    )
    valid_df = entries_df.dropna().where(col("amount") > 0)
    ordered_by_date = OrderedGroups.of(
        valid_df, ["member_no", "kind"], ["dated", "number"]
    )
    intervals_df = materialize(
        ordered_by_date.with_running_sums(end=col("amount")).rows().drop("dated")
    )

    interval = struct("number", (col("end") - col("amount")).alias("start"), "end")
    interval_by_kind = {
        kind: when(col("kind") == kind, interval) for kind in ("statement", "payment")
    }
    ordered_by_end = OrderedGroups.of(intervals_df, ["member_no"], ["end", "kind"])
    matched_df = (
        ordered_by_end.with_next(**interval_by_kind).only_those_in(members_df).rows()
    )
    statement, payment = (
        coalesce(interval_by_kind[kind], kind) for kind in interval_by_kind
    )
    allocated_amt = col("end") - greatest(statement["start"], payment["start"])
    return matched_df.where(
        statement.isNotNull() & payment.isNotNull() & (allocated_amt > 0)
    ).select(
        payment["number"].alias("payment_no"),
        statement["number"].alias("statement_no"),
        "member_no",
        allocated_amt.cast(AMOUNT_TYPE).alias("allocated_amt"),
        (statement["end"] - col("end")).cast(AMOUNT_TYPE).alias("remaining_amt"),
    )
