"""Reconcile member balances against the ledger and detect orphaned records."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from chargebook.functions.money import coalesce_zero, total
from chargebook.operators.totals import with_member_totals

# Audit message pairs: the first for a nonzero count, the second for a clean result.
_BALANCE_MESSAGES = (
    "Balance inconsistency found for %s members.",
    "No balance inconsistencies found.",
)
_ORPHAN_MESSAGES = (
    "Orphaned records found in {kind} table: %s",
    "No orphaned records found in {kind} table.",
)
_SUMMARY_MESSAGES = (
    "Data consistency check completed with %s inconsistencies found.",
    "Data consistency check completed successfully. No inconsistencies found.",
)


def find_orphans(df: DataFrame, members: DataFrame) -> DataFrame:
    """Return rows whose `member_no` is null or missing from `members`."""
    return df.join(members, "member_no", "left_anti").select(*df.columns)


def compute_balance_corrections(
    members: DataFrame, charges: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return corrections where a balance is null or not charges minus payments, rounded once."""
    balances = with_member_totals(members, charges, payments).select(
        "member_no",
        col("curr_balance").cast("bigint").alias("old_balance"),
        F.round("outstanding_balance").cast("bigint").alias("new_balance"),
    )
    mismatches = balances.where(~col("old_balance").eqNullSafe(col("new_balance")))
    return mismatches.withColumn("adjustment", col("new_balance") - col("old_balance"))


def aggregate_member_accounts(
    members: DataFrame, charges: DataFrame, payments: DataFrame, statements: DataFrame
) -> DataFrame:
    """Return one row per `member_no` found in any input table, including null and unknown keys.

    Columns are per-table row counts (`member_count`, `charge_count`, etc.), `total_charges`,
    `total_payments`, `outstanding_balance` and `is_wrong`, which flags a stored balance mismatch.
    The tables are unioned and then aggregated, so each is scanned once and no join is needed.
    """
    tables = {
        "member": members.select("member_no", "curr_balance"),
        "charge": charges.select(
            "member_no", "charge_amt", col("charge_amt").alias("owed")
        ),
        "payment": payments.select(
            "member_no", "payment_amt", (-col("payment_amt")).alias("owed")
        ),
        "statement": statements.select("member_no"),
    }
    tagged_dfs = (df.withColumn(kind, lit(1)) for kind, df in tables.items())
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    return unioned.groupBy("member_no").agg(
        *[F.count(kind).alias(f"{kind}_count") for kind in tables],
        total("charge_amt").alias("total_charges"),
        total("payment_amt").alias("total_payments"),
        total("owed").alias("outstanding_balance"),
        (F.max("curr_balance") != total("owed")).alias("is_wrong"),
    )


def with_account_metrics(
    members: DataFrame, accounts: DataFrame, *metric_cols: str
) -> DataFrame:
    """Join metrics from `aggregate_member_accounts` to each member, using zero if unmatched."""
    joined = members.join(
        accounts.select("member_no", *metric_cols), "member_no", "left"
    )
    return joined.withColumns({name: coalesce_zero(name) for name in metric_cols})


def audit_messages(accounts: DataFrame) -> DataFrame:
    """Return five rows of `step`, `n` and `message`: a balance check, three orphan checks, a total.

    `accounts` is the output of `aggregate_member_accounts`.
    """
    kinds = ["charge", "payment", "statement"]
    is_orphan = col("member_count") == 0
    counts = accounts.agg(
        count_if("is_wrong").alias("balance"),
        *[
            coalesce_zero(F.sum(when(is_orphan, col(f"{k}_count")))).alias(k)
            for k in kinds
        ],
    )
    checks = [
        (col("balance"), *_BALANCE_MESSAGES),
        *[
            (col(k), *(template.format(kind=k) for template in _ORPHAN_MESSAGES))
            for k in kinds
        ],
        (sum(map(col, kinds), col("balance")), *_SUMMARY_MESSAGES),
    ]
    messages = [
        _build_audit_message(step, *check) for step, check in enumerate(checks, start=1)
    ]
    return counts.select(inline(array(*messages)))


def _build_audit_message(
    step: int, count: Column, failure_msg: str, success_msg: str
) -> Column:
    message = when(count > 0, format_string(failure_msg, count)).otherwise(success_msg)
    return struct(lit(step).alias("step"), count.alias("n"), message.alias("message"))
