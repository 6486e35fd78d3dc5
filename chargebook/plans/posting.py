"""Jobs that post charges and payments, from a single batch to a full day of operations.

Call logs are read from `calls_dir`, which defaults to the ledger directory. Rejected postings are
written to `rejected_posting_calls` with their error message and SQLSTATE. With `all_or_nothing`,
the first rejection fails the job instead, and nothing is published.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from chargebook.functions.money import coalesce_zero
from chargebook.operators.audit import with_account_metrics
from chargebook.operators.balances import post_to_balances
from chargebook.operators.calls import CHARGE, PAYMENT, as_postings, filter_by_kind
from chargebook.operators.outcomes import (
    ACCEPTED,
    accepted,
    flag_known,
    require_all_accepted,
)
from chargebook.plans import steps
from chargebook.schemas import CALL_LOGS, POSTING_CALLS, TOTAL_TYPE
from chargebook.sources.ledger import Ledger, read_table


def post_charges(
    spark: SparkSession,
    ledger_dir: str,
    calls_dir: str | None = None,
    output_dir: str | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Store a batch of charges, increase balances, and return each call's outcome."""
    ledger = Ledger.open(spark, ledger_dir)
    return _post_calls_of_kind(
        ledger, CHARGE, calls_dir or ledger_dir, output_dir, all_or_nothing
    )


def post_payments(
    spark: SparkSession,
    ledger_dir: str,
    calls_dir: str | None = None,
    output_dir: str | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Store a batch of payments, decrease balances, and return each call's outcome."""
    ledger = Ledger.open(spark, ledger_dir)
    return _post_calls_of_kind(
        ledger, PAYMENT, calls_dir or ledger_dir, output_dir, all_or_nothing
    )


def apply_balances(
    spark: SparkSession, ledger_dir: str, calls_dir: str | None = None
) -> DataFrame:
    """Preview each member's balance and rounding drift after applying the pending postings.

    Nothing is published.
    """
    ledger = Ledger.open(spark, ledger_dir)
    validated = steps.validate_postings(
        ledger, read_table(spark, calls_dir or ledger_dir, POSTING_CALLS)
    )
    members = ledger.members.select("member_no", col("curr_balance").cast("bigint"))
    posted_balances = post_to_balances(members, as_postings(accepted(validated)))

    def resolve_balance(column: str) -> Column:
        has_no_postings = col("posting_count").isNull()
        return when(has_no_postings, col("opening_balance")).otherwise(col(column))

    opening_balances = members.withColumnRenamed("curr_balance", "opening_balance")
    return opening_balances.join(posted_balances, "member_no", "left").select(
        "member_no",
        "opening_balance",
        coalesce_zero("posting_count").alias("posting_count"),
        resolve_balance("curr_balance").alias("curr_balance"),
        resolve_balance("exact_balance").cast(TOTAL_TYPE).alias("exact_balance"),
        (resolve_balance("curr_balance") - resolve_balance("exact_balance"))
        .cast(TOTAL_TYPE)
        .alias("drift"),
    )


def post_with_exact_balances(
    spark: SparkSession,
    ledger_dir: str,
    calls_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Post charges and payments, and store an unrounded `exact_balance` alongside each balance.

    The column is initialized from the stored balance and maintained by all subsequent batch and
    streaming posting jobs.
    """
    calls_dir = calls_dir or ledger_dir
    job_name = f"exact posting from {calls_dir}"
    draft = Ledger.open(spark, ledger_dir).draft(output_dir, job_name, incremental=True)
    if "exact_balance" not in draft.members.columns:
        opening_balance = col("curr_balance").cast(TOTAL_TYPE)
        draft.replace(
            "members", draft.members.withColumn("exact_balance", opening_balance)
        )
    steps.apply_postings(draft, read_table(spark, calls_dir, POSTING_CALLS))
    return draft.publish().members.select("member_no", "curr_balance", "exact_balance")


def replay_ledger_calls(
    spark: SparkSession,
    ledger_dir: str,
    calls_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply enrolments, contact changes, charges and payments as if in call order, then audit.

    Returns one row per member of the resulting ledger and writes the audit to `audit_messages`.
    """
    calls_dir = calls_dir or ledger_dir
    enrolments, contacts, postings = (
        read_table(spark, calls_dir, call_log) for call_log in CALL_LOGS
    )
    job_name = f"replaying {calls_dir}"
    draft = Ledger.open(spark, ledger_dir).draft(output_dir, job_name, incremental=True)
    steps.apply_calls(draft, enrolments, contacts, postings)
    accounts = steps.store_audit(draft)
    ledger = draft.publish()

    enrolled = accepted(
        steps.get_recorded_outcomes(enrolments, ledger.table(steps.MEMBER_OUTCOMES))
    )
    members = flag_known(ledger.members, enrolled, "member_no", "is_new")
    metric_columns = [
        "charge_count",
        "total_charges",
        "payment_count",
        "total_payments",
    ]
    return with_account_metrics(members, accounts, *metric_columns).select(
        "member_no", "is_new", "street", "phone_no", "curr_balance", *metric_columns
    )


def _post_calls_of_kind(
    ledger: Ledger,
    kind: str,
    calls_dir: str,
    output_dir: str | None,
    all_or_nothing: bool,
) -> DataFrame:
    draft = ledger.draft(
        output_dir, f"posting {kind}s from {calls_dir}", incremental=True
    )
    calls = filter_by_kind(read_table(draft.spark, calls_dir, POSTING_CALLS), kind)
    steps.apply_postings(draft, calls, [kind])
    outcomes = steps.get_recorded_outcomes(calls, draft.table(steps.POSTING_OUTCOMES))
    if all_or_nothing:
        require_all_accepted(outcomes)
    return outcomes.join(draft.publish().members, "member_no", "left").select(
        "seq",
        col("entry_no").alias(f"{kind}_no"),
        "member_no",
        "outcome",
        when(col("outcome") == ACCEPTED, col("amount")).alias(f"{kind}_amt"),
        col("curr_balance").alias("closing_balance"),
    )
