"""Read-only data quality and integrity checks for a ledger."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    make_dt_interval,
    struct,
    when,
)

from chargebook.functions.money import round_to_cents, coalesce_zero
from chargebook.operators.accounts import accounts_of, members_with_totals
from chargebook.operators.audit import audit_messages, find_orphans
from chargebook.operators.calls import CHARGE, PAYMENT, filter_by_kind
from chargebook.operators.constraints import (
    column_violations,
    dangling_keys,
    key_conflicts,
    key_summary,
)
from chargebook.operators.ordered import OrderedGroups
from chargebook.schemas import (
    CHARGES,
    FOREIGN_KEYS,
    LEDGER_TABLES,
    MEMBER_CALLS,
    MEMBERS,
    PAYMENTS,
    POSTING_CALLS,
    TOTAL_TYPE,
)
from chargebook.sources.ledger import Ledger, read_table


def consistency_report(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Summarize balance mismatch and orphaned row counts in five audit messages."""
    return audit_messages(accounts_of(Ledger.open(spark, ledger_dir)))


def balance_mismatches(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return members whose stored balance does not exactly equal charges minus payments."""
    ledger = Ledger.open(spark, ledger_dir)
    members = members_with_totals(ledger)
    stored = col("curr_balance")
    expected = col("outstanding_balance")
    return members.where(stored != expected).select(
        "member_no",
        "curr_balance",
        "total_charges",
        "total_payments",
        expected.alias("expected_balance"),
        (stored - expected).cast(TOTAL_TYPE).alias("difference"),
    )


def orphan_charges(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return charges with no matching member."""
    ledger = Ledger.open(spark, ledger_dir)
    return find_orphans(ledger.charges, ledger.members)


def orphan_payments(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return payments with no matching member."""
    ledger = Ledger.open(spark, ledger_dir)
    return find_orphans(ledger.payments, ledger.members)


def orphan_statements(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return statements with no matching member."""
    ledger = Ledger.open(spark, ledger_dir)
    return find_orphans(ledger.statements, ledger.members)


def check_foreign_keys(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return every foreign key value in the ledger whose parent row is missing."""
    ledger = Ledger.open(spark, ledger_dir)
    violations = (
        dangling_keys(ledger.table(key.child.name), ledger.table(key.parent.name), key)
        for key in FOREIGN_KEYS
    )
    return reduce(DataFrame.unionByName, violations)


def check_primary_keys(
    spark: SparkSession, ledger_dir: str, calls_dir: str | None = None
) -> DataFrame:
    """Return the null and duplicate keys that pending calls would introduce without validation."""
    ledger = Ledger.open(spark, ledger_dir)
    enrolments = read_table(spark, calls_dir or ledger_dir, MEMBER_CALLS)
    postings = read_table(spark, calls_dir or ledger_dir, POSTING_CALLS)
    incoming_keys = {
        MEMBERS: enrolments.select("seq", "member_no"),
        CHARGES: filter_by_kind(postings, CHARGE).select("seq", "entry_no"),
        PAYMENTS: filter_by_kind(postings, PAYMENT).select("seq", "entry_no"),
    }
    conflicts = []
    for table, calls in incoming_keys.items():
        existing_keys = ledger.table(table.name).select(table.key)
        table_conflicts = key_conflicts(existing_keys, calls.distinct().drop("seq"))
        conflicts.append(
            table_conflicts.select(lit(table.name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, conflicts)


def check_stored_keys(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Count null and duplicate keys in each stored table. All jobs assume there are none."""
    ledger = Ledger.open(spark, ledger_dir)
    summaries = (
        key_summary(ledger.table(table.name), table) for table in LEDGER_TABLES
    )
    return reduce(DataFrame.unionByName, summaries)


def check_column_constraints(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Count nulls and constraint violations in each column of the stored ledger.

    A violation is a null in a required column or a value longer than the declared width. Parquet
    enforces neither constraint.
    """
    ledger = Ledger.open(spark, ledger_dir)
    counts = (
        column_violations(ledger.table(table.name), table) for table in LEDGER_TABLES
    )
    return reduce(DataFrame.unionByName, counts)


def misapplied_payments(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return payments that reference another member's statement or predate their statement."""
    ledger = Ledger.open(spark, ledger_dir)
    statements = ledger.statements.withColumnRenamed("member_no", "billed_member_no")
    flags = {
        "other_member": col("member_no") != col("billed_member_no"),
        "before_statement": col("payment_dt") < col("statement_dt"),
    }
    flagged = ledger.payments.join(statements, "statement_no").select(
        "payment_no",
        "member_no",
        "payment_amt",
        "statement_no",
        "billed_member_no",
        *[coalesce(flag, lit(False)).alias(name) for name, flag in flags.items()],
    )
    return flagged.where(greatest(*flags))


def charges_outside_validity(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return charges dated outside the validity period of the member's card or the provider."""
    ledger = Ledger.open(spark, ledger_dir)
    charges, flags = ledger.charges, {}
    for entity, dimension, join_key in [
        ("card", ledger.members, "member_no"),
        ("provider", ledger.providers, "provider_no"),
    ]:
        validity_periods = dimension.select(
            join_key, struct("issue_dt", "expr_dt").alias(entity)
        )
        charges = charges.join(validity_periods, join_key, "left")
        flags[f"before_{entity}"] = col("charge_dt") < col(f"{entity}.issue_dt")
        flags[f"after_{entity}"] = col("charge_dt") > col(f"{entity}.expr_dt")
    flagged = charges.select(
        "charge_no",
        "member_no",
        "provider_no",
        "charge_dt",
        "charge_amt",
        *[coalesce(flag, lit(False)).alias(name) for name, flag in flags.items()],
    )
    return flagged.where(greatest(*flags))


def repeated_charges(
    spark: SparkSession, ledger_dir: str, within_seconds: int = 600
) -> DataFrame:
    """Return likely duplicate charges: same member, provider and amount in quick succession.

    Duplicates can form a chain; `first_charge_no` identifies the first charge in it.
    """
    match_keys = ["member_no", "provider_no", "charge_amt"]
    charges = Ledger.open(spark, ledger_dir).charges.select(
        *match_keys, "charge_dt", "charge_no"
    )
    candidates = charges.dropna().where(col("charge_amt") > 0)
    gap = col("charge_dt") - col("previous_dt")
    is_duplicate = coalesce(
        gap <= make_dt_interval(secs=lit(within_seconds)), lit(False)
    )
    chained = (
        OrderedGroups.of(candidates, match_keys, ["charge_dt", "charge_no"])
        .with_previous(
            previous_charge_no=col("charge_no"), previous_dt=col("charge_dt")
        )
        .with_previous(first_charge_no=when(~is_duplicate, col("charge_no")))
        .rows()
    )
    gap_seconds = gap.cast("bigint").alias("gap_seconds")
    return chained.where(is_duplicate).select(
        "charge_no", *match_keys, "previous_charge_no", gap_seconds, "first_charge_no"
    )


def statement_reconciliation(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return statements whose amount or member does not match their linked charges."""
    ledger = Ledger.open(spark, ledger_dir)
    by_member = (
        ledger.charges.where(col("statement_no").isNotNull())
        .groupBy(struct("statement_no", "member_no").alias("pair"))
        .agg(count("*").alias("own_count"), F.sum("charge_amt").alias("amount"))
    )
    by_statement = by_member.groupBy("pair.statement_no").agg(
        F.sum("own_count").alias("count"), F.sum("amount").alias("sum")
    )
    # Both joins are one-to-one, regardless of how many charges or members share a statement number.
    joined = (
        ledger.statements.withColumn("pair", struct("statement_no", "member_no"))
        .join(by_member, "pair", "left")
        .join(by_statement, "statement_no", "left")
    )
    linked_amt = round_to_cents(coalesce_zero("sum")).cast(TOTAL_TYPE)
    reconciled = joined.select(
        "statement_no",
        "member_no",
        "statement_amt",
        coalesce_zero("count").alias("linked_count"),
        linked_amt.alias("linked_amt"),
        (col("statement_amt") - linked_amt).cast(TOTAL_TYPE).alias("difference"),
        (coalesce_zero("count") - coalesce_zero("own_count")).alias(
            "other_member_count"
        ),
    )
    return reconciled.where(
        ~col("difference").eqNullSafe(0) | (col("other_member_count") > 0)
    )
