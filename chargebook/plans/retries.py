"""Retry rejected calls once the records they reference have arrived.

Streams order the calls that have landed, but cannot wait for files they do not know about. If an
enrolment, provider or corporation arrives late, the calls that depend on it are rejected.
Redelivering them is a no-op because the ledger has already processed them. Rejected calls are
stored as received, so they can be revalidated without the original call logs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chargebook.operators.outcomes import IGNORED, accepted, rejected
from chargebook.operators.probing import KeySet
from chargebook.plans import steps
from chargebook.schemas import MEMBER_CALLS, POSTING_CALLS, Table
from chargebook.sources.folders import exclude_keys
from chargebook.sources.ledger import Draft, Ledger
from chargebook.sources.scratch import materialize, materialize_lookup

_REPORT = (
    "call_type string, seq long, member_no long, earlier_outcome string, outcome string"
)


def retry_refused_calls(
    spark: SparkSession,
    ledger_dir: str,
    output_dir: str | None = None,
    keep_balances: bool = False,
) -> DataFrame:
    """Revalidate calls that failed an existence check, and apply those that now pass.

    Enrolments are retried first, so a payment, or a contact change ignored by `keep_ledger`, can
    match a member enrolled in this run unless the call precedes that enrolment. Accepted calls are
    never rolled back: keys used by later calls stay assigned, newer addresses are preserved, and
    retried postings are applied to the current balances in call order. Returns each retried call
    with its `earlier_outcome`, `outcome` and member's balance. The job is idempotent.
    """
    draft = Ledger.open(spark, ledger_dir).draft(
        output_dir, "retrying calls", incremental=True
    )
    report = spark.createDataFrame([], _REPORT).limit(0)

    if (enrolments := _waiting(draft, MEMBER_CALLS)) is not None:
        validated = _with_earlier_outcome(
            steps.validate_new_enrolments(draft, enrolments), enrolments
        )
        if (
            changed := _update_changed_outcomes(
                draft, MEMBER_CALLS, steps.MEMBER_OUTCOMES, validated
            )
        ) is not None:
            steps.store_members(draft, accepted(changed), keep_balances)
        report = report.union(_select_outcomes(validated, lit("member")))

    if (contacts := draft.get(steps.IGNORED_CONTACTS)) is not None:
        validated = _retry_contacts(draft, contacts).withColumn(
            "earlier_outcome", lit(IGNORED)
        )
        report = report.union(_select_outcomes(validated, lit("contact")))

    if (postings := _waiting(draft, POSTING_CALLS)) is not None:
        validated = _with_earlier_outcome(
            steps.validate_new_postings(draft, postings), postings
        )
        if (
            changed := _update_changed_outcomes(
                draft, POSTING_CALLS, steps.POSTING_OUTCOMES, validated
            )
        ) is not None:
            steps.store_entries(draft, accepted(changed))
            steps.update_balances(draft, accepted(changed), keep_balances)
        report = report.union(_select_outcomes(validated, col("kind")))

    members = draft.publish().look_up("members", KeySet.of(report, "member_no"))
    balance = col("curr_balance").cast("long").alias("closing_balance")
    balances = materialize_lookup(members.select("member_no", balance))
    return report.join(balances, "member_no", "left").select(
        *report.columns, "closing_balance"
    )


def _retry_contacts(draft: Draft, ignored_calls: DataFrame) -> DataFrame:
    validated = materialize(steps.validate_new_contacts(draft, ignored_calls))
    is_ignored = col("outcome") == IGNORED
    if not accepted(validated).isEmpty():
        steps.update_contacts(draft, accepted(validated))
        outcomes = validated.where(~is_ignored).select("seq", "member_no", "outcome")
        draft.upsert(steps.CONTACT_OUTCOMES, outcomes, ["seq"])
        draft.replace(
            steps.IGNORED_CONTACTS, validated.where(is_ignored).drop("outcome")
        )
    return validated


def _waiting(ledger: Ledger, call_log: Table) -> DataFrame | None:
    """Return the log's calls that failed an existence check, or None if it was never validated."""
    if (rejected_calls := ledger.get(_rejected_table_name(call_log))) is None:
        return None
    return rejected_calls.where(col("sqlstate").isNotNull())


def _with_earlier_outcome(validated: DataFrame, rejected_calls: DataFrame) -> DataFrame:
    return validated.join(
        rejected_calls.select("seq", col("message").alias("earlier_outcome")), "seq"
    )


def _update_changed_outcomes(
    draft: Draft, call_log: Table, outcomes_table: str, validated: DataFrame
) -> DataFrame | None:
    """Update the rejection and outcome tables for calls whose outcome changed.

    Returns those calls, or None if no outcome changed.
    """
    outcome_changed = col("outcome") != col("earlier_outcome")
    changed = materialize(validated.where(outcome_changed).drop("earlier_outcome"))
    if changed.isEmpty():
        return None
    unchanged_rejections = exclude_keys(
        draft.table(_rejected_table_name(call_log)), changed.select("seq")
    )
    draft.upsert(
        outcomes_table, changed.select(*draft.table(outcomes_table).columns), ["seq"]
    )
    draft.replace(
        _rejected_table_name(call_log),
        unchanged_rejections.unionByName(rejected(changed)),
    )
    return changed


def _select_outcomes(validated: DataFrame, call_type: Column) -> DataFrame:
    return validated.select(call_type, "seq", "member_no", "earlier_outcome", "outcome")


def _rejected_table_name(call_log: Table) -> str:
    return f"rejected_{call_log.name}"
