"""Steps that modify a draft ledger, shared by batch and streaming jobs.

Alongside the ledger tables, the steps track which calls have been processed. This state is
published with the changes, so reapplying the same calls to the resulting ledger is a no-op.
"""

from collections.abc import Callable, Collection
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from chargebook.operators import calls as call_rules
from chargebook.operators.audit import audit_messages, aggregate_member_accounts
from chargebook.operators.balances import post_to_balances
from chargebook.operators.billing import BillingRun, is_unbilled
from chargebook.operators.calls import CHARGE, PAYMENT
from chargebook.operators.contacts import (
    judge_contacts,
    latest_contacts,
    over_wide_calls,
)
from chargebook.operators.outcomes import IGNORED, accepted, rejected
from chargebook.operators.probing import KeySet, filter_by_keys
from chargebook.schemas import (
    CHARGES,
    CONTACT_COLUMNS,
    CORPORATIONS,
    PAYMENTS,
    PROVIDERS,
    Table,
)
from chargebook.session import rows_per_task, run_concurrently
from chargebook.sources import files
from chargebook.sources.buckets import loosen
from chargebook.sources.ledger import Draft, Ledger
from chargebook.sources.scratch import materialize, materialize_lookup

MEMBER_OUTCOMES = "member_call_outcomes"
CONTACT_OUTCOMES = "contact_call_outcomes"
POSTING_OUTCOMES = "posting_call_outcomes"
APPLIED_CONTACTS = "applied_contact_calls"
IGNORED_CONTACTS = "ignored_contact_calls"

_ENTRY_TABLES = {CHARGE: CHARGES, PAYMENT: PAYMENTS}
# Approximate size of a provider or corporation row in Parquet.
_STORED_ROW_BYTES = 64


def enrol_members(draft: Draft, calls: DataFrame, keep_balances: bool = False) -> None:
    """Append members from accepted enrolment calls and store rejected calls separately."""
    validated = validate_new_enrolments(
        draft, call_rules.unseen(calls, draft.get(MEMBER_OUTCOMES))
    )
    store_members(draft, accepted(validated), keep_balances)
    draft.append("rejected_member_calls", rejected(validated))
    draft.append(MEMBER_OUTCOMES, validated.select("seq", "member_no", "outcome"))


def validate_new_enrolments(ledger: Ledger, new_calls: DataFrame) -> DataFrame:
    """Add an `outcome` to each enrolment call, without checking whether it was already processed.

    `new_calls` must be materialized and unique on `seq`.
    """
    # The member number check prunes an unpatched table itself, but can't push down through patches.
    is_patched = ledger.layout("members").patches
    existing = (
        ledger.look_up("members", _build_member_key_set(new_calls))
        if is_patched
        else ledger.members
    )
    corporations = _get_referenced_keys(ledger, CORPORATIONS, new_calls)
    return materialize(
        call_rules.validate_enrolments(
            new_calls, existing, corporations, ledger.regions
        )
    )


def store_members(draft: Draft, enrolments: DataFrame, keep_balances: bool) -> None:
    members = call_rules.as_members(enrolments, keep_balances)
    if keep_balances and "exact_balance" in draft.members.columns:
        members = members.withColumn("exact_balance", col("curr_balance"))
    draft.append("members", members)


def update_contacts(draft: Draft, calls: DataFrame) -> None:
    """Update each member's contact fields from their latest valid call.

    A call is applied only if it follows both the member's enrolment and the last applied call, so
    batches may arrive out of order.
    """
    changes = _get_latest_contact_changes(draft, calls)
    draft.update("members", changes.drop("seq"), "member_no")
    _record_contact_changes(draft, calls, changes)


def validate_new_contacts(ledger: Ledger, new_calls: DataFrame) -> DataFrame:
    """Add an `outcome` to each contact call, without checking whether it was already processed.

    `new_calls` must be materialized and unique on `seq`.
    """
    return judge_contacts(
        new_calls,
        materialize_lookup(_get_member_keys(ledger, _build_member_key_set(new_calls))),
    )


def validate_postings(
    ledger: Ledger, calls: DataFrame, kinds: Collection[str] = (CHARGE, PAYMENT)
) -> DataFrame:
    """Return the unprocessed posting calls of the given kinds, each with its `outcome`."""
    new_calls = call_rules.unseen(
        call_rules.filter_by_kind(calls, *kinds), ledger.get(POSTING_OUTCOMES)
    )
    return validate_new_postings(ledger, new_calls, kinds)


def validate_new_postings(
    ledger: Ledger, new_calls: DataFrame, kinds: Collection[str] = (CHARGE, PAYMENT)
) -> DataFrame:
    """Add an `outcome` to each posting call, without checking whether it was already processed.

    `new_calls` must be materialized and unique on `seq`.
    """

    def check_charges() -> DataFrame:
        provider_keys = _get_referenced_keys(ledger, PROVIDERS, new_calls)
        return call_rules.judge_charges(
            new_calls, ledger.charges, provider_keys, ledger.categories
        )

    def check_payments() -> DataFrame:
        payer_keys = _build_member_key_set(
            call_rules.filter_by_kind(new_calls, PAYMENT)
        )
        member_keys = materialize_lookup(_get_member_keys(ledger, payer_keys))
        return call_rules.validate_payments(new_calls, ledger.payments, member_keys)

    if isinstance(ledger, Draft):
        ledger.finish_writes()
    checks = [
        check
        for kind, check in [(CHARGE, check_charges), (PAYMENT, check_payments)]
        if kind in kinds
    ]
    return materialize(
        reduce(DataFrame.unionByName, run_concurrently(ledger.spark, checks))
    )


def store_postings(
    draft: Draft, calls: DataFrame, kinds: Collection[str] = (CHARGE, PAYMENT)
) -> DataFrame:
    """Append accepted calls to charges and payments and return them, without updating balances."""
    validated = validate_postings(draft, calls, kinds)
    _store_validated_postings(draft, validated, kinds)
    return accepted(validated)


def store_entries(
    draft: Draft, postings: DataFrame, kinds: Collection[str] = (CHARGE, PAYMENT)
) -> None:
    for kind in kinds:
        table = _ENTRY_TABLES[kind]
        draft.append(
            table.name, call_rules.as_entries(postings, kind).select(*table.columns)
        )


def apply_postings(
    draft: Draft, calls: DataFrame, kinds: Collection[str] = (CHARGE, PAYMENT)
) -> DataFrame:
    """Store the accepted calls, apply them to the balances in call order, and return them."""
    postings = store_postings(draft, calls, kinds)
    update_balances(draft, postings)
    return postings


def update_balances(
    draft: Draft, postings: DataFrame, keep_balances: bool = False
) -> None:
    """Apply stored postings to member balances in call order.

    Set `keep_balances` if members enrol with an opening balance.
    """
    draft.update(
        "members", _compute_new_balances(draft, postings, keep_balances), "member_no"
    )


def apply_calls(
    draft: Draft,
    enrolments: DataFrame | None,
    contacts: DataFrame | None,
    postings: DataFrame | None,
    keep_balances: bool = False,
    record_contacts: bool = False,
) -> None:
    """Apply the three call logs as if their calls were processed sequentially in `seq` order.

    The only dependency between the logs is when each member is enrolled, so enrolments are applied
    first and the other calls compare their `seq` with the enrolment's. Contacts and postings are
    processed concurrently and update the members table in one pass. A log that is None causes no
    reads or writes. If `record_contacts` is set, each new contact call's outcome is also recorded.
    """
    initial_actions, dependent_actions = {}, {}

    def apply_enrolments() -> None:
        enrol_members(draft, enrolments, keep_balances)
        draft.finish_writes()

    def validate_and_compute_balances() -> tuple[DataFrame, DataFrame]:
        validated = validate_new_postings(draft, new_calls["postings"])
        return validated, _compute_new_balances(
            draft, accepted(validated), keep_balances
        )

    draft.finish_writes()
    if enrolments is not None:
        initial_actions["enrolments"] = apply_enrolments
    if contacts is not None:
        dependent_actions["changes"] = partial(
            _get_latest_contact_changes, draft, contacts
        )
    if contacts is not None and record_contacts:
        initial_actions["contacts"] = partial(
            call_rules.unseen, contacts, draft.get(CONTACT_OUTCOMES)
        )
        dependent_actions["contacts"] = lambda: validate_new_contacts(
            draft, new_calls["contacts"]
        )
    if postings is not None:
        entries = call_rules.filter_by_kind(postings, CHARGE, PAYMENT)
        initial_actions["postings"] = partial(
            call_rules.unseen, entries, draft.get(POSTING_OUTCOMES)
        )
        dependent_actions["postings"] = validate_and_compute_balances
    new_calls = _run_named_actions(draft, initial_actions)
    results = _run_named_actions(draft, dependent_actions)

    updates = [results["changes"].drop("seq")] if "changes" in results else []
    if "postings" in results:
        validated, balances = results["postings"]
        updates.append(balances)
        _store_validated_postings(draft, validated)
    if updates:
        draft.update_together("members", updates, "member_no")
    if "changes" in results:
        _record_contact_changes(draft, contacts, results["changes"])
    if "contacts" in results:
        _record_contact_outcomes(draft, results["contacts"])


def store_billing(draft: Draft, run: BillingRun) -> None:
    """Append the new statements and store the charges with their new statement numbers."""
    draft.append("statements", run.statements.drop("charge_count"))
    loosen(draft, "charges", is_unbilled())
    draft.settle("charges", is_unbilled(), run.stamp)
    draft.replace("too_large_to_bill", run.too_large)


def store_audit(draft: Draft) -> DataFrame:
    """Audit the draft's current state and store the five audit messages in it.

    Returns the materialized `aggregate_member_accounts` result so reports can reuse it without
    rescanning the ledger.
    """
    accounts = materialize(
        aggregate_member_accounts(
            draft.members, draft.charges, draft.payments, draft.statements
        )
    )
    draft.replace("audit_messages", audit_messages(accounts))
    return accounts


def get_recorded_outcomes(calls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the recorded outcomes of these calls, regardless of which run validated them."""
    return filter_by_keys(outcomes, calls, "seq")


def _run_named_actions(
    ledger: Ledger, actions: dict[str, Callable[[], Any]]
) -> dict[str, Any]:
    return dict(zip(actions, run_concurrently(ledger.spark, actions.values())))


def _get_latest_contact_changes(ledger: Ledger, calls: DataFrame) -> DataFrame:
    """Materialize the `seq` and contact fields of each member's latest applicable call."""
    key_set = _build_member_key_set(calls)
    latest = latest_contacts(calls).join(_get_member_keys(ledger, key_set), "member_no")
    latest = latest.where(col("seq") >= coalesce("enrolled_seq", "seq"))
    if APPLIED_CONTACTS in ledger.table_names:
        applied = ledger.look_up(APPLIED_CONTACTS, key_set)
        is_newer = col("applied_seq").isNull() | (col("seq") > col("applied_seq"))
        latest = latest.join(applied, "member_no", "left").where(is_newer)
    return materialize(latest.select("member_no", "seq", *CONTACT_COLUMNS))


def _record_contact_changes(draft: Draft, calls: DataFrame, changes: DataFrame) -> None:
    applied_seqs = changes.select("member_no", col("seq").alias("applied_seq"))
    draft.upsert(APPLIED_CONTACTS, applied_seqs, ["member_no"])
    draft.upsert("rejected_contact_calls", over_wide_calls(calls), ["seq"])


def _record_contact_outcomes(draft: Draft, validated: DataFrame) -> None:
    """Record whether each contact call was accepted, invalid or ignored.

    Ignored calls with a `member_no` are stored in full because the enrolment may arrive late.
    """
    draft.append(CONTACT_OUTCOMES, validated.select("seq", "member_no", "outcome"))
    ignored = validated.where(
        (col("outcome") == IGNORED) & col("member_no").isNotNull()
    )
    draft.append(IGNORED_CONTACTS, ignored.drop("outcome"))


def _store_validated_postings(
    draft: Draft, validated: DataFrame, kinds: Collection[str] = (CHARGE, PAYMENT)
) -> None:
    store_entries(draft, accepted(validated), kinds)
    draft.append("rejected_posting_calls", rejected(validated))
    outcomes = validated.select(
        "seq", "kind", "entry_no", "member_no", "amount", "outcome"
    )
    draft.append(POSTING_OUTCOMES, outcomes)


def _compute_new_balances(
    ledger: Ledger, postings: DataFrame, keep_balances: bool
) -> DataFrame:
    """Compute and materialize the new balances of the members affected by these postings."""
    key_set = _build_member_key_set(postings)
    if keep_balances:
        # A charge that precedes enrolment is stored, but the opening balance supersedes it.
        with_enrolment = postings.join(
            materialize_lookup(_get_member_keys(ledger, key_set)), "member_no"
        )
        postings = materialize(
            with_enrolment.where(col("seq") >= coalesce("enrolled_seq", "seq"))
        )
    members = ledger.look_up("members", key_set)
    columns = [
        c
        for c in ("member_no", "curr_balance", "exact_balance")
        if c in members.columns
    ]
    opening_balances = materialize(members.select(columns))
    return materialize(
        post_to_balances(opening_balances, call_rules.as_postings(postings)).select(
            columns
        )
    )


def _get_member_keys(ledger: Ledger, key_set: KeySet) -> DataFrame:
    """Look up existing member keys and their `enrolled_seq` (null if not enrolled by a call)."""
    keys = ledger.look_up("members", key_set).select("member_no")
    if MEMBER_OUTCOMES not in ledger.table_names:
        return keys.withColumn("enrolled_seq", lit(None).cast("bigint"))
    enrolments = accepted(ledger.look_up(MEMBER_OUTCOMES, key_set))
    return keys.join(
        enrolments.withColumnRenamed("seq", "enrolled_seq"), "member_no", "left"
    )


def _get_referenced_keys(
    ledger: Ledger, dimension: Table, calls: DataFrame
) -> DataFrame:
    """Return all keys of a small dimension, or only those the calls reference for a large one."""
    stored_bytes = files.total_bytes(ledger.spark, ledger.layout(dimension.name).paths)
    if stored_bytes <= _STORED_ROW_BYTES * rows_per_task(ledger.spark):
        return ledger.table(dimension.name).select(dimension.key)
    referenced = ledger.look_up(dimension.name, KeySet.of(calls, dimension.key))
    return materialize_lookup(referenced.select(dimension.key))


def _build_member_key_set(calls: DataFrame) -> KeySet:
    return KeySet.of(calls, "member_no")
