"""Validate calls that enrol members, post charges and post payments.

Each validator takes calls with one row per `seq`, adds an `outcome` column, and normalizes the
values of accepted calls for storage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from chargebook.functions.money import AMOUNT_LIMIT, round_to_cents
from chargebook.functions.text import stored_text_columns, any_exceeds_width
from chargebook.operators import outcomes
from chargebook.operators.outcomes import flag_known, validate_inserts
from chargebook.operators.probing import filter_by_keys
from chargebook.schemas import AMOUNT_TYPE, MEMBER_CALLS, MEMBERS, POSTING_CALLS, Table
from chargebook.sources.scratch import materialize

CHARGE = "charge"
PAYMENT = "payment"


def validate_enrolments(
    calls: DataFrame, members: DataFrame, corporations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Validate text lengths, corporation and region foreign keys, and member number uniqueness."""
    enriched = flag_known(calls, corporations, "corp_no", "has_corporation")
    enriched = flag_known(enriched, regions, "region_no", "has_region")
    rejection_rules = [
        (any_exceeds_width(MEMBER_CALLS.fields), outcomes.INVALID_VALUE),
        (~col("has_corporation"), outcomes.NO_CORPORATION),
        (~col("has_region"), outcomes.NO_REGION),
    ]
    validated = validate_inserts(
        enriched, rejection_rules, "member_no", ["seq"], members.select("member_no")
    )
    return _normalize_accepted_calls(validated, MEMBER_CALLS)


def judge_charges(
    calls: DataFrame, charges: DataFrame, providers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Validate value limits, provider and category foreign keys, and charge number uniqueness.

    Accepted amounts are rounded to cents. The member is not checked: a charge for an unknown member
    is stored, and the audit reports it.
    """
    enriched = flag_known(
        filter_by_kind(calls, CHARGE), providers, "provider_no", "has_provider"
    )
    enriched = flag_known(enriched, categories, "category_no", "has_category")
    exceeds_limit = F.abs(round_to_cents("amount")) >= AMOUNT_LIMIT
    rejection_rules = [
        (
            exceeds_limit | any_exceeds_width(POSTING_CALLS.fields),
            outcomes.INVALID_VALUE,
        ),
        (~col("has_provider"), outcomes.NO_PROVIDER),
        (~col("has_category"), outcomes.NO_CATEGORY),
    ]
    validated = validate_inserts(
        enriched, rejection_rules, "entry_no", ["seq"], charges.select("charge_no")
    )
    return _normalize_accepted_calls(
        validated, POSTING_CALLS, amount=round_to_cents("amount").cast(AMOUNT_TYPE)
    )


def validate_payments(
    calls: DataFrame, payments: DataFrame, member_keys: DataFrame
) -> DataFrame:
    """Validate text lengths, the member foreign key and payment number uniqueness, but not amounts.

    `member_keys` has `member_no` and `enrolled_seq`, the `seq` of the enrolment call (null for
    pre-existing members). Payments that precede the member's enrolment are rejected.
    """
    member_lookup = member_keys.withColumn("has_member", lit(True))
    enriched = filter_by_kind(calls, PAYMENT).join(member_lookup, "member_no", "left")
    is_unknown_member = col("has_member").isNull() | (col("seq") < col("enrolled_seq"))
    rejection_rules = [
        (any_exceeds_width(POSTING_CALLS.fields), outcomes.INVALID_VALUE),
        (is_unknown_member, outcomes.NO_MEMBER),
    ]
    validated = validate_inserts(
        enriched, rejection_rules, "entry_no", ["seq"], payments.select("payment_no")
    )
    return _normalize_accepted_calls(validated, POSTING_CALLS)


def unseen(calls: DataFrame, record: DataFrame | None) -> DataFrame:
    """Deduplicate calls by `seq` and drop those already logged in `record`."""
    deduplicated = calls.dropDuplicates(["seq"])
    if record is None:
        return materialize(deduplicated)
    return materialize(
        deduplicated.join(filter_by_keys(record, calls, "seq"), "seq", "left_anti")
    )


def filter_by_kind(calls: DataFrame, *kinds: str) -> DataFrame:
    return calls.where(col("kind").isin(*kinds))


def as_members(calls: DataFrame, keep_balances: bool) -> DataFrame:
    """Convert enrolment calls to member rows, optionally keeping their balance columns."""
    members = calls.select(*MEMBERS.columns)
    return members if keep_balances else members.drop("prev_balance", "curr_balance")


def as_entries(calls: DataFrame, kind: str) -> DataFrame:
    """Filter posting calls by `kind` and rename columns to match the charge or payment schema."""
    suffixes = {
        "entry_no": "no",
        "amount": "amt",
        "entry_dt": "dt",
        "entry_code": "code",
    }
    column_mapping = {column: f"{kind}_{suffix}" for column, suffix in suffixes.items()}
    return filter_by_kind(calls, kind).withColumnsRenamed(column_mapping)


def as_postings(calls: DataFrame) -> DataFrame:
    """Convert posting calls to signed member balance deltas."""
    delta = when(col("kind") == CHARGE, col("amount")).otherwise(-col("amount"))
    return calls.select("member_no", "seq", delta.alias("delta"))


def _normalize_accepted_calls(
    validated: DataFrame, log_table: Table, **overrides: Column
) -> DataFrame:
    """Normalize accepted calls for storage, leaving rejected calls unchanged for inspection."""
    is_accepted = col("outcome") == outcomes.ACCEPTED
    normalized_cols = {
        name: when(is_accepted, value).otherwise(col(name))
        for name, value in {
            **stored_text_columns(log_table.fields),
            **overrides,
        }.items()
    }
    return validated.withColumns(normalized_cols).select(*log_table.columns, "outcome")
