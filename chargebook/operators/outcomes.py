"""Batch insert validation, with the same outcomes as inserting the rows sequentially."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from chargebook.operators.probing import filter_by_keys

# Call outcomes. Callers match on these strings, so they are part of the public API.
ACCEPTED = "accepted"
IGNORED = "ignored"
INVALID_VALUE = "Invalid value"
MISSING_KEY = "Missing key"
DUPLICATE_KEY = "Duplicate key"
NO_CORPORATION = "Corporation does not exist"
NO_REGION = "Region does not exist"
NO_PROVIDER = "Provider does not exist"
NO_CATEGORY = "Category does not exist"
NO_MEMBER = "Cannot insert payment: member does not exist !"

# SQLSTATE reported for a failed existence check.
EXISTENCE_SQLSTATE = "45000"
_EXISTENCE_FAILURES = (NO_CORPORATION, NO_REGION, NO_PROVIDER, NO_CATEGORY, NO_MEMBER)


class RejectedCallError(ValueError):
    """Raised when an all-or-nothing batch contains a rejected call."""


def flag_known(
    df: DataFrame, parent_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` for whether `key` exists in `parent_df`. Null keys yield false.

    Uses an outer join instead of an EXISTS subquery because adaptive query execution can split
    skewed keys in an outer join.
    """
    joined_df = df.join(parent_df.select(key, lit(True).alias(flag_col)), key, "left")
    return joined_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def validate_inserts(
    df: DataFrame,
    rejection_rules: Sequence[tuple[Column, str]],
    key: str,
    order: Sequence[str],
    existing_keys_df: DataFrame,
) -> DataFrame:
    """Add the `outcome` of inserting the rows in `order`, which must uniquely identify a row.

    The first matching rule in `rejection_rules` sets the outcome. Otherwise, the key must be
    non-null and absent from both the single-column `existing_keys_df` and earlier accepted rows.
    A rejected row does not reserve its key.
    """
    rejection_rules = [*rejection_rules, (col(key).isNull(), MISSING_KEY)]
    checked_df = df.withColumn(
        "outcome", coalesce(*[when(*rule) for rule in rejection_rules])
    )

    conflicting_keys_df = filter_by_keys(existing_keys_df.toDF(key), df, key)
    accepted_df = first_per_key(checked_df.where(col("outcome").isNull()), [key], order)
    accepted_df = accepted_df.join(conflicting_keys_df, key, "left_anti").select(
        *order, lit(ACCEPTED).alias("_won")
    )

    # Join back on the order columns instead of the key to avoid skew from heavily duplicated keys.
    outcome = coalesce("outcome", "_won", lit(DUPLICATE_KEY)).alias("outcome")
    return checked_df.join(accepted_df, list(order), "left").select(
        *df.columns, outcome
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each distinct key with the `order` columns of its first row."""
    if len(order) == 1:
        return df.groupBy(*keys).agg(F.min(order[0]).alias(order[0]))
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*order)).alias("first"))
        .select(*keys, "first.*")
    )


def accepted(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.where(col("outcome") == ACCEPTED).drop("outcome")


def rejected(outcomes_df: DataFrame) -> DataFrame:
    """Return rejected rows with their `message`, and a `sqlstate` if an existence check failed."""
    rejected_df = outcomes_df.where(col("outcome") != ACCEPTED).withColumnRenamed(
        "outcome", "message"
    )
    failed_existence_check = col("message").isin(*_EXISTENCE_FAILURES)
    return rejected_df.withColumn(
        "sqlstate", when(failed_existence_check, EXISTENCE_SQLSTATE)
    )


def require_all_accepted(outcomes_df: DataFrame) -> None:
    if first_rejected := rejected(outcomes_df).orderBy("seq").first():
        raise RejectedCallError(
            f"Call {first_rejected['seq']}: {first_rejected['message']}"
        )
